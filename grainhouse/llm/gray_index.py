"""A hierarchical index over 64-bit fingerprints in Gray order (Tang et al., 2015), and its self-join.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range
of fingerprints and stores their common bits as two masks: ``ones`` (set in all) and ``zeros`` (unset
in all). Descending from a pair of nodes tightens a lower bound on their Hamming distance. Once it
exceeds the limit, every pair of fingerprints under the two nodes is pruned.

Fingerprints that differ in at most ``d`` bits match in at least one of ``d + 1`` bands. Each is
therefore indexed once per band, as a *key* rotated to start with that band, and node pairs that
differ in the leading band are also pruned. The upper levels are DataFrames whose leaves are blocks
of bounded size, however many fingerprints share a band. Levels within a block are arrays in a task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.tasks import Columns, map_partitions
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.scratch import materialised

_MAX_BLOCK_KEYS = 10_000
_BLOCK_SCHEMA = "slice long, number long, rotation int, keys binary, low long, high long, ones long, zeros long"
# Fanout is 64 above the blocks, where each level requires joins, and 4 within a block.
_UPPER_FANOUT_BITS = 6
_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    ones: np.ndarray
    zeros: np.ndarray


@contextmanager
def hamming_links(fingerprints: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Yield edges ``a``-``b`` between distinct ``fingerprint`` values, valid only inside the ``with`` block.

    Two fingerprints are connected if and only if a path joins them in steps of at most ``max_distance`` bits.
    Each block pair produces fewer edges than it has keys, even if all its keys are within that distance.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    band_bits = min(64 // (max_distance + 1), 32)
    with materialised(
        _build_blocks(fingerprints, max_distance + 1, band_bits)
    ) as stored_blocks:
        partition_bits, block_id_bits = (
            (max_id or 0).bit_length()
            for max_id in stored_blocks.groupBy().max("slice", "number").first()
        )
        blocks = stored_blocks.withColumn(
            "node", F.expr(f"shiftleft(slice, {block_id_bits}) + number")
        )
        block_pairs = (
            _find_candidate_block_pairs(
                blocks, partition_bits + block_id_bits, max_distance
            )
            .join(
                blocks.selectExpr("node AS left_node", "keys AS left_keys", "rotation"),
                "left_node",
            )
            .join(
                blocks.selectExpr("node AS right_node", "keys AS right_keys"),
                "right_node",
            )
        )
        yield map_partitions(
            block_pairs,
            partial(_link_blocks, limit=max_distance, band_bits=band_bits),
            "a long, b long",
        )


def gray_rank(code: Column) -> Column:
    """Return a code's position in the reflected Gray sequence, computed as a prefix XOR from the highest bit."""
    shifts = F.array(*[F.lit(1 << step) for step in range(6)])
    return F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )


def _build_blocks(fingerprints: DataFrame, num_bands: int, band_bits: int) -> DataFrame:
    """Split Gray-ordered keys into blocks.

    A ``bucket`` combines a rotation and a leading band. ``low`` and ``high`` give each block's bucket range.
    """
    sorted_keys = (
        fingerprints.withColumn(
            "rotation",
            F.explode(F.lit([band * band_bits for band in range(num_bands)])),
        )
        .selectExpr(
            "rotation",
            "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation) AS key",
        )
        .withColumn("rank", gray_rank(F.col("key")))
        .withColumn(
            "bucket",
            F.expr(
                f"shiftleft(bigint(rotation), 32) + shiftrightunsigned(rank, {64 - band_bits})"
            ),
        )
        .orderBy("bucket", "rank")
        .select(F.spark_partition_id().alias("slice"), "rotation", "bucket", "key")
    )
    block_size = min(_MAX_BLOCK_KEYS, max_group_rows(fingerprints.sparkSession))
    return map_partitions(
        sorted_keys, partial(_split_into_blocks, size=block_size), _BLOCK_SCHEMA
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[Columns]:
    block_ids = count()
    for batch in batches:
        partition_ids, rotations, buckets, keys = (
            column.to_numpy() for column in batch.columns
        )
        starts = np.union1d(
            np.arange(0, len(keys), size), np.flatnonzero(np.diff(rotations)) + 1
        )
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            block_keys = keys[start:end]
            block_stats = (
                buckets[start],
                buckets[end - 1],
                np.bitwise_and.reduce(block_keys),
                np.bitwise_and.reduce(~block_keys),
            )
            yield [
                [value]
                for value in (
                    partition_ids[start],
                    next(block_ids),
                    rotations[start],
                    block_keys.tobytes(),
                    *block_stats,
                )
            ]


def _find_candidate_block_pairs(
    blocks: DataFrame, node_bits: int, limit: int
) -> DataFrame:
    """Self-join the index level by level from the root and return the block pairs that are not pruned."""
    root = F.shiftright("node", node_bits)
    pairs = blocks.select(root.alias("left_node"), root.alias("right_node")).distinct()
    for shift in reversed(range(0, node_bits, _UPPER_FANOUT_BITS)):
        nodes = blocks.groupBy(F.shiftright("node", shift).alias("node")).agg(
            *map(
                F.expr,
                [
                    "min(low) low",
                    "max(high) high",
                    "bit_and(ones) ones",
                    "bit_and(zeros) zeros",
                ],
            )
        )
        parent = F.shiftright("node", _UPPER_FANOUT_BITS)
        child = F.struct(*nodes.columns)
        pairs = (
            pairs.join(
                nodes.select(parent.alias("left_node"), child.alias("a")), "left_node"
            )
            .join(
                nodes.select(parent.alias("right_node"), child.alias("b")), "right_node"
            )
            .filter("a.node <= b.node AND a.high >= b.low")
            .filter(f"bit_count(a.ones & b.zeros | a.zeros & b.ones) <= {limit}")
            .selectExpr("a.node AS left_node", "b.node AS right_node")
        )
    return pairs


def _link_blocks(
    batches: Iterator[pa.RecordBatch], limit: int, band_bits: int
) -> Iterator[Columns]:
    """Within each block pair, emit an edge from every non-root key to the first key in its component."""
    for pair in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        left = np.frombuffer(pair["left_keys"], np.uint64)
        right = (
            left
            if pair["left_node"] == pair["right_node"]
            else np.frombuffer(pair["right_keys"], np.uint64)
        )
        keys = left if right is left else np.concatenate([left, right])
        roots = np.arange(len(keys))
        for left_indices, right_indices in find_near_pairs(
            left, right, limit, band_bits
        ):
            _union_sets(roots, left_indices, right_indices + len(keys) - len(right))
        non_root_indices = np.flatnonzero(roots != np.arange(len(keys)))
        fingerprints = (keys >> pair["rotation"] | keys << -pair["rotation"] % 64).view(
            np.int64
        )
        yield [fingerprints[non_root_indices], fingerprints[roots[non_root_indices]]]


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, limit: int, band_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of key pairs that share their leading band and differ in at most ``limit`` bits.

    Both arrays are in Gray order. Node pairs are expanded depth first in bounded batches.
    A self-join yields each pair once.
    """
    left_levels, right_levels = (
        _build_levels(keys, max(len(left), len(right))) for keys in (left, right)
    )
    left_child_offsets, right_child_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(left_levels), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        left_level = left_levels[height - 1]
        right_level = right_levels[height - 1]
        a, b = (a[:, None] * _FANOUT + left_child_offsets).ravel(), (
            b[:, None] * _FANOUT + right_child_offsets
        ).ravel()
        is_valid = (
            (a < len(left_level.ones))
            & (b < len(right_level.ones))
            & ((a <= b) | (left is not right))
        )
        a, b = a[is_valid], b[is_valid]
        differing_bits = (
            left_level.ones[a] & right_level.zeros[b]
            | left_level.zeros[a] & right_level.ones[b]
        )
        is_near = (np.bitwise_count(differing_bits) <= limit) & (
            differing_bits >> 64 - band_bits == 0
        )
        a, b = a[is_near], b[is_near]
        if height == 1:
            yield a, b
        else:
            chunks = [
                slice(start, start + _PAIR_BATCH_SIZE)
                for start in range(0, len(a), _PAIR_BATCH_SIZE)
            ]
            stack += [(height - 1, a[chunk], b[chunk]) for chunk in chunks]


def _build_levels(keys: np.ndarray, capacity: int) -> list[_Level]:
    """Build index levels bottom-up, from the keys to the children of a root sized for ``capacity`` keys."""
    levels = [_Level(keys, ~keys)]
    while _FANOUT ** len(levels) < capacity:
        first_children = np.arange(0, len(levels[-1].ones), _FANOUT)
        levels.append(
            _Level(
                *(
                    np.bitwise_and.reduceat(masks, first_children)
                    for masks in levels[-1]
                )
            )
        )
    return levels


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
