"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Each dimension is quantized into sixteen equal-frequency cells, and a vector is approximated by its
cell indices, using four bits per dimension. Scanning the approximations gives lower and upper bounds
on every score. Exact vectors are then read by descending upper bound until no remaining vector can
reach the k-th best score. With the negated score as the distance, this is ascending lower-bound order.

Vectors are partitioned into files and queries into blocks, both of bounded size. Each file-block
pair (a tile) is searched in a task that returns ``k`` rows per query. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainhouse.llm.arrays import lengths_to_offsets, expand_ranges
from grainhouse.llm.tasks import Columns, map_partitions
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.scratch import materialise

_CELLS = 16
_COMPONENTS_PER_FILE = 1 << 20
_BOUNDS_BATCH_SIZE = 1 << 20
# Smaller files do not justify the overhead of a separate task.
_MIN_FILE_ROWS = 2048
# Allows for rounding error in the bounds, which are summed as doubles. Relative to the largest possible score.
_BOUND_TOLERANCE = 1e-9


class ApproximationFile(NamedTuple):
    """The cell indices of a set of vectors, packed two per byte, and the min and max of each dimension's cells."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "ApproximationFile":
        """Approximate the rows of an integer matrix that has an even number of columns."""
        cells = np.empty(vectors.shape, np.uint8)
        lows, highs = np.empty((2, vectors.shape[1], _CELLS), np.int64)
        for dim, values in enumerate(vectors.T):
            sorted_values = np.sort(values)
            lows[dim] = sorted_values[np.arange(_CELLS) * len(sorted_values) // _CELLS]
            highs[dim] = sorted_values[
                np.append(
                    np.searchsorted(sorted_values, lows[dim, 1:]), len(sorted_values)
                )
                - 1
            ]
            cells[:, dim] = np.searchsorted(lows[dim], values, "right") - 1
        return cls(cells[:, ::2] << 4 | cells[:, 1::2], lows, highs)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-widths of each vector's bounding box."""
        cells = np.stack([self.cells >> 4, self.cells & 0xF], axis=-1).reshape(
            len(self.cells), -1
        )
        dimensions = np.arange(cells.shape[1])
        centres = self.highs / 2 + self.lows / 2
        radii = self.highs / 2 - self.lows / 2
        return centres[dimensions, cells], radii[dimensions, cells]


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(x * scale)`` for each ``embedding`` component.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    Both DataFrames are outputs of :func:`quantize_embeddings`. Ties go to the smaller ``vec_id``. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately; duplicate queries are
    deduplicated. Scores that could exceed 64 bits raise an error instead of silently overflowing.

    Args:
        exclude_self: Whether to skip candidates with the same id as the query.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    queries = queries.select("vec_id", "vector").distinct()
    query_count, candidate_count, width = _get_counts_and_width(queries, candidates)
    max_rows = max(1, min(_COMPONENTS_PER_FILE // width, max_group_rows(spark)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, candidate_count // _MIN_FILE_ROWS
    )
    file_count = max(math.ceil(candidate_count / max_rows), parallelism, 1)
    block_count = max(math.ceil(query_count / max_rows), 1)

    schema = "file int, ids binary, exact binary, exact_type string, cells binary, lows binary, highs binary"
    files = map_partitions(
        _bundle_rows(candidates, file_count),
        partial(_build_index_files, width=width),
        schema,
    )
    blocks = _bundle_rows(queries, block_count).selectExpr(
        "bundle AS block", "members AS queries"
    )
    tiles = _replicate_rows(
        materialise(files), "block", block_count, file_count * block_count
    ).join(
        _replicate_rows(blocks, "file", file_count, file_count * block_count).hint(
            "merge"
        ),
        ["file", "block"],
    )
    search = partial(_search_tiles, width=width, k=k, exclude_self=exclude_self)
    tile_results = map_partitions(
        tiles, search, "query_id long, place int, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _get_counts_and_width(
    queries: DataFrame, candidates: DataFrame
) -> tuple[int, int, int]:
    """Return the query count, the candidate count and the maximum vector length rounded up to an even number."""
    combined_df = queries.selectExpr("true AS asks", "vector").union(
        candidates.selectExpr("false", "vector")
    )
    stats_df = combined_df.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", "max(size(vector))"
    )
    query_count, candidate_count, max_length = stats_df.first()
    return query_count, candidate_count, 2 * math.ceil((max_length or 1) / 2)


def _bundle_rows(df: DataFrame, bundle_count: int) -> DataFrame:
    """Split rows evenly into ``bundle_count`` sorted lists. Round-robin spreads duplicates and is deterministic on retry."""
    partitioned_df = (
        df.select("vec_id", "vector")
        .repartition(bundle_count)
        .withColumn("bundle", F.spark_partition_id())
    )
    return partitioned_df.groupBy("bundle").agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("members")
    )


def _replicate_rows(
    df: DataFrame, index_col: str, replica_count: int, tile_count: int
) -> DataFrame:
    """Replicate each row ``replica_count`` times. Tasks are sized by per-tile compute cost rather than bytes."""
    replica_indices = F.sequence(F.lit(0), F.lit(replica_count - 1))
    return df.withColumn(index_col, F.explode(replica_indices)).repartition(
        tile_count, "file", "block"
    )


def _ids_and_matrix(
    records: pa.StructArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = records.flatten()
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return ids.to_numpy(), matrix


def _build_index_files(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for batch in batches:
        for file_id, records in zip(batch["bundle"].to_pylist(), batch["members"]):
            ids, vectors = _ids_and_matrix(records.values, width)
            exact = vectors.astype(
                np.min_scalar_type(min(vectors.min(), ~vectors.max(), -1))
            )
            approximations = [
                field.tobytes() for field in ApproximationFile.of(vectors)
            ]
            yield [
                [value]
                for value in (
                    file_id,
                    ids.tobytes(),
                    exact.tobytes(),
                    exact.dtype.str,
                    *approximations,
                )
            ]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], width: int, k: int, exclude_self: bool
) -> Iterator[Columns]:
    for tile in (row for batch in batches for row in batch.to_struct_array()):
        ids = np.frombuffer(tile["ids"].as_buffer(), np.int64)
        exact = np.frombuffer(
            tile["exact"].as_buffer(), tile["exact_type"].as_py()
        ).reshape(-1, width)
        cells = np.frombuffer(tile["cells"].as_buffer(), np.uint8).reshape(
            -1, width // 2
        )
        cell_bounds = (
            np.frombuffer(tile[name].as_buffer(), np.int64).reshape(-1, _CELLS)
            for name in ("lows", "highs")
        )
        scanner = VectorFileScanner(ids, exact, ApproximationFile(cells, *cell_bounds))
        query_ids, queries = _ids_and_matrix(tile["queries"].values, width)
        batch_size = max(1, _BOUNDS_BATCH_SIZE // len(ids))
        for start in range(0, len(queries), batch_size):
            excluded_ids = (
                query_ids[start : start + batch_size] if exclude_self else None
            )
            query_idx, vec_ids, scores = scanner.search(
                queries[start : start + batch_size], k, excluded_ids
            )
            yield [query_ids[query_idx + start], query_idx + start, vec_ids, scores]


class VectorFileScanner:
    """Searches a single file whose rows are sorted by id. ``exact_reads`` counts the exact vectors read."""

    def __init__(
        self, ids: np.ndarray, exact: np.ndarray, approximations: ApproximationFile
    ) -> None:
        self._ids, self._exact = ids, exact
        self._centres, self._radii = approximations.boxes()
        self._extent = (np.abs(self._centres) + self._radii).max(axis=0)
        self.exact_reads = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top ``k``, skipping its entry in ``excluded_ids``."""
        query_idx, row_idx, upper_bounds = self._contenders(queries, k, excluded_ids)
        bound_ranks = _index_within_query(query_idx, len(queries))
        top_k = np.empty((3, 0), np.int64)
        depth = k
        while len(query_idx):
            in_batch = bound_ranks < depth
            top_k = np.hstack(
                [
                    top_k,
                    [
                        query_idx[in_batch],
                        row_idx[in_batch],
                        self._scores(queries, query_idx[in_batch], row_idx[in_batch]),
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = _index_within_query(top_k[0], len(queries))
            kth_scores = np.full(len(queries), -np.inf)
            kth_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k, is_pending = top_k[:, ranks < k], ~in_batch & (
                upper_bounds >= kth_scores[query_idx]
            )
            query_idx, row_idx, upper_bounds, bound_ranks = (
                arr[is_pending]
                for arr in (query_idx, row_idx, upper_bounds, bound_ranks)
            )
            depth *= 2
        return top_k[0], self._ids[top_k[1]], top_k[2]

    def _contenders(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query, return the rows whose upper bound reaches the k-th best lower bound, highest first."""
        weights = queries.astype(np.float64)
        max_abs_scores = np.abs(weights) @ self._extent
        if max_abs_scores.max() * (1 + _BOUND_TOLERANCE) >= 2**63:
            raise OverflowError(
                "An inner product may exceed 64 bits. Use a smaller scale."
            )
        midpoints = weights @ self._centres.T
        margins = (
            np.abs(weights) @ self._radii.T + max_abs_scores[:, None] * _BOUND_TOLERANCE
        )
        if excluded_ids is not None:
            starts = np.searchsorted(self._ids, excluded_ids)
            counts = np.searchsorted(self._ids, excluded_ids, "right") - starts
            midpoints[
                np.repeat(np.arange(len(queries)), counts),
                expand_ranges(starts, counts),
            ] = -np.inf
        upper_bounds = midpoints + margins
        kth_idx = max(len(self._ids) - k, 0)
        kth_lower_bounds = np.partition(midpoints - margins, kth_idx, axis=1)[
            :, kth_idx
        ]
        query_idx, row_idx = np.nonzero(
            upper_bounds >= np.maximum(kth_lower_bounds, np.finfo(float).min)[:, None]
        )
        order = np.lexsort((-upper_bounds[query_idx, row_idx], query_idx))
        return query_idx[order], row_idx[order], upper_bounds[query_idx, row_idx][order]

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        self.exact_reads += len(row_idx)
        scores = np.empty(len(row_idx), np.int64)
        batch_size = max(1, _BOUNDS_BATCH_SIZE // queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_idx), batch_size)
        ):
            scores[batch] = (
                queries[query_idx[batch]] * self._exact[row_idx[batch]]
            ).sum(axis=1)
        return scores


def _index_within_query(query_idx: np.ndarray, query_count: int) -> np.ndarray:
    """Return each entry's 0-based position within its query. ``query_idx`` must be sorted ascending."""
    return (
        np.arange(len(query_idx))
        - lengths_to_offsets(np.bincount(query_idx, minlength=query_count))[query_idx]
    )
