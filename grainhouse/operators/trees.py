"""NumPy routines for building isolation trees and scoring rows within a single task.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Leaves are looked up with bit masks, as in
Lucchese et al., "QuickScorer", SIGIR 2015.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Row and tree batch sizes for scoring, chosen to keep the working arrays in the CPU cache.
_BLOCK_ROWS = 4000
_MASKED_ROWS = 500
_TREES_PER_INDEX = 30
# Each indexed leaf of a tree maps to one bit of a 64-bit mask.
_INDEXED_LEAVES = 64


class Tree(NamedTuple):
    """Node arrays in breadth-first order. ``size`` is the number of sample rows in each node.

    A row above a node's ``cut`` threshold goes to ``left + 1``. A leaf has an infinite ``cut``, and its
    ``left`` points to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    size: np.ndarray
    path_length: np.ndarray


def depth_limit(sample_size: int) -> int:
    """Return the maximum tree depth. Rows not isolated by this depth are considered inliers."""
    return int(np.ceil(np.log2(max(sample_size, 2))))


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected depth at which random splits isolate one of ``size`` rows."""
    n = np.maximum(size, 2.0)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, np.where(size == 2, 1.0, 0.0))


def build_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build an isolation tree from a rows-by-features sample, one level at a time.

    Each node splits at a uniform random threshold on a uniformly chosen feature that is not constant within it.
    """
    columns = np.ascontiguousarray(sample.T)
    sizes = np.array([len(sample)])
    max_depth = depth_limit(len(sample))
    levels, level_offset = [], 0
    while len(sizes):
        depth, nodes = len(levels), np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        lows = np.minimum.reduceat(columns, starts, axis=1)
        highs = np.maximum.reduceat(columns, starts, axis=1)
        feature = np.where(highs > lows, rng.random(lows.shape), -1).argmax(axis=0)
        low = lows[feature, nodes]
        high = highs[feature, nodes]
        can_split = (high > low) & (depth < max_depth)
        fraction = rng.random(len(sizes))
        threshold = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        child = 2 * (np.cumsum(can_split) - 1)
        left = level_offset + np.where(can_split, len(sizes) + child, nodes)
        levels.append(
            (
                feature,
                np.where(can_split, threshold, np.inf),
                left,
                sizes,
                depth + average_path_length(sizes),
            )
        )

        node_of_row = np.repeat(nodes, sizes)
        active_rows = np.flatnonzero(can_split[node_of_row])
        parent = node_of_row[active_rows]
        child_of_row = child[parent] + (
            columns[feature[parent], active_rows] > threshold[parent]
        )
        columns = columns.take(
            active_rows[np.argsort(child_of_row, kind="stable")], axis=1
        )
        level_offset += len(sizes)
        sizes = np.bincount(child_of_row)
    return Tree(*(np.concatenate(arrays) for arrays in zip(*levels, strict=True)))


class Scorer:
    """Batch anomaly scorer for an isolation forest over ``width`` features."""

    def __init__(self, forest: Sequence[Tree], width: int) -> None:
        starts = range(0, len(forest), _TREES_PER_INDEX)
        self._indexes = [
            _LeafIndex(forest[start : start + _TREES_PER_INDEX], width)
            for start in starts
        ]
        self._expected_total = len(forest) * average_path_length(forest[0].size[0])

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Return scores between 0 and 1 for a rows-by-features matrix; higher scores are more anomalous."""
        if self._expected_total == 0:
            return np.full(len(rows), 0.5)
        uniques = [np.unique(column, return_inverse=True) for column in rows.T]
        total_path_length = np.zeros(len(rows))
        for index in self._indexes:
            intervals = np.stack(
                [
                    _count_edges_below(edges, values)[inverse]
                    for edges, (values, inverse) in zip(
                        index.edges, uniques, strict=True
                    )
                ]
            )
            for start in range(0, len(rows), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                total_path_length[block] += index.path_lengths(
                    rows[block], intervals[:, block]
                ).sum(axis=1)
        return np.exp2(-total_path_length / self._expected_total)


class _LeafIndex:
    """Bit mask index over a batch of trees that finds the leaf for about 90% of rows without traversal.

    For each feature, a lookup table maps a value to a mask of the tree's largest leaves that can contain it.
    ANDing a row's masks leaves one bit set, or none if its leaf is not indexed and the tree must be traversed.
    """

    def __init__(self, forest: Sequence[Tree], width: int) -> None:
        self._roots = np.cumsum([0, *[len(tree.cut) for tree in forest[:-1]]])
        renumbered = [
            tree._replace(left=tree.left + root)
            for tree, root in zip(forest, self._roots, strict=True)
        ]
        self._nodes = Tree(*map(np.concatenate, zip(*renumbered, strict=True)))

        indexed_leaves = [_largest_leaves(tree) for tree in forest]
        tree_idx = np.repeat(
            np.arange(len(forest)), [len(leaves) for leaves in indexed_leaves]
        )
        bit_idx = np.concatenate(
            [np.arange(len(leaves), dtype=np.uint64) for leaves in indexed_leaves]
        )
        leaves = np.concatenate(indexed_leaves) + self._roots[tree_idx]
        self._leaf_lengths = np.zeros((len(forest), _INDEXED_LEAVES))
        self._leaf_lengths[tree_idx, bit_idx] = self._nodes.path_length[leaves]

        self.edges, self._masks = [], []
        for bounds in self._bounds(width)[leaves].transpose(1, 2, 0):
            edges = np.unique(bounds)
            bit_toggles = np.zeros((len(edges) + 1, len(forest)), dtype=np.uint64)
            np.bitwise_xor.at(
                bit_toggles, (edges.searchsorted(bounds) + 1, tree_idx), 1 << bit_idx
            )
            self.edges.append(edges)
            self._masks.append(np.bitwise_xor.accumulate(bit_toggles))

    def path_lengths(self, rows: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Return rows-by-trees path lengths. ``intervals`` (features by rows) counts the ``edges`` below each value."""
        tree_count = len(self._roots)
        lengths = np.empty((len(rows), tree_count))
        bit_idx = np.empty(lengths.shape, dtype=np.uint8)
        leaf_offsets = np.tile(
            _INDEXED_LEAVES * np.arange(tree_count), (_MASKED_ROWS, 1)
        )
        for start in range(0, len(rows), _MASKED_ROWS):
            block = slice(start, start + _MASKED_ROWS)
            leaf_mask = self._masks[0].take(intervals[0, block], axis=0, mode="clip")
            for masks, interval in zip(
                self._masks[1:], intervals[1:, block], strict=True
            ):
                leaf_mask &= masks.take(interval, axis=0, mode="clip")
            leaf_mask -= 1
            leaf_idx = np.bitwise_count(leaf_mask, out=bit_idx[block]).astype(np.intp)
            leaf_idx += leaf_offsets[: len(leaf_idx)]
            self._leaf_lengths.take(leaf_idx, mode="clip", out=lengths[block])
        misses = np.flatnonzero(bit_idx == _INDEXED_LEAVES)
        row_idx = misses // tree_count
        lengths.ravel()[misses] = self._walk(
            rows, row_idx, self._roots[misses - row_idx * tree_count]
        )
        return lengths

    def _walk(
        self, rows: np.ndarray, row_idx: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        nodes = self._nodes
        row_offsets = row_idx * rows.shape[1]
        for _ in range(depth_limit(nodes.size[0])):
            value = rows.take(
                row_offsets + nodes.feature.take(node, mode="clip"), mode="clip"
            )
            node = nodes.left.take(node, mode="clip") + (
                value > nodes.cut.take(node, mode="clip")
            )
        return nodes.path_length[node]

    def _bounds(self, width: int) -> np.ndarray:
        """Return the per-feature bounds (``low < value <= high``) of the rows that reach each node."""
        nodes, level = self._nodes, self._roots
        bounds = np.tile([-np.inf, np.inf], (len(nodes.cut), width, 1))
        while len(parents := level[np.isfinite(nodes.cut[level])]):
            left = nodes.left[parents]
            feature = nodes.feature[parents]
            bounds[left] = bounds[left + 1] = bounds[parents]
            bounds[left, feature, 1] = bounds[left + 1, feature, 0] = nodes.cut[parents]
            level = np.concatenate([left, left + 1])
        return bounds


def _largest_leaves(tree: Tree) -> np.ndarray:
    leaves = np.flatnonzero(np.isinf(tree.cut))
    return leaves[np.argsort(-tree.size[leaves], kind="stable")[:_INDEXED_LEAVES]]


def _count_edges_below(edges: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Count the edges below each value. Searches the values for each edge, as there are far fewer edges."""
    edge_positions = sorted_values.searchsorted(edges, side="right")
    return np.bincount(edge_positions, minlength=len(sorted_values) + 1)[:-1].cumsum()
