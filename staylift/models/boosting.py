"""Histogram-based gradient boosting for large datasets, using cached blocks of binned features.

Each tree level is one Spark job, whose tasks aggregate weights and targets by node, feature and
bin. Only the smaller child of each split is aggregated; its sibling's histogram is obtained by
subtraction from the parent. Histogram size is independent of the number of examples.

Loss functions, split criteria and early stopping match Spark ML, which processes examples row by
row and re-caches them for each tree. The trees are identical except for tie-breaking: this module
picks the first of two equally good splits, while Spark ML's choice depends on rounding error.
"""

from __future__ import annotations

import functools
import gc
import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

if TYPE_CHECKING:
    from staylift.models.learners import Boosting

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop early when a tree's relative improvement in validation loss is below MIN_IMPROVEMENT.
# LOSS_FLOOR is the lower bound on the denominator of that ratio.
MIN_IMPROVEMENT = 1e-5
LOSS_FLOOR = 0.01

# Node IDs and bin indices must fit in one byte. The children of node n are 2n and 2n + 1.
ROOT = 1
MAX_DEPTH = 7
MAX_BINS = 256

# Key for the validation loss in a job's aggregates; all other keys are node IDs.
LOSS = 0

# Tasks apply pending trees on the fly; the cached margins are updated once this many accumulate.
TREES_PER_UPDATE = 6
TREES_PER_CHECKPOINT = 10 * TREES_PER_UPDATE

# Training makes many short passes, so small partitions are coalesced to about this many bin values.
BINS_PER_TASK = 4_000_000

# A worker with more GC-tracked objects than this has not yet frozen its imported libraries.
GC_OBJECT_THRESHOLD = 30_000

# Reduce histograms on the executors before collecting if their total cell count exceeds this.
MAX_COLLECTED_CELLS = 2_000_000

# Relative tolerance within which gains are treated as equal, to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-10


@dataclass
class Tree:
    """A weighted tree, with its splits as ``(feature, last bin of the left child)`` and their gains.

    ``totals`` and histograms use complex numbers, with the weight as the real part and the weighted
    target sum as the imaginary part, so that both are accumulated in a single operation.
    """

    weight: float
    totals: dict[int, complex]
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def steps(self) -> np.ndarray:
        """Return each node's contribution to the margin, indexed by node ID."""
        contributions = np.zeros(max(self.totals) + 1)
        for node, total in self.totals.items():
            contributions[node] = total.imag / total.real * self.weight
        return contributions


def supports_settings(settings: Boosting) -> bool:
    """Return whether ``boost`` reproduces Spark ML's trees for these settings."""
    return (
        settings.subsample == 1
        and settings.rounds >= 1
        and 0 <= settings.max_depth <= MAX_DEPTH
        and 2 <= settings.max_bins <= MAX_BINS
    )


def boost(
    blocks: RDD,
    n_examples: int,
    shape: tuple[int, int],
    settings: Boosting,
    regression: bool,
    min_leaf_weight: float,
    kept_back_weight: float,
) -> list[Tree]:
    """Fit trees on ``binning.build_binned_blocks`` output; ``shape`` is ``(n_features, n_bins)``."""
    n_tasks = max(2, -(-n_examples * shape[0] // BINS_PER_TASK))
    examples = _CachedExamples(blocks, n_tasks, shape, regression)
    trees, best_loss = [], np.inf
    try:
        aggregates = examples.sums({}, [ROOT])
        while len(trees) < settings.rounds:
            tree = Tree(
                settings.learning_rate if trees else 1.0,
                {ROOT: aggregates[ROOT][0].sum()},
            )
            _grow_tree(tree, aggregates[ROOT], examples, settings, min_leaf_weight)
            examples.add(tree)
            aggregates = examples.sums({}, [ROOT])
            if kept_back_weight:
                loss = aggregates[LOSS] / kept_back_weight
                if best_loss - loss < MIN_IMPROVEMENT * max(loss, LOSS_FLOOR):
                    break
                best_loss = loss
            trees.append(tree)
        return trees
    finally:
        examples.release()


class _CachedExamples:
    """Cached example blocks and their ensemble margins, which are None until the first update."""

    def __init__(
        self, blocks: RDD, n_tasks: int, shape: tuple[int, int], regression: bool
    ):
        self.n_tasks = n_tasks
        self.shape = shape
        self.regression = regression
        self.cached, self.newest, self.n_trees = [], [], 0
        self._cache(blocks.map(lambda block: (*block, None)))

    def add(self, tree: Tree) -> None:
        self.newest = pending_trees = [*self.newest, (tree.splits, tree.steps())]
        self.n_trees += 1
        if len(pending_trees) == TREES_PER_UPDATE:
            blocks = self.cached[-1]
            if blocks.getNumPartitions() >= 2 * self.n_tasks:
                blocks = blocks.coalesce(self.n_tasks)
            self._cache(
                blocks.map(lambda block: _update_block_margins(block, pending_trees))
            )
            self.newest = []
            if self.n_trees % TREES_PER_CHECKPOINT == 0:
                self.cached[-1].checkpoint()

    def sums(self, splits: dict, nodes: Sequence[int]) -> dict:
        """Compute histograms for the given leaves; the root pass also computes the ``LOSS``."""
        task_args = self.newest, splits, nodes, self.shape, self.regression
        partials = self.cached[-1].mapPartitions(
            lambda blocks: _compute_histograms(blocks, *task_args)
        )
        if (
            partials.getNumPartitions() * len(nodes) * np.prod(self.shape)
            > MAX_COLLECTED_CELLS
        ):
            partials = partials.reduceByKey(operator.add, len(nodes))
        aggregates = {}
        for key, partial in partials.collect():
            aggregates[key] = aggregates.get(key, 0) + partial
        self.release(keep=1)
        return aggregates

    def release(self, keep: int = 0) -> None:
        while len(self.cached) > keep:
            self.cached.pop(0).unpersist()

    def _cache(self, blocks: RDD) -> None:
        self.cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


def _grow_tree(
    tree: Tree,
    root_histogram: np.ndarray,
    examples: _CachedExamples,
    settings: Boosting,
    min_leaf_weight: float,
) -> None:
    frontier = {ROOT: root_histogram}
    for depth in range(1, settings.max_depth + 1):
        smaller_children = []
        for node, histogram in frontier.items():
            if best_split := _find_best_split(
                histogram, min_leaf_weight, settings.min_gain
            ):
                tree.splits[node], tree.gains[node], left, right = best_split
                tree.totals |= {2 * node: left, 2 * node + 1: right}
                smaller_children.append(2 * node + int(right.real < left.real))
        if not smaller_children or depth == settings.max_depth:
            return
        histograms = examples.sums(tree.splits, smaller_children)
        siblings = {
            node ^ 1: frontier[node // 2] - histograms[node]
            for node in smaller_children
        }
        frontier = {node: histograms[node] for node in smaller_children} | siblings


def _find_best_split(
    histogram: np.ndarray, min_leaf_weight: float, min_gain: float
) -> tuple | None:
    """Return the split with the largest variance reduction, its gain and child totals, or None."""
    left = histogram.cumsum(axis=1)
    right, total = left[:, -1:] - left, left[0, -1]
    is_valid = np.minimum(left.real, right.real) >= max(
        min_leaf_weight, ROUNDING_TOLERANCE * total.real
    )
    with np.errstate(all="ignore"):
        mean_diff = left.imag / left.real - right.imag / right.real
        gains = np.where(
            is_valid, left.real * right.real * (mean_diff / total.real) ** 2, 0
        )
    best_gain = gains.max()
    if (
        best_gain < min_gain
        or best_gain <= np.finfo(float).eps * (total.imag / total.real) ** 2
    ):
        return None
    split = divmod(
        int(np.argmax(gains >= best_gain * (1 - ROUNDING_TOLERANCE))),
        histogram.shape[1],
    )
    return split, best_gain, left[split], right[split]


def _compute_histograms(
    blocks: Iterable[tuple],
    pending_trees: list[tuple],
    splits: dict,
    nodes: Sequence[int],
    shape: tuple[int, int],
    regression: bool,
) -> Iterator[tuple]:
    _reduce_gc_overhead()
    n_features, n_bins = shape
    histograms = np.zeros((n_features, len(nodes) * n_bins), complex)
    loss = 0.0
    node_offsets = np.zeros(max(nodes) + 1, np.intp)
    node_offsets[nodes] = np.arange(len(nodes)) * n_bins
    for is_validation, bins, label, weight, margin in blocks:
        if is_validation and splits:
            continue
        rows = slice(None)
        row_offsets = np.zeros(len(label), np.intp)
        if splits:
            leaves = _assign_leaves(_make_column_reader(bins, len(label)), splits)
            rows = np.flatnonzero(
                np.logical_or.reduce([leaves == node for node in nodes])
            )
            row_offsets = node_offsets.take(leaves.take(rows))
        block_size = len(label)
        read_column = _make_column_reader(bins, len(label), rows)
        label = label[rows].astype(float) if regression else 2.0 * label[rows] - 1
        margin = _compute_margins(
            read_column,
            len(label),
            None if margin is None else margin[rows],
            pending_trees,
        )
        if is_validation:
            loss += (
                0
                if margin is None
                else (weight * _compute_losses(label, margin, regression)).sum()
            )
            continue
        row_stats = weight[rows].astype(complex)
        row_stats.imag = row_stats.real * _compute_targets(label, margin, regression)
        dense_bins, default_bins, sparse_entries = bins
        for feature in dense_bins:
            np.add.at(
                histograms[feature], row_offsets + read_column(feature), row_stats
            )
        if sparse_features := [
            feature for feature in range(n_features) if feature not in dense_bins
        ]:
            totals = np.zeros(histograms.shape[1], complex)
            offsets = node_offsets[nodes, None]
            np.add.at(totals, row_offsets, row_stats)
            histograms[
                sparse_features, offsets + default_bins[sparse_features]
            ] += totals[offsets]
            row_positions = np.full(block_size, -1)
            row_positions[rows] = np.arange(len(row_stats))
            _apply_sparse_corrections(
                histograms,
                default_bins,
                sparse_entries,
                row_positions,
                row_offsets,
                row_stats,
            )
    yield LOSS, loss
    yield from zip(nodes, np.split(histograms, len(nodes), axis=1))


def _reduce_gc_overhead() -> None:
    """Freeze library objects, as scanning them in each post-task GC takes longer than the task."""
    if len(gc.get_objects()) > GC_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()


def _apply_sparse_corrections(
    histograms: np.ndarray,
    default_bins: np.ndarray,
    sparse_entries: tuple,
    row_positions: np.ndarray,
    row_offsets: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Move sparse entries from the default bin to their actual bin, for rows in ``row_stats``."""
    selected = np.flatnonzero(row_positions.take(sparse_entries[1]) >= 0)
    feature_ids, row_ids, bin_ids = (array.take(selected) for array in sparse_entries)
    positions = row_positions.take(row_ids)
    offsets = row_offsets.take(positions) + feature_ids * np.intp(histograms.shape[1])
    stats = row_stats.take(positions)
    np.subtract.at(histograms.ravel(), offsets + default_bins.take(feature_ids), stats)
    np.add.at(histograms.ravel(), offsets + bin_ids, stats)


def _make_column_reader(
    bins: tuple, block_size: int, rows: np.ndarray | slice = slice(None)
) -> Callable:
    """Return a memoized function that reads a feature's bin indices for ``rows`` of a block."""
    dense_bins, default_bins, (feature_ids, row_ids, bin_ids) = bins

    @functools.cache
    def read_column(feature: int) -> np.ndarray:
        if feature in dense_bins:
            return dense_bins[feature][rows]
        column = np.full(block_size, default_bins[feature])
        entry_slice = slice(*feature_ids.searchsorted(np.int32([feature, feature + 1])))
        column[row_ids[entry_slice]] = bin_ids[entry_slice]
        return column[rows]

    return read_column


def _assign_leaves(read_column: Callable, splits: dict, node: int = ROOT) -> np.ndarray:
    """Return each example's leaf ID. Wrapping uint8 arithmetic is faster than a conditional select."""
    if node not in splits:
        return np.uint8(node)
    feature, split_bin = splits[node]
    left = _assign_leaves(read_column, splits, 2 * node)
    right = _assign_leaves(read_column, splits, 2 * node + 1)
    return left + (read_column(feature) > split_bin).view(np.uint8) * np.subtract(
        right, left
    )


def _compute_margins(
    read_column: Callable, n_rows: int, margin: np.ndarray | None, trees: list[tuple]
) -> np.ndarray | None:
    for splits, contributions in trees:
        base_margin = np.zeros(n_rows) if margin is None else margin
        margin = base_margin + contributions.take(_assign_leaves(read_column, splits))
    return margin


def _update_block_margins(block: tuple, trees: list[tuple]) -> tuple:
    _, bins, label, _, margin = block
    return *block[:-1], _compute_margins(
        _make_column_reader(bins, len(label)), len(label), margin, trees
    )


def _compute_targets(
    label: np.ndarray, margin: np.ndarray | None, regression: bool
) -> np.ndarray:
    """Return training targets: labels for the first tree, then the negative gradient of the loss."""
    if margin is None:
        return label
    with np.errstate(over="ignore"):
        return (
            2 * (label - margin)
            if regression
            else 4 * label / (1 + np.exp(2 * label * margin))
        )


def _compute_losses(
    label: np.ndarray, margin: np.ndarray, regression: bool
) -> np.ndarray:
    return (
        (label - margin) ** 2
        if regression
        else 2 * np.logaddexp(0, -2 * label * margin)
    )
