"""Split selection, shared by histograms aggregated across the cluster and those computed within a single task.

The *sums* of a set of rows are their total bootstrap weight, followed by the weight per class (classification) or the
weighted label sum (regression).
A *run* is a node and its chain of right children, for as long as they sample only one-hot features of a single column.
Each splits off one category without changing the sums of the others, so one histogram of the first node determines
every split in the run.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from siftwell.functions.matrices import mix_hash, is_run_start
from siftwell.models.forest.trees import LEAF, BinLayout, Trees

# Fixed-point scale for a node's class probabilities.
PROBABILITY_SCALE = 2**15
_RIGHT = 1

# Sorted keys (node index within its level * number of bins + bin index), and one column of sums per key.
Histogram = tuple[np.ndarray, np.ndarray]
# Indices of the nodes that have a split, their split bins, and one row of left-child sums per node.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


class GrowthLimits(NamedTuple):
    """Stopping criteria for tree growth. Row counts are weighted by bootstrap multiplicity."""

    max_depth: int
    min_split_rows: int

    def allow(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that may be split."""
        return (nodes["depth"] < self.max_depth) & (
            nodes["sums"][:, 0] >= self.min_split_rows
        )


class Splitter:
    """Grows trees to the loosest of several limits, so that they can be pruned to any of the stricter ones."""

    def __init__(
        self,
        layout: BinLayout,
        n_classes: int,
        min_leaf_rows: int,
        limits: Sequence[GrowthLimits],
    ):
        self.grid = layout
        self.n_classes = n_classes
        self.min_leaf_rows = min_leaf_rows
        depths, split_rows = zip(*limits, strict=True)
        self.limits = GrowthLimits(max(depths), max(min(split_rows), 2 * min_leaf_rows))
        self.n_features = max(layout.n_features, 1)
        self.n_drawn = (
            round(math.sqrt(self.n_features)) if n_classes else self.n_features
        )
        self.strides = np.flatnonzero(
            np.gcd(np.arange(self.n_features), self.n_features) == 1
        )
        self._inverses = np.array(
            [pow(stride, -1, self.n_features) for stride in self.strides.tolist()],
            np.int32,
        )
        features, first_bins = np.unique(layout.feature, return_index=True)
        self._first_cell = first_bins[features >= 0]
        self.n_numbers = layout.n_columns - np.count_nonzero(layout.feature < 0)

    def row_sums(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one column of sums per input row."""
        targets = (
            labels == np.arange(self.n_classes)[:, None] if self.n_classes else labels
        )
        return np.vstack([np.ones(len(labels), np.int64), targets]) * weights

    def nodes(self, seeds: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Create leaf nodes at depth 0."""
        means = sums[:, 1:] / sums[:, :1]
        value = (
            np.rint(means * PROBABILITY_SCALE).astype(np.uint16)
            if self.n_classes
            else np.rint(means).astype(np.int64)
        )
        fields = [
            ("seed", np.uint64),
            ("sums", np.int64, sums.shape[1:]),
            ("split", self.grid.cell_type),
        ]
        fields += [("value", value.dtype, value.shape[1:]), ("gain", float)]
        nodes = np.zeros(
            len(seeds),
            fields + [(name, np.int32) for name in ("tree", "depth", "left")],
        )
        nodes["seed"], nodes["sums"], nodes["value"], nodes["split"] = (
            seeds,
            sums,
            value,
            LEAF,
        )
        return nodes

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are within the growth limits and, for classification, are impure."""
        allowed = self.limits.allow(nodes)
        sums = nodes["sums"]
        return (
            allowed & (sums[:, 1:].max(axis=1) < sums[:, 0])
            if self.n_classes
            else allowed
        )

    def histogram(
        self,
        level: np.ndarray,
        node_idx: int,
        columns: np.ndarray,
        row_idx: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        all_features: bool,
        run_length: int = 1,
    ) -> Histogram:
        """Aggregate one node's rows by bin, over the features sampled along its run or over all features.

        ``row_idx`` indexes the second axis of ``columns``; ``labels`` and ``weights`` are aligned with ``row_idx``.
        """
        n_bins = len(self.grid.column)
        run = _expand_runs(level[node_idx : node_idx + 1], np.array([run_length]))
        features = self._drawn(
            run, self.n_features if all_features else self.n_drawn
        ).ravel()
        sums = np.zeros((level["sums"].shape[1], n_bins), np.int64)
        label_terms = (labels + 1) * n_bins if self.n_classes else labels * weights
        for column in set(
            self.grid.column.take(self._first_cell.take(features)).tolist()
        ):
            bins = columns[column].take(row_idx).astype(np.intp)
            if self.n_classes:
                bins += label_terms
            else:
                np.add.at(sums[1], bins, label_terms)
            np.add.at(sums.ravel(), bins, weights)
        if self.n_classes:
            sums[0] = sums[1:].sum(axis=0)
        is_selected = np.zeros(self.n_features + 1, bool)
        is_selected[features] = True
        nonempty_bins = np.flatnonzero(
            (sums[0] > 0) & is_selected.take(self.grid.feature)
        )
        return node_idx * n_bins + nonempty_bins, sums.take(nonempty_bins, axis=1)

    def drawn_cells(self, nodes: np.ndarray) -> np.ndarray:
        """Return the first bin of each sampled feature, one row per node. A one-hot feature has only one bin."""
        return self._first_cell.take(self._drawn(nodes, self.n_drawn))

    def lengths_of_runs(self, nodes: np.ndarray) -> np.ndarray:
        """Return the length of the run starting at each node, for the column with the most one-hot features."""
        column = self.grid.column.take(self._first_cell)
        other_features = np.flatnonzero(column != np.bincount(column).argmax()).tolist()
        level = nodes.copy()
        lengths = np.zeros(len(nodes), int)
        is_active = np.full(len(nodes), len(other_features) < self.n_drawn)
        while is_active.any():
            stride, shift = self._order(level)
            is_active &= nodes["depth"] + lengths < self.limits.max_depth
            for feature in other_features:
                is_active &= self._turn(stride, shift, feature) >= self.n_drawn
            lengths += is_active
            level["seed"] = _child_seeds(level["seed"], _RIGHT)
        return np.maximum(lengths, 1)

    def cells_of_runs(
        self, nodes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (node index, first bin) pairs for the features sampled along each node's run."""
        n_bins = len(self.grid.column)
        node_idx = np.arange(len(nodes)).repeat(lengths)
        keys = np.sort(
            node_idx[:, None] * n_bins + self.drawn_cells(_expand_runs(nodes, lengths)),
            axis=None,
        )
        return np.divmod(keys.compress(is_run_start(keys)), n_bins)

    def splits_of_runs(
        self,
        nodes: np.ndarray,
        lengths: np.ndarray,
        histogram: Histogram,
        all_features: bool,
    ) -> Iterator[np.ndarray]:
        """Yield the :meth:`best_splits` along each node's run, as rows of (seed, split, left-child sums)."""
        (keys, sums), level = histogram, nodes.copy()
        node_idx, bin_idx = np.divmod(keys, len(self.grid.column))
        feature = self.grid.feature.take(bin_idx)
        is_remaining = np.ones(len(keys), bool)
        for step in range(1, lengths.max() + 1):
            indices = np.flatnonzero(
                is_remaining
                & (all_features or self._turns(level, node_idx, feature) < self.n_drawn)
            )
            if not len(indices):
                return
            parent_idx, splits, left_sums = self.best_splits(
                level, (keys.take(indices), sums.take(indices, axis=1))
            )
            yield np.column_stack(
                [level["seed"][parent_idx].view(np.int64), splits, left_sums]
            )
            level["seed"], level["split"] = _child_seeds(level["seed"], _RIGHT), LEAF
            level["split"][parent_idx] = np.where(
                lengths[parent_idx] > step, splits, LEAF
            )
            level["sums"][parent_idx] -= left_sums
            split_bin = level["split"].take(node_idx)
            is_remaining &= (split_bin != LEAF) & (split_bin != bin_idx)

    def cells_to_try(
        self,
        level: np.ndarray,
        node_idx: np.ndarray,
        columns: np.ndarray,
        row_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins of the given rows, and a mask of those whose feature is sampled by the row's node.

        The first axis has one entry per sampled feature or per input column, whichever are fewer.
        """
        if self.n_drawn >= len(columns):
            bins = columns.take(row_idx, axis=1)
            return bins, self._is_drawn(level, node_idx, bins)
        sampled_bins = self.drawn_cells(level).T.copy()
        column = self.grid.column.take(sampled_bins)
        flat_idx = (column * columns.shape[1]).take(node_idx, axis=1)
        flat_idx += row_idx
        bins = columns.take(flat_idx)
        one_hot_bin = (
            np.where(column < self.n_numbers, -1, sampled_bins)
            .astype(columns.dtype)
            .take(node_idx, axis=1)
        )
        return bins, (one_hot_bin < 0) | (one_hot_bin == bins)

    def _is_drawn(
        self, level: np.ndarray, node_idx: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        stride, shift = self._order(level)
        numeric_mask = (
            self._turn(
                stride, shift, np.arange(self.n_numbers, dtype=stride.dtype)[:, None]
            )
            < self.n_drawn
        )
        one_hot = self.grid.feature.astype(stride.dtype).take(columns[self.n_numbers :])
        one_hot_mask = (one_hot >= 0) & (
            self._turn(stride.take(node_idx), shift.take(node_idx), one_hot)
            < self.n_drawn
        )
        return np.vstack([numeric_mask.take(node_idx, axis=1), one_hot_mask])

    def best_splits(self, level: np.ndarray, histogram: Histogram) -> Splits:
        """Find each node's best split among the bins of a histogram, using :meth:`best_cuts`."""
        keys, sums = histogram
        node_idx, bin_idx = np.divmod(keys, len(self.grid.column))
        return self.best_cuts(
            level,
            node_idx,
            bin_idx,
            self.left_sums(node_idx, bin_idx, sums.cumsum(axis=1)),
            True,
        )

    def left_sums(
        self, node_idx: np.ndarray, bin_idx: np.ndarray, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Convert prefix sums ordered by node and bin into the left-child sums of each candidate split, in place."""
        starts = np.flatnonzero(
            is_run_start(node_idx) | is_run_start(self.grid.first.take(bin_idx))
        )
        preceding_sums = prefix_sums.take(starts - 1, axis=1)
        preceding_sums[:, :1] = 0
        prefix_sums -= preceding_sums.repeat(run_lengths(starts, len(bin_idx)), axis=1)
        return prefix_sums

    def best_cuts(
        self,
        level: np.ndarray,
        node_idx: np.ndarray,
        bin_idx: np.ndarray,
        left_sums: np.ndarray,
        all_features: bool,
    ) -> Splits:
        """Select the split that most reduces each node's Gini impurity or squared error.

        Only the first feature subset with a valid split is considered. Unless ``all_features`` is set, every candidate
        must come from its node's first subset.
        """
        totals = level["sums"].T.astype(float, order="C")
        n_left = left_sums[0].astype(float)
        n_total = totals[0].take(node_idx)
        n_right = n_total - n_left
        mean_diffs = left_sums[1:] / n_left
        mean_diffs -= (totals[1:] / totals[0]).take(node_idx, axis=1)
        gain = np.square(mean_diffs, out=mean_diffs).sum(axis=0)
        # For regression, a difference in means below a thousandth of the label's unit is only rounding error.
        is_valid = (gain > (0 if self.n_classes else 1e-6)) & (
            self.grid.feature >= 0
        ).take(bin_idx)
        is_valid &= (n_left >= self.min_leaf_rows) & (n_right >= self.min_leaf_rows)
        if all_features and self.n_drawn < self.n_features:
            subset_idx = (
                self._turns(level, node_idx, self.grid.feature.take(bin_idx))
                // self.n_drawn
            )
            is_valid &= _is_group_max(
                node_idx, np.where(is_valid, -subset_idx, -self.n_features)
            )
        gain *= n_left
        gain *= n_total
        gain /= np.maximum(n_right, 1, out=n_right)
        gain *= is_valid
        best = np.flatnonzero(_is_group_max(node_idx, gain) & is_valid)
        best = best[
            _is_group_max(
                node_idx[best],
                -self._turns(level, node_idx[best], self.grid.feature[bin_idx[best]]),
            )
        ]
        best = best[is_run_start(node_idx[best])]
        return node_idx[best], bin_idx[best], left_sums.take(best, axis=1).T

    def grow(
        self,
        roots: np.ndarray,
        find_splits: Callable[[list[np.ndarray], np.ndarray, bool], Splits],
        should_split: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Grow trees breadth-first and return all nodes in level order.

        ``find_splits`` receives the levels grown so far and a mask of the nodes to split in the last one.
        """
        levels, n_nodes = [roots.copy()], 0
        while len(level := levels[-1]):
            n_nodes += len(level)
            is_pending = should_split(level)
            split = level["split"].copy()
            left_sums = np.zeros_like(level["sums"])
            for all_features in [False, True][: 1 + (self.n_drawn < self.n_features)]:
                if is_pending.any():
                    node_idx, split[node_idx], left_sums[node_idx] = find_splits(
                        levels, is_pending, all_features
                    )
                    is_pending[node_idx] = False
            parent_idx = np.flatnonzero(split != LEAF)
            level["split"], level["left"][parent_idx] = split, n_nodes + 2 * np.arange(
                len(parent_idx)
            )
            levels.append(self._children(level, parent_idx, left_sums[parent_idx]))
        return concat_nodes(levels)

    def trees(self, nodes: np.ndarray, n_roots: int) -> Trees:
        """Extract the node fields needed for prediction."""
        fields = nodes["split"], nodes["left"], nodes["value"]
        return Trees(
            np.arange(n_roots, dtype=np.int32), *(field.copy() for field in fields)
        )

    def gains(self, nodes: np.ndarray) -> np.ndarray:
        """Return the total impurity decrease per feature."""
        internal = nodes["split"] != LEAF
        return (
            np.bincount(
                self.grid.feature[nodes["split"][internal]],
                nodes["gain"][internal],
                self.grid.n_features,
            )
            * 1.0
        )

    def _children(
        self, level: np.ndarray, parent_idx: np.ndarray, left_sums: np.ndarray
    ) -> np.ndarray:
        parents = level.take(parent_idx.repeat(2))
        side = np.arange(2 * len(parent_idx), dtype=np.uint64) % 2
        sums = parents["sums"].copy()
        sums[::2], sums[1::2] = left_sums, sums[1::2] - left_sums
        means = sums[:, 1:] / sums[:, :1]
        weights = sums[:, 0]
        level["gain"][parent_idx] = np.square(means[::2] - means[1::2]).sum(axis=1) / (
            1 / weights[::2] + 1 / weights[1::2]
        )
        children = self.nodes(_child_seeds(parents["seed"], side), sums)
        children["tree"], children["depth"] = parents["tree"], parents["depth"] + 1
        return children

    def _order(self, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's random feature permutation, as a stride and a shift."""
        stride = self.strides[(level["seed"] >> 32) % len(self.strides)]
        dtype = np.min_scalar_type(-1 - self.n_features**2)
        return stride.astype(dtype), (level["seed"] % self.n_features).astype(dtype)

    def _turns(
        self, level: np.ndarray, node_idx: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        """Return the rank of each feature in its node's permutation."""
        stride, shift = self._order(level)
        return self._turn(stride.take(node_idx), shift.take(node_idx), feature)

    def _turn(
        self, stride: np.ndarray, shift: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        rank = stride * feature + shift
        # In NumPy, floor division by a constant is several times faster than modulo.
        return rank - rank // self.n_features * self.n_features

    def _drawn(self, nodes: np.ndarray, count: int) -> np.ndarray:
        """Return the first ``count`` features of each node's permutation, one row per node."""
        inverses, (_, shifts) = self._inverses[
            (nodes["seed"] >> 32) % len(self.strides)
        ], self._order(nodes)
        return self._turn(
            inverses, 0, np.arange(min(count, len(self._first_cell)))[:, None] - shifts
        ).T


def _child_seeds(seeds: np.ndarray, side: np.ndarray | int) -> np.ndarray:
    return mix_hash(seeds + side + 1)


def _expand_runs(nodes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Repeat each node once per member of its run, giving each copy that member's seed."""
    seeds = [nodes["seed"]]
    members = nodes.repeat(lengths)
    for _ in range(1, lengths.max()):
        seeds.append(_child_seeds(seeds[-1], _RIGHT))
    members["seed"] = np.column_stack(seeds)[np.arange(len(seeds)) < lengths[:, None]]
    return members


def concat_nodes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays as raw bytes, which avoids NumPy's field-by-field copy of structured arrays."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def concat_histograms(parts: Sequence[Histogram]) -> Histogram:
    """Concatenate the keys and sums of several histograms."""
    return tuple(map(np.hstack, zip(*parts, strict=True)))


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the lengths of consecutive segments that begin at ``starts``, the last of which stops at ``end``."""
    return np.append(starts, end)[1:] - starts


def _is_group_max(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(is_run_start(groups))
    return values == np.maximum.reduceat(values, starts).repeat(
        run_lengths(starts, len(groups))
    )
