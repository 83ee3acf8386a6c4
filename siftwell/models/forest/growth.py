"""Grow subtrees from the rows of a single task, splitting large nodes individually and small nodes in batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from siftwell.functions.matrices import is_run_start
from siftwell.models.forest.splits import (
    Splits,
    Splitter,
    concat_histograms,
    concat_nodes,
    run_lengths,
)
from siftwell.models.forest.trees import LEAF, Trees

# A node is small if its weight fits in this many bits. The rest of a 64-bit word holds its sum of 40-bit labels.
_WEIGHT_BITS = 12
_ROWS_PER_STEP = 2**15
# Error bounds for approximate split scores, due to float32 precision and to rounding the node mean to an integer.
_RELATIVE_SLACK = 1e-5
_ABSOLUTE_SLACK = 2 ** (1.5 * _WEIGHT_BITS + 1)


def grow_subtrees(
    splitter: Splitter,
    roots: np.ndarray,
    rows_by_root: list[np.ndarray],
    records: np.ndarray,
) -> tuple[Trees, np.ndarray]:
    """Return the fully grown subtrees and their gain per feature. ``rows_by_root`` holds indices into ``records``."""
    leaf_ids = np.arange(len(roots)).repeat(list(map(len, rows_by_root)))
    nodes = _grow_from_leaves(
        splitter, roots, leaf_ids, np.concatenate(rows_by_root), _unpack_sample(records)
    )
    return splitter.trees(nodes, len(roots)), splitter.gains(nodes)


def grow_for_leaf_sizes(
    splitters: Sequence[Splitter],
    roots: np.ndarray,
    max_leaf_size: np.ndarray,
    root: np.ndarray,
    records: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each splitter, yield all nodes grown so far and the leaf of every record, including zero-weight ones.

    ``splitters`` must be sorted by ascending minimum leaf size. A split stays optimal for any larger leaf size that
    both children satisfy, so subtrees are regrown only from the first split with an undersized child. Nothing is
    regrown for sizes above the root's ``max_leaf_size``.
    """
    sample = _unpack_sample(records)
    cells = records["cells"].copy()
    has_weight = records["weight"] > 0
    nodes = roots
    leaf_ids = root.astype(np.int32)
    rows_to_route = np.arange(len(records))
    for splitter in splitters:
        if splitter is not splitters[0]:
            trees = splitter.trees(nodes, len(roots))
            is_undersized = nodes["sums"][:, 0] < splitter.min_leaf_rows
            to_prune = trees.split != LEAF
            to_prune[to_prune] = (
                is_undersized[trees.left[to_prune]]
                | is_undersized[trees.left[to_prune] + 1]
            )
            leaf_ids = trees.first_marked(to_prune[None]).take(leaf_ids)
            rows_to_route = np.flatnonzero(
                to_prune.take(leaf_ids)
                & (max_leaf_size >= splitter.min_leaf_rows).take(root)
            )
            nodes["split"][to_prune] = LEAF
        rows = rows_to_route.compress(has_weight.take(rows_to_route))
        rows = rows.take(np.argsort(leaf_ids.take(rows), kind="stable"))
        nodes = _grow_from_leaves(splitter, nodes, leaf_ids.take(rows), rows, sample)
        leaf_ids[rows_to_route] = splitter.trees(nodes, len(roots)).leaves(
            splitter.grid, cells, rows_to_route, leaf_ids.take(rows_to_route)
        )
        yield nodes, leaf_ids


def _unpack_sample(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bin IDs with shape (n_columns, n_rows), the labels and the weights."""
    return (
        records["cells"].T.copy(),
        records["label"].copy(),
        records["weight"].astype(np.int64),
    )


def _grow_from_leaves(
    splitter: Splitter,
    nodes: np.ndarray,
    leaf_ids: np.ndarray,
    rows: np.ndarray,
    sample: tuple,
) -> np.ndarray:
    """Return ``nodes`` followed by the nodes grown from the given leaves. ``rows`` must be grouped by leaf."""
    columns, labels, weights = sample
    can_split = splitter.may_split(nodes).take(leaf_ids)
    is_small = _is_small(nodes).take(leaf_ids)
    large_ids, large_rows = (
        values.compress(can_split & ~is_small) for values in (leaf_ids, rows)
    )
    leaf_ids, rows = (
        values.compress(can_split & is_small) for values in (leaf_ids, rows)
    )
    if len(large_ids):
        starts = np.flatnonzero(is_run_start(large_ids))
        upper_nodes, rows_by_node = _split_large_nodes(
            splitter,
            nodes.take(large_ids[starts]),
            np.split(large_rows, starts[1:]),
            *sample
        )
        node_ids = np.append(
            large_ids[starts], len(nodes) + np.arange(len(upper_nodes) - len(starts))
        )
        small_ids = np.flatnonzero(
            splitter.may_split(upper_nodes) & _is_small(upper_nodes)
        )
        leaf_ids = np.concatenate(
            [
                leaf_ids,
                *(
                    np.full(len(rows_by_node[node]), node_ids[node])
                    for node in small_ids
                ),
            ]
        )
        rows = np.concatenate([rows, *(rows_by_node[node] for node in small_ids)])
        nodes = _attach_subtrees(nodes, [(large_ids[starts], upper_nodes)])
    starts = np.flatnonzero(is_run_start(leaf_ids))
    subtrees = []
    finder_cls = _ClassificationNodes if splitter.n_classes else _RegressionNodes
    for start, end in pairwise(
        [*starts[is_run_start(starts // _ROWS_PER_STEP)], len(leaf_ids)]
    ):
        batch_rows = rows[start:end]
        is_leaf_start = is_run_start(leaf_ids[start:end])
        finder = finder_cls(
            splitter,
            is_leaf_start.cumsum() - 1,
            columns.take(batch_rows, axis=1),
            labels.take(batch_rows),
            weights.take(batch_rows),
        )
        node_ids = leaf_ids[start:end][is_leaf_start]
        subtrees.append(
            (
                node_ids,
                splitter.grow(
                    nodes.take(node_ids), finder.find_splits, splitter.may_split
                ),
            )
        )
    return _attach_subtrees(nodes, subtrees)


def _attach_subtrees(
    nodes: np.ndarray, subtrees: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Attach (leaf IDs, subtree nodes) pairs to ``nodes``, replacing each leaf with the root of its subtree."""
    merged = concat_nodes(
        [nodes, *(new_nodes[len(leaf_ids) :] for leaf_ids, new_nodes in subtrees)]
    )
    start = len(nodes)
    for leaf_ids, new_nodes in subtrees:
        end = start + len(new_nodes) - len(leaf_ids)
        merged[leaf_ids] = new_nodes[: len(leaf_ids)]
        for relocated in (leaf_ids, slice(start, end)):
            merged["left"][relocated] += start - len(leaf_ids)
        start = end
    return merged


def _is_small(nodes: np.ndarray) -> np.ndarray:
    return nodes["sums"][:, 0] < 2**_WEIGHT_BITS


def _split_large_nodes(
    splitter: Splitter,
    roots: np.ndarray,
    rows_by_node: list,
    columns: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, list]:
    """Split large nodes, stopping at small ones. Return the nodes and the row indices of each leaf."""
    grid, rows_by_node, child_rows = splitter.grid, list(rows_by_node), {}

    def move_rows_to_children() -> None:
        for parent in sorted(child_rows):
            rows_by_node[parent] = None
            rows_by_node.extend(child_rows.pop(parent))

    def find_splits(
        levels: list[np.ndarray], is_active: np.ndarray, use_all_features: bool
    ) -> Splits:
        if not use_all_features:
            move_rows_to_children()
        level = levels[-1]
        level_offset = len(rows_by_node) - len(levels[-1])
        active_rows = {
            node_id: rows_by_node[level_offset + node_id]
            for node_id in np.flatnonzero(is_active)
        }
        histograms = [
            splitter.histogram(
                level,
                node_id,
                columns,
                rows,
                labels.take(rows),
                weights.take(rows),
                use_all_features,
            )
            for node_id, rows in active_rows.items()
        ]
        node_ids, splits, left_sums = splitter.best_splits(
            level, concat_histograms(histograms)
        )
        for node_id, split in zip(node_ids, splits, strict=True):
            child_rows[level_offset + node_id] = grid.divide(
                split, columns, active_rows[node_id]
            )
        return node_ids, splits, left_sums

    nodes = splitter.grow(
        roots, find_splits, lambda level: splitter.may_split(level) & ~_is_small(level)
    )
    move_rows_to_children()
    return nodes, rows_by_node


class _SmallNodes:
    """Vectorized split search over a batch of small nodes, using cumulative sums over rows sorted by bin.

    Several sums are packed into one 64-bit word. A cumulative sum may overflow, but differences within a small node
    remain exact.
    """

    def __init__(self, splitter: Splitter, node_ids: np.ndarray, columns: np.ndarray):
        self._splitter = splitter
        self._columns = columns
        self._row = np.arange(len(node_ids))
        self._node = node_ids
        self._cell_bits = len(splitter.grid.column).bit_length()

    def _descend(self, splits: np.ndarray, is_active: np.ndarray) -> None:
        """Route rows to their child nodes, keeping only those whose new node is still to be split."""
        grid = self._splitter.grid
        split = splits.take(self._node)
        bin_ids = self._columns.take(
            grid.column.take(split) * self._columns.shape[1] + self._row
        )
        child_ids = (2 * np.cumsum(splits != LEAF) - 2).take(self._node) + (
            (bin_ids > split) | (bin_ids < grid.first.take(split))
        )
        active_indices = np.flatnonzero((split != LEAF) & is_active.take(child_ids))
        self._row, self._node = self._row.take(active_indices), child_ids.take(
            active_indices
        )

    def _keys(
        self, node_ids: np.ndarray, cells: np.ndarray, tag: np.ndarray, tag_bits: int
    ) -> np.ndarray:
        """Pack (node, bin, row tag) into an integer sort key for each bin of each row."""
        low_bits = self._cell_bits + tag_bits
        keys = cells.astype(
            np.uint32
            if int(node_ids.max()).bit_length() + low_bits <= 32
            else np.uint64
        )
        keys <<= tag_bits
        keys |= (node_ids << low_bits | tag).astype(keys.dtype)
        return keys


class _ClassificationNodes(_SmallNodes):
    """Split search for small classification nodes. Each node samples features, so bins are re-sorted at every level."""

    def __init__(
        self,
        splitter: Splitter,
        node_ids: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ):
        super().__init__(splitter, node_ids, columns)
        # Rows with equal label and weight have equal sums, so the sort key only needs a short code for that pair.
        label_weight_pairs, self._kind = np.unique(
            labels << _WEIGHT_BITS | weights, return_inverse=True
        )
        sums = splitter.row_sums(*np.divmod(label_weight_pairs, 2**_WEIGHT_BITS))
        self._kind_bits = (len(label_weight_pairs) - 1).bit_length()
        self._word, lane = np.divmod(np.arange(len(sums)), 64 // _WEIGHT_BITS)
        self._shifts = lane[:, None] * _WEIGHT_BITS
        self._words = np.add.reduceat(sums << self._shifts, np.flatnonzero(lane == 0))

    def find_splits(
        self, levels: list[np.ndarray], is_active: np.ndarray, use_all_features: bool
    ) -> Splits:
        """Return the best splits for the active nodes of the last level."""
        if len(levels) > 1 and not use_all_features:
            self._descend(levels[-2]["split"].astype(np.intp), is_active)
        node_ids, bin_ids, row_codes, run_ends = self._drawn_cuts(
            levels[-1], is_active, use_all_features
        )
        packed_sums = self._words.take(row_codes, axis=1)
        words = self._splitter.left_sums(
            node_ids,
            bin_ids,
            packed_sums.cumsum(axis=1, out=packed_sums).take(run_ends, axis=1),
        )
        left = words.take(self._word, axis=0)
        left >>= self._shifts
        left &= 2**_WEIGHT_BITS - 1
        return self._splitter.best_cuts(
            levels[-1], node_ids, bin_ids, left, use_all_features
        )

    def _drawn_cuts(
        self, level: np.ndarray, is_active: np.ndarray, use_all_features: bool
    ) -> tuple[np.ndarray, ...]:
        """Return candidate splits' nodes and bins, the row codes in that order, and each candidate's last row index."""
        rows, node_ids = self._row, self._node
        if use_all_features:
            rows = rows[is_active[node_ids]]
            node_ids = node_ids[is_active[node_ids]]
            cells = self._columns.take(rows, axis=1)
        else:
            cells, is_sampled = self._splitter.cells_to_try(
                level, node_ids, self._columns, rows
            )
        keys = self._keys(
            node_ids, cells, self._kind.take(rows), self._kind_bits
        ).ravel()
        if not use_all_features:
            keys = keys.compress(is_sampled.ravel())
        keys.sort()
        run_ends = _run_ends(keys >> self._kind_bits)
        candidates = (keys.take(run_ends) >> self._kind_bits).astype(np.intp)
        row_codes = (keys & (2**self._kind_bits - 1)).astype(np.intp)
        return (
            candidates >> self._cell_bits,
            candidates & (2**self._cell_bits - 1),
            row_codes,
            run_ends,
        )


class _RegressionNodes(_SmallNodes):
    """Split search over all features for small regression nodes.

    Rows are sorted once per column, and child nodes inherit that order. All candidate splits are scored approximately,
    then those within the error bound of their node's best score are evaluated exactly.
    """

    def __init__(
        self,
        splitter: Splitter,
        node_ids: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ):
        super().__init__(splitter, node_ids, columns)
        self._labels = labels
        self._weights = weights
        row_bits = len(node_ids).bit_length()
        keys = np.sort(self._keys(node_ids, columns, self._row, row_bits), axis=1)
        self._sorted_rows = (keys & (2**row_bits - 1)).astype(np.intp)
        self._sorted_cells = (keys >> row_bits & (2**self._cell_bits - 1)).astype(
            columns.dtype
        )

    def find_splits(
        self, levels: list[np.ndarray], is_active: np.ndarray, use_all_features: bool
    ) -> Splits:
        """Return the best splits for the active nodes of the last level."""
        if len(levels) > 1:
            self._descend(levels[-2]["split"].astype(np.intp), is_active)
            self._inherit_order()
        node_weight, label_sum = levels[-1]["sums"].T.copy()
        mean, (node_by_row, words) = np.rint(label_sum / node_weight).astype(
            np.int64
        ), np.empty((2, len(self._labels)), int)
        residuals = self._labels.take(self._row) - mean.take(self._node)
        node_by_row[self._row] = self._node
        words[self._row] = (residuals << _WEIGHT_BITS | 1) * self._weights.take(
            self._row
        )
        node_ids = node_by_row.take(self._sorted_rows[0])
        node_starts = np.flatnonzero(is_run_start(node_ids))
        left, is_candidate = self._left_words(words, node_starts)
        candidates = self._close_to_best(
            left, is_candidate, node_starts, node_weight.astype(np.int16).take(node_ids)
        )
        node_ids = node_ids.take(candidates % len(node_ids))
        left = left.take(candidates)
        n_left = left & (2**_WEIGHT_BITS - 1)
        sums = np.vstack(
            [n_left, (left >> _WEIGHT_BITS) + n_left * mean.take(node_ids)]
        )
        return self._splitter.best_cuts(
            levels[-1],
            node_ids,
            self._sorted_cells.take(candidates).astype(np.intp),
            sums,
            False,
        )

    def _inherit_order(self) -> None:
        side_by_row = np.full(len(self._labels), -1, np.int8)
        side_by_row[self._row] = self._node & 1
        sides = side_by_row.take(self._sorted_rows)
        order = np.hstack(
            [np.flatnonzero(sides == side).reshape(len(sides), -1) for side in (0, 1)]
        )
        self._sorted_rows, self._sorted_cells = self._sorted_rows.take(
            order
        ), self._sorted_cells.take(order)

    def _left_words(
        self, words: np.ndarray, node_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed left-child sums at each sorted position, and a mask of each candidate split's last row."""
        cells = self._sorted_cells
        left = words.take(self._sorted_rows)
        is_candidate = np.ones(cells.shape, bool)
        n_numeric = self._splitter.n_numbers
        np.not_equal(cells[:, :-1], cells[:, 1:], out=is_candidate[:, :-1])
        is_node_end = np.zeros(cells.shape[1], bool)
        is_node_end[node_starts - 1] = True
        is_candidate |= is_node_end
        left.cumsum(axis=1, out=left)
        left[:n_numeric] -= np.append(0, left[0].take(node_starts[1:] - 1)).repeat(
            run_lengths(node_starts, cells.shape[1])
        )
        for column in range(n_numeric, len(cells)):
            run_ends = np.flatnonzero(is_candidate[column])
            left[column][run_ends[1:]] = np.diff(left[column].take(run_ends))
            is_candidate[column][run_ends] = (
                self._splitter.grid.feature.take(cells[column].take(run_ends)) >= 0
            )
        return left, is_candidate

    def _close_to_best(
        self,
        left: np.ndarray,
        is_candidate: np.ndarray,
        node_starts: np.ndarray,
        n_total: np.ndarray,
    ) -> np.ndarray:
        """Return the flat indices of the valid splits that could be their node's best, grouped by node."""
        n_left = left.astype(np.int16) & (2**_WEIGHT_BITS - 1)
        n_rows = len(n_total)
        n_right = n_total - n_left
        min_leaf_rows = self._splitter.min_leaf_rows
        is_candidate &= (n_left >= min_leaf_rows) & (n_right >= min_leaf_rows)
        score = left.astype(np.float32)
        denominator = np.multiply(n_left, n_right, dtype=np.float32)
        score *= is_candidate
        score *= score
        score /= denominator.clip(1, np.inf, out=denominator)
        best = np.sqrt(np.maximum.reduceat(score.max(axis=0), node_starts))
        min_score = np.square(
            np.maximum(best * (1 - _RELATIVE_SLACK) - _ABSOLUTE_SLACK, 0)
        )
        is_candidate &= score >= min_score.repeat(run_lengths(node_starts, n_rows))
        row, column = np.divmod(np.flatnonzero(is_candidate.T), len(is_candidate))
        return column * n_rows + row


def _run_ends(values: np.ndarray) -> np.ndarray:
    is_last = np.ones(len(values), bool)
    np.not_equal(values[:-1], values[1:], out=is_last[:-1])
    return np.flatnonzero(is_last)
