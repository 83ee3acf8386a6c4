"""Grow the upper tree levels with one aggregation over all training rows per level, or per run of levels."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from siftwell.functions.matrices import mix_hash, is_run_start
from siftwell.models.forest.bins import BinnedRows, binned_row_dtype
from siftwell.models.forest.parcels import (
    PARCELS,
    pack,
    pack_groups,
    unpack,
    unpack_in_batches,
)
from siftwell.models.forest.splits import Histogram, Splits, Splitter, concat_histograms
from siftwell.models.forest.trees import LEAF, Trees
from siftwell.models.sums import FAN_IN

_PAIRS_PER_STEP = 2**16
_SUMS_PER_TASK = 2**20
# An index lookup is cheaper than a full scan if fewer than one in this many rows has a sampled one-hot feature set.
_RARE = 8
_POISSON_BOUNDS = np.cumsum(
    [2**64 / math.e / math.factorial(count) for count in range(9)]
).astype(np.uint64)


class Bootstrap(NamedTuple):
    """Poisson bootstrap that derives each row's weight from a hash of the tree's seed and the row's random draw.

    The row matching ``first_draw`` is included in every sample, so no sample is empty.
    """

    seeds: np.ndarray
    first_draw: int

    def weights(self, trees: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return a vector of sample weights for each tree."""
        hashes = mix_hash(self.seeds[trees, None] ^ draws.view(np.uint64))
        counts = sum((hashes >= bound).view(np.uint8) for bound in _POISSON_BOUNDS)
        return np.maximum(counts, draws == self.first_draw)

    def sample(
        self, tree: int, draws: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree's in-bag subset of ``rows`` (indices into ``draws``) and their weights."""
        batches = (
            rows[start : start + _PAIRS_PER_STEP]
            for start in range(0, len(rows), _PAIRS_PER_STEP)
        )
        weights = np.concatenate(
            [self.weights(tree, draws.take(batch)) for batch in batches]
        )
        in_bag = np.flatnonzero(weights > 0)
        return rows.take(in_bag), weights.take(in_bag).astype(np.int64)


def grow_upper_levels(
    rows: BinnedRows, splitter: Splitter, bootstrap: Bootstrap, node_rows: int
) -> np.ndarray:
    """Split every root and every node with more than ``node_rows`` rows, and return the resulting nodes."""
    training_df = rows.training
    roots = splitter.nodes(
        bootstrap.seeds, _root_sums(training_df, splitter, bootstrap)
    )
    roots["tree"] = np.arange(len(roots))
    n_partitions = rows.parcels.rdd.getNumPartitions()

    def should_split(level: np.ndarray) -> np.ndarray:
        return splitter.may_split(level) & (
            (level["sums"][:, 0] > node_rows) | (level["depth"] == 0)
        )

    def get_cached_splits(
        levels: list[np.ndarray], is_active: np.ndarray, _: bool
    ) -> Splits:
        node_ids = np.flatnonzero(is_active)
        _, matched, cache_indices = np.intersect1d(
            levels[-1]["seed"][node_ids].view(np.int64),
            split_cache[:, 0],
            return_indices=True,
        )
        return (
            node_ids[matched],
            split_cache[cache_indices, 1],
            split_cache[cache_indices, 2:],
        )

    # Each node tries its sampled features first, falling back to all features only if they yield no split.
    attempts = [False, True][: 1 + (splitter.n_drawn < splitter.n_features)]
    nodes, tried_seeds = roots, [bootstrap.seeds[:0] for _ in attempts]
    split_cache = np.empty((0, 2 + roots["sums"].shape[1]), np.int64)

    def get_pending_mask(attempt: int) -> np.ndarray:
        n_attempts = sum(np.isin(nodes["seed"], seeds) for seeds in tried_seeds)
        return (nodes["split"] == LEAF) & should_split(nodes) & (n_attempts == attempt)

    while any(get_pending_mask(attempt).any() for attempt in range(len(attempts))):
        for attempt, use_all_features in enumerate(attempts):
            if (is_active := get_pending_mask(attempt)).any():
                trees = splitter.trees(nodes, len(roots))
                active_index = np.where(is_active, is_active.cumsum() - 1, -1)
                level = _Level(
                    splitter,
                    bootstrap,
                    tuple(trees),
                    active_index,
                    nodes[is_active],
                    use_all_features,
                )
                split_cache = np.vstack(
                    [split_cache, level.find_splits(training_df, n_partitions)]
                )
                tried_seeds[attempt] = np.append(
                    tried_seeds[attempt], level.nodes["seed"]
                )
                nodes = splitter.grow(roots, get_cached_splits, should_split)
    return nodes


def _root_sums(
    training_df: DataFrame, splitter: Splitter, bootstrap: Bootstrap
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = np.arange(len(bootstrap.seeds))
        chunk_size = _PAIRS_PER_STEP // len(bootstrap.seeds) + 1
        for records in unpack_in_batches(batches, binned_row_dtype(splitter.grid)):
            sums = sum(
                bootstrap.weights(trees, chunk["draw"].copy())
                @ splitter.row_sums(chunk["label"], 1).T
                for chunk in np.split(
                    records, range(chunk_size, len(records), chunk_size)
                )
            )
            yield pa.record_batch(
                {"place": np.arange(sums.size), "total": sums.ravel()}
            )

    partial_sums_df = training_df.mapInArrow(
        compute_partial_sums, "place bigint, total bigint"
    )
    totals = partial_sums_df.groupBy("place").sum("total").toArrow().sort_by("place")
    return totals[1].to_numpy().reshape(len(bootstrap.seeds), -1)


class _RowsByDummy:
    """Inverted index from one-hot features to rows. Avoids a full scan for nodes that sample only rare features."""

    def __init__(self, splitter: Splitter, lot: np.ndarray):
        self._splitter = splitter
        self._cells, self._draws, self._labels = (
            lot[name].copy() for name in ("cells", "draw", "label")
        )
        category_bins = self._cells[:, splitter.n_numbers :]
        self._rows = (
            np.argsort(category_bins.ravel(), kind="stable") // category_bins.shape[1]
        )
        self._counts = np.bincount(
            category_bins.ravel(), minlength=len(splitter.grid.column)
        )
        self._ends = self._counts.cumsum()
        self._counts[splitter.grid.column < splitter.n_numbers] = len(lot)

    def rare_draws(
        self, nodes: np.ndarray, run_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (node IDs, bin IDs) for nodes whose runs sample only rare features, in batches of bounded row count."""
        batch_size = _PAIRS_PER_STEP // (self._splitter.n_drawn * run_lengths.max()) + 1
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            node_ids, cells = self._splitter.cells_of_runs(
                nodes[batch], run_lengths[batch]
            )
            n_rows = self._counts.take(cells)
            # A run's rows are routed only as far as its first node, which roughly halves the cost.
            is_rare = np.bincount(node_ids, n_rows) * _RARE < len(
                self._cells
            ) * np.minimum(run_lengths[batch], 2)
            rare_indices = np.flatnonzero(is_rare.take(node_ids))
            for chunk in np.split(
                rare_indices,
                np.flatnonzero(
                    is_run_start(n_rows[rare_indices].cumsum() // _PAIRS_PER_STEP)
                ),
            )[1:]:
                yield start + node_ids[chunk], cells[chunk]

    def histogram(
        self,
        trees: Trees,
        bootstrap: Bootstrap,
        number: np.ndarray,
        node_ids: np.ndarray,
        roots: np.ndarray,
        cells: np.ndarray,
    ) -> Histogram:
        """Aggregate the rows of each (``node_ids``, ``cells``) pair. ``number`` maps tree nodes to these node IDs."""
        grid = self._splitter.grid
        counts = self._counts.take(cells)
        pair_ids = np.arange(cells.size).repeat(counts)
        rows = self._rows.take(
            (self._ends.take(cells) - counts.cumsum()).take(pair_ids)
            + np.arange(len(pair_ids))
        )
        weights = (
            bootstrap.weights(roots.take(pair_ids), self._draws.take(rows)[:, None])
            .ravel()
            .astype(np.int64)
        )
        in_bag = np.flatnonzero(weights)
        leaf_ids = trees.leaves(
            grid, self._cells, rows.take(in_bag), roots.take(pair_ids.take(in_bag))
        )
        matched = in_bag.compress(
            number.take(leaf_ids) == node_ids.take(pair_ids.take(in_bag))
        )
        sums = np.zeros((1 + self._splitter.n_classes, cells.size), np.int64)
        np.add.at(
            sums.ravel(),
            (self._labels.take(rows[matched]) + 1) * cells.size + pair_ids[matched],
            weights[matched],
        )
        sums[0] = sums[1:].sum(axis=0)
        nonempty = np.flatnonzero(sums[0])
        return (node_ids * len(grid.column) + cells).take(nonempty), sums.take(
            nonempty, axis=1
        )


class _Level(NamedTuple):
    """State for one aggregation pass: the ``trees`` grown so far and the ``nodes`` to split.

    ``number`` maps each tree node to its index in ``nodes``, or to -1 if it is not being split.
    """

    splitter: Splitter
    bootstrap: Bootstrap
    trees: tuple
    number: np.ndarray
    nodes: np.ndarray
    every_feature: bool

    def find_splits(self, training_df: DataFrame, n_partitions: int) -> np.ndarray:
        """Return a (seed, split, left sums) row for each node in the runs that has a split.

        Each task builds partial histograms from its partition. These are merged per group of nodes by a tree
        aggregation, at most FAN_IN at a time.
        """
        splitter = self.splitter
        bootstrap = self.bootstrap
        use_all_features = self.every_feature
        n_bins = len(splitter.grid.column)
        width = 1 + self.nodes["sums"].shape[1]
        use_inverted_index = (
            splitter.grid.n_columns < splitter.n_drawn < splitter.n_features
            and not use_all_features
        )
        n_nonempty = n_bins
        run_lengths = np.ones(len(self.nodes), int)
        if use_inverted_index:
            run_lengths = splitter.lengths_of_runs(self.nodes)
            n_nonempty = (
                np.count_nonzero(splitter.grid.column < splitter.n_numbers)
                + splitter.n_drawn * run_lengths.mean()
            )
        state_bc = training_df.sparkSession.sparkContext.broadcast(
            (self.trees, self.number, self.nodes, run_lengths)
        )
        keys_per_group = n_bins * math.ceil(
            _SUMS_PER_TASK / (max(FAN_IN * n_nonempty, n_bins) * width)
        )

        def pack_histogram(histogram: Histogram, partition_id: int) -> pa.RecordBatch:
            packed = pack(histogram[0] // keys_per_group, np.vstack(histogram).T)
            return packed.append_column(
                "origin", pa.array(np.full(len(packed), partition_id // FAN_IN))
            )

        def iter_histograms(lot: np.ndarray) -> Iterator[Histogram]:
            upper_trees, active_index, nodes, lengths = state_bc.value
            trees = Trees(*upper_trees)
            needs_scan = np.ones(len(nodes), bool)
            if use_inverted_index:
                inverted_index = _RowsByDummy(splitter, lot)
                for node_ids, cells in inverted_index.rare_draws(nodes, lengths):
                    needs_scan[node_ids] = False
                    yield inverted_index.histogram(
                        trees,
                        bootstrap,
                        active_index,
                        node_ids,
                        nodes["tree"][node_ids],
                        cells,
                    )
            paths = trees.ways_to((active_index >= 0) & needs_scan.take(active_index))
            columns, draws, labels = (
                lot[name].T.copy() for name in ("cells", "draw", "label")
            )
            for tree in np.unique(nodes["tree"][needs_scan]):
                for leaf, leaf_rows in trees.deal(splitter.grid, columns, tree, paths):
                    rows, weights = bootstrap.sample(tree, draws, leaf_rows)
                    sample = rows, labels.take(rows), weights
                    yield splitter.histogram(
                        nodes,
                        active_index[leaf],
                        columns,
                        *sample,
                        use_all_features,
                        lengths[active_index[leaf]],
                    )

        def build_partial_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            n_sums = 0
            partition_id = TaskContext.get().partitionId()
            for records in unpack_in_batches(batches, binned_row_dtype(splitter.grid)):
                for keys, sums in iter_histograms(records):
                    buffer.append((keys, sums))
                    n_sums += sums.size
                    if n_sums > _SUMS_PER_TASK:
                        yield pack_histogram(concat_histograms(buffer), partition_id)
                        buffer, n_sums = [], 0
            if buffer:
                yield pack_histogram(concat_histograms(buffer), partition_id)

        def merge_histograms(group: pa.Table) -> Histogram:
            first_key = group["address"][0].as_py() * keys_per_group
            sums = np.zeros((width - 1, keys_per_group), np.int64)
            for entries in unpack_in_batches([group], (np.int64, width)):
                offsets = entries[:, 0] - first_key
                for total, values in zip(sums, entries.T[1:], strict=True):
                    np.add.at(total, offsets, values)
            nonempty = np.flatnonzero(sums[0])
            return first_key + nonempty, sums.take(nonempty, axis=1)

        def merge_and_repack(group: pa.Table) -> pa.Table:
            return pa.table(
                pack_histogram(merge_histograms(group), group["origin"][0].as_py())
            )

        def select_best_splits(group: pa.Table) -> pa.Table:
            split_batches = splitter.splits_of_runs(
                *state_bc.value[2:], merge_histograms(group), use_all_features
            )
            return pa.table(pack_groups((0, splits) for splits in split_batches))

        schema = f"{PARCELS}, origin bigint"
        histograms_df = training_df.mapInArrow(build_partial_histograms, schema)
        while n_partitions > FAN_IN:
            histograms_df = histograms_df.groupBy("address", "origin").applyInArrow(
                merge_and_repack, schema
            )
            n_partitions = math.ceil(n_partitions / FAN_IN)
        best_splits = (
            histograms_df.groupBy("address")
            .applyInArrow(select_best_splits, PARCELS)
            .toArrow()
        )
        state_bc.destroy()
        return unpack(best_splits, (np.int64, width + 1))
