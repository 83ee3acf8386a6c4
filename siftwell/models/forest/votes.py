"""Out-of-bag tree votes and their aggregation, one row partition (slice) at a time.

Votes are aggregated per *band*, a group of trees. A vote's ``key`` is ``row * n_bands + band``.
Several pruning *variants* of a forest are evaluated at once. Adjacent variants mostly agree, so votes are run-length
encoded: each record covers the variants in ``[first, end)``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from siftwell.functions.matrices import is_run_start
from siftwell.models.forest.bins import binned_row_dtype
from siftwell.models.forest.parcels import PARCELS, pack, unpack, unpack_in_batches
from siftwell.models.forest.splits import run_lengths
from siftwell.models.forest.trees import FINAL, BinLayout, Trees

VOTES_SCHEMA = f"{PARCELS}, is_tally boolean"
_VOTES_PER_TASK = 2**24
_VOTES_PER_BATCH = 2**20
_EXPECTED_RUNS = 4
# Sentinel node index for a tree that has no vote in a variant.
ABSENT = -1


class PruningVariant(NamedTuple):
    """Stopping criteria used to prune the trees of a forest."""

    max_depth: int
    min_leaf_rows: int
    min_split_rows: int


def find_terminal_nodes(
    nodes: np.ndarray,
    trees: Trees,
    node_ids: np.ndarray,
    variants: Sequence[PruningVariant],
) -> np.ndarray:
    """Return a row per node id with the terminal node on its path under each variant's depth and split-size limits."""
    depths, _, split_sizes = (
        np.unique(values, return_inverse=True) for values in zip(*variants, strict=True)
    )
    stop_masks = [
        nodes["depth"].copy() >= depths[0][:, None],
        nodes["sums"][:, 0].copy() < split_sizes[0][:, None],
    ]
    terminals = trees.first_marked(np.vstack(stop_masks)).take(node_ids, axis=1)
    return np.minimum(
        terminals[depths[1]], terminals[len(depths[0]) + split_sizes[1]]
    ).T


class Ballot(NamedTuple):
    """Encodes and aggregates votes for ``n_variants`` variants and ``n_bands`` bands across ``n_slices`` partitions."""

    grid: BinLayout
    n_classes: int
    n_variants: int
    n_bands: int
    n_slices: int

    @property
    def width(self) -> int:
        """The length of one vote vector."""
        return max(self.n_classes, 1)

    def final_votes(
        self,
        binned_df: DataFrame,
        upper_trees: Broadcast,
        bands: np.ndarray,
        get_terminals: Callable[[], np.ndarray] | None = None,
    ) -> DataFrame:
        """Sum the votes from leaves in the upper tree levels per row and band, and attach each row's target.

        ``binned_df`` holds packed binned rows, and ``bands`` maps each tree to its band. With pruning variants,
        ``get_terminals`` returns a row per node with the terminal node that replaces it in each variant.
        """

        def aggregate_votes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = Trees(*upper_trees.value)
            terminals = (
                get_terminals()
                if get_terminals
                else np.arange(len(trees.left))[:, None]
            )
            is_final = trees.left == FINAL
            bounds = np.flatnonzero(
                [True, *np.diff(terminals[is_final]).any(axis=0), True]
            )
            values = np.pad(trees.value, [(0, 1), (0, 0)]).take(
                terminals[:, bounds[:-1]], axis=0
            )
            trees = trees._replace(value=values)
            chunk_size = _VOTES_PER_BATCH // values[0].size + 1
            path_mask = trees.ways_to(is_final)
            for records in unpack_in_batches(batches, binned_row_dtype(self.grid)):
                for chunk in np.split(
                    records, range(chunk_size, len(records), chunk_size)
                ):
                    columns = chunk["cells"].T.copy()
                    for band in np.unique(bands):
                        totals = _sum_node_values(
                            self.grid,
                            trees,
                            trees.roots[bands == band],
                            path_mask,
                            columns,
                        )
                        row, first, end = _find_runs(
                            (totals[:, 1:] != totals[:, :-1]).any(axis=2)
                        )
                        tallies = np.empty(len(row), self._record(is_tally=True))
                        tallies["first"], tallies["end"] = bounds.take(
                            first
                        ), bounds.take(end)
                        tallies["actual"], tallies["votes"] = (
                            chunk["actual"].take(row),
                            totals[row, first],
                        )
                        yield self._parcels(chunk["row"].take(row), band, tallies, True)

        return binned_df.mapInArrow(aggregate_votes, VOTES_SCHEMA)

    def cast(
        self, subtrees: Trees, oob_rows: np.ndarray, root_indices: np.ndarray
    ) -> pa.Table:
        """Return the votes of a task's subtrees on its out-of-bag rows; ``root_indices`` gives each row's subtree."""
        leaves = subtrees.leaves(
            self.grid,
            oob_rows["cells"].copy(),
            np.arange(len(root_indices)),
            subtrees.roots.take(root_indices),
        )
        return self.cast_at(
            subtrees.value,
            leaves[:, None],
            oob_rows["label"],
            np.zeros_like(root_indices),
        )

    def cast_at(
        self,
        values: np.ndarray,
        terminals: np.ndarray,
        row_ids: np.ndarray,
        bands: np.ndarray,
    ) -> pa.Table:
        """Return the votes for ``row_ids``; ``terminals`` holds an index into ``values`` per row and variant."""
        batches = []
        chunk_size = _VOTES_PER_BATCH // self.n_variants + 1
        for start in range(0, max(len(row_ids), 1), chunk_size):
            chunk = terminals[start : start + chunk_size]
            row, first, end = _find_runs(chunk[:, 1:] != chunk[:, :-1])
            node = chunk.take(row * self.n_variants + first)
            row, first, end, node = (
                array.compress(node != ABSENT)
                for array in (start + row, first, end, node)
            )
            votes = np.empty(len(row), self._record(is_tally=False))
            votes["first"], votes["end"], votes["votes"] = (
                first,
                end,
                values.take(node, axis=0),
            )
            batches.append(
                self._parcels(row_ids.take(row), bands.take(row), votes, False)
            )
        return pa.Table.from_batches(batches)

    def count(
        self, packed_votes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a partition's sorted keys, their targets, and their vote totals concatenated in variant order."""
        tallies = unpack(
            packed_votes.filter(packed_votes["is_tally"]), self._record(is_tally=True)
        )
        with_target = tallies[~np.isnan(tallies["actual"])]
        keys, first_indices = np.unique(with_target["key"], return_index=True)
        batches = unpack_in_batches(
            [packed_votes.filter(pc.invert(packed_votes["is_tally"]))],
            self._record(is_tally=False),
        )
        return (
            keys,
            with_target["actual"][first_indices],
            self._totals(keys, chain([tallies], batches)).reshape(len(keys), -1),
        )

    def tally(self, packed_votes: pa.Table) -> pa.Table:
        """Pre-aggregate a subset of a partition's votes into much smaller tally records, which carry no target."""
        votes = unpack(packed_votes, self._record(is_tally=False))
        keys = np.sort(votes["key"])
        keys = keys.compress(is_run_start(keys))
        totals = self._totals(keys, [votes])
        row, first, end = _find_runs((totals[:, 1:] != totals[:, :-1]).any(axis=2))
        tallies = np.empty(len(row), self._record(is_tally=True))
        tallies["first"], tallies["end"], tallies["votes"], tallies["actual"] = (
            first,
            end,
            totals[row, first],
            np.nan,
        )
        return pa.table(
            self._parcels(*np.divmod(keys.take(row), self.n_bands), tallies, True)
        )

    def _totals(self, keys: np.ndarray, batches: Iterable[np.ndarray]) -> np.ndarray:
        deltas = np.zeros((self.width, len(keys) * (self.n_variants + 1)), np.int64)
        for records in batches:
            offsets = np.searchsorted(keys, records["key"]) * (self.n_variants + 1)
            first = offsets + records["first"]
            end = offsets + records["end"]
            for output_deltas, votes in zip(deltas, records["votes"].T, strict=True):
                np.add.at(output_deltas, first, votes := votes.astype(np.int64))
                np.subtract.at(output_deltas, end, votes)
        totals = deltas.reshape(self.width, len(keys), -1)[:, :, :-1].cumsum(axis=2)
        return totals.transpose(1, 2, 0)

    def _parcels(
        self,
        row_ids: np.ndarray,
        band: np.ndarray | int,
        records: np.ndarray,
        is_tally: bool,
    ) -> pa.RecordBatch:
        records["key"] = row_ids * self.n_bands + band
        batch = pack(row_ids % self.n_slices, records)
        return batch.append_column("is_tally", pa.array(np.full(len(batch), is_tally)))

    def _record(self, is_tally: bool) -> np.dtype:
        variant_dtype = np.min_scalar_type(self.n_variants)
        vote_dtype = np.uint16 if self.n_classes and not is_tally else np.int64
        fields = [
            ("key", np.int64),
            ("first", variant_dtype),
            ("end", variant_dtype),
            ("votes", vote_dtype, (self.width,)),
        ]
        return np.dtype([*fields, ("actual", np.float64)] if is_tally else fields)


def choose_slice_count(
    n_rows: int, n_trees: int, width: int, cores: int, n_variants: int = 1
) -> int:
    """Choose enough row partitions for each one's votes to fit in a task and to keep all cores busy."""
    values_per_run = n_rows * (2 + width)
    total_values = values_per_run * n_trees * min(n_variants, _EXPECTED_RUNS)
    min_parallelism = min(2 * cores, total_values / _VOTES_PER_BATCH)
    return math.ceil(
        max(
            total_values / _VOTES_PER_TASK,
            values_per_run * n_variants / _VOTES_PER_BATCH,
            min_parallelism,
            1,
        )
    )


def _find_runs(
    differs_from_next: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and exclusive end of each run of equal values, given a mask of changes along each row."""
    is_first = np.pad(differs_from_next, [(0, 0), (1, 0)], constant_values=True)
    flat_starts = np.flatnonzero(is_first)
    row = flat_starts // is_first.shape[1]
    first = flat_starts - row * is_first.shape[1]
    return row, first, first + run_lengths(flat_starts, is_first.size)


def _sum_node_values(
    layout: BinLayout,
    trees: Trees,
    roots: np.ndarray,
    path_mask: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    totals = np.zeros((columns.shape[1], *trees.value.shape[1:]), np.int64)
    for root in roots[path_mask[roots]]:
        values = [np.zeros_like(trees.value[0])]
        value_indices = np.zeros(len(totals), np.intp)
        for leaf, rows in trees.deal(layout, columns, root, path_mask):
            value_indices[rows] = len(values)
            values.append(trees.value[leaf])
        totals += np.take(values, value_indices, axis=0)
    return totals
