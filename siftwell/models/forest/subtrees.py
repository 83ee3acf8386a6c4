"""Training below the upper levels: shuffle rows to the task that owns their subtree, grow it there, and collect votes.

A partial forest (``grove``) is a group of trees whose upper levels are small enough to broadcast together. In those
levels, a leaf's ``left`` field holds the ID of the task that owns its subtree, or ``FINAL`` if it has none.

Every tree needs its own copy of the rows. Large sets of tasks therefore run in *waves*, and each wave's shuffle files
are deleted before those of the next are written.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.matrices import mix_hash
from siftwell.models.forest.bins import BinnedRows, binned_row_dtype
from siftwell.models.forest.growth import grow_for_leaf_sizes, grow_subtrees
from siftwell.models.forest.levels import Bootstrap, grow_upper_levels
from siftwell.models.forest.parcels import (
    PARCELS,
    pack_groups,
    unpack,
    unpack_in_batches,
)
from siftwell.models.forest.splits import Splitter
from siftwell.models.forest.trees import FINAL, LEAF, BinLayout, Trees
from siftwell.models.forest.votes import (
    ABSENT,
    VOTES_SCHEMA,
    Ballot,
    PruningVariant,
    find_terminal_nodes,
)
from siftwell.scratch import checkpoint, with_shuffle_cleanup

MAX_UPPER_NODES = 2**20
ROWS_PER_TASK = 2**19
PART_SCHEMA = (
    "grove int, address bigint, trees binary, gains array<double>, n_bytes bigint"
)
_SUMS_PER_NODE = 2**25
_NODES_PER_TREE = 8
_VISITS_PER_BATCH = 2**18
# Limit the number of waves: each one scans all rows and leaves some cores idle as it finishes.
_MOST_WAVES, _WAVE_TASKS_PER_CORE = 10, 4
_ALL_TASKS = range(2**31 - 1)


@dataclass(frozen=True)
class PartialForest:
    """Trees whose upper levels are grown, broadcast with full training state (``nodes``) and as trees (``upper``).

    Each tree's upper levels would be identical for any minimum leaf size up to its ``largest_size``.
    """

    rows: BinnedRows
    splitter: Splitter
    bootstrap: Bootstrap
    trees: np.ndarray
    largest_size: np.ndarray
    n_tasks: int
    nodes: Broadcast
    upper: Broadcast

    @property
    def first_tree(self) -> int:
        """The ID of the first tree, which identifies this group within the full forest."""
        return int(self.trees[0])

    def subtrees(self) -> list[DataFrame]:
        """Return one DataFrame per wave, with a ``PART_SCHEMA`` row for each task's fully grown subtrees."""
        splitter = self.splitter
        nodes = self.nodes
        first_tree = self.first_tree

        def grow_partition(blocks: pa.Table) -> pa.Table:
            task_id = blocks["address"][0].as_py()
            trees, gains = _grow_task_subtrees(
                splitter,
                nodes.value,
                task_id,
                unpack(blocks, routed_row_dtype(splitter.grid)),
            )
            return part(first_tree, task_id, trees, gains)

        return [
            apply_per_partition(
                self._training_visits(wave), len(wave), grow_partition, PART_SCHEMA
            )
            for wave in self._waves
        ]

    def votes(
        self,
        splitters: Sequence[Splitter],
        variants: Sequence[PruningVariant],
        forest_sizes: Sequence[int],
        ballot: Ballot,
    ) -> DataFrame:
        """Grow the subtrees and return their packed votes on the held-out rows, discarding the subtrees afterwards.

        ``splitters`` holds this partial forest's splitter and those for the larger leaf sizes in ``variants``. A tree's
        size bucket is the first of the ascending ``forest_sizes`` that includes it.
        """
        nodes = self.nodes
        upper = self.upper
        largest_size = self.largest_size
        held_out = self.rows.held_out
        size_buckets = np.searchsorted(forest_sizes, self.trees, side="right")
        layout = self.splitter.grid
        leaf_size = np.array([variant.min_leaf_rows for variant in variants])

        def mask_unsupported(terminals: np.ndarray, tree_idx: np.ndarray) -> np.ndarray:
            is_supported = (splitters[0].min_leaf_rows <= leaf_size) & (
                leaf_size <= largest_size[:, None]
            )
            return np.where(is_supported.take(tree_idx, axis=0), terminals, ABSENT)

        def find_upper_terminals() -> np.ndarray:
            terminals = find_terminal_nodes(
                nodes.value, Trees(*upper.value), np.arange(len(nodes.value)), variants
            )
            return mask_unsupported(terminals, nodes.value["tree"])

        def grow_and_vote(blocks: pa.Table) -> pa.Table:
            task_id = blocks["address"][0].as_py()
            records = unpack(blocks, routed_row_dtype(layout))
            leaves = leaves_of_task(nodes.value["split"], nodes.value["left"], task_id)
            roots = nodes.value[leaves]
            root_idx = np.searchsorted(leaves, records["leaf"])
            eval_idx = np.flatnonzero(records["weight"] == 0)
            terminals = np.empty((len(variants), len(eval_idx)), np.int32)
            stages = grow_for_leaf_sizes(
                splitters, roots, largest_size[roots["tree"]], root_idx, records
            )
            for splitter, (grown, leaf) in zip(splitters, stages, strict=True):
                variant_idx, trees = np.flatnonzero(
                    leaf_size == splitter.min_leaf_rows
                ), splitter.trees(grown, len(roots))
                terminals[variant_idx] = find_terminal_nodes(
                    grown, trees, leaf[eval_idx], [variants[i] for i in variant_idx]
                ).T
            # A variant gets no vote from a subtree if it is pruned above it or the tree does not support its leaf size.
            upper_trees = Trees(*upper.value)
            eval_roots = root_idx.take(eval_idx)
            upper_terminals = mask_unsupported(
                find_terminal_nodes(nodes.value, upper_trees, leaves, variants),
                roots["tree"],
            )
            in_subtree = (upper_terminals == leaves[:, None]).take(eval_roots, axis=0)
            terminals = np.add(
                terminals.T,
                len(upper_trees.value),
                out=upper_terminals.take(eval_roots, axis=0),
                where=in_subtree,
            )
            values = np.concatenate([upper_trees.value, trees.value])
            return ballot.cast_at(
                values,
                terminals,
                records["label"][eval_idx],
                size_buckets[roots["tree"]].take(eval_roots),
            )

        def compute_votes(wave: range) -> DataFrame:
            routed_df = self._training_visits(wave).union(
                route_to_subtrees(held_out, layout, upper, None, wave)
            )
            return apply_per_partition(
                routed_df, len(wave), grow_and_vote, VOTES_SCHEMA
            )

        return vote_in_waves(self._waves, compute_votes, ballot).union(
            ballot.final_votes(held_out, upper, size_buckets, find_upper_terminals)
        )

    def release(self) -> None:
        """Destroy the broadcast variables. Call this only after the subtrees or votes have been materialized."""
        self.nodes.destroy()
        self.upper.destroy()

    @property
    def _waves(self) -> list[range]:
        return waves_of(
            self.n_tasks, self.rows.table.sparkSession.sparkContext.defaultParallelism
        )

    def _training_visits(self, wave: range) -> DataFrame:
        return route_to_subtrees(
            self.rows.training, self.splitter.grid, self.upper, self.bootstrap, wave
        )


def waves_of(n_tasks: int, n_cores: int) -> list[range]:
    """Split the tasks into evenly sized waves, each large enough to keep the cores busy."""
    n_waves = max(1, min(_MOST_WAVES, n_tasks // (_WAVE_TASKS_PER_CORE * n_cores)))
    return [
        range(*bounds)
        for bounds in pairwise(n_tasks * wave // n_waves for wave in range(n_waves + 1))
    ]


def vote_in_waves(
    waves: Sequence[range], compute_votes: Callable[[range], DataFrame], ballot: Ballot
) -> DataFrame:
    """Union the votes of all waves. All but the last are computed eagerly, and only their aggregates are kept."""

    def aggregate_votes(blocks: pa.Table) -> pa.Table:
        return ballot.tally(blocks)

    aggregates = (
        apply_per_partition(
            compute_votes(wave), ballot.n_slices, aggregate_votes, VOTES_SCHEMA
        )
        for wave in waves[:-1]
    )
    return reduce(
        DataFrame.union,
        [
            *(checkpoint(with_shuffle_cleanup(df)) for df in aggregates),
            compute_votes(waves[-1]),
        ],
    )


def apply_per_partition(
    blocks_df: DataFrame, n_partitions: int, func: Callable, schema: str
) -> DataFrame:
    """Repartition blocks by address and apply ``func`` to each address in a separate task."""
    partitioned_df = blocks_df.withColumn(
        "task", F.col("address").cast("int")
    ).repartitionById(n_partitions, "task")
    return partitioned_df.groupBy("task").applyInArrow(func, schema)


def grow_partial_forests(
    rows: BinnedRows,
    splitter: Splitter,
    n_trees: int,
    seed: int,
    task_rows: int,
    tree_subset: np.ndarray | None = None,
) -> Iterator[PartialForest]:
    """Grow the upper levels of all trees, or only of ``tree_subset``, and assign their unfinished leaves to tasks.

    The cutoff for the upper levels affects only where the work runs. They have about four nodes per assigned subtree.
    Every partition sends a histogram for each upper node, so larger tables leave larger subtrees to the tasks.
    """
    sc = rows.table.sparkSession.sparkContext
    max_rows = _SUMS_PER_NODE // (splitter.grid.n_columns * (2 + rows.n_classes))
    target_rows = max(
        task_rows, min(rows.n_training // _NODES_PER_TREE, ROWS_PER_TASK // 2)
    )
    node_rows = max(
        min(target_rows, max_rows), math.ceil(4 * rows.n_training / MAX_UPPER_NODES)
    )
    trees_per_group = max(1, MAX_UPPER_NODES * node_rows // (4 * rows.n_training))
    seeds = mix_hash(
        mix_hash(np.full(n_trees, seed % 2**64, np.uint64))
        + np.arange(1, n_trees + 1, dtype=np.uint64)
    )
    tree_ids = np.arange(n_trees) if tree_subset is None else tree_subset
    for start in range(0, len(tree_ids), trees_per_group):
        trees = tree_ids[start : start + trees_per_group]
        bootstrap = Bootstrap(seeds[trees], rows.first_draw)
        nodes = grow_upper_levels(rows, splitter, bootstrap, node_rows)
        is_leaf = nodes["split"] == LEAF
        weight = nodes["sums"][:, 0]
        unfinished = np.flatnonzero(
            is_leaf & splitter.may_split(nodes) & (weight <= node_rows)
        )
        unfinished = unfinished[np.argsort(nodes["tree"][unfinished], kind="stable")]
        loads = weight[unfinished]
        n_cores = sc.defaultParallelism
        n_tasks = max(
            math.ceil(loads.sum() / ROWS_PER_TASK),
            min(n_cores, math.ceil(loads.sum() / 2**16)),
            1,
        )
        nodes["left"][is_leaf] = FINAL
        nodes["left"][unfinished] = (np.cumsum(loads) - loads) // (
            loads.sum() // n_tasks + 1
        )
        min_weight = weight[: len(trees)].copy()
        np.minimum.at(min_weight, nodes["tree"], weight)
        broadcasts = sc.broadcast(nodes), sc.broadcast(
            tuple(splitter.trees(nodes, len(trees)))
        )
        yield PartialForest(
            rows,
            splitter,
            bootstrap,
            trees,
            np.maximum(min_weight, splitter.min_leaf_rows),
            n_tasks,
            *broadcasts,
        )


def part(grove: int, task_id: int, trees: Trees, gains: np.ndarray) -> pa.Table:
    """Serialize trees and their feature gains into a single ``PART_SCHEMA`` row."""
    payload = {
        "trees": [trees.to_bytes()],
        "gains": [gains],
        "n_bytes": [trees.n_bytes],
    }
    return pa.table({"grove": np.int32([grove]), "address": [task_id], **payload})


def leaves_of_task(split: np.ndarray, left: np.ndarray, task_id: int) -> np.ndarray:
    """Return the indices of the upper-level leaves assigned to a task, in the order of its subtree roots."""
    return np.flatnonzero((split == LEAF) & (left == task_id))


def routed_row_dtype(layout: BinLayout) -> np.dtype:
    """Return the dtype of a row routed to an upper-level leaf.

    Rows with zero weight are only scored, and store their row ID in ``label``.
    """
    bins_field = ("cells", layout.cell_type, (layout.n_columns,))
    return np.dtype(
        [("label", np.int64), ("leaf", np.int32), ("weight", np.uint8), bins_field]
    )


def route_to_subtrees(
    rows: DataFrame,
    layout: BinLayout,
    upper: Broadcast,
    bootstrap: Bootstrap | None,
    wave: range = _ALL_TASKS,
) -> DataFrame:
    """Route packed rows through the upper levels and repack them by destination task.

    With ``bootstrap``, each tree's training sample is routed. Otherwise, all rows are routed for scoring.
    """
    dtype = routed_row_dtype(layout)

    def route_batch(records: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        trees = Trees(*upper.value)
        template = np.zeros(len(records), dtype)
        path_mask = trees.ways_to((trees.left >= wave.start) & (trees.left < wave.stop))
        columns = records["cells"].T.copy()
        draws = records["draw"].copy()
        template["label"], template["cells"] = (
            records["label" if bootstrap else "row"],
            records["cells"],
        )
        for tree in trees.roots:
            for leaf, leaf_rows in trees.deal(layout, columns, tree, path_mask):
                row_idx, weights = (
                    bootstrap.sample(tree, draws, leaf_rows)
                    if bootstrap
                    else (leaf_rows, 0)
                )
                routed = template.take(row_idx)
                routed["leaf"], routed["weight"] = leaf, weights
                yield trees.left[leaf], routed.view(f"V{dtype.itemsize}")

    def pack_buffers(buffers: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        return pack_groups(
            (task_id, np.concatenate(chunks)) for task_id, chunks in buffers.items()
        )

    def route_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, n_buffered = {}, 0
        for records in unpack_in_batches(batches, binned_row_dtype(layout)):
            for task_id, routed in route_batch(records):
                buffers.setdefault(task_id, []).append(routed)
                n_buffered += len(routed)
                if n_buffered >= _VISITS_PER_BATCH:
                    yield pack_buffers(buffers)
                    buffers, n_buffered = {}, 0
        yield pack_buffers(buffers)

    return rows.mapInArrow(route_partition, PARCELS)


def count_routed_rows(
    rows: DataFrame, layout: BinLayout, upper: Broadcast
) -> DataFrame:
    """Count the rows (``n_visits``) that would be routed to each task (``address``) when scoring the packed rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*upper.value)
        path_mask = trees.ways_to(trees.left != FINAL)
        row_counts = np.zeros(len(trees.left), np.int64)
        for records in unpack_in_batches(batches, binned_row_dtype(layout)):
            columns = records["cells"].T.copy()
            for tree in trees.roots:
                for leaf, leaf_rows in trees.deal(layout, columns, tree, path_mask):
                    row_counts[leaf] += len(leaf_rows)
        leaves = np.flatnonzero(row_counts)
        yield pa.record_batch(
            {"address": trees.left[leaves].astype(np.int64), "n": row_counts[leaves]}
        )

    return (
        rows.mapInArrow(count_partition, "address bigint, n bigint")
        .groupBy("address")
        .agg(F.sum("n").alias("n_visits"))
    )


def _grow_task_subtrees(
    splitter: Splitter, upper: np.ndarray, task_id: int, records: np.ndarray
) -> tuple[Trees, np.ndarray]:
    """Grow a task's subtrees and return them with the total gain per feature."""
    leaves = leaves_of_task(upper["split"], upper["left"], task_id)
    order = np.argsort(records["leaf"], kind="stable")
    rows_by_leaf = np.split(order, np.searchsorted(records["leaf"][order], leaves[1:]))
    return grow_subtrees(splitter, upper[leaves], rows_by_leaf, records)
