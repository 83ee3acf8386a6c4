"""Fitted forest model with prediction, explanation and persistence."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import aliased_exprs
from siftwell.functions.matrices import to_lists
from siftwell.models.base import Predictor
from siftwell.models.features import FeatureEncoder
from siftwell.models.forest import subtrees
from siftwell.models.forest.bins import Bins, LabelScale, materialize_blocks
from siftwell.models.forest.parcels import unpack_in_batches
from siftwell.models.forest.splits import PROBABILITY_SCALE
from siftwell.models.forest.subtrees import leaves_of_task, routed_row_dtype
from siftwell.models.forest.trees import LEAF, BinLayout, Trees
from siftwell.models.forest.votes import VOTES_SCHEMA, Ballot, choose_slice_count
from siftwell.operators.lookup import LookupTable
from siftwell.scratch import checkpoint, checkpoint_with_metrics, with_shuffle_cleanup

MAX_BROADCAST_BYTES = 128 * 2**20

# A single value in the parts table can be megabytes, so the Parquet writer must check the page size after every row.
_WRITER_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_PAIRS_PER_STEP = 2**15


@dataclass(frozen=True)
class Forest(Predictor):
    """A fitted forest, stored as a table of the upper levels of each grove (tree group) and the subtrees of each task.

    Classification predicts the class with the highest mean probability across trees; regression predicts the mean
    leaf value. ``n_bytes`` is the deserialized size of the trees.
    """

    parts: DataFrame
    bins: Bins
    scale: LabelScale
    groves: list[int]
    n_trees: int
    n_classes: int
    n_bytes: int

    def transform(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        """Add predictions, broadcasting the trees if they are small enough and otherwise shuffling rows to subtrees."""
        add_votes = (
            self._vote_in_place
            if self.n_bytes <= MAX_BROADCAST_BYTES
            else self._vote_at_subtrees
        )
        votes, (label_min, label_max, unit) = F.col("_votes"), self.scale
        if self.n_classes:
            prediction = (F.array_position(votes, F.array_max(votes)) - 1).cast(
                "double"
            )
        else:
            prediction = F.least(
                label_min + votes[0] / self.n_trees * unit, F.lit(label_max)
            )
        return (
            add_votes(df, encoder)
            .withColumn("_prediction", prediction)
            .drop("_cells", "_votes")
        )

    def explain(
        self, df: DataFrame, encoder: FeatureEncoder, class_index: int
    ) -> DataFrame:
        """Add a class's ``probability``, its ``base_value``, and the ``contributions`` that sum to their difference.

        Each split on a row's decision path changes the class probability, and that change is attributed to the split's
        feature. There is one contribution for each of ``encoder.columns``; they approximate Shapley values.
        """
        if self.n_bytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                "Only a forest small enough to broadcast can be explained; limit its max_depth"
            )
        trees_bc = self._broadcast
        layout = self.bins.grid()
        normalizer = self.n_trees * PROBABILITY_SCALE
        bin_features = self.bins.locator()

        @F.arrow_udf(
            "probability double, base_value double, contributions array<double>"
        )
        def explain_batch(features: pa.Array) -> pa.Array:
            trees = Trees(*trees_bc.value)
            cells = bin_features(features)
            node_probs = trees.value[:, class_index]
            contribs = _feature_contributions(trees, layout, cells, node_probs)
            base = np.full(len(cells), node_probs[trees.roots].sum(dtype=float))
            fields = [
                (base + contribs.sum(axis=1)) / normalizer,
                base / normalizer,
                to_lists(contribs / normalizer),
            ]
            return pa.StructArray.from_arrays(
                fields, ["probability", "base_value", "contributions"]
            )

        return (
            df.withColumn("_why", explain_batch(encoder.compact()))
            .select("*", "_why.*")
            .drop("_why")
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        """Assemble and broadcast the full trees, replacing upper-level leaves with the roots of their subtrees."""
        part_rows = self.parts.select("grove", "address", "trees").toArrow().to_pylist()
        parts = {
            (row["grove"], row["address"]): Trees.from_bytes(row["trees"])
            for row in part_rows
        }
        merged = Trees.joined(list(parts.values()))
        offsets = dict(
            zip(
                parts,
                np.cumsum([0, *(len(part.split) for part in parts.values())]),
                strict=False,
            )
        )
        for (grove, task), part in parts.items():
            if task != subtrees.FINAL:
                upper_trees = parts[grove, subtrees.FINAL]
                leaves = offsets[grove, subtrees.FINAL] + leaves_of_task(
                    upper_trees.split, upper_trees.left, task
                )
                roots = offsets[grove, task] + part.roots
                merged.split[leaves], merged.left[leaves] = (
                    merged.split[roots],
                    merged.left[roots],
                )
        roots = np.concatenate(
            [
                offsets[g, subtrees.FINAL] + parts[g, subtrees.FINAL].roots
                for g in self.groves
            ]
        )
        return self.parts.sparkSession.sparkContext.broadcast(
            tuple(merged._replace(roots=roots))
        )

    def _vote_in_place(self, rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        trees_bc = self._broadcast
        bin_features = self.bins.locator()
        layout = self.bins.grid()

        @F.arrow_udf("array<bigint>")
        def compute_votes(features: pa.Array) -> pa.Array:
            trees = Trees(*trees_bc.value)
            cells = bin_features(features)
            votes = np.zeros((len(cells), trees.value.shape[1]), np.int64)
            columns = cells.T.copy()
            for row_ids, roots in _iter_row_root_pairs(len(cells), trees.roots):
                nodes = np.concatenate(
                    [
                        trees.descend_in_crowds(layout, columns, root)
                        for root in roots[:: len(cells)]
                    ]
                )
                values = trees.value.take(
                    trees.leaves(layout, cells, row_ids, nodes), axis=0
                )
                votes += values.reshape(-1, *votes.shape).sum(axis=0, dtype=np.int64)
            return to_lists(votes)

        return rows.withColumn("_votes", compute_votes(encoder.compact()))

    def _vote_at_subtrees(self, rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        rows = rows.withColumn("_cells", self.bins.cells(encoder)).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        indexed_df, metrics = checkpoint_with_metrics(rows, n=F.count("*"))
        binned_df = indexed_df.select(
            aliased_exprs(
                cells="_cells",
                row="_row",
                draw="0L",
                label="0L",
                actual="0D",
                held_out="true",
            )
        )
        layout = self.bins.grid()
        n_outputs = max(self.n_classes, 1)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_slices = choose_slice_count(
            metrics["n"], self.n_trees // len(self.groves) + 1, n_outputs, n_cores
        )
        blocks_df = materialize_blocks(binned_df, layout)
        ballot = Ballot(layout, self.n_classes, 1, 1, n_slices)
        votes_df = reduce(
            DataFrame.union,
            (self._votes_of_grove(blocks_df, grove, ballot) for grove in self.groves),
        )
        totals = F.array(*(F.sum(F.col("votes")[index]) for index in range(n_outputs)))
        return indexed_df.join(
            votes_df.groupBy("_row").agg(totals.alias("_votes")), "_row"
        ).drop("_row")

    def _votes_of_grove(
        self, blocks_df: DataFrame, grove: int, ballot: Ballot
    ) -> DataFrame:
        """Compute a grove's votes by cogrouping rows and subtrees by task, replicating hot subtrees to reduce skew."""
        layout = ballot.grid
        parts_df = self.parts.filter(F.col("grove") == grove)
        upper_trees = Trees.from_bytes(
            parts_df.filter(F.col("address") == subtrees.FINAL)
            .select("trees")
            .first()[0]
        )
        upper_bc = parts_df.sparkSession.sparkContext.broadcast(tuple(upper_trees))

        def compute_votes(
            key: tuple, routed_rows: pa.Table, task_parts: pa.Table
        ) -> pa.Table:
            upper = Trees(*upper_bc.value)
            lower = Trees.from_bytes(task_parts["trees"][0].as_py())
            leaves = leaves_of_task(upper.split, upper.left, key[0].as_py())
            row_dtype = routed_row_dtype(layout)
            # Packed rows are assigned to replicas by hash, so a replica may receive none.
            batches = (
                unpack_in_batches([routed_rows], row_dtype)
                if len(routed_rows)
                else [np.empty(0, row_dtype)]
            )
            return pa.concat_tables(
                ballot.cast(lower, batch, leaves.searchsorted(batch["leaf"]))
                for batch in batches
            )

        def sum_votes(packed_votes: pa.Table) -> pa.Table:
            row_ids, _, votes = ballot.count(packed_votes)
            return pa.table({"_row": row_ids, "votes": to_lists(votes)})

        def compute_wave_votes(wave: range) -> DataFrame:
            routed_df = subtrees.route_to_subtrees(
                blocks_df, layout, upper_bc, None, wave
            ).join(replica_counts.side, "address")
            salted_df = routed_df.selectExpr(
                "address", "content", "pmod(xxhash64(content), copies) copy"
            )
            is_in_wave = F.col("address").between(wave.start, wave.stop - 1)
            replicas_df = parts_df.filter(is_in_wave).join(
                replica_counts.side, "address"
            )
            replicas_df = replicas_df.selectExpr(
                "address", "trees", "explode(sequence(0, copies - 1)) copy"
            )
            # Rename to avoid ambiguous column references, since both sides derive from replica_counts.
            replicas_df = replicas_df.toDF("own_address", "trees", "own_copy")
            # Use as many partitions as cogroups so the data each task sorts does not grow with the table.
            n_groups = (
                replica_counts.table.filter(is_in_wave).agg(F.sum("copies")).first()[0]
                or 1
            )
            salted_df = salted_df.repartition(n_groups, "address", "copy")
            replicas_df = replicas_df.repartition(n_groups, "own_address", "own_copy")
            cogrouped = salted_df.groupBy("address", "copy").cogroup(
                replicas_df.groupBy("own_address", "own_copy")
            )
            return cogrouped.applyInArrow(compute_votes, VOTES_SCHEMA)

        n_replicas = F.ceil(F.col("n_visits") / (2 * subtrees.ROWS_PER_TASK)).alias(
            "copies"
        )
        replica_counts = LookupTable.measure(
            subtrees.count_routed_rows(blocks_df, layout, upper_bc).select(
                "address", n_replicas
            )
        )
        n_tasks = int(upper_trees.left[upper_trees.split == LEAF].max()) + 1
        waves = subtrees.waves_of(
            n_tasks, parts_df.sparkSession.sparkContext.defaultParallelism
        )
        upper_votes_df = ballot.final_votes(
            blocks_df, upper_bc, np.zeros_like(upper_trees.roots)
        )
        votes_df = subtrees.vote_in_waves(waves, compute_wave_votes, ballot).union(
            upper_votes_df
        )
        totals_df = subtrees.apply_per_partition(
            votes_df, ballot.n_slices, sum_votes, "_row bigint, votes array<bigint>"
        )
        result_df = checkpoint(with_shuffle_cleanup(totals_df))
        upper_bc.destroy()
        return result_df

    def importances(self) -> np.ndarray:
        gains_df = self.parts.select(F.posexplode("gains").alias("feature", "gain"))
        gains = np.array(
            [
                gain
                for _, gain in sorted(gains_df.groupBy("feature").sum("gain").collect())
            ]
        )
        return gains / (gains.sum() or 1)

    def save(self, folder: str) -> dict:
        self.parts.write.options(**_WRITER_OPTIONS).parquet(folder)
        metadata = {
            name: getattr(self, name)
            for name in ("scale", "groves", "n_trees", "n_classes", "n_bytes")
        }
        return {"bins": asdict(self.bins), **metadata}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        parts_df = spark.read.schema(subtrees.PART_SCHEMA).parquet(folder)
        bins = Bins(**document["bins"])
        scale = LabelScale(*document["scale"])
        return cls(**document | {"parts": parts_df, "bins": bins, "scale": scale})


def _feature_contributions(
    trees: Trees, layout: BinLayout, cells: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Sum the changes in ``share`` (each node's scaled class probability) along each row's decision paths, by feature.

    Rows that reach the same leaf have the same path, so contributions are computed for one representative row per leaf.
    """
    columns = cells.T.copy()
    row_ids = np.arange(len(cells))
    contribs = np.zeros(cells.shape)
    for root in trees.roots:
        leaves = trees.leaves(
            layout, cells, row_ids, trees.descend_in_crowds(layout, columns, root)
        )
        encoded = pa.array(leaves).dictionary_encode()
        path_ids = encoded.indices.to_numpy().astype(np.intp)
        path_rows = np.empty(len(encoded.dictionary), np.intp)
        path_rows[path_ids] = row_ids
        path_contribs = np.zeros((len(path_rows), layout.n_columns))
        for path, node, child in trees.steps(
            layout, cells, path_rows, np.full(len(path_rows), root)
        ):
            path_contribs[path, layout.column.take(trees.split.take(node))] += share[
                child
            ] - share[node].astype(float)
        contribs += path_contribs.take(path_ids, axis=0)
    return contribs


def _iter_row_root_pairs(
    n_rows: int, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of row indices and roots, ordered by tree, in batches of whole trees."""
    batch_size = _PAIRS_PER_STEP // max(n_rows, 1) + 1
    for start in range(0, len(roots) if n_rows else 0, batch_size):
        batch_roots = roots[start : start + batch_size]
        yield np.tile(np.arange(n_rows), len(batch_roots)), batch_roots.repeat(n_rows)
