"""Near-duplicate detection using an exact Jaccard join on word shingles, with prefix filtering (Xiao et al., 2008).

When all sets use the same global order, rarest shingle first, two similar sets must share a shingle in their prefixes.

1. Use corpus-wide shingle statistics to prune documents with only unique prefix shingles. Deduplicate identical sets.
2. Sort the shingles of the remaining sets by frequency across those sets, and join on the prefix shingles.
3. Prune most pairs inside the join with length, positional and suffix filters. Verify each remaining pair once.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column
from siftwell.llm.components import connected_components
from siftwell.llm.shingles import compute_shingle_stats, shingle_sets
from siftwell.llm.stored import (
    MaterializedTable,
    join_materialized,
    materialize,
    semi_join_ids,
    anti_join_ids,
)
from siftwell.llm.texts import select_id_and_text

# The suffix filter splits every suffix into the same 512 buckets and stores one bit per bucket: the parity of its size.
_SUFFIX_WORDS = [f"suffix_{index}" for index in range(8)]
_ENTRY = ["position", "set_id", "size", *_SUFFIX_WORDS]
_SETS_PER_BATCH = 256


@dataclass(frozen=True)
class JaccardJoin:
    """The shingle sets of a corpus, indexed for a similarity self-join.

    Null, empty or blank text has an empty set and no links. Duplicate rows are treated like any identical texts.
    A row with a null id creates no links: it inherits the result of a row with the same set, or gets null.
    """

    threshold: Fraction
    census: DataFrame
    classes: MaterializedTable
    sets: MaterializedTable
    prefixes: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Build the prefix index for linking documents whose shingle Jaccard similarity is at least ``threshold``."""
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = select_id_and_text(docs, id_column, text_column)
        may_link = (F.col("n_shingles") > 0) & (
            F.col("n_private") < _prefix_length("n_shingles", exact_threshold)
        )
        shingle_stats = materialize(
            compute_shingle_stats(texts, words).withColumn("may_link", may_link)
        ).table
        by_set = shingle_stats.filter("may_link").groupBy("fingerprint")
        distinct_sets = materialize(
            by_set.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n_docs"))
        )
        representatives = materialize(distinct_sets.table.select("set_id").dropna())
        sets = _order_shingles_by_frequency(
            shingle_sets(semi_join_ids(texts, "doc_id", representatives), words),
            exact_threshold,
        )
        return cls(
            exact_threshold,
            shingle_stats,
            distinct_sets,
            sets,
            materialize(_prefix_entries(sets.table)).table,
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with the same non-empty set) per row."""
        return self._per_document(self.classes, "set_id")

    def links(self) -> DataFrame:
        """Return all links between distinct sets: ``set_id``, the larger ``other_id``, and ``jaccard`` similarity.

        A cluster of near-duplicates produces a link for every pair; :meth:`components` avoids computing most of them.
        """
        return self._verified(
            self._candidates(
                self.prefixes, materialize(_with_other_prefix(self.prefixes))
            )
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) per row.

        Each set is first compared with one leader per prefix shingle, which connects near-duplicate clusters in linear
        time. A second pass checks all pairs not yet connected, so no link that could change a component is missed.
        """
        min_entry = F.min(F.struct(*_ENTRY)).alias("first")
        by_shingle = self.prefixes.groupBy("shingle").agg(
            min_entry, F.count("*").alias("n")
        )
        leaders = materialize(
            _with_other_prefix(
                by_shingle.filter("n > 1").select("shingle", "n", "first.*")
            )
        )
        leader_pairs = self._candidates(self.prefixes, leaders, count="other_n")
        components = connected_components(self._verified(leader_pairs).drop("jaccard"))
        remaining_pairs = self._candidates_across(
            materialize(components.toDF("set_id", "component")), leader_pairs
        )
        if remaining_pairs.n_rows:
            components = connected_components(
                components.union(self._verified(remaining_pairs).drop("jaccard"))
            )
        labelled = self.classes.table.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        labels = labelled.select(
            "fingerprint",
            "n_docs",
            F.coalesce("component", "set_id").alias("component_id"),
        )
        return self._per_document(materialize(labels), "component_id")

    def _per_document(
        self, set_labels: MaterializedTable, label_column: str
    ) -> DataFrame:
        singletons = self.census.filter("NOT may_link").select(
            "doc_id", "n_shingles", F.col("doc_id").alias(label_column)
        )
        labelled = join_materialized(
            self.census.filter("may_link"),
            set_labels,
            ["fingerprint"],
            spread_by=["doc_id"],
            count="n_docs",
        )
        return singletons.union(labelled.select("doc_id", "n_shingles", label_column))

    def _candidates_across(
        self, components: MaterializedTable, checked_pairs: MaterializedTable
    ) -> MaterializedTable:
        """Return unchecked cross-component candidates. One side is always outside its shingle's largest component."""
        labelled = join_materialized(self.prefixes, components, ["set_id"], "left")
        entries = labelled.withColumn("component", F.coalesce("component", "set_id"))
        by_shingle = entries.groupBy("shingle", "component").count().groupBy("shingle")
        largest = F.max(F.struct("count", "component"))
        shingle_counts = by_shingle.agg(
            largest.alias("largest"), F.sum("count").alias("n")
        )
        cross_component_shingles = materialize(
            shingle_counts.filter("largest.count < n").select(
                "shingle", "n", F.expr("largest.component AS main")
            )
        )
        entries = materialize(
            join_materialized(
                entries,
                cross_component_shingles,
                ["shingle"],
                spread_by=["set_id"],
                count="n",
            )
        ).table
        minority_entries = materialize(
            _with_other_prefix(entries.filter("component != main").drop("main", "n"))
        )
        pairs = self._candidates(
            entries, minority_entries, condition="component != other_component"
        )
        return (
            materialize(
                join_materialized(
                    pairs.table, checked_pairs, pairs.table.columns, "left_anti"
                )
            )
            if pairs.n_rows
            else pairs
        )

    def _candidates(
        self,
        entries: DataFrame,
        other_entries: MaterializedTable,
        count: str | None = None,
        condition: str = "set_id != other_set_id",
    ) -> MaterializedTable:
        """Return the distinct pairs that share a prefix shingle and pass the length, positional and suffix filters.

        Each filter is a lower bound on the size of the symmetric difference, assuming the join shingle is the pair's
        first common one. A similar pair may be rejected at a later shingle, but is still found at the first.
        """
        size = F.col("size")
        other_size = F.col("other_size")
        position = F.col("position")
        other_position = F.col("other_position")
        length_bound = F.abs(size - other_size)
        position_bound = (
            position
            + other_position
            + F.abs((size - position) - (other_size - other_position))
        )
        parity_mismatches = sum(
            F.expr(f"bit_count({word} ^ other_{word})") for word in _SUFFIX_WORDS
        )
        suffix_bound = position + other_position + parity_mismatches
        passes_filters = (
            F.expr(condition)
            & self._allows(length_bound)
            & self._allows(position_bound)
            & self._allows(suffix_bound)
        )
        matches = join_materialized(
            entries, other_entries, ["shingle"], spread_by=["set_id"], count=count
        ).filter(passes_filters)
        ids = ["set_id", "other_set_id"]
        return materialize(
            matches.select(
                F.least(*ids).alias("set_id"), F.greatest(*ids).alias("other_id")
            ).distinct()
        )

    def _verified(self, pairs: MaterializedTable) -> DataFrame:
        swapped = pairs.table.toDF("first", "set_id")
        with_other_set = join_materialized(
            swapped, self.sets, ["set_id"], spread_by=["first"]
        ).selectExpr(
            "first AS set_id",
            "set_id AS other_id",
            "size AS other_size",
            "shared AS other_shared",
        )
        with_both_sets = join_materialized(
            materialize(with_other_set).table,
            self.sets,
            ["set_id"],
            spread_by=["other_id"],
        )
        intersection_size = F.size(F.array_intersect("shared", "other_shared"))
        overlaps = materialize(
            with_both_sets.select(
                "set_id",
                "other_id",
                "size",
                "other_size",
                intersection_size.alias("common"),
            )
        ).table
        similar_pairs = overlaps.filter(
            self._allows(F.expr("size + other_size - 2 * common"))
        )
        return similar_pairs.selectExpr(
            "set_id", "other_id", "common / (size + other_size - common) AS jaccard"
        )

    def _allows(self, difference_size: Column) -> Column:
        """Check whether a symmetric difference of this size meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference_size * (denominator + numerator) <= (
            F.col("size") + F.col("other_size")
        ) * (denominator - numerator)


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each connected component.

    All rows with a null id are kept. Rows that share an id count as versions of one document; at most one is kept.
    """
    components = JaccardJoin.prepare(
        docs, words, threshold, id_column, text_column
    ).components()
    by_id = (
        components.dropna()
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("first"), F.count("*").alias("n"))
    )
    duplicates = materialize(
        by_id.filter("doc_id != first OR n > 1"),
        repeated=F.count_if(F.col("doc_id") == F.col("first")),
    )
    deduplicated = anti_join_ids(docs, id_column, duplicates)
    if not duplicates.totals["repeated"]:
        return deduplicated
    doc_versions = semi_join_ids(
        docs, id_column, materialize(duplicates.table.filter("doc_id = first"))
    )
    rows = doc_versions.select(
        column(id_column).alias("id"),
        column(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    return deduplicated.union(
        rows.groupBy("id")
        .agg(F.max_by("row", F.struct("text")).alias("row"))
        .select("row.*")
    )


def _prefix_length(size_column: str, threshold: Fraction) -> Column:
    """Return a set's prefix length: the maximum number of its shingles that a similar set can lack, plus one."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"{size_column} * {denominator - numerator} DIV {denominator} + 1")


def _order_shingles_by_frequency(
    sets: DataFrame, threshold: Fraction
) -> MaterializedTable:
    """Return ``set_id``, ``size`` and the ``shared`` shingles, rarest first; the first ``n_prefix`` are in the prefix.

    Shingles unique to one set sort first and can never match, so only their count is kept.
    """
    postings = materialize(sets).table.select(
        F.col("doc_id").alias("set_id"),
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    shared_postings = join_materialized(
        postings, frequencies, ["shingle"], spread_by=["set_id"], count="count"
    )
    sorted_shingles = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    )
    sorted_sets = shared_postings.groupBy("set_id").agg(
        F.max("size").alias("size"), sorted_shingles.alias("shared")
    )
    n_prefix = _prefix_length("size", threshold) - (F.col("size") - F.size("shared"))
    return materialize(
        sorted_sets.withColumn("n_prefix", n_prefix).filter("n_prefix > 0")
    )


def _prefix_entries(sets: DataFrame) -> DataFrame:
    """Return one row per shared prefix shingle of each set, with its position and the parity bitmap of its suffix."""

    def build_entries(
        set_id: int, size: int, shared: np.ndarray, n_prefix: int
    ) -> np.ndarray:
        word_indices = (shared >> 6) % len(_SUFFIX_WORDS)
        bit_masks = np.int64(1) << (shared & 63)
        # Column i toggles the bucket bit of shingle i; the last column combines all shingles after the prefix.
        toggles = np.zeros((len(_SUFFIX_WORDS), n_prefix + 1), np.int64)
        np.bitwise_xor.at(
            toggles,
            (word_indices, np.minimum(np.arange(len(shared)), n_prefix)),
            bit_masks,
        )
        suffix_bitmaps = np.bitwise_xor.accumulate(toggles[:, :0:-1], axis=1)[:, ::-1]
        positions = size - len(shared) + np.arange(n_prefix)
        return np.vstack(
            [
                shared[:n_prefix],
                positions,
                np.full(n_prefix, set_id),
                np.full(n_prefix, size),
                suffix_bitmaps,
            ]
        )

    def iter_entry_batches(batches):
        for batch in batches:
            for offset in range(0, batch.num_rows, _SETS_PER_BATCH):
                fields = (
                    field.to_numpy(zero_copy_only=False)
                    for field in batch.slice(offset, _SETS_PER_BATCH).columns
                )
                yield pa.record_batch(
                    list(np.hstack(list(map(build_entries, *fields)))),
                    names=["shingle", *_ENTRY],
                )

    schema = ", ".join(f"{name} bigint" for name in ["shingle", *_ENTRY])
    return sets.select("set_id", "size", "shared", "n_prefix").mapInArrow(
        iter_entry_batches, schema
    )


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {name: f"other_{name}" for name in entries.columns if name != "shingle"}
    )
