"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions only.

A source's target, in words, is first met with whole copies of all its documents. The rest is one sample without
replacement, with inclusion probabilities in proportion to size; documents whose probability reaches 1 are certain.
The others are ranked by their random odds divided by their inclusion odds, and taken in that order up to a fixed size.

No source is ever sorted as a whole. Its ranks are summed in about as many buckets as the square root of its number
of documents, and only the bucket in which the sample ends is put in order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_choice, require_columns
from siftwell.functions.draws import DEFAULT_SEED, uniform
from siftwell.llm.stored import MaterializedTable, join_materialized, materialize
from siftwell.llm.texts import text_or_empty, word_count
from siftwell.operators.ranking import with_row_index

SAMPLE_UNITS = ("words", "documents")


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, get the weights in turn, repeating."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    numbered = with_row_index(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class TrainingMix:
    """How often each document of a corpus goes into a mix. Equal tables and seeds give equal mixes.

    A null source is a source like any other, and one without a positive weight gives nothing. A null or blank text
    has size 0 and gets only its source's whole copies. Rows equal in id, source and size are taken equally often.
    """

    rows: DataFrame
    sizes: DataFrame
    sources: MaterializedTable
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        total_share: float = 1.0,
        max_copies: int = 2,
        sample_unit: str = "words",
        seed: int = DEFAULT_SEED,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> Self:
        """Share ``total_share`` times the corpus's words among the sources by ``weights`` (``source``, ``weight``).

        No target exceeds ``max_copies`` times its source; the excess goes to the other sources by weight. With
        ``sample_unit="words"`` a source misses its target by half a document at most. With ``"documents"`` a sample
        has as many documents as its probabilities add up to, and meets the target on average.
        """
        require_choice("sample unit", sample_unit, SAMPLE_UNITS)
        require_columns(docs, [id_column, text_column, source_column])
        if total_share < 0 or max_copies < 1:
            raise ValueError(
                "total_share cannot be negative, and max_copies must be at least 1"
            )
        rows = docs.select(
            F.struct("*").alias("row"),
            column(id_column).alias("doc_id"),
            _source_key(column(source_column)),
            word_count(text_or_empty(text_column)).alias("size"),
        )
        sizes = materialize(rows.drop("row"), words=F.sum("size"))
        histogram = materialize(sizes.table.groupBy("source_key", "size").count()).table
        targets = _allocate_source_targets(
            histogram, weights, total_share * (sizes.totals["words"] or 0), max_copies
        )
        sources = _with_inclusion_rates(targets, histogram)
        return cls(
            rows,
            sizes.table,
            _with_sample_cutoffs(
                sources, _with_pareto_rank(sizes.table, sources, seed), sample_unit
            ),
            seed,
        )

    def counts(self) -> DataFrame:
        """For each row: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and its ``copies``."""
        return self._with_copies(self.sizes).select(
            "doc_id", "size", "source_size", "target", "copies"
        )

    def documents(self, copy_column: str = "copy") -> DataFrame:
        """The mix: each row as often as it is taken, numbered from 1 in ``copy_column``, which replaces a namesake."""
        taken = self._with_copies(self.rows).filter("copies > 0")
        numbered = taken.select(
            "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
        )
        names = [
            name
            for name in self.rows.schema["row"].dataType.names
            if name.lower() != copy_column.lower()
        ]
        return numbered.select(
            *(F.col("row")[name].alias(name) for name in names),
            F.col("copy").alias(copy_column)
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        sampled = F.expr(
            "chance >= 1 OR bucket < last_bucket OR bucket = last_bucket AND place <= last_place"
        )
        copies = F.col("whole_copies") + F.when(sampled, 1).otherwise(0)
        return _with_pareto_rank(rows, self.sources, self.seed).withColumn(
            "copies", copies
        )


def _source_key(source: Column) -> Column:
    return F.coalesce(
        F.concat(F.lit("named "), source.cast("string")), F.lit("null")
    ).alias("source_key")


def _water_filling_level(vessels: DataFrame) -> DataFrame:
    """Per ``pool``, the ``level`` at which the sum of ``least(room, level * weight)`` reaches its ``budget``.

    Supposing any number of vessels full, in the order in which they fill, gives a level; the highest is the true one.
    """
    in_order = Window.partitionBy("pool").orderBy(
        F.col("room") / F.col("weight"), "weight"
    )
    full = F.coalesce(
        F.sum("room").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    reverse_order = Window.partitionBy("pool").orderBy(
        (F.col("room") / F.col("weight")).desc(), F.desc("weight")
    )
    filling = F.sum("weight").over(reverse_order)
    levels = vessels.filter("weight > 0").select(
        "pool", ((F.col("budget") - full) / filling).alias("level")
    )
    return levels.groupBy("pool").agg(F.max("level").alias("level"))


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    totals = histogram.groupBy("source_key").agg(
        F.expr("sum(size * count) AS source_size"), F.expr("sum(count) AS n")
    )
    given = weights.groupBy(_source_key(F.col("source"))).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        totals.join(given.filter("weight > 0"), "source_key", "left").fillna(
            {"weight": 0}
        )
    ).table
    room = F.col("source_size") * max_copies
    # Sources of one size and weight fill together, and n words allow no more than sqrt(2 n) + 1 different sizes.
    kinds = sources.groupBy("source_size", "weight").count()
    vessels = kinds.select(
        F.lit(0).alias("pool"),
        F.lit(float(budget)).alias("budget"),
        (room * F.col("count")).alias("room"),
        F.expr("weight * count AS weight"),
    )
    level = _water_filling_level(vessels).agg(F.max("level")).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(room.cast("double"), F.col("weight") * level)
    ).drop("weight")


def _with_inclusion_rates(
    targets: DataFrame, histogram: DataFrame
) -> MaterializedTable:
    """Add ``whole_copies``, and the ``level`` that turns a document's size into its chance of one more copy."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = targets.withColumn("whole_copies", whole)
    vessels = histogram.join(sources, "source_key").selectExpr(
        "source_key AS pool",
        "target - whole_copies * source_size AS budget",
        "size * count AS room",
        "double(size) * size * count AS weight",
    )
    return materialize(
        sources.join(
            _water_filling_level(vessels).toDF("source_key", "level"),
            "source_key",
            "left",
        )
    )


def _with_pareto_rank(
    rows: DataFrame, sources: MaterializedTable, seed: int
) -> DataFrame:
    """Add each row's ``chance``, and its ``place`` and ``bucket`` in the Pareto order; no bucket if it is decided."""
    rated = join_materialized(
        rows, sources, ["source_key"], spread_by=["doc_id"], count="n"
    )
    chance = F.least(F.coalesce(F.col("size") * F.col("level"), F.lit(0.0)), F.lit(1.0))
    random = uniform(["doc_id", "size"], seed, "mix")
    log_ratio = F.when(
        (chance > 0) & (chance < 1),
        F.log(random / (1 - random)) - F.log(chance / (1 - chance)),
    )
    place = F.struct(log_ratio.alias("log_ratio"), "doc_id", "size")
    return rated.withColumns(
        {"chance": chance, "place": place, "bucket": F.floor(log_ratio * F.sqrt("n"))}
    )


def _with_sample_cutoffs(
    sources: MaterializedTable, ranked: DataFrame, sample_unit: str
) -> MaterializedTable:
    """Add where each source's sample ends: ``last_bucket``, and the ``last_place`` taken from it, if any."""
    cost = F.col("size") if sample_unit == "words" else F.lit(1)
    undecided = ranked.filter("bucket IS NOT NULL").withColumn("cost", cost)
    source = Window.partitionBy("source_key")
    sums = [
        F.expr("sum(cost) AS cost"),
        F.expr("sum(cost * CAST(chance AS DECIMAL(13, 12))) AS expected"),
    ]
    buckets = undecided.groupBy("source_key", "bucket").agg(*sums)
    spent = F.sum("cost").over(source.orderBy("bucket")) - F.col("cost")
    running = buckets.withColumns(
        {"quota": F.sum("expected").over(source), "spent": spent}
    )
    last = materialize(
        running.filter("spent < quota AND quota <= spent + cost").drop(
            "cost", "expected"
        )
    )

    key = ["source_key", "bucket"]
    places = (
        join_materialized(undecided, last, key)
        .groupBy(*key, "quota", "spent", "place")
        .agg(F.expr("sum(cost) AS cost"))
    )
    middle = (
        F.col("spent") + F.sum("cost").over(source.orderBy("place")) - F.col("cost") / 2
    )
    marked = places.withColumn(
        "taken", F.when(middle <= F.col("quota"), F.col("place"))
    )
    cuts = marked.groupBy("source_key").agg(
        F.max("bucket").alias("last_bucket"), F.max("taken").alias("last_place")
    )
    return materialize(sources.table.join(cuts, "source_key", "left"))
