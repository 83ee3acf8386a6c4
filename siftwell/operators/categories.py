"""Frequency statistics for categorical columns. Values are compared exactly; missing values are not counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name, reindex_by_columns, unpivot_text
from siftwell.functions.columns import (
    existing_columns,
    aliased_exprs,
    require_columns,
    text_columns,
    nan_to_null_sql,
)
from siftwell.operators.ranking import with_row_index
from siftwell.scratch import checkpoint_with_metrics

# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _resolve_text_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return text_columns(df) if columns is None else existing_columns(df, columns)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per ``_position`` and ``_value``, including nulls, in one shuffle for all columns."""
    return (
        unpivot_text(df, columns)
        .groupBy("_position", "_value")
        .agg(*aliased_exprs(n="count(1)"))
    )


def categorical_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile each text column: ``n_rows``, exact ``unique_values``, and most and least frequent values with counts.

    The most and least frequent values are the first and last when ordered by count descending, then by code point.
    """
    columns = _resolve_text_columns(df, columns)
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(-F.col("n"), "_value", "n"))
    most_frequent = F.min(sort_key)
    least_frequent = F.max(sort_key)
    agg_exprs = (
        F.sum("n").alias("n_rows"),
        F.count("_value").alias("unique_values"),
        most_frequent["_value"].alias("most_frequent"),
        most_frequent["n"].alias("most_frequent_count"),
        least_frequent["_value"].alias("least_frequent"),
        least_frequent["n"].alias("least_frequent_count"),
    )
    return reindex_by_columns(
        count_values(df, columns).groupBy("_position").agg(*agg_exprs), columns
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's distinct values as strings, with their count ``n``, ``percentage`` and rank ``place``."""
    columns = _resolve_text_columns(df, columns)
    counts = count_values(df, columns).filter("_value IS NOT NULL")
    ranked = with_row_index(counts, ["_position", F.desc("n"), "_value"], "number")
    column_totals = ranked.groupBy("_position").agg(
        *aliased_exprs(first_number="min(number)", total="sum(n)")
    )
    return ranked.join(F.broadcast(column_totals), "_position").select(
        column_name(columns),
        *aliased_exprs(
            value="_value",
            n="n",
            percentage="100 * n / total",
            place="number - first_number + 1",
        ),
    )


def _column_value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    require_columns(df, [column])
    values = df.selectExpr(f"{nan_to_null_sql(df.schema[column])} AS {alias}").dropna()
    return values.groupBy(alias).agg(*aliased_exprs(n="count(1)"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of a column with their count ``n``, breaking ties by ascending value."""
    return (
        _column_value_counts(df, column, "value").orderBy(F.desc("n"), "value").limit(k)
    )


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Return the count ``n`` and ``percentage`` of each ``label`` in the target column, preserving its data type."""
    counts = _column_value_counts(df, target, "label")
    return counts.withColumn(
        "percentage", 100 * F.col("n") / counts.selectExpr("sum(n)").scalar()
    )


def approx_categorical_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = 10,
    count_error: float = 0.001,
) -> DataFrame:
    """Estimate the top ``k`` values and the distinct count of each column using fixed-size sketches.

    Raw values are not shuffled. The error in ``n_estimate`` is at most ``count_error`` times the exact ``n_present``.
    """
    columns = _resolve_text_columns(df, columns)
    # The error of a frequent-items sketch with m counters is at most 3.5/m of the total count.
    n_counters = max(round(4 / count_error), k)
    sketch_exprs = aliased_exprs(
        n_present="count(1)",
        unique_estimate=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(_value), {_DISTINCT_SKETCH_BITS}))",
        top=f"approx_top_k(_value, {k:d}, {n_counters})",
    )
    # A sketch returns only values whose counts exceed its error bound. If too few do, the rest are near-ties.
    has_too_few_values = F.size("top") < F.least(F.lit(k), "unique_estimate")
    summary, metrics = checkpoint_with_metrics(
        unpivot_text(df, columns).dropna().groupBy("_position").agg(*sketch_exprs),
        short_lists=F.collect_set(F.when(has_too_few_values, F.col("_position"))),
    )
    candidates = summary.select("_position", F.inline("top").alias("value", "n"))
    for position in metrics["short_lists"]:
        candidates = candidates.union(
            _sample_distinct_values(df, columns[position], k).select(
                F.lit(position), "value", F.lit(1)
            )
        )
    rank_window = Window.partitionBy("_position").orderBy(F.desc("n_estimate"), "value")
    return (
        candidates.groupBy("_position", "value")
        .agg(F.max("n").alias("n_estimate"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .join(F.broadcast(summary.drop("top")), "_position")
        .select(
            column_name(columns),
            "place",
            "value",
            "n_estimate",
            "n_present",
            "unique_estimate",
        )
    )


def _sample_distinct_values(df: DataFrame, name: str, min_values: int) -> DataFrame:
    """Sample distinct values of a high-cardinality column by taking the minimum in each of a few hash buckets."""
    bucket = F.pmod(F.xxhash64("_value"), F.lit(4 * min_values))
    return (
        unpivot_text(df, [name])
        .dropna()
        .groupBy(bucket)
        .agg(F.min("_value").alias("value"))
    )
