"""Exact per-group statistics that tolerate heavily skewed group sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import number_sql, quoted, require_columns
from siftwell.functions.moments import moments
from siftwell.operators.lookup import LookupTable, null_safe_join
from siftwell.operators.outliers import IQR_FACTOR
from siftwell.operators.quantiles import QUARTILES
from siftwell.scratch import checkpoint

MAX_WINDOW_ROWS = 200_000

# Small groups often have a value exactly on an IQR fence; this tolerance absorbs floating-point rounding error.
_FENCE_MARGIN = 1e-9


def statistics_by_group(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``mean``, ``std``, exact quartiles and ``n_outliers`` of a column per group.

    Group sizes are computed first. Groups of at most ``max_window_rows`` rows are sorted in a window, in one shuffle.
    Larger groups are aggregated to value counts and range-partitioned, so no task processes an entire group.
    """
    require_columns(df, [*by, measure])
    keys = [quoted(name) for name in by]
    values = df.selectExpr(*keys, f"{number_sql(measure)} AS _value")
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = LookupTable.measure(
        group_sizes.filter(F.col("_size") > max_window_rows).drop("_size")
    )
    if large_groups.n_rows:
        small_group_stats = _small_group_statistics(
            null_safe_join(values, large_groups.side, by, "anti"), by
        )
        stats = small_group_stats.unionByName(
            _large_group_statistics(
                null_safe_join(values, large_groups.side, by, "semi"), by
            )
        )
    else:
        stats = _small_group_statistics(values, by)
    return stats.selectExpr(
        *keys,
        "n_rows",
        "n_rows - n AS n_missing",
        "mean",
        "std",
        *QUARTILES,
        "n_outliers",
    )


def _small_group_statistics(values: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [quoted(name) for name in by]
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_value"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values.withColumns(
            {
                "_through": F.row_number().over(rank_window),
                "_size": F.count("_value").over(group_window),
            }
        )
        .select("*", *_quartiles(lambda value: F.min(value).over(group_window)))
        .groupBy(*keys, *QUARTILES)
        .agg(*moments(), F.count_if(_is_outlier()).alias("n_outliers"))
    )


def _large_group_statistics(values: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [quoted(name) for name in by]
    counts = (
        values.dropna(subset="_value")
        .groupBy(*keys, "_value")
        .agg(F.count("*").alias("_copies"))
    )
    counts = checkpoint(
        counts.repartitionByRange(*keys, "_value").withColumn(
            "_range", F.spark_partition_id()
        )
    )

    # Windows that span an entire group contain only one row per range partition.
    group_window = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_copies").alias("_in_range"))
    ranges = ranges.withColumns(
        {
            "_size": F.sum("_in_range").over(group_window),
            "_before": F.sum("_in_range").over(group_window.orderBy("_range"))
            - F.col("_in_range"),
        }
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy("_value")
    quartiles = (
        null_safe_join(counts, ranges, [*by, "_range"])
        .withColumn("_through", F.col("_before") + F.sum("_copies").over(range_window))
        .groupBy(*keys)
        .agg(*_quartiles(F.min))
    )
    # Replicate the quartiles for each range partition so that this join also avoids hot keys.
    outliers = (
        null_safe_join(counts, null_safe_join(ranges, quartiles, by), [*by, "_range"])
        .groupBy(*keys, *QUARTILES)
        .agg(F.sum(F.when(_is_outlier(), F.col("_copies"))).alias("n_outliers"))
    )
    return null_safe_join(
        values.groupBy(*keys).agg(*moments()), outliers, by, "left"
    ).fillna(0, "n_outliers")


def _quartiles(group_min: Callable[[Column], Column]) -> list[Column]:
    """Interpolate quartiles of ``_value`` from the cumulative count ``_through`` and non-null group size ``_size``."""

    def value_at(rank: Column) -> Column:
        return group_min(F.when(F.col("_through") > rank, F.col("_value")))

    quartiles = []
    for name, probability in QUARTILES.items():
        fractional_rank = probability * (F.col("_size") - 1)
        lower = value_at(F.floor(fractional_rank))
        upper = value_at(F.ceil(fractional_rank))
        quartiles.append(
            (lower + (upper - lower) * group_min(fractional_rank % 1)).alias(name)
        )
    return quartiles


def _is_outlier() -> Column:
    q1, q3 = F.col("q1"), F.col("q3")
    scaled_iqr = IQR_FACTOR * (q3 - q1)
    return ~F.col("_value").between(
        q1 - scaled_iqr - _FENCE_MARGIN, q3 + scaled_iqr + _FENCE_MARGIN
    )
