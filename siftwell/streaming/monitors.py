"""Streaming monitors for daily data quality, running statistics, outliers and deployed model accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name, unpivot_numeric
from siftwell.functions.columns import column, number_sql, quoted
from siftwell.functions.dates import month_start, parse_date
from siftwell.functions.moments import moments
from siftwell.operators.metrics import accuracy
from siftwell.operators.outliers import IqrRule
from siftwell.sources import files
from siftwell.streaming.deliveries import deduplicate_stream
from siftwell.streaming.runner import StreamJob, append_stream, upsert_aggregates


def track_daily_quality(
    stream: DataFrame,
    date_column: str,
    columns: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Track missing, zero and negative counts per ``day`` and column. Rows without a valid date are ``undated``."""
    dated_df = stream.withColumn("_day", parse_date(column(date_column)).cast("date"))
    cells_df = unpivot_numeric(dated_df, columns, keep=["_day"])
    counts_df = cells_df.groupBy("_day", "_position").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_value").isNull()).alias("n_missing"),
        F.count_if(F.col("_value") == 0).alias("zeros"),
        F.count_if(F.col("_value") < 0).alias("negative_values"),
    )
    metrics_df = counts_df.select(
        F.coalesce(F.col("_day").cast("string"), F.lit("undated")).alias("day"),
        column_name(columns),
        "n_rows",
        "n_missing",
        (100 * F.col("n_missing") / F.col("n_rows")).alias("missing_percentage"),
        "zeros",
        "negative_values",
        (2 * F.col("zeros") > F.col("n_rows")).alias("mostly_zeros"),
    )
    return upsert_aggregates(metrics_df, ["day", "column_name"], folder, interval)


def track_statistics(
    stream: DataFrame,
    by: Sequence[str],
    measure: str,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Track summary statistics of a numeric column per group, using a small, constant-size state for each group."""
    stats_df = (
        stream.groupBy(*map(quoted, by)).agg(*moments(number_sql(measure))).drop("n")
    )
    return upsert_aggregates(stats_df, by, folder, interval)


def track_accuracy(
    stream: DataFrame,
    by: Sequence[str],
    time_column: str,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Track accuracy per group and calendar month from logged ``actual`` and ``predicted`` classes."""
    key = [*by, "month_start"]
    monthly_df = stream.withColumn("month_start", month_start(column(time_column)))
    return upsert_aggregates(accuracy(monthly_df, by=key), key, folder, interval)


def alert_on_outliers(
    stream: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Append one alert per ``key`` and column whose value is outside the IQR bounds of ``baseline``.

    The bounds are fitted and saved on the first run, then reused on restart even if the baseline has changed.
    Deduplication runs after detection, so only outliers are stored in state.
    """
    spark = stream.sparkSession
    bounds_path = f"{folder}/fences.json"
    if not files.exists(spark, bounds_path):
        files.write_json(spark, bounds_path, IqrRule.fit(baseline, columns).statistics)
    alerts = IqrRule(files.read_json(spark, bounds_path)).detect(stream, key)
    return append_stream(
        deduplicate_stream(alerts, [*key, "column_name"]), folder, interval
    )
