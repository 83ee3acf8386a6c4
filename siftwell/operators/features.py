"""Row-level feature engineering: date parts and rule-based flags."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import (
    column,
    double_sql,
    number_sql,
    require_choice,
    require_columns,
)
from siftwell.functions.dates import date_parts, parse_date, parse_date_as
from siftwell.reporting import observe_metrics

log = logging.getLogger(__name__)

# A high-value customer is strictly above all three thresholds.
HIGH_VALUE_THRESHOLDS = {"income": 55000, "spending_score": 60, "num_purchases": 15}


def _parse_date_column(df: DataFrame, date_column: str, pattern: str | None) -> Column:
    if df.schema[date_column].dataType.typeName() in (
        "date",
        "timestamp",
        "timestamp_ntz",
    ):
        return column(date_column).cast("timestamp_ntz")
    text = column(date_column).cast("string")
    return parse_date(text) if pattern is None else parse_date_as(text, pattern)


def is_unparsable_date(
    df: DataFrame, date_column: str = "date", pattern: str | None = None
) -> Column:
    """Return a predicate for non-null dates that cannot be parsed. Always false if the column is absent."""
    if date_column not in df.columns:
        return F.lit(False)
    return (
        column(date_column).isNotNull()
        & _parse_date_column(df, date_column, pattern).isNull()
    )


def report_unparsable_dates(
    df: DataFrame, date_column: str = "date", pattern: str | None = None
) -> DataFrame:
    """Return the data unchanged and log the number of unparsable dates after an action runs."""

    def log_unparsable(count: int) -> None:
        log.info("%d values of %s are not valid dates", count, date_column)

    return observe_metrics(
        df,
        log,
        log_unparsable,
        F.count_if(is_unparsable_date(df, date_column, pattern)),
    )


def add_date_features(
    df: DataFrame,
    date_column: str = "date",
    pattern: str | None = None,
    unparsable: str = "null",
) -> DataFrame:
    """Convert the date column to a timezone-naive timestamp and add ``year``, ``month`` and ``day_of_week``.

    Strings must match ``yyyy-MM-dd``, optionally with ``HH:mm:ss``, unless ``pattern`` is given. Unparsable dates
    produce nulls, or fail the job with ``unparsable="error"``. If the column is absent, ``df`` is returned unchanged.
    """
    require_choice("treatment of unparsable dates", unparsable, ("null", "error"))
    if date_column not in df.columns:
        return df
    timestamp = _parse_date_column(df, date_column, pattern)
    if unparsable == "error":
        parse_error = F.raise_error(
            F.concat(F.lit("Not a valid date: "), column(date_column).cast("string"))
        )
        timestamp = F.when(
            is_unparsable_date(df, date_column, pattern), parse_error
        ).otherwise(timestamp)
    return df.withColumn(date_column, timestamp).withColumns(
        date_parts(column(date_column))
    )


def add_threshold_flag(
    df: DataFrame, flag_column: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Add a flag that is 1 if every column is present and strictly above its threshold, and 0 otherwise."""
    require_columns(df, thresholds)
    condition = " AND ".join(
        f"{number_sql(name)} > {double_sql(threshold)}"
        for name, threshold in thresholds.items()
    )
    return df.withColumn(flag_column, F.expr(f"IF({condition}, 1, 0)"))


def flag_high_value(df: DataFrame) -> DataFrame:
    """Add the ``high_value_customer`` flag based on ``HIGH_VALUE_THRESHOLDS``."""
    return add_threshold_flag(df, "high_value_customer", HIGH_VALUE_THRESHOLDS)
