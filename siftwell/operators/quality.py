"""Data quality report: shape, missing values, duplicate rows, column statistics and column-level issues."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from siftwell.concurrency import run_concurrently
from siftwell.operators.categories import categorical_profile
from siftwell.operators.duplicates import deduplicate_with_counts, hash_long_strings
from siftwell.operators.statistics import column_summary, numeric_profile
from siftwell.operators.validation import OCCURRENCE_COUNT_COLUMN, count_check_failures
from siftwell.sources import files
from siftwell.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

REPORT_SCHEMA = "column_name string, metric string, number double, label string"


class _Metric(NamedTuple):
    """A report metric whose value, label and inclusion condition are SQL expressions over a column profile."""

    name: str
    number: str = "1"
    label: str = "NULL"
    shown: str = "true"


_NUMERIC_METRICS = (
    _Metric("mean", "mean"),
    _Metric("median", "median"),
    _Metric("std", "std"),
    _Metric("min", "min_value"),
    _Metric("max", "max_value"),
    _Metric("zeros", "zeros"),
    _Metric("negative_values", "negative_values"),
)
_NUMERIC_ISSUES = (
    _Metric("zero_variance", shown="n > 1 AND min_value = max_value"),
    _Metric("mostly_zeros", shown="2 * zeros > n_rows"),
)
_TEXT_METRICS = (
    _Metric("unique_values", "unique_values"),
    _Metric("most_frequent", "most_frequent_count", label="most_frequent"),
    _Metric("least_frequent", "least_frequent_count", label="least_frequent"),
)
_TEXT_ISSUES = (
    _Metric("all_unique", shown="n_rows > 0 AND unique_values = n_rows"),
    _Metric("single_value", shown="unique_values = 1"),
)
ISSUES = tuple(issue.name for issue in _NUMERIC_ISSUES + _TEXT_ISSUES)


def quality_issues(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``issue`` for columns that are constant, mostly zero or likely identifiers."""
    numeric_df = _unpivot_metrics(column_summary(df), _NUMERIC_ISSUES)
    text_df = _unpivot_metrics(categorical_profile(df), _TEXT_ISSUES)
    return numeric_df.unionByName(text_df).selectExpr("column_name", "metric AS issue")


def quality_report(df: DataFrame, output_path: str | None = None) -> DataFrame:
    """Return one ``number`` per ``column_name`` and ``metric``. Table-level metrics use the column name ``*``.

    ``label`` holds the value for ``most_frequent`` and ``least_frequent``. Each of the ``ISSUES`` is included only
    when detected, with ``number`` set to 1. If ``output_path`` is given, the report (at most a dozen rows per column)
    is computed eagerly and also written there as a single JSON document.
    """
    section_builders = (_completeness_section, _numeric_section, _text_section)
    if output_path is None:
        return reduce(
            DataFrame.unionByName, (builder(df) for builder in section_builders)
        )
    spark = df.sparkSession
    tasks = [
        partial(lambda builder: builder(df).collect(), builder)
        for builder in section_builders
    ]
    report_rows = list(chain.from_iterable(run_concurrently(spark, tasks)))
    files.write_json(spark, output_path, _build_report_dict(df, report_rows))
    log.info("Wrote the quality report to %s", output_path)
    return create_small_dataframe(spark, report_rows, REPORT_SCHEMA)


def _completeness_section(df: DataFrame) -> DataFrame:
    percentage = "try_divide(100 * n, n_rows)"
    is_table_check = "issue = 'duplicate_rows'"
    is_column_check = "issue = 'missing_values'"
    metrics = (
        _Metric("rows", "n_rows", shown=is_table_check),
        _Metric("columns", str(len(df.columns)), shown=is_table_check),
        _Metric("duplicate_rows", "n", shown=is_table_check),
        _Metric("duplicate_percentage", percentage, shown=is_table_check),
        _Metric("missing", "n", shown=is_column_check),
        _Metric("missing_percentage", percentage, shown=is_column_check),
    )
    return _unpivot_metrics(
        count_check_failures(
            deduplicate_with_counts(hash_long_strings(df), OCCURRENCE_COUNT_COLUMN)
        ),
        metrics,
    )


def _numeric_section(df: DataFrame) -> DataFrame:
    return _unpivot_metrics(numeric_profile(df), _NUMERIC_METRICS + _NUMERIC_ISSUES)


def _text_section(df: DataFrame) -> DataFrame:
    return _unpivot_metrics(categorical_profile(df), _TEXT_METRICS + _TEXT_ISSUES)


def _unpivot_metrics(profile_df: DataFrame, metrics: Sequence[_Metric]) -> DataFrame:
    """Unpivot a profile from one row per column to one row per column and metric."""
    stack_args = ", ".join(
        f"'{metric.name}', double({metric.number}), string({metric.label}), {metric.shown}"
        for metric in metrics
    )
    long_df = profile_df.selectExpr(
        "column_name",
        f"stack({len(metrics)}, {stack_args}) AS (metric, number, label, shown)",
    )
    return long_df.filter("shown").drop("shown")


def _build_report_dict(df: DataFrame, report_rows: Sequence[Row]) -> dict:
    """Convert report rows to a dict nested by column, including each column's data type."""
    table_metrics, issues = {}, []
    column_metrics = {name: {"type": data_type} for name, data_type in df.dtypes}
    for name, metric, number, label in report_rows:
        if metric in ISSUES:
            issues.append({"column": name, "issue": metric})
        else:
            column_metrics.get(name, table_metrics)[metric] = (
                number if label is None else {"value": label, "count": number}
            )
    return {"table": table_metrics, "columns": column_metrics, "issues": issues}
