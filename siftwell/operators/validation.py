"""Validation checks a table must pass before processing: no missing values and no duplicate rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name
from siftwell.functions.columns import aliased_exprs, quoted
from siftwell.operators.duplicates import deduplicate_with_counts, hash_long_strings

OCCURRENCE_COUNT_COLUMN = "_copies"


def count_check_failures(distinct_df: DataFrame) -> DataFrame:
    """Count failures for every check, even passing ones, from ``deduplicate_with_counts(df, OCCURRENCE_COUNT_COLUMN)``.

    ``n`` is how many of the table's ``n_rows`` have the ``issue``: ``missing_values`` per column, and
    ``duplicate_rows`` (occurrences after the first) under the column name ``*``.
    """
    columns = [name for name in distinct_df.columns if name != OCCURRENCE_COUNT_COLUMN]
    count_exprs = [
        f"sum({OCCURRENCE_COUNT_COLUMN} - 1)",
        *(
            f"sum(IF({quoted(name)} IS NULL, {OCCURRENCE_COUNT_COLUMN}, 0))"
            for name in columns
        ),
    ]
    return (
        distinct_df.selectExpr(
            f"sum({OCCURRENCE_COUNT_COLUMN}) AS n_rows",
            f"array({', '.join(count_exprs)}) AS counts",
        )
        .selectExpr("n_rows", "posexplode(counts) AS (_position, n)")
        .select(
            *aliased_exprs(
                issue="IF(_position = 0, 'duplicate_rows', 'missing_values')"
            ),
            column_name(["*", *columns]),
            *aliased_exprs(n="coalesce(n, 0)", n_rows="coalesce(n_rows, 0)"),
        )
    )


def failed_checks(distinct_df: DataFrame) -> DataFrame:
    """Return ``issue``, ``column_name`` and ``n`` per failed check. Input is as for :func:`count_check_failures`."""
    return count_check_failures(distinct_df).filter("n > 0").drop("n_rows")


def validate(df: DataFrame) -> DataFrame:
    """Return a table's failed checks (empty if it is valid), in a single scan and without shuffling long strings."""
    return failed_checks(
        deduplicate_with_counts(hash_long_strings(df), OCCURRENCE_COUNT_COLUMN)
    )


def validate_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate several tables, whose schemas may differ, and return their failed checks by ``table_name``."""
    reports = (
        validate(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)
