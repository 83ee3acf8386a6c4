"""Row deduplication across all columns.

Missing values compare equal, 0.0 equals -0.0 and strings are compared exactly.
Duplicates are partially aggregated before the shuffle, so a heavily duplicated row does not cause skew.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import (
    nan_to_null,
    quoted,
    replace_columns,
    text_columns,
)
from siftwell.reporting import observe_metrics

log = logging.getLogger(__name__)

# Unhashed strings are shorter than a digest, so they cannot collide with one.
_HASH_LONG_STRING_SQL = "IF(octet_length({0}) < 32, binary({0}), unhex(sha2({0}, 256)))"


def deduplicate_with_counts(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Return distinct rows with their occurrence counts, converting NaN to null."""
    return (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count(F.lit(1)).alias(count_column))
    )


def hash_long_strings(df: DataFrame) -> DataFrame:
    """Replace long strings with SHA-256 digests. Duplicates and nulls are preserved and become cheaper to count."""
    return replace_columns(
        df,
        {name: _HASH_LONG_STRING_SQL.format(quoted(name)) for name in text_columns(df)},
    )


def drop_duplicates(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Apply :func:`deduplicate_with_counts` and log the number of removed rows after an action runs."""

    def log_removed(n_distinct: int, n_total: int | None) -> None:
        n_removed = (n_total or 0) - n_distinct
        log.info(
            "%d of %d rows (%.2f%%) were copies and were removed",
            n_removed,
            n_total or 0,
            100 * n_removed / (n_total or 1),
        )

    return observe_metrics(
        deduplicate_with_counts(df, count_column),
        log,
        log_removed,
        F.count(F.lit(1)),
        F.sum(quoted(count_column)),
    )
