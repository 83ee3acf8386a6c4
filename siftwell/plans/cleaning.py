"""Validate a loaded table and write a cleaned copy."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from siftwell.concurrency import run_concurrently
from siftwell.operators.duplicates import deduplicate_with_counts
from siftwell.operators.missing import Imputer
from siftwell.operators.validation import OCCURRENCE_COUNT_COLUMN, failed_checks
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import require_not_input_path, write_table

log = logging.getLogger(__name__)


class CleaningResult(NamedTuple):
    """The cleaned output ``rows`` and the input's validation ``issues`` (empty if the input was valid)."""

    rows: DataFrame
    issues: list[Row]


def validate_and_clean(
    df: DataFrame, output_path: str, measures: Sequence[str] | None = None
) -> CleaningResult:
    """Deduplicate rows, then impute ``measures`` (default: all numeric columns) with the deduplicated data's medians.

    The table is shuffled once. Its distinct rows are materialised with their occurrence counts and reused for both
    validation and computing the medians.
    """
    spark = df.sparkSession
    require_not_input_path(df, output_path)
    counts_df = write_table(
        deduplicate_with_counts(df, OCCURRENCE_COUNT_COLUMN),
        create_scratch_dir(spark, "distinct"),
    )
    distinct_df = counts_df.drop(OCCURRENCE_COUNT_COLUMN)
    issues, imputer = run_concurrently(
        spark,
        [failed_checks(counts_df).collect, lambda: Imputer.fit(distinct_df, measures)],
    )
    log.info("Validation found %s", [tuple(issue) for issue in issues] or "no issues")
    return CleaningResult(
        write_table(imputer.transform(distinct_df), output_path), issues
    )
