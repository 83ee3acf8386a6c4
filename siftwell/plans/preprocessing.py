"""Preprocess raw CSV data and write the result as CSV."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.columns import aliased_exprs, numeric_columns, require_columns
from siftwell.operators.features import add_date_features, is_unparsable_date
from siftwell.operators.missing import Imputer
from siftwell.operators.outliers import IqrRule
from siftwell.operators.scaling import Scaler
from siftwell.scratch import create_scratch_dir
from siftwell.sources import files
from siftwell.sources.csv_tables import stage_csv_as_parquet, read_typed_csv, write_csv
from siftwell.sources.exports import load_exports
from siftwell.sources.tables import write_table

log = logging.getLogger(__name__)


class PreprocessingResult(NamedTuple):
    """The output ``rows`` and the row counts of a preprocessing run."""

    rows: DataFrame
    n_loaded: int
    n_outliers: int
    n_unparsable_dates: int
    n_saved: int


def preprocess_csv(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    schema: str | StructType | None = None,
    exclude: Sequence[str] = (),
    outlier_columns: Sequence[str] | None = None,
    quarantine_path: str | None = None,
) -> PreprocessingResult:
    """Impute missing numeric values with medians, drop outliers, standardise, add date features and overwrite output.

    ``exclude`` lists numeric columns to leave unchanged, such as IDs or a target. Outliers are detected in
    ``outlier_columns``, which defaults to the first two non-excluded numeric columns. If ``schema`` is omitted, it is
    inferred. Malformed records and schema mismatches are written to ``quarantine_path``, which defaults to
    ``<processed_path>.quarantine``.

    The CSV is parsed once. The imputer, outlier rule and scaler are fitted in sequence, as each depends on the previous
    step, and each reads only the columns it needs.
    """
    files.require_disjoint_paths(spark, processed_path, [raw_path])
    files.require_safe_overwrite(spark, processed_path)
    quarantine_path = quarantine_path or f"{str(processed_path).rstrip('/')}.quarantine"
    files.require_disjoint_paths(spark, quarantine_path, [raw_path, processed_path])
    if schema is None:
        input_df = stage_csv_as_parquet(spark, raw_path, quarantine_path)
    else:
        records = load_exports(
            spark, raw_path, schema, create_scratch_dir(spark, "parsed")
        )
        write_table(records.bad, quarantine_path)
        input_df = records.good.drop("file_name")

    require_columns(input_df, exclude)
    measures = numeric_columns(input_df, exclude)
    imputed_df = Imputer.fit(input_df, measures, "median").transform(input_df)
    iqr_rule = IqrRule.fit(
        imputed_df, measures[:2] if outlier_columns is None else outlier_columns
    )
    scaler = Scaler.fit(iqr_rule.remove(imputed_df), measures, "standard")

    input_obs, date_obs = Observation(), Observation()
    filtered_df = iqr_rule.remove(
        imputed_df.observe(input_obs, *aliased_exprs(n="count(1)"))
    )
    filtered_df = filtered_df.observe(
        date_obs, F.count_if(is_unparsable_date(filtered_df)).alias("n")
    )
    processed_df = add_date_features(scaler.transform(filtered_df))
    n_saved = write_csv(processed_df, processed_path)
    counts = (
        input_obs.get["n"],
        input_obs.get["n"] - n_saved,
        date_obs.get["n"],
        n_saved,
    )
    log.info(
        "Of %d loaded rows %d were outliers; %d dates were unparsable; %d rows were saved",
        *counts,
    )
    return PreprocessingResult(
        read_typed_csv(spark, processed_path, processed_df.schema), *counts
    )
