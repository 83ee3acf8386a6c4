"""Queries for validation, deduplication, missing value handling and outlier removal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import numeric_columns
from siftwell.operators import duplicates, missing, outliers, trimming, validation
from siftwell.plans import cleaning
from siftwell.plans.customers import NUMERIC_ATTRIBUTES
from siftwell.queries.tables import MEASURES
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table, write_table

VALIDATED_TABLES = (
    "purchases",
    "customer_profiles",
    "customer_updates",
    "value_predictions",
    "orders",
    "lineitem",
)


def validate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values and duplicate rows to resolve before processing ``VALIDATED_TABLES``."""
    return validation.validate_all(
        {name: read_table(spark, data_dir, name) for name in VALIDATED_TABLES}
    )


def validate_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate purchases, impute missing measures with medians, and return the saved table."""
    purchases = read_table(spark, data_dir, "purchases")
    return cleaning.validate_and_clean(
        purchases, create_scratch_dir(spark, "clean-purchases"), MEASURES
    ).rows


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct purchase record with its occurrence count."""
    return duplicates.drop_duplicates(read_table(spark, data_dir, "purchases"))


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop purchases with a missing value in any column."""
    return missing.handle_missing(read_table(spark, data_dir, "purchases"), "drop")


def fill_missing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing purchase measures with the column mean."""
    return missing.handle_missing(
        read_table(spark, data_dir, "purchases"), "mean", MEASURES
    )


def fill_missing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the activity table with the exact column median."""
    activity = read_table(spark, data_dir, "activity_wide")
    return missing.handle_missing(
        activity, "median", numeric_columns(activity, exclude=["customer_id"])
    )


def compare_missing_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of dropping rows, mean imputation and median imputation on customer attributes."""
    return missing.compare_strategies(
        read_table(spark, data_dir, "customer_profiles"), NUMERIC_ATTRIBUTES
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per activity column and detection method, to help choose a method before removing rows."""
    activity = read_table(spark, data_dir, "activity_wide")
    return outliers.outlier_counts(
        activity, numeric_columns(activity, exclude=["customer_id"])
    )


def detect_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase measure values outside their column's interquartile range (IQR) fences."""
    purchases = read_table(spark, data_dir, "purchases")
    return outliers.detect_outliers(
        purchases, ["purchase_id", "loaded_at"], MEASURES, "iqr"
    )


def detect_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity values more than three standard deviations from the column mean."""
    activity = read_table(spark, data_dir, "activity_wide")
    columns = numeric_columns(activity, exclude=["customer_id"])
    return outliers.detect_outliers(activity, ["customer_id"], columns, "zscore")


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop purchases whose amount or quantity is outside its IQR fences."""
    return outliers.remove_outliers(
        read_table(spark, data_dir, "purchases"), ["amount", "quantity"], "iqr"
    )


def remove_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers with any numeric attribute more than three standard deviations from its mean."""
    return outliers.remove_outliers(
        read_table(spark, data_dir, "customer_profiles"), NUMERIC_ATTRIBUTES, "zscore"
    )


def approx_remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop purchase amount outliers using single-pass approximate quartiles, included as ``q1`` and ``q3``."""
    amounts = read_table(spark, data_dir, "purchases").select(
        "purchase_id", "loaded_at", "amount"
    )
    iqr_rule = outliers.IqrRule.estimate(amounts, ["amount"])
    q1, q3 = (
        F.lit(quartile).cast("double") for quartile in iqr_rule.statistics["amount"]
    )
    return iqr_rule.remove_and_report(amounts).withColumns({"q1": q1, "q3": q3})


def remove_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim heavy-tailed amounts by z-score until convergence, save the remaining rows and return iteration history."""
    trim_result = trimming.trim_until_stable(
        read_table(spark, data_dir, "purchases"), "amount"
    )
    write_table(trim_result.rows, create_scratch_dir(spark, "trimmed-purchases"))
    return trim_result.history
