"""Data profiling queries: quality, missing values, statistics, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators import (
    categories,
    correlation,
    drift,
    groups,
    histograms,
    missing,
    profile,
    quality,
    statistics,
)
from siftwell.plans.customers import CHARTED_ATTRIBUTES, LABEL, NUMERIC_ATTRIBUTES
from siftwell.queries.tables import MEASURES, read_distinct_updates
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, missing values, duplicates, statistics and column issues for purchases; also save as JSON."""
    output_path = f"{create_scratch_dir(spark, 'quality')}/report.json"
    return quality.quality_report(read_table(spark, data_dir, "purchases"), output_path)


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-information activity columns: constant, mostly zero or all unique."""
    return quality.quality_issues(read_table(spark, data_dir, "activity_wide"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and uncompressed size of each purchase column, to estimate a job's data volume."""
    return profile.table_overview(read_table(spark, data_dir, "purchases"))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data for a four-panel customer chart: missing-value patterns and counts, histograms, top regions."""
    return profile.data_profile(read_table(spark, data_dir, "customer_profiles"))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing values in the activity table, per column and overall."""
    return missing.missing_summary(read_table(spark, data_dir, "activity_wide"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activity rows for each missing-value pattern."""
    return missing.missing_patterns(read_table(spark, data_dir, "activity_wide"))


def basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and row count for each purchase measure."""
    summary = statistics.column_summary(
        read_table(spark, data_dir, "purchases"), MEASURES
    )
    return summary.select("column_name", "mean", "std", "n_rows")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric activity column."""
    return statistics.numeric_profile(
        read_table(spark, data_dir, "activity_wide")
    ).select(
        "column_name",
        "mean",
        "median",
        "std",
        "min_value",
        "max_value",
        "zeros",
        "negative_values",
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the numeric purchase columns."""
    return statistics.describe(read_table(spark, data_dir, "purchases"))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric activity columns in one pass, with a quartile rank error of at most 0.1%."""
    return statistics.approx_describe(read_table(spark, data_dir, "activity_wide"))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most and least frequent values for each string column in the activity table."""
    return categories.categorical_profile(
        read_table(spark, data_dir, "activity_wide")
    ).drop("n_rows")


def approx_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and the ten most frequent values for high-cardinality purchase columns."""
    columns = ["customer_id", "date", "city", "channel", "note"]
    return categories.approx_categorical_profile(
        read_table(spark, data_dir, "purchases"), columns
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities and channels by purchase count."""
    return categories.value_counts(
        read_table(spark, data_dir, "purchases"), ["city", "channel"]
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the high-value customer label."""
    return categories.class_distribution(
        read_table(spark, data_dir, "customer_profiles"), LABEL
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each purchase measure."""
    return histograms.histograms(read_table(spark, data_dir, "purchases"), MEASURES)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of four customer attributes, grouped by the high-value label."""
    customers = read_table(spark, data_dir, "customer_profiles")
    return histograms.histograms(
        customers, CHARTED_ATTRIBUTES, by=[LABEL]
    ).withColumnRenamed(LABEL, "label")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric activity columns."""
    return correlation.correlation_matrix(read_table(spark, data_dir, "activity_wide"))


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly redundant activity columns: pairs with an absolute correlation of at least 0.8."""
    return correlation.high_correlations(read_table(spark, data_dir, "activity_wide"))


def statistics_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase amounts by customer, including exact quartiles and within-customer outlier counts."""
    purchases = read_table(spark, data_dir, "purchases").filter(
        "customer_id IS NOT NULL"
    )
    return groups.statistics_by_group(purchases, ["customer_id"], "amount")


def monthly_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in customer updates against the profiles used for model training."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return drift.compute_monthly_drift(
        profiles,
        read_distinct_updates(spark, data_dir),
        "updated_at",
        NUMERIC_ATTRIBUTES,
    )
