"""Streaming queries. Each processes all available input and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.plans.customers import NUMERIC_ATTRIBUTES, train_high_value_model
from siftwell.queries.tables import MEASURES
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table, table_path
from siftwell.streaming import deliveries, monitors, scoring
from siftwell.streaming.runner import read_table_stream


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer update stream by ``update_id``, regardless of how late duplicates arrive."""
    updates = read_table_stream(spark, table_path(data_dir, "customer_updates"))
    return deliveries.append_deduplicated(
        updates, ["update_id"], create_scratch_dir(spark, "updates")
    ).finish()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily counts of missing, zero and negative measures in the purchase stream."""
    purchases = read_table_stream(spark, table_path(data_dir, "purchases"))
    return monitors.track_daily_quality(
        purchases, "date", MEASURES, create_scratch_dir(spark, "daily-quality")
    ).finish()


def stream_running_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics of purchase amounts for each customer."""
    purchases = read_table_stream(spark, table_path(data_dir, "purchases")).filter(
        "customer_id IS NOT NULL"
    )
    return monitors.track_statistics(
        purchases, ["customer_id"], "amount", create_scratch_dir(spark, "amounts")
    ).finish()


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the monthly accuracy of each deployed classifier from the prediction stream."""
    predictions = read_table_stream(spark, table_path(data_dir, "class_predictions"))
    return monitors.track_accuracy(
        predictions, ["model_name"], "scored_at", create_scratch_dir(spark, "accuracy")
    ).finish()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each attribute of an incoming update outside the IQR fences fitted on the profiles."""
    updates = read_table_stream(spark, table_path(data_dir, "customer_updates"))
    profiles = read_table(spark, data_dir, "customer_profiles")
    output_dir = create_scratch_dir(spark, "alerts")
    job = monitors.alert_on_outliers(
        updates, profiles, NUMERIC_ATTRIBUTES, ["update_id", "customer_id"], output_dir
    )
    return job.finish().select(
        "update_id", "column_name", "customer_id", "value", "lower_fence", "upper_fence"
    )


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the update stream with the high-value model, keeping the prediction for each customer's latest update."""
    model_path = create_scratch_dir(spark, "model")
    output_dir = create_scratch_dir(spark, "scores")
    train_high_value_model(read_table(spark, data_dir, "customer_profiles"), model_path)
    updates = read_table_stream(spark, table_path(data_dir, "customer_updates"))
    job = scoring.keep_latest_scores(
        updates, model_path, ["customer_id"], ["updated_at", "update_id"], output_dir
    )
    return job.finish().select("customer_id", "update_id", "updated_at", "predicted")
