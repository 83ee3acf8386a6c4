"""Queries that report the performance of deployed models and past experiments from their logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators import metrics
from siftwell.queries.tables import split_into_two_batches
from siftwell.scratch import create_scratch_dir
from siftwell.sources import experiments
from siftwell.sources.tables import read_table

_PER_MODEL = ("model_name",)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each deployed classifier and flag the best one."""
    scores = metrics.accuracy(
        read_table(spark, data_dir, "class_predictions"), _PER_MODEL
    )
    return metrics.mark_best(scores, _PER_MODEL, "accuracy")


def ab_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a statistically significant accuracy difference between two classifiers sharing a task (name prefix)."""
    predictions = (
        read_table(spark, data_dir, "class_predictions")
        .dropna(subset=["actual", "predicted"])
        .distinct()
    )
    return metrics.compare_accuracies(
        predictions, "model_name", F.substring_index("model_name", "_", 1)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each deployed classifier."""
    return metrics.classification_report(
        read_table(spark, data_dir, "class_predictions"), _PER_MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each deployed classifier."""
    return metrics.confusion_matrix(
        read_table(spark, data_dir, "class_predictions"), _PER_MODEL
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and R-squared for each deployed regressor."""
    return metrics.regression_metrics(
        read_table(spark, data_dir, "value_predictions"), _PER_MODEL
    )


def append_experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append runs to a new JSON log in two batches, oldest first, and return the flattened parameters and metrics."""
    experiment_log = experiments.ExperimentLog(
        spark, f"{create_scratch_dir(spark, 'experiments')}/log"
    )
    for batch_df in split_into_two_batches(
        read_table(spark, data_dir, "experiment_runs"), "entry_id"
    ):
        experiment_log.append(batch_df)
    return experiments.flatten_entries(experiment_log.read())


def best_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best run (highest accuracy or lowest MSE) and its model path."""
    return experiments.best_runs(read_table(spark, data_dir, "experiment_runs"))
