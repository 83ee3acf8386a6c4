"""Customer table jobs: the high-value customer study, scoring model training and incremental upserts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from siftwell.concurrency import run_concurrently
from siftwell.functions.columns import nan_to_null
from siftwell.models.dataset import TrainingData, prepare_training_data
from siftwell.models.evaluation import Evaluation
from siftwell.models.forest import RandomForest
from siftwell.models.spark_ml import LogisticRegression
from siftwell.models.target import CLASSIFICATION
from siftwell.models.trained import TrainedModel
from siftwell.operators.categories import class_distribution
from siftwell.operators.correlation import high_correlations
from siftwell.operators.histograms import histograms
from siftwell.operators.profile import data_profile, table_overview
from siftwell.operators.quality import quality_report
from siftwell.operators.splitting import DEFAULT_TEST_SHARE
from siftwell.operators.statistics import describe
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.tables import format_table, write_table

log = logging.getLogger(__name__)

KEY, LABEL = "customer_id", "high_value_customer"
NUMERIC_ATTRIBUTES = (
    "age",
    "income",
    "spending_score",
    "years_as_customer",
    "num_purchases",
)
TEXT_ATTRIBUTES = ("region", "gender", "education")
CHARTED_ATTRIBUTES = ("age", "income", "spending_score", "num_purchases")

# Exploratory analyses run by the study, keyed by output table name.
_EXPLORATORY_ANALYSES = {
    "first_rows": lambda customers: customers.orderBy(KEY).limit(5),
    "overview": table_overview,
    "summary": describe,
    "quality": quality_report,
    "profile": data_profile,
    "labels": partial(class_distribution, target=LABEL),
    "correlations": partial(high_correlations, threshold=0.3),
    "histograms": partial(histograms, columns=CHARTED_ATTRIBUTES, by=[LABEL]),
}
_DISPLAYED_FINDINGS = (
    "first_rows",
    "overview",
    "summary",
    "labels",
    "correlations",
    "importances",
)


@dataclass(frozen=True)
class StudyResult:
    """The saved ``findings`` keyed by name, both models' ``predictions``, and their test set ``evaluations``."""

    findings: dict[str, DataFrame]
    predictions: DataFrame
    evaluations: dict[str, Evaluation]

    def render(self) -> str:
        """Format the small findings tables (a few rows per input column) and the evaluations as a text report."""
        sections = [
            f"# {name}\n{format_table(self.findings[name])}"
            for name in _DISPLAYED_FINDINGS
        ]
        return "\n\n".join(
            [
                *sections,
                *(
                    evaluation.render(name)
                    for name, evaluation in self.evaluations.items()
                ),
            ]
        )


def customer_training_data(customers: DataFrame, test_share: float = 0) -> TrainingData:
    """Prepare training data for high-value customer classification, with median imputation of numeric columns."""
    return prepare_training_data(
        customers,
        LABEL,
        [KEY],
        test_share=test_share,
        missing="median",
        problem=CLASSIFICATION,
    )


def study_high_value_customers(customers: DataFrame, folder: str) -> StudyResult:
    """Profile and quality-check the table; train and evaluate a random forest and a logistic regression model.

    Uses an 80/20 train/test split. Writes one table per finding, the ``predictions`` and the random forest (as
    ``model``) under ``folder``.
    """

    def run_analysis(name: str) -> DataFrame:
        return write_table(_EXPLORATORY_ANALYSES[name](customers), f"{folder}/{name}")

    tasks = [
        partial(_train_and_evaluate_models, customers, folder),
        *(partial(run_analysis, name) for name in _EXPLORATORY_ANALYSES),
    ]
    model_result, *analysis_dfs = run_concurrently(customers.sparkSession, tasks)
    findings = (
        dict(zip(_EXPLORATORY_ANALYSES, analysis_dfs, strict=True))
        | model_result.findings
    )
    study = StudyResult(findings, model_result.predictions, model_result.evaluations)
    if log.isEnabledFor(logging.INFO):
        log.info("%s", study.render())
    return study


def _train_and_evaluate_models(customers: DataFrame, folder: str) -> StudyResult:
    spark = customers.sparkSession
    data = customer_training_data(customers, DEFAULT_TEST_SHARE)
    learners = {"forest": RandomForest(), "logistic": LogisticRegression()}
    fit_tasks = [
        partial(TrainedModel.fit, learner, data.train) for learner in learners.values()
    ]
    models = dict(zip(learners, run_concurrently(spark, fit_tasks), strict=True))

    scored_df = data.to_predict()
    for name, model in models.items():
        scored_df = model.predict(scored_df, f"{name}_predicted")
    scored_df = scored_df.select(
        KEY, "split", "actual", *(f"{name}_predicted" for name in models)
    )
    predictions = write_table(scored_df, f"{folder}/predictions")

    def evaluate(name: str) -> Evaluation:
        test_df = predictions.filter("split = 'test'").withColumnRenamed(
            f"{name}_predicted", "predicted"
        )
        return Evaluation.of_predictions(models[name], test_df)

    def save_forest() -> DataFrame:
        models["forest"].save(f"{folder}/model")
        return write_table(
            models["forest"].feature_importances(), f"{folder}/importances"
        ).orderBy("place")

    importances, *evaluations = run_concurrently(
        spark, [save_forest, *(partial(evaluate, name) for name in models)]
    )
    return StudyResult(
        {"importances": importances},
        predictions,
        dict(zip(models, evaluations, strict=True)),
    )


def train_high_value_model(customers: DataFrame, model_path: str) -> TrainedModel:
    """Train the scoring model on all customers and save it. A max depth of 10 keeps it small enough to broadcast."""
    model = TrainedModel.fit(
        RandomForest(max_depth=10), customer_training_data(customers).train
    )
    model.save(model_path)
    return model


def init_customer_table(profiles: DataFrame, path: str) -> KeyedTable:
    """Initialise the customer table from ``profiles`` and return it. This operation is idempotent.

    A customer's latest update overwrites all attributes except the label. Ties are broken by the highest ``update_id``.
    """
    version_fields = [
        StructField("update_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
    ]
    schema = StructType([*profiles.schema, *version_fields])
    table = KeyedTable(
        profiles.sparkSession,
        path,
        schema,
        [KEY],
        ["updated_at", "update_id"],
        sticky=[LABEL],
    )
    merge_updates(table, profiles)
    return table


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert a batch of full customer records, which may be late-arriving, duplicated or conflicting."""
    table.merge(nan_to_null(updates))
