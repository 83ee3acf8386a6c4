"""Train, compare and tune models for customer segments, future spending and high-value customers."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.concurrency import run_concurrently
from siftwell.models import selection
from siftwell.models.base import Learner
from siftwell.models.dataset import TrainingData, prepare_training_data
from siftwell.models.evaluation import evaluate
from siftwell.models.examples import Examples
from siftwell.models.forest import RandomForest
from siftwell.models.least_squares import FoldSums, LeastSquares
from siftwell.models.spark_ml import HuberRegression, LogisticRegression
from siftwell.models.svm import SupportVectorMachine
from siftwell.models.target import CLASSIFICATION, REGRESSION
from siftwell.models.trained import TrainedModel
from siftwell.operators.ranking import with_surrogate_key
from siftwell.operators.splitting import DEFAULT_TEST_SHARE
from siftwell.plans import customers, retraining, scoring, training
from siftwell.queries.tables import (
    BEHAVIOUR_FEATURES,
    MEASURES,
    read_deliveries,
    read_distinct_updates,
)
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table

log = logging.getLogger(__name__)

SEGMENTS = "segment_training"
SPENDING = "spend_training"
_PROBLEM_TYPES = {SEGMENTS: CLASSIFICATION, SPENDING: REGRESSION}
_DELIVERY_KEY = ("ref", "row_key")


def _load_training_data(
    spark: SparkSession,
    data_dir: str,
    table: str,
    test_share: float = DEFAULT_TEST_SHARE,
) -> TrainingData:
    df = read_table(spark, data_dir, table)
    return prepare_training_data(
        df, "target", ["row_id"], test_share=test_share, problem=_PROBLEM_TYPES[table]
    )


def _load_all_examples(spark: SparkSession, data_dir: str, table: str) -> Examples:
    return _load_training_data(spark, data_dir, table, test_share=0).train


def _labelled_deliveries(
    spark: SparkSession, data_dir: str, categorical_column: str, target: str
) -> DataFrame:
    """Load delivery features, ``categorical_column`` and ``target``. Adds a surrogate key, as rows are not unique."""
    columns = [
        "ref",
        "amount",
        "weight_g",
        "quantity",
        "express",
        categorical_column,
        "carrier",
        target,
    ]
    return with_surrogate_key(
        read_deliveries(spark, data_dir).select(columns).dropna(subset=target),
        "row_key",
    )


def _fit_and_predict(learner: Learner, data: TrainingData) -> DataFrame:
    return training.predict_all(TrainedModel.fit(learner, data.train), data)


def _logistic_coefficients(examples: Examples, multinomial: bool = False) -> DataFrame:
    model = TrainedModel.fit(LogisticRegression(multinomial=multinomial), examples)
    coefficients = model.coefficients().withColumn(
        "objective", F.lit(model.predictor.mean_objective * examples.size)
    )
    return coefficients if multinomial else coefficients.drop("label")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's segment with a fully grown random forest trained on 80% of the rows."""
    return _fit_and_predict(
        RandomForest(), _load_training_data(spark, data_dir, SEGMENTS)
    )


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's future spending with a fully grown random forest trained on 80% of the rows."""
    return _fit_and_predict(
        RandomForest(), _load_training_data(spark, data_dir, SPENDING)
    )


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's segment with a support vector machine (SVM) trained on 80% of the rows."""
    predictions = _fit_and_predict(
        SupportVectorMachine(), _load_training_data(spark, data_dir, SEGMENTS)
    )
    return predictions.withColumn("kernel", F.lit(SupportVectorMachine.kernel))


def svm_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's future spending with an SVM trained on 80% of the rows."""
    predictions = _fit_and_predict(
        SupportVectorMachine(), _load_training_data(spark, data_dir, SPENDING)
    )
    return predictions.withColumn("model_kind", F.lit(SupportVectorMachine.kernel))


def forest_svm_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day delivery with a random forest and an SVM, encoding every ``city`` category."""
    deliveries = _labelled_deliveries(spark, data_dir, "city", "outcome")
    data = prepare_training_data(
        deliveries, "outcome", _DELIVERY_KEY, missing="median", standardise=True
    )
    learners = {
        "forest_predicted": RandomForest(),
        "svm_predicted": SupportVectorMachine(),
    }
    models = run_concurrently(
        spark,
        [
            partial(TrainedModel.fit, learner, data.train)
            for learner in learners.values()
        ],
    )
    scored_df = data.to_predict()
    for output_column, model in zip(learners, models, strict=True):
        scored_df = model.predict(scored_df, output_column)
    metadata_columns = {
        "kernel": F.lit(SupportVectorMachine.kernel),
        "n_features": F.lit(data.train.n_features),
    }
    return scored_df.select("ref", "split", "actual", *learners).withColumns(
        metadata_columns
    )


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's future spending with Huber regression, which is robust to outliers in the target."""
    return _fit_and_predict(
        HuberRegression(), _load_training_data(spark, data_dir, SPENDING)
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds coefficients of unscaled customer attributes for the high-value label."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return _logistic_coefficients(customers.customer_training_data(profiles).train)


def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multinomial logistic regression coefficients for each segment."""
    return _logistic_coefficients(
        _load_all_examples(spark, data_dir, SEGMENTS), multinomial=True
    )


def logistic_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase flag model's coefficients for the standardised measures and every city and channel."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "purchase_id", *MEASURES, "city", "channel", "flag"
    )
    data = prepare_training_data(
        purchases,
        "flag",
        ["purchase_id"],
        test_share=0,
        missing="median",
        standardise=True,
    )
    return _logistic_coefficients(data.train)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients for future spending, with the training row count and R-squared."""
    examples = _load_all_examples(spark, data_dir, SPENDING)
    fold_sums = FoldSums.measure(examples)
    predictor = fold_sums.fit([0])
    coefficients = (
        TrainedModel.of(LeastSquares(), examples, predictor)
        .coefficients()
        .drop("label")
    )
    return coefficients.withColumns(
        {
            "n_rows": F.lit(examples.size).cast("bigint"),
            "r2": F.lit(fold_sums.r2(predictor)),
        }
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 feature importances of a fully grown random forest that classifies high-value customers."""
    examples = customers.customer_training_data(
        read_table(spark, data_dir, "customer_profiles")
    ).train
    return TrainedModel.fit(RandomForest(), examples).feature_importances()


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares cross-validation error on five contiguous folds of the spending data."""
    return selection.cross_validate(
        LeastSquares(), _load_all_examples(spark, data_dir, SPENDING), order_by="row_id"
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5-fold cross-validation accuracy of random forest, logistic regression and SVM on the segment data."""
    return selection.compare_models(
        _load_all_examples(spark, data_dir, SEGMENTS)
    ).scores


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5-fold cross-validation error of random forest, least squares and SVM on future spending.

    ``stand_in`` identifies a substitute model. It is always null because none of the three is substituted.
    """
    scores = selection.compare_models(
        _load_all_examples(spark, data_dir, SPENDING)
    ).scores
    return scores.selectExpr(
        "model_name", "string(NULL) AS stand_in", "* EXCEPT (model_name)"
    )


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validation accuracy on the segment data for all 108 random forest parameter combinations."""
    return selection.tune(_load_all_examples(spark, data_dir, SEGMENTS)).scores


def _train_best_model(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = read_table(spark, data_dir, table)
    model_path = create_scratch_dir(spark, "model")
    return training.train_best_model(
        df, "target", model_path, key=["row_id"]
    ).predictions


def train_best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline on the segment data and return the saved model's prediction for every row."""
    return _train_best_model(spark, data_dir, SEGMENTS)


def train_best_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline on the spending data and return the saved model's prediction for every row."""
    return _train_best_model(spark, data_dir, SPENDING)


def train_with_stated_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline on delivery ratings as an 11-class problem, with a 25% test split."""
    deliveries = _labelled_deliveries(spark, data_dir, "outcome", "rating")
    model_path = create_scratch_dir(spark, "model")
    options = {
        "missing": "median",
        "standardise": True,
        "test_share": 0.25,
        "problem": CLASSIFICATION,
    }
    return training.train_best_model(
        deliveries, "rating", model_path, _DELIVERY_KEY, **options
    ).predictions.drop("row_key")


def high_value_customer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full customer study and return the random forest and logistic regression predictions per customer."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return customers.study_high_value_customers(
        profiles, create_scratch_dir(spark, "study")
    ).predictions


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a segment random forest and a linear spending model, and log a text report for each."""

    def train_and_report(name: str, learner: Learner, table: str) -> DataFrame:
        data = _load_training_data(spark, data_dir, table)
        evaluation = evaluate(TrainedModel.fit(learner, data.train), data.test)
        log.info("%s", evaluation.render(name))
        return evaluation.table().select(F.lit(name).alias("model_name"), "*")

    model_specs = [
        ("segment", RandomForest(max_depth=10), SEGMENTS),
        ("spend", LeastSquares(), SPENDING),
    ]
    segment_metrics, spend_metrics = run_concurrently(
        spark, [partial(train_and_report, *spec) for spec in model_specs]
    )
    return segment_metrics.union(spend_metrics)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the high-value model, then reload it to score each customer update."""
    output_dir = create_scratch_dir(spark, "scoring")
    customers.train_high_value_model(
        read_table(spark, data_dir, "customer_profiles"), f"{output_dir}/model"
    )
    updates = read_distinct_updates(spark, data_dir)
    return scoring.score_table(
        updates,
        f"{output_dir}/model",
        f"{output_dir}/scores",
        keep=["update_id", "customer_id"],
    )


def explain_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each customer update's predicted high-value probability."""
    output_dir = create_scratch_dir(spark, "explaining")
    customers.train_high_value_model(
        read_table(spark, data_dir, "customer_profiles"), f"{output_dir}/model"
    )
    updates = read_distinct_updates(spark, data_dir)
    id_columns = ["update_id", "customer_id"]
    explanations = scoring.explain_table(
        updates, f"{output_dir}/model", "1", f"{output_dir}/explanations", id_columns
    )
    return explanations.withColumn("method", F.lit("approximate"))


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly test metrics for spending models trained on all earlier months. Each model is saved and logged."""
    df = read_table(spark, data_dir, SPENDING).select(
        "month_no", *BEHAVIOUR_FEATURES, "target"
    )
    return retraining.retrain_by_period(
        df, "target", "month_no", create_scratch_dir(spark, "retraining"), "spending"
    )
