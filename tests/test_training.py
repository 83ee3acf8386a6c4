"""Tests for model selection, evaluation, persistence and end-to-end training jobs."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from siftwell.models.dataset import prepare_training_data
from siftwell.models.forest import RandomForest
from siftwell.models.spark_ml import LogisticRegression
from siftwell.models.svm import SupportVectorMachine
from siftwell.models.trained import TrainedModel
from siftwell.plans.customers import (
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    study_high_value_customers,
)
from siftwell.queries import modelling, streams
from siftwell.queries.tables import read_deliveries
from siftwell.sources.tables import read_table
from tests.helpers import NAN, assert_rows_equal, stored, table

SMALL_PARAM_GRID = {"max_depth": (1, None), "trees": (8, 16)}


def compute_f1_score(actual: pd.Series, predicted: pd.Series) -> float:
    return 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum())


def score(predictions: pd.DataFrame) -> float:
    """Return accuracy for string labels, or R-squared for numeric targets."""
    if predictions.actual.dtype == object:
        return (predictions.actual == predictions.predicted).mean()
    return 1 - np.square(predictions.actual - predictions.predicted).mean() / np.var(
        predictions.actual
    )


@pytest.mark.parametrize(
    ("query", "source", "least"),
    [
        (modelling.forest_classifier, modelling.SEGMENTS, 0.65),
        (modelling.svm_classifier, modelling.SEGMENTS, 0.65),
        (modelling.train_best_classifier, modelling.SEGMENTS, 0.65),
        (modelling.forest_regressor, modelling.SPENDING, 0.62),
        (modelling.svm_regressor, modelling.SPENDING, 0.62),
        (modelling.robust_regression, modelling.SPENDING, 0.62),
        (modelling.train_best_regressor, modelling.SPENDING, 0.62),
    ],
)
def test_predicts_all_labelled_rows_and_meets_minimum_holdout_score(
    spark, data_dir, query, source, least
):
    result = query(spark, data_dir).toPandas()
    labelled = stored(data_dir, source).dropna(subset="target")
    assert (
        result.set_index("row_id").actual.to_dict()
        == labelled.set_index("row_id").target.to_dict()
    )
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    assert (len(test), len(test) + len(train)) == (
        math.ceil(len(labelled) / 5),
        len(labelled),
    )
    assert result.predicted.notna().all() and least <= score(test) < 0.95
    if query in (modelling.forest_classifier, modelling.forest_regressor):
        assert score(test) < score(train)


@pytest.mark.parametrize(
    ("query", "lowest", "highest"),
    [
        (modelling.compare_classifiers, 0.68, 0.88),
        (modelling.compare_regressors, -0.27, -0.11),
    ],
)
def test_compares_three_models_with_five_fold_cross_validation(
    spark, data_dir, query, lowest, highest
):
    result = query(spark, data_dir).collect()
    assert len(result) == 3
    assert [row for row in result if row.is_best] == [
        max(result, key=lambda row: row.mean_score)
    ]
    for row in result:
        assert len(row.fold_scores) == 5 and lowest <= row.mean_score <= highest
        assert (row.mean_score, row.spread) == pytest.approx(
            (np.mean(row.fold_scores), 2 * np.std(row.fold_scores))
        )


def test_report_metrics_match_model_type(spark, data_dir, logged):
    metrics = {
        tuple(key): value
        for *key, value in modelling.model_report(spark, data_dir).collect()
    }
    segment = {
        key[2]: value for key, value in metrics.items() if key[:2] == ("segment", "*")
    }
    spend = {key[2]: value for key, value in metrics.items() if key[0] == "spend"}
    assert (segment["trees"], segment["max_depth"], segment["features"]) == (
        100,
        10,
        15,
    )
    assert (
        sum(v for key, v in metrics.items() if key[2] == "support")
        == segment["test_samples"]
    )
    assert segment["macro_f1"] == pytest.approx(
        statistics.fmean(v for key, v in metrics.items() if key[2] == "f1")
    )
    assert 0.65 <= segment["accuracy"] == pytest.approx(segment["weighted_recall"])
    assert (
        set(spend) == {"test_samples", "features", "mse", "rmse", "mae", "r2"}
        and spend["r2"] >= 0.62
    )
    assert (
        "# segment, evaluated" in logged.text and "actual \\ predicted" in logged.text
    )


def test_labelling_rule_features_have_highest_importance(spark, data_dir):
    result = modelling.feature_importance(spark, data_dir).toPandas()
    assert (
        result.place.tolist() == list(range(1, 11))
        and result.importance.is_monotonic_decreasing
    )
    assert (
        set(result.feature[:3]) == {"income", "spending_score", "num_purchases"}
        and result.importance[:3].sum() > 0.6
    )


def test_customer_study_saves_findings_and_forest_model(
    spark, data_dir, tmp_path, logged
):
    customers = read_table(spark, data_dir, "customer_profiles")
    study = study_high_value_customers(customers, tmp_path)
    test = study.predictions.where("split = 'test'").toPandas()
    assert (
        compute_f1_score(test.actual, test.forest_predicted) >= 0.75
        and compute_f1_score(test.actual, test.logistic_predicted) >= 0.35
    )
    assert study.evaluations["forest"].per_class["1"]["f1"] == pytest.approx(
        compute_f1_score(test.actual, test.forest_predicted)
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        *study.findings,
        "predictions",
        "model",
    }
    assert study.findings["first_rows"].count() == 5 and "# importances" in logged.text
    scored = TrainedModel.load(spark, tmp_path / "model").predict(customers)
    assert_rows_equal(
        scored.select("customer_id", "predicted"),
        study.predictions.select("customer_id", "forest_predicted"),
    )


def test_saved_model_predictions_match_labelling_rule_in_batch_and_streaming(
    spark, data_dir
):
    updates = stored(data_dir, "customer_updates").drop_duplicates("update_id")
    scored = (
        modelling.score_with_saved_model(spark, data_dir)
        .toPandas()
        .merge(updates, validate="1:1")
    )
    assert len(scored) == len(updates) and set(scored.predicted) == {0, 1}
    complete = scored.dropna(subset=["income", "spending_score", "num_purchases"])
    assert (
        compute_f1_score(
            complete.eval("income > 55000 & spending_score > 60 & num_purchases > 15"),
            complete.predicted,
        )
        >= 0.85
    )
    latest = (
        scored.sort_values(["updated_at", "update_id"]).groupby("customer_id").tail(1)
    )
    streamed = streams.stream_score_customers(spark, data_dir).drop("updated_at")
    assert_rows_equal(streamed, latest[streamed.columns].itertuples(index=False))


def test_forest_and_svm_handle_high_cardinality_features(spark, data_dir):
    result = modelling.forest_svm_many_categories(spark, data_dir).toPandas()
    labelled = read_deliveries(spark, data_dir).dropna(subset="outcome").toPandas()
    assert sorted(result.ref) == sorted(labelled.ref)
    assert set(result.n_features) == {
        4 + labelled.city.nunique() - 1 + labelled.carrier.nunique() - 1
    }
    test = result[result.split == "test"]
    assert (
        min(
            (test.actual == test[name]).mean()
            for name in ("forest_predicted", "svm_predicted")
        )
        >= 0.63
    )


def test_explicit_problem_type_treats_ratings_as_classes(spark, data_dir):
    result = modelling.train_with_stated_problem(spark, data_dir).toPandas()
    test = result[result.split == "test"]
    assert len(test) == math.ceil(len(result) / 4) and result.actual.nunique() == 11
    assert (
        result.predicted.dtype == np.int64
        and (test.actual == test.predicted).mean() >= 0.4
    )


def test_feature_contributions_sum_to_probability_and_match_labelling_rule(
    spark, data_dir
):
    updates = stored(data_dir, "customer_updates").drop_duplicates("update_id")
    result = (
        modelling.explain_customer_scores(spark, data_dir)
        .toPandas()
        .merge(updates, validate="1:1")
    )
    result = result.merge(
        modelling.score_with_saved_model(spark, data_dir).toPandas(), validate="1:1"
    )
    contribs = pd.DataFrame(
        np.stack(result.contributions), columns=[*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES]
    )
    np.testing.assert_allclose(
        result.base_value + contribs.sum(axis=1), result.probability, atol=1e-9
    )
    assert (
        len(result) == len(updates)
        and (result.predicted == (result.probability > 0.5)).all()
    )
    assert (
        abs(
            result.base_value[0]
            - stored(data_dir, "customer_profiles").high_value_customer.mean()
        )
        < 0.01
    )
    thresholds = {"income": 55000, "spending_score": 60, "num_purchases": 15}
    assert set(contribs.abs().mean().nlargest(3).index) == set(thresholds)
    for name, threshold in thresholds.items():
        assert (
            contribs[name][result[name] <= threshold].mean()
            < 0
            < contribs[name][result[name] > threshold].mean()
        )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=3), LogisticRegression(), SupportVectorMachine()],
    ids=repr,
)
def test_fit_handles_single_class_and_all_missing_features(spark, learner):
    df = table(
        spark,
        "id int, x double, s string, y string",
        [(key, NAN, None, "only") for key in range(6)],
    )
    model = TrainedModel.fit(
        learner, prepare_training_data(df, "y", ["id"], missing="median").train
    )
    assert_rows_equal(model.predict(df).select("predicted"), ["only"] * 6)


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=3), LogisticRegression(), SupportVectorMachine()],
    ids=repr,
)
def test_class_absent_from_training_set_is_never_predicted(spark, learner):
    df = spark.range(76).selectExpr(
        "id", "sin(id) AS x", "cos(7 * id) AS z", "IF(id = 0, 9, id % 5) AS y"
    )
    data = prepare_training_data(df, "y", ["id"])
    assert data.train.class_sizes[-1] == 0
    grid_df = spark.range(2500).selectExpr("id % 50 / 12 - 2 AS x", "id / 600 - 2 AS z")
    assert (
        TrainedModel.fit(learner, data.train)
        .predict(grid_df)
        .where("predicted = 9")
        .isEmpty()
    )


def test_partitions_are_balanced_when_rows_share_a_key(spark):
    df = spark.range(0, 6000, 1, 1).selectExpr("0 AS key", "id AS x", "id AS y")
    examples = prepare_training_data(df, "y", ["key"], test_share=0).train
    sizes = [
        size
        for _, size in examples.encoded(F.col("x"))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(sizes) == min(3, spark.sparkContext.defaultParallelism)
        and np.ptp(sizes) <= 1
    )
