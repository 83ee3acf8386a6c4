"""Tests that linear and kernel models reach the same optimum as in-memory reference solvers."""

import numpy as np
import pandas as pd
import pytest

from siftwell.models import least_squares, sums
from siftwell.models.dataset import prepare_training_data
from siftwell.models.least_squares import LeastSquares
from siftwell.models.spark_ml import HuberRegression, LogisticRegression
from siftwell.models.svm import (
    SupportVectorMachine,
    _compute_derivatives,
    _RbfKernel,
    _SvmSubproblem,
)
from siftwell.models.trained import TrainedModel
from siftwell.plans.retraining import retrain_by_period
from siftwell.queries import modelling
from siftwell.queries.tables import BEHAVIOUR_FEATURES, MEASURES
from tests.helpers import (
    NAN,
    assert_rows_equal,
    expected_features,
    create_numeric_dataframe,
    stored,
)


def min_norm_least_squares(x: pd.DataFrame, y: pd.Series) -> tuple[np.ndarray, float]:
    weights = np.linalg.lstsq(x - x.mean(), y - y.mean(), rcond=1e-6)[0]
    return weights, y.mean() - x.mean() @ weights


def holdout_residuals(
    x: pd.DataFrame, y: pd.Series, is_train: np.ndarray, is_test: np.ndarray
) -> pd.Series:
    weights, intercept = min_norm_least_squares(x[is_train], y[is_train])
    return y[is_test] - x[is_test] @ weights - intercept


def assert_logistic_optimum(
    actual: pd.DataFrame, features: pd.DataFrame, y: pd.Series
) -> None:
    """Assert that the reported objective matches the coefficients and a Newton step would barely improve it."""
    terms = features.assign(intercept=1.0)
    by_label = actual if "label" in actual else actual.assign(label=y.max())
    weights = by_label.pivot(index="term", columns="label", values="coefficient")
    assert sorted(weights.index) == sorted(terms.columns)
    x = terms.to_numpy()
    w = weights.loc[terms.columns].to_numpy()
    is_class = np.equal.outer(list(y), list(weights))
    odds = np.exp(x @ w)
    normalizer = odds.sum(axis=1, keepdims=True) + ("label" not in actual)
    objective = (
        np.log(normalizer).sum() - (x @ w)[is_class].sum() + np.square(w[:-1]).sum() / 2
    )
    np.testing.assert_allclose(actual.objective, objective, 1e-10)

    probs = odds / normalizer
    is_penalised = terms.columns != "intercept"
    class_ids = range(w.shape[1])
    gradient = (x.T @ (probs - is_class) + w * is_penalised[:, None]).T.ravel()
    hessian = np.block(
        [
            [x.T * (probs[:, a] * ((a == b) - probs[:, b])) @ x for b in class_ids]
            for a in class_ids
        ]
    )
    hessian += np.diag(np.tile(is_penalised, len(class_ids)) + 1e-9)
    assert gradient @ np.linalg.solve(hessian, gradient) / 2 < 1e-8 * objective


@pytest.fixture
def spending(either_dir):
    pdf = (
        stored(either_dir, "spend_training")
        .dropna(subset=["target", *BEHAVIOUR_FEATURES])
        .sort_values("row_id")
    )
    return expected_features(pdf.drop(columns=["row_id", "target"])), pdf.target


def test_least_squares_coefficients(spark, either_dir, spending):
    x, y = spending
    weights, intercept = min_norm_least_squares(x, y)
    r2 = 1 - np.var(y - x @ weights) / np.var(y)
    expected = zip(
        [*x.columns, "intercept"], [*weights.tolist(), float(intercept)], strict=True
    )
    assert_rows_equal(
        modelling.linear_regression(spark, either_dir),
        [(*pair, len(y), float(r2)) for pair in expected],
    )


def test_cross_validation_on_consecutive_folds(spark, either_dir, spending):
    fold = np.sort(np.arange(len(spending[1])) % 5)
    scores = np.array(
        [
            -np.square(holdout_residuals(*spending, fold != k, fold == k)).mean()
            for k in range(5)
        ]
    )
    expected = [
        (k, int((fold == k).sum()), scores[k], scores.mean(), 2 * scores.std())
        for k in range(5)
    ]
    assert_rows_equal(modelling.cross_validate_linear(spark, either_dir), expected)


def test_monthly_retraining_uses_expanding_window(spark, either_dir, spending):
    (x, y), expected = spending, []
    for month in range(2, 13):
        is_train = x.month_no < month
        is_test = x.month_no == month
        residuals = holdout_residuals(x[list(BEHAVIOUR_FEATURES)], y, is_train, is_test)
        mse = np.square(residuals).mean()
        sizes = (int(is_train.sum()), int(is_test.sum()))
        expected.append(
            (
                month,
                *sizes,
                mse,
                mse**0.5,
                residuals.abs().mean(),
                1 - mse / np.var(y[is_test]),
            )
        )
    assert_rows_equal(modelling.monthly_retraining(spark, either_dir), expected)


def test_redundant_features_get_minimum_norm_weights(spark):
    a, b, noise = np.random.default_rng(6).normal(size=(3, 200))
    x = pd.DataFrame({"a": a, "twice_a": 2 * a, "far": 1e8 + b, "constant": 0.1})
    y = pd.Series(5 * a - b + noise)
    df = create_numeric_dataframe(
        spark, **x.assign(y=y).reindex(range(201), fill_value=NAN)
    )
    model = LeastSquares().fit(prepare_training_data(df, "y", test_share=0).train)
    np.testing.assert_allclose(
        model.weights, min_norm_least_squares(x, y)[0], atol=1e-8
    )


def test_iterative_solver_matches_direct_solver(spark, monkeypatch):
    a, b, noise = np.random.default_rng(7).normal(size=(3, 200))
    examples = prepare_training_data(
        create_numeric_dataframe(spark, a=a, b=b, y=a - 2 * b + noise), "y"
    ).train
    expected = LeastSquares().fit(examples).coefficients()
    monkeypatch.setattr(least_squares, "MAX_DIRECT_FEATURES", 1)
    np.testing.assert_allclose(
        LeastSquares().fit(examples).coefficients(), expected, atol=1e-6
    )


def test_iterative_solver_finds_minimum_norm_weights_for_collinear_features(
    spark, monkeypatch
):
    a, noise = np.random.default_rng(7).normal(size=(2, 200))
    kind = np.arange(200) % 4
    columns = {
        "a": a + 1e4,
        "b": 10 * a,
        "same": np.ones(200),
        "kind": kind.astype(str),
        "again": (-kind).astype(str),
    }
    y = 101 * a + kind**2 + noise
    examples = prepare_training_data(
        create_numeric_dataframe(spark, **columns, y=y), "y", test_share=0
    ).train
    weights, _ = min_norm_least_squares(expected_features(pd.DataFrame(columns)), y)
    monkeypatch.setattr(least_squares, "MAX_DIRECT_FEATURES", 1)
    np.testing.assert_allclose(LeastSquares().fit(examples).weights, weights, atol=1e-6)


def test_row_sums_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    df = spark.range(0, 6, 1, 9).selectExpr(
        "array(double(id)) AS _features", "1D AS _label", "0 AS _fold"
    )
    assert sums.RowSums(df, 1).total(
        lambda x, y, _: np.array([x.sum(), y.sum()]), (2,)
    ).tolist() == [15, 6]


def test_huber_regression_is_robust_to_target_outliers(spark):
    x, noise = np.random.default_rng(8).normal(size=(2, 300))
    df = create_numeric_dataframe(
        spark, x=x, y=np.where(np.arange(300) < 10, 500, 3 * x + noise / 10)
    )
    coefficients = (
        HuberRegression().fit(prepare_training_data(df, "y").train).coefficients()
    )
    np.testing.assert_allclose(coefficients, [[3, 0]], atol=0.05)


def test_logistic_regression_converges_on_unscaled_features(spark, data_dir):
    pdf = stored(data_dir, "customer_profiles").drop(columns="customer_id")
    labels = pdf.pop("high_value_customer")
    actual = modelling.logistic_regression(spark, data_dir).toPandas()
    assert_logistic_optimum(
        actual, expected_features(pdf.fillna(pdf.median(numeric_only=True))), labels
    )


def test_multinomial_logistic_regression_converges(spark, either_dir):
    pdf = (
        stored(either_dir, "segment_training")
        .dropna(subset=["target", *BEHAVIOUR_FEATURES])
        .drop(columns="row_id")
    )
    labels = pdf.pop("target")
    assert_logistic_optimum(
        modelling.logistic_multiclass(spark, either_dir).toPandas(),
        expected_features(pdf),
        labels,
    )


def test_sparse_logistic_regression_converges(spark, tiny_dir):
    pdf = stored(tiny_dir, "purchases").dropna(subset="flag")
    imputed = pdf[list(MEASURES)].fillna(pdf[list(MEASURES)].median())
    features = expected_features(
        ((imputed - imputed.mean()) / imputed.std()).join(pdf[["city", "channel"]])
    )
    assert_logistic_optimum(
        modelling.logistic_many_categories(spark, tiny_dir).toPandas(),
        features,
        pdf.flag,
    )


def test_classifier_rejects_regression_target(spark):
    examples = prepare_training_data(
        spark.range(30).selectExpr("id", "id AS x", "id AS y"), "y", ["id"]
    ).train
    with pytest.raises(ValueError, match="is for classification"):
        LogisticRegression().fit(examples)


def test_rbf_kernel_on_compact_encoding_matches_dummy_encoding(spark):
    df = spark.range(60).selectExpr(
        "id", "sin(id) AS x", "string(nullif(id % 7, 3)) AS s", "id % 2 AS y"
    )
    examples = prepare_training_data(df, "y", ["id"], test_share=0).train
    kernel = SupportVectorMachine().fit(examples).kernel
    encoder = examples.encoder
    encoded_rows = (
        examples.rows.orderBy("_draw")
        .select(encoder.compact(), encoder.array())
        .collect()
    )
    compact, dense = map(np.array, zip(*encoded_rows, strict=True))
    expected = np.exp(
        -np.square(dense[:, None] - dense).sum(axis=2) / (dense.shape[1] * dense.var())
    )
    np.testing.assert_allclose(kernel.basis(compact)[:, :-1], expected)


def solve_svm_dual(gram: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the SVM dual coefficients and intercept using sequential minimal optimization (SMO)."""
    dual, gradient = np.zeros(len(y)), y.copy()
    while True:
        up = np.maximum(y, 0) - dual
        down = dual - np.minimum(y, 0)
        i = np.where(up > 0, gradient, -np.inf).argmax()
        j = np.where(down > 0, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return dual, gradient[i]
        step = min(up[i], down[j], (gradient[i] - gradient[j]) / (2 - 2 * gram[i, j]))
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        gradient -= step * (gram[i] - gram[j])


def test_approximate_kernel_svm_matches_exact_solver(spark):
    a, b = np.random.default_rng(9).uniform(-2, 2, size=(2, 1500))
    rings_df = create_numeric_dataframe(
        spark, id=np.arange(1500), a=a, b=b, ring=np.digitize(np.hypot(a, b), [1, 1.8])
    )
    dataset = prepare_training_data(rings_df, "ring", ["id"])
    model = TrainedModel.fit(SupportVectorMachine(), dataset.train)
    predictions = model.predict(dataset.rows).toPandas()
    kernel = model.predictor.kernel
    x = predictions[["a", "b"]].to_numpy()
    is_train = (predictions.split == "train").to_numpy()
    gram = np.exp(
        -np.square(x[:, None] - x[is_train]).sum(axis=2) / (2 * x[is_train].var())
    )

    exact_scores = []
    for ring, weights in enumerate(model.predictor.weights):
        y = np.where(predictions.ring[is_train] == ring, 1.0, -1.0)
        dual, intercept = solve_svm_dual(gram[is_train], y)
        exact_scores.append(gram @ dual + intercept)
        lower_bound = y @ dual - dual @ gram[is_train] @ dual / 2
        penalty = (
            weights[:-1] @ kernel.basis(kernel.landmarks)[:, :-1] @ weights[:-1] / 2
        )
        objective = (
            penalty + np.maximum(1 - y * (kernel.basis(x[is_train]) @ weights), 0).sum()
        )
        assert lower_bound <= objective < 1.001 * lower_bound
    assert (np.argmax(exact_scores, axis=0) == predictions.predicted).mean() > 0.99


def test_svm_derivatives_use_only_training_rows_in_bounded_batches(monkeypatch):
    x = np.random.default_rng(1).normal(size=(5000, 2))
    batch_sizes = []
    original = _SvmSubproblem.derivatives
    labels = (x[:, 0] > 0) * 1.0
    folds = np.arange(5000) // 2500
    kernel = _RbfKernel(x[:4], 0.5, 2)
    subproblem = _SvmSubproblem(0, 1, 0.1, np.ones(5), 1.0)
    loss, gradient, hessian = subproblem.derivatives(
        kernel.basis(x[2500:]), labels[2500:]
    )
    monkeypatch.setattr(
        _SvmSubproblem,
        "derivatives",
        lambda *args: batch_sizes.append(len(args[1])) or original(*args),
    )
    (actual,) = _compute_derivatives([subproblem], kernel, x, labels, folds)
    assert sum(batch_sizes) == 2500 and max(batch_sizes) <= 1024
    np.testing.assert_allclose(actual, [loss, *gradient, *hessian[np.triu_indices(5)]])
