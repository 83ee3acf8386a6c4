"""Tests for random forests: splits match an exhaustive search and trees are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.functions.matrices import mix_hash
from siftwell.models.dataset import prepare_training_data
from siftwell.models.examples import NOTHING_HELD_OUT
from siftwell.models.forest import RandomForest, levels, model, score_forests, subtrees
from siftwell.models.forest.bins import BinnedRows
from siftwell.models.forest.splits import PROBABILITY_SCALE
from siftwell.models.forest.trees import LEAF, Trees
from siftwell.models.trained import TrainedModel
from tests.helpers import assert_rows_equal, create_numeric_dataframe, collect_rows

SMALL_TASK_FOREST = RandomForest(trees=16, task_rows=400)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two informative and two noise features. A third of the rows differ only by ID."""
    a, b, c, d = features = np.random.default_rng(5).normal(size=(4, 3000))
    features[:, :1000] = 0.25
    columns = {
        "id": np.arange(3000),
        "a": a,
        "b": b,
        "c": c,
        "corner": (a > 0) * 2 + (b > 0),
        "height": a + b,
    }
    return create_numeric_dataframe(spark, d=np.sign(d).astype(str), **columns).cache()


@pytest.fixture(
    scope="module",
    params=[("corner", "height"), ("height", "corner")],
    ids=["classes", "number"],
)
def data(request, rows):
    target_col, excluded_col = request.param
    return prepare_training_data(rows, target_col, ["id"], [excluded_col])


@pytest.fixture(scope="module")
def forest(data):
    return TrainedModel.fit(SMALL_TASK_FOREST, data.train)


def get_broadcast_trees(fitted) -> Trees:
    return Trees(*fitted._broadcast.value)


@pytest.mark.parametrize(
    ("n_classes", "settings"),
    [
        (0, {}),
        (0, {"max_depth": 3}),
        (0, {"min_leaf_rows": 4}),
        (3, {}),
        (3, {"min_split_rows": 10}),
    ],
)
def test_splits_match_exhaustive_search(spark, n_classes, settings):
    """Check split optimality (within the chosen feature for classification) and that no leaf has a valid split."""
    rng = np.random.default_rng(4)
    continuous = rng.normal(size=150)
    discrete = rng.integers(5, size=150)
    categorical = rng.choice(list("pqr"), 150)
    continuous[:20], discrete[:20], categorical[:20] = (
        continuous[0],
        discrete[0],
        categorical[0],
    )
    signal = continuous + discrete * (categorical == "q") + rng.normal(size=150)
    labels = np.floor(signal) % n_classes if n_classes else signal
    df = create_numeric_dataframe(
        spark,
        id=np.arange(150),
        a=continuous,
        few=discrete,
        same=np.ones(150),
        text=categorical,
        y=labels,
    )
    examples = prepare_training_data(df, "y", ["id"], test_share=0).train
    estimator = RandomForest(trees=2, task_rows=60, **settings)
    fitted = estimator.fit(examples)

    train_pdf = (
        examples.rows.withColumn("cells", fitted.bins.cells(examples.encoder))
        .orderBy("id")
        .toPandas()
    )
    trees = get_broadcast_trees(fitted)
    grid = fitted.bins.grid()
    bin_indices = np.stack(train_pdf.cells)
    x = np.column_stack(
        [continuous, discrete, np.ones(150), categorical == "q", categorical == "r"]
    )
    gains = np.zeros(5)
    targets = np.eye(n_classes)[labels.astype(int)] if n_classes else labels[:, None]

    def impurity(weights):
        return weights @ np.square(
            targets - np.average(targets, axis=0, weights=weights)
        ).sum(axis=1)

    def check_subtree(node, weights, depth):
        def split_gain(left_mask):
            child_weights = weights * left_mask, weights * ~left_mask
            is_allowed = (
                min(child.sum() for child in child_weights) >= estimator.min_leaf_rows
            )
            return (
                impurity(weights) - sum(map(impurity, child_weights))
                if is_allowed
                else 0
            )

        prediction = fitted.scale.lowest + trees.value[node] * (
            1 / PROBABILITY_SCALE if n_classes else fitted.scale.unit
        )
        np.testing.assert_allclose(
            prediction, np.average(targets, axis=0, weights=weights), atol=2e-5
        )
        best_gains = [
            max(
                split_gain(column <= threshold)
                for threshold in np.unique(column[weights > 0])
            )
            for column in x.T
        ]
        should_stop = (
            depth == estimator.limits.max_depth
            or weights.sum() < estimator.min_split_rows
        )
        if trees.split[node] == LEAF:
            assert should_stop or max(best_gains) < 1e-9
            return
        right_mask = grid.goes_right(
            np.full(150, trees.split[node]), bin_indices, np.arange(150)
        )
        feature = grid.feature[trees.split[node]]
        assert not should_stop and split_gain(~right_mask) == pytest.approx(
            best_gains[feature] if n_classes else max(best_gains)
        )
        gains[feature] += split_gain(~right_mask)
        check_subtree(trees.left[node], weights * ~right_mask, depth + 1)
        check_subtree(trees.left[node] + 1, weights * right_mask, depth + 1)

    seeds = mix_hash(
        mix_hash(np.full(2, estimator.seed, np.uint64)) + np.uint64([1, 2])
    )
    bootstrap_weights = levels.Bootstrap(seeds, train_pdf._draw.min()).weights(
        np.arange(2), train_pdf._draw.to_numpy()
    )
    for root, tree_weights in zip(trees.roots, bootstrap_weights, strict=True):
        check_subtree(root, tree_weights.astype(int), 0)
    np.testing.assert_allclose(fitted.importances(), gains / gains.sum(), atol=1e-9)


def test_bootstrap_weights_are_independent_poisson_counts():
    draws = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    weights = levels.Bootstrap(mix_hash(np.uint64([1, 2, 3])), 0).weights(
        np.arange(3), draws
    )
    np.testing.assert_allclose(np.cov(weights), np.eye(3), atol=0.03)
    np.testing.assert_allclose(
        [weights.mean(), (weights == 0).mean()], [1, 1 / np.e], atol=0.01
    )


def test_forest_is_independent_of_task_size(rows, data, forest):
    default_model = TrainedModel.fit(RandomForest(trees=16), data.train)
    assert_rows_equal(default_model.predict(rows), forest.predict(rows), tolerance=0)
    np.testing.assert_allclose(
        default_model.predictor.importances(), forest.predictor.importances()
    )


def test_large_table_code_paths_produce_same_predictions(
    spark, rows, data, forest, tmp_path, monkeypatch
):
    """Cover two tree batches, multi-stage histogram aggregation and a saved forest too large to broadcast."""
    expected = collect_rows(forest.predict(rows).select("id", "predicted"))
    assert len({predicted for row_id, predicted in expected if row_id < 1000}) == 1
    monkeypatch.setattr(subtrees, "MAX_UPPER_NODES", 64)
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 4000)
    monkeypatch.setattr(levels, "FAN_IN", 2)
    monkeypatch.setattr(levels, "_SUMS_PER_TASK", 4000)
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 0)
    TrainedModel.fit(replace(SMALL_TASK_FOREST, task_rows=1200), data.train).save(
        tmp_path
    )
    loaded_model = TrainedModel.load(spark, tmp_path)
    assert loaded_model.predictor.groves == [0, 8]
    assert_rows_equal(
        loaded_model.predict(rows).select("id", "predicted"), expected, tolerance=0
    )


def test_forest_is_independent_of_partitioning_and_test_rows(rows, data, forest):
    is_test = F.col("split") == "test"
    modified_df = data.rows.withColumn(
        "a", F.when(is_test, 99).otherwise(F.col("a"))
    ).repartition(5)
    modified_data = prepare_training_data(
        modified_df.select("id", *"abcd", forest.target.name),
        forest.target.name,
        ["id"],
    )
    assert_rows_equal(
        TrainedModel.fit(RandomForest(trees=16), modified_data.train).predict(rows),
        forest.predict(rows),
        tolerance=0,
    )


def test_root_nodes_vary_across_trees(data):
    trees = get_broadcast_trees(RandomForest(max_depth=1).fit(data.train))
    assert (
        len(np.unique(trees.value[trees.roots], axis=0)) == 100
        and len(np.unique(trees.split[trees.roots])) > 5
    )


def test_splits_isolate_narrow_feature_range_in_large_dataset(spark):
    columns = [
        "id",
        "rand(1) AS a",
        "rand(9) AS b",
        "10 * int(a > 0.97) + b / 100 AS y",
    ]
    df = spark.range(0, 120_000, 1, 4).selectExpr(columns)
    examples = prepare_training_data(df, "y", ["id"], test_share=0).train.with_folds(2)
    assert min(RandomForest(trees=10, max_depth=3).cross_validate(examples)) > -0.2


def test_node_samples_more_features_when_candidates_are_constant(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS x", *(f"0 AS flat_{n}" for n in range(8)), "id % 2 AS y"
    )
    fitted = RandomForest(trees=20).fit(prepare_training_data(df, "y", ["id"]).train)
    assert (get_broadcast_trees(fitted).split != LEAF).sum() == 20


def test_binning_separates_closely_spaced_large_values_and_rare_values(spark):
    columns = [
        "1700000000 + id % 50 AS epoch",
        "IF(id = 7, -1, IF(id = 8, 1, 0)) AS rare",
        "int(id % 50 > 20) AS y",
    ]
    data = prepare_training_data(
        spark.range(4000).selectExpr("id", *columns), "y", ["id"], test_share=0
    )
    bin_indices = np.stack(
        BinnedRows.of(data.train, NOTHING_HELD_OUT, 256).table.toPandas().cells
    )
    assert [len(np.unique(column)) for column in bin_indices.T] == [50, 3]


@pytest.mark.parametrize(
    "setting", [{"trees": 0}, {"max_depth": 0}, {"min_split_rows": 1}, {"task_rows": 0}]
)
def test_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError, match="must"):
        RandomForest(**setting)
