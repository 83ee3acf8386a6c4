"""Random forest scalability tests: number of data passes, shuffle size and memory usage."""

import io
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from siftwell.functions.columns import bucket_index
from siftwell.models.dataset import prepare_training_data
from siftwell.models.examples import NOTHING_HELD_OUT
from siftwell.models.forest import (
    RandomForest,
    growth,
    learner,
    levels,
    model,
    parcels,
    subtrees,
)
from siftwell.models.forest.bins import BinnedRows, Bins
from siftwell.models.forest.splits import GrowthLimits, Splitter
from siftwell.models.forest.trees import LEAF, Trees
from siftwell.models.trained import TrainedModel
from tests.helpers import assert_rows_equal, create_numeric_dataframe, collect_rows


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "id", "rand(1) AS a", "rand(7) AS b", "a + b AS y"
    )
    return (
        prepare_training_data(df, "y", ["id"], test_share=0)
        .train.with_folds(2)
        .stored()
    )


def test_upper_levels_stay_small_when_row_count_far_exceeds_task_rows(examples):
    fitted = RandomForest(trees=1, task_rows=40).fit(examples)
    upper_levels = Trees.from_bytes(
        fitted.parts.where(f"address = {subtrees.FINAL}").first().trees
    )
    assert 15 <= len(upper_levels.split) < 50


@pytest.mark.parametrize("n_classes", [0, 2, 11])
@pytest.mark.parametrize(
    "sizes",
    [([300], []), ([300, 2, 40], [4]), ([50], [3, 700])],
    ids=["one", "few", "wide"],
)
def test_batched_small_node_splits_match_histogram_splits(
    n_classes, sizes, monkeypatch
):
    rng, n_rows, (numeric_sizes, categorical_sizes) = (
        np.random.default_rng(2),
        1000,
        sizes,
    )
    grid = Bins(
        [list(range(size - 1)) for size in numeric_sizes],
        [size - 1 for size in categorical_sizes],
    ).grid()
    records = np.zeros(n_rows, subtrees.routed_row_dtype(grid))
    sizes = [*numeric_sizes, *categorical_sizes]
    records["cells"] = rng.integers(sizes, size=(n_rows, len(sizes))) + np.cumsum(
        [0, *sizes[:-1]]
    )
    records["label"] = (
        rng.integers(n_classes, size=n_rows)
        if n_classes
        else rng.integers(2**39, 2**40, n_rows)
    )
    records["weight"] = rng.integers(1, 10, n_rows)
    splitter = Splitter(grid, n_classes, 2, [GrowthLimits(20, 4)])
    root = splitter.nodes(
        np.uint64([2**50]),
        splitter.row_sums(records["label"], records["weight"]).sum(axis=1)[None],
    )

    def fit_and_predict():
        trees, gains = growth.grow_subtrees(
            splitter, root, [np.arange(n_rows)], records
        )
        return (
            trees.value[
                trees.leaves(
                    grid, records["cells"], np.arange(n_rows), np.zeros(n_rows, int)
                )
            ],
            gains,
        )

    values, gains = fit_and_predict()
    monkeypatch.setattr(growth, "_WEIGHT_BITS", 0)
    expected_values, expected_gains = fit_and_predict()
    np.testing.assert_array_equal(values, expected_values)
    np.testing.assert_allclose(gains, expected_gains)


def test_scoring_cleans_up_shuffle_files(spark, examples):
    local_dirs = [
        str(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    binned = BinnedRows.of(examples, 0, 8)
    files_before = list_shuffle_files()
    learner._score_forest_variants(binned, [RandomForest(trees=200)])
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 200_000
    )


def test_rows_in_upper_level_leaves_are_not_shuffled(examples):
    binned = BinnedRows.of(examples, 0, 8)
    splitter = Splitter(binned.bins.grid(), 0, 1, [GrowthLimits(1, 2)])
    (partial_forest,) = subtrees.grow_partial_forests(binned, splitter, 5, 1, 100)
    assert subtrees.route_to_subtrees(
        binned.held_out, splitter.grid, partial_forest.upper, None
    ).isEmpty()


def test_pack_compresses_small_integers():
    values = np.random.default_rng(3).integers(200, size=(50_000, 4))
    packed = parcels.pack(np.zeros(len(values), int), values)
    assert packed.nbytes < values.nbytes / 6
    np.testing.assert_array_equal(parcels.unpack(packed, (np.int64, 4)), values)


def test_replicated_hot_subtrees_match_broadcast_predictions(examples, monkeypatch):
    fitted = TrainedModel.fit(RandomForest(trees=4), examples)
    df = examples.rows.select("id", "a", "b")
    broadcast_predictions = collect_rows(fitted.predict(df))
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(parcels, "_PARCEL_BYTES", 5000)
    monkeypatch.setattr(parcels, "_LOT_BYTES", 10_000)
    assert_rows_equal(fitted.predict(df), broadcast_predictions, tolerance=0)


def test_unpack_in_batches_limits_batch_size():
    values = np.arange(6_000_000)
    batches = list(
        parcels.unpack_in_batches([parcels.pack_groups([(0, values)])], np.int64)
    )
    assert max(batch.nbytes for batch in batches) < 20_000_000
    np.testing.assert_array_equal(np.concatenate(batches), values)


def build_sample_records(grid, n_bins, labels):
    rng = np.random.default_rng(6)
    records = np.zeros(len(labels), subtrees.routed_row_dtype(grid))
    records["cells"] = rng.integers(
        n_bins, size=(len(labels), len(n_bins))
    ) + np.cumsum([0, *n_bins[:-1]])
    records["label"], records["weight"] = labels, rng.integers(1, 4, len(labels))
    return records


def build_root_node(splitter, records):
    sums = splitter.row_sums(records["label"], records["weight"]).sum(axis=1)
    return splitter.nodes(np.uint64([2**50]), sums[None])


@pytest.mark.parametrize(
    ("spread", "most_cuts"),
    [(2**39, 10_000), (3, 100_000)],
    ids=["wide", "last_digits"],
)
def test_only_near_optimal_splits_are_evaluated_exactly(spread, most_cuts, monkeypatch):
    grid = Bins([list(range(499))] * 6, [3]).grid()
    records = build_sample_records(
        grid,
        [500] * 6 + [4],
        2**39 + np.random.default_rng(1).integers(spread, size=1500),
    )
    splitter = Splitter(grid, 0, 1, [GrowthLimits(30, 2)])
    candidate_counts = []
    best_cuts = splitter.best_cuts
    monkeypatch.setattr(
        splitter,
        "best_cuts",
        lambda *args: candidate_counts.append(len(args[1])) or best_cuts(*args),
    )
    trees, _ = growth.grow_subtrees(
        splitter, build_root_node(splitter, records), [np.arange(1500)], records
    )
    assert sum(candidate_counts) < most_cuts
    monkeypatch.setattr(growth, "_WEIGHT_BITS", 0)
    expected, _ = growth.grow_subtrees(
        splitter, build_root_node(splitter, records), [np.arange(1500)], records
    )
    step_args = records["cells"], np.arange(1500), np.zeros(1500, int)
    decision_paths = (
        [tree.split[node] for _, node, _ in tree.steps(grid, *step_args)]
        for tree in (trees, expected)
    )
    np.testing.assert_array_equal(*map(np.concatenate, decision_paths))


def test_serialized_trees_are_compressed_and_uncompressed_trees_still_load(examples):
    fitted = RandomForest(trees=4).fit(examples)
    serialized = [row.trees for row in fitted.parts.collect()]
    parts = list(map(Trees.from_bytes, serialized))
    assert fitted.n_bytes == sum(array.nbytes for trees in parts for array in trees)
    assert sum(map(len, serialized)) < fitted.n_bytes / 2
    np.savez(uncompressed := io.BytesIO(), *parts[0])
    np.testing.assert_equal(Trees.from_bytes(uncompressed.getvalue()), parts[0])


@pytest.fixture(scope="module")
def many_towns(spark):
    columns = [
        "id",
        "rand(1) AS a",
        "string(int(900 * pow(rand(5), 3))) AS town",
        "string(id % 3) AS kind",
    ]
    df = spark.range(0, 6000, 1, 2).selectExpr(
        *columns, "(int(town) + int(a > 0.9)) % 3 AS y"
    )
    return prepare_training_data(df, "y", ["id"], test_share=0).train


def test_nodes_sampling_only_rare_dummy_features_skip_full_scan(spark, many_towns):
    histogram_calls = spark.sparkContext.accumulator(0)

    class CountingSplitter(Splitter):
        def histogram(self, *args):
            histogram_calls.add(1)
            return super().histogram(*args)

    binned = BinnedRows.of(many_towns, NOTHING_HELD_OUT, 16)
    splitter = CountingSplitter(binned.bins.grid(), 3, 1, [GrowthLimits(4, 2)])
    (partial_forest,) = subtrees.grow_partial_forests(binned, splitter, 20, 1, 100)
    assert (
        0
        < histogram_calls.value
        < np.count_nonzero(partial_forest.nodes.value["split"] != LEAF) / 4
    )


def test_dummy_feature_lookup_and_batched_traversal_match_task_local_trees(many_towns):
    indexed, task_local = (
        RandomForest(12, 6, task_rows=size).fit(many_towns) for size in (100, 10_000)
    )
    cells = np.stack(
        many_towns.rows.select(task_local.bins.cells(many_towns.encoder).alias("x"))
        .toPandas()
        .x
    )
    grid = task_local.bins.grid()
    row_ids = np.arange(len(cells))
    trees, expected = (
        Trees(*fitted._broadcast.value) for fitted in (indexed, task_local)
    )
    for root, expected_root in zip(trees.roots, expected.roots, strict=True):
        node_ids = trees.descend_in_crowds(grid, cells.T.copy(), root)
        assert (node_ids != root).all()
        leaves = expected.leaves(
            grid, cells, row_ids, np.full(len(row_ids), expected_root)
        )
        np.testing.assert_array_equal(
            trees.value[trees.leaves(grid, cells, row_ids, node_ids)],
            expected.value[leaves],
        )


def test_leaf_size_variants_reuse_identical_upper_levels(examples, monkeypatch):
    tree_seeds, grow = [], subtrees.grow_upper_levels
    monkeypatch.setattr(
        subtrees,
        "grow_upper_levels",
        lambda *args: tree_seeds.extend(args[2].seeds) or grow(*args),
    )
    learner.score_forests(
        examples, [RandomForest(5, min_leaf_rows=size) for size in (1, 2, 4)]
    )
    assert len(tree_seeds) == 5 * examples.n_folds


def test_joint_leaf_size_scores_match_separate_scores_when_upper_levels_differ(
    many_towns,
):
    binned = BinnedRows.of(many_towns.with_folds(2), 0, 16)
    params = [
        (n_trees, depth, split)
        for n_trees in (3, 9)
        for depth in (1, 5)
        for split in (2, 30)
    ]
    groups = [
        [
            RandomForest(n, depth, leaf, split, task_rows=2900)
            for n, depth, split in params
        ]
        for leaf in (1, 12)
    ]
    expected = {
        forest: score
        for group in groups
        for forest, score in learner._score_forest_variants(binned, group).items()
    }
    assert (
        learner._score_forest_variants(binned, list(expected)) == expected
        and len(set(expected.values())) > 4
    )


def test_voting_task_count_scales_with_row_count(
    spark, examples, monkeypatch, tmp_path
):
    fitted = TrainedModel.fit(RandomForest(trees=4), examples)

    class RecordingBallot(model.Ballot):
        def cast(self, *args):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            return super().cast(*args)

    monkeypatch.setattr(model, "Ballot", RecordingBallot)
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 500)
    assert (
        len(
            fitted.predict(
                examples.rows.select("id", "a", "b").repartition(12)
            ).collect()
        )
        == examples.size
    )
    assert len(list(tmp_path.iterdir())) > 4


@pytest.mark.parametrize("min_leaf_rows", [1, 12])
def test_consecutive_rare_category_splits_share_one_pass(
    many_towns, min_leaf_rows, monkeypatch
):
    binned = BinnedRows.of(many_towns, NOTHING_HELD_OUT, 16)
    passes = []
    find_splits = levels._Level.find_splits
    monkeypatch.setattr(
        levels._Level,
        "find_splits",
        lambda *args: passes.append(args[0]) or find_splits(*args),
    )
    grid = binned.bins.grid()
    bootstrap = levels.Bootstrap(np.uint64([2**50]), binned.first_draw)
    splitter = Splitter(grid, 3, min_leaf_rows, [GrowthLimits(20, 2)])
    upper_nodes = levels.grow_upper_levels(binned, splitter, bootstrap, 1000)
    assert (
        upper_nodes["depth"].max() == 20
        and sum(not level.every_feature for level in passes) < 14
    )

    records = parcels.unpack(binned.training.toArrow(), levels.binned_row_dtype(grid))
    sample = np.zeros(len(records), subtrees.routed_row_dtype(grid))
    sample["cells"], sample["label"] = records["cells"], records["label"]
    sample["weight"] = bootstrap.weights(0, records["draw"].copy())
    root_args = (
        build_root_node(splitter, sample),
        np.array([1]),
        np.zeros(len(sample), int),
    )
    ((local_nodes, _),) = growth.grow_for_leaf_sizes([splitter], *root_args, sample)
    actual, expected = (
        tree[tree["sums"][:, 0] > 1000][["seed", "split"]].tolist()
        for tree in (upper_nodes, local_nodes)
    )
    assert sorted(actual) == sorted(expected)


def test_small_nodes_read_only_sampled_columns():
    n_bins, row_ids = [50] * 12 + [5], np.arange(600)
    grid = Bins([list(range(49))] * 12, [4]).grid()
    records = build_sample_records(grid, n_bins, row_ids % 3)
    splitter = Splitter(grid, 3, 1, [GrowthLimits(30, 2)])
    nodes = splitter.nodes(
        np.random.default_rng(1).integers(2**63, size=40, dtype=np.uint64),
        np.ones((40, 4), int),
    )
    cells, is_sampled = splitter.cells_to_try(
        nodes, row_ids % 40, records["cells"].T.copy(), row_ids
    )
    assert cells.shape == (4, len(row_ids))
    sampled_features = grid.feature[splitter.drawn_cells(nodes)]
    for row_id, row_cells in enumerate(records["cells"]):
        expected = row_cells[
            np.isin(grid.feature[row_cells], sampled_features[row_id % 40])
        ]
        assert sorted(cells[is_sampled[:, row_id], row_id]) == expected.tolist()


def test_vectorized_binning_matches_spark_bucket_index(spark):
    thresholds = [-1.5, 0.0, 5e-324, 2.0, np.inf]
    values = np.array([-np.inf, -2, -0.0, 1, 1e300, np.nan, *thresholds])
    df = create_numeric_dataframe(spark, id=np.arange(len(values)), x=values).orderBy(
        "id"
    )
    expected = [
        [cell, 8]
        for (cell,) in df.select(bucket_index(df.x, thresholds, "double")).collect()
    ]
    assert (
        Bins([thresholds], [3])
        .locator()(pa.array([[value, 2.0] for value in values]))
        .tolist()
        == expected
    )


def test_running_tasks_in_waves_preserves_scores_and_predictions(examples, monkeypatch):
    assert list(map(len, subtrees.waves_of(1000, 8))) == [
        100
    ] * 10 and subtrees.waves_of(40, 8) == [range(40)]
    variants = [
        RandomForest(n_trees, depth, leaf)
        for n_trees in (2, 5)
        for depth in (4, None)
        for leaf in (1, 4)
    ]
    binned = BinnedRows.of(examples, 0, 16)
    df = examples.rows.select("id", "a", "b")
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 2000)
    expected_scores = learner._score_forest_variants(binned, variants)
    expected_predictions = collect_rows(
        TrainedModel.fit(variants[-1], examples).predict(df)
    )
    monkeypatch.setattr(
        subtrees,
        "waves_of",
        lambda n_tasks, _: [range(1), range(1, 3), range(3, n_tasks)],
    )
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 0)
    assert learner._score_forest_variants(binned, variants) == expected_scores
    assert_rows_equal(
        TrainedModel.fit(variants[-1], examples).predict(df),
        expected_predictions,
        tolerance=0,
    )


def test_scoring_removes_only_its_own_checkpoints(spark, examples):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    learner.score_forests(examples, [RandomForest(2, 2)])
    assert (
        set(checkpoint_dir.iterdir()) <= checkpoints_before
        and examples.rows.count() == examples.size
    )


def test_tree_traversal_has_bounded_peak_memory():
    grid = Bins([list(range(99))] * 3, [3]).grid()
    n_bins = [100] * 3 + [4]
    records = build_sample_records(grid, n_bins, np.arange(2000) % 2)
    splitter = Splitter(grid, 2, 1, [GrowthLimits(30, 2)])
    trees, _ = growth.grow_subtrees(
        splitter, build_root_node(splitter, records), [np.arange(2000)], records
    )
    cells = records["cells"].copy()
    row_ids = np.arange(1_000_000) % 2000
    expected = np.zeros(2000, int)
    for active_rows, _, child in trees.steps(
        grid, cells, row_ids[:2000], expected.copy()
    ):
        expected[active_rows] = child
    tracemalloc.start()
    try:
        leaves = trees.leaves(grid, cells, row_ids, np.zeros(len(row_ids), np.int32))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * leaves.nbytes
    np.testing.assert_array_equal(leaves, expected[row_ids])


def test_feature_contributions_traverse_each_decision_path_once(monkeypatch):
    grid = Bins([list(range(99))] * 3, [3]).grid()
    n_bins = [100] * 3 + [4]
    row_ids = np.arange(3000)
    records = build_sample_records(grid, n_bins, row_ids % 2)
    splitter = Splitter(grid, 2, 1, [GrowthLimits(5, 2)])
    trees, _ = growth.grow_subtrees(
        splitter, build_root_node(splitter, records), [row_ids], records
    )
    cells = records["cells"].copy()
    node_values = trees.value[:, 1]
    expected = np.zeros((len(row_ids), 4))
    for active_rows, node, child in trees.steps(grid, cells, row_ids, 0 * row_ids):
        expected[active_rows, grid.column[trees.split[node]]] += (
            node_values[child].astype(int) - node_values[node]
        )
    path_counts, steps = [], Trees.steps
    monkeypatch.setattr(
        Trees, "steps", lambda *args: path_counts.append(len(args[3])) or steps(*args)
    )
    np.testing.assert_array_equal(
        model._feature_contributions(trees, grid, cells, node_values), expected
    )
    assert sum(path_counts) <= 2**5
