"""Random forest training, and cross-validation that reuses trees across hyperparameter settings."""

import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.concurrency import run_concurrently
from siftwell.functions.draws import DEFAULT_SEED
from siftwell.models.base import Learner
from siftwell.models.examples import NOTHING_HELD_OUT, Examples
from siftwell.models.forest import subtrees
from siftwell.models.forest.bins import BinnedRows
from siftwell.models.forest.model import Forest
from siftwell.models.forest.splits import GrowthLimits, Splitter
from siftwell.models.forest.trees import Trees
from siftwell.models.forest.votes import Ballot, PruningVariant, choose_slice_count
from siftwell.scratch import checkpoint, with_shuffle_cleanup, temporary_checkpoints

FULL_DEPTH = 30
# Forests with more tasks per core than this are scored sequentially, so only one forest's shuffle data is on disk.
_TASKS_PER_CORE = 4
_LARGE_FOREST_SCORING_LOCK = threading.Lock()


@dataclass(frozen=True)
class RandomForest(Learner):
    """Trains trees on bootstrap samples, using Gini impurity for classification and squared error for regression.

    ``max_depth=None`` means ``FULL_DEPTH``. Each numeric feature is discretized into about ``bins`` quantile bins.
    ``task_rows`` is the node size at which a single task grows the subtree; it affects training time, never the model.
    """

    name = "random_forest"
    trees: int = 100
    max_depth: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    bins: int = 256
    seed: int = DEFAULT_SEED
    task_rows: int = 2**15

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.min_leaf_rows, self.limits.max_depth, self.task_rows)
            < 1
        ):
            raise ValueError(
                f"Trees, depth, leaf rows and task rows must be at least 1: {self}"
            )
        if min(self.min_split_rows, self.bins) < 2:
            raise ValueError(f"Split rows and bins must be at least 2: {self}")

    @property
    def limits(self) -> GrowthLimits:
        """The stopping criteria for tree growth."""
        depth = FULL_DEPTH if self.max_depth is None else self.max_depth
        return GrowthLimits(depth, max(self.min_split_rows, 2 * self.min_leaf_rows))

    @property
    def variant(self) -> PruningVariant:
        """The hyperparameters that determine where the trees are pruned."""
        return PruningVariant(
            self.limits.max_depth, self.min_leaf_rows, self.limits.min_split_rows
        )

    def fit(self, examples: Examples) -> Forest:
        rows = BinnedRows.of(examples, NOTHING_HELD_OUT, self.bins)
        splitter = Splitter(
            rows.bins.grid(), rows.n_classes, self.min_leaf_rows, [self.limits]
        )
        parts_by_first_tree, n_bytes = {}, 0
        for partial_forest in subtrees.grow_partial_forests(
            rows, splitter, self.trees, self.seed, self.task_rows
        ):
            gains = splitter.gains(partial_forest.nodes.value)
            upper_part = subtrees.part(
                partial_forest.first_tree,
                subtrees.FINAL,
                Trees(*partial_forest.upper.value),
                gains,
            )
            *earlier_dfs, last_df = partial_forest.subtrees()
            wave_dfs = [
                *earlier_dfs,
                last_df.union(examples.spark.createDataFrame(upper_part)),
            ]
            parts_by_first_tree[partial_forest.first_tree] = reduce(
                DataFrame.union,
                (checkpoint(with_shuffle_cleanup(df)) for df in wave_dfs),
            )
            n_bytes += (
                parts_by_first_tree[partial_forest.first_tree]
                .agg(F.sum("n_bytes"))
                .first()[0]
            )
            partial_forest.release()
        parts_df = reduce(DataFrame.union, parts_by_first_tree.values())
        return Forest(
            parts_df,
            rows.bins,
            rows.scale,
            list(parts_by_first_tree),
            self.trees,
            rows.n_classes,
            n_bytes,
        )

    def cross_validate(self, examples: Examples) -> list[float]:
        return score_forests(examples, [self])[0]

    def cross_validate_and_fit(self, examples: Examples) -> tuple[list[float], Forest]:
        jobs = [partial(self.cross_validate, examples), partial(self.fit, examples)]
        return tuple(run_concurrently(examples.spark, jobs))


def score_forests(
    examples: Examples, forests: Sequence[RandomForest]
) -> list[list[float]]:
    """Return each forest's cross-validation score per fold: accuracy, or negative mean squared error for regression.

    Forests that differ only in depth, ``min_split_rows`` or number of trees are subsets of one largest forest, which is
    the only one trained. For a larger ``min_leaf_rows``, only the affected subtrees are regrown.
    """
    forests_by_bins = {}
    for forest in forests:
        forests_by_bins.setdefault(forest.bins, {}).setdefault(forest.seed, []).append(
            forest
        )

    def run_jobs(jobs: list[partial]) -> list:
        return (
            [job() for job in jobs]
            if examples.fills_cluster
            else run_concurrently(examples.spark, jobs)
        )

    def score_fold(fold: int) -> dict[RandomForest, float]:
        scores = {}
        for bins, forests_by_seed in forests_by_bins.items():
            with temporary_checkpoints():
                rows = BinnedRows.of(examples, fold, bins)
                for family_scores in run_jobs(
                    [
                        partial(_score_forest_variants, rows, family)
                        for family in forests_by_seed.values()
                    ]
                ):
                    scores.update(family_scores)
        return scores

    fold_scores = run_jobs(
        [partial(score_fold, fold) for fold in range(examples.n_folds)]
    )
    return [[scores[forest] for scores in fold_scores] for forest in forests]


def _score_forest_variants(
    rows: BinnedRows, family: Sequence[RandomForest]
) -> dict[RandomForest, float]:
    tree_counts = sorted({forest.trees for forest in family})
    variants = sorted({forest.variant for forest in family})
    count_indices = [tree_counts.index(forest.trees) for forest in family]
    variant_indices = [variants.index(forest.variant) for forest in family]
    n_classes, (label_min, _, label_unit) = rows.n_classes, rows.scale
    grid = rows.bins.grid()
    n_cores = rows.table.sparkSession.sparkContext.defaultParallelism
    n_slices = choose_slice_count(
        rows.n_held_out, tree_counts[-1], max(n_classes, 1), n_cores, len(variants)
    )
    aggregator = Ballot(grid, n_classes, len(variants), len(tree_counts), n_slices)

    def sum_scores(packed_votes: pa.Table) -> pa.Table:
        _, actual, votes = aggregator.count(packed_votes)
        actual = actual[:: len(tree_counts), None]
        forest_votes = votes.reshape(
            len(actual), len(tree_counts), len(variants), -1
        ).cumsum(axis=1)[:, count_indices, variant_indices]
        if n_classes:
            scores = forest_votes.argmax(axis=2) == actual
        else:
            scores = -np.square(
                label_min
                + forest_votes[:, :, 0]
                / np.take(tree_counts, count_indices)
                * label_unit
                - actual
            )
        return pa.table(
            {
                "forest": np.arange(len(count_indices)),
                "total": scores.sum(axis=0, dtype=float),
            }
        )

    limits = [forest.limits for forest in family]
    leaf_sizes = sorted({forest.min_leaf_rows for forest in family})
    splitters = [
        Splitter(grid, n_classes, leaf_size, limits) for leaf_size in leaf_sizes
    ]
    partial_forests = []
    vote_fns = []
    max_leaf_size = np.zeros(tree_counts[-1], int)
    for i, splitter in enumerate(splitters):
        missing_trees = np.flatnonzero(max_leaf_size < splitter.min_leaf_rows)
        for partial_forest in subtrees.grow_partial_forests(
            rows,
            splitter,
            tree_counts[-1],
            family[0].seed,
            family[0].task_rows,
            missing_trees,
        ):
            max_leaf_size[partial_forest.trees] = partial_forest.largest_size
            partial_forests.append(partial_forest)
            vote_fns.append(
                partial(
                    partial_forest.votes,
                    splitters[i:],
                    variants,
                    tree_counts,
                    aggregator,
                )
            )
    # Sum the slice totals in sorted order so that identical forests get exactly the same score.
    total = F.aggregate(
        F.sort_array(F.collect_list("total")), F.lit(0.0), lambda acc, x: acc + x
    )
    is_large = (
        sum(partial_forest.n_tasks for partial_forest in partial_forests)
        > _TASKS_PER_CORE * n_cores
    )
    with (
        _LARGE_FOREST_SCORING_LOCK if is_large else nullcontext()
    ), temporary_checkpoints():
        votes_df = reduce(DataFrame.union, (vote_fn() for vote_fn in vote_fns))
        totals_df = subtrees.apply_per_partition(
            votes_df, aggregator.n_slices, sum_scores, "forest bigint, total double"
        )
        scores = with_shuffle_cleanup(totals_df.groupBy("forest").agg(total)).collect()
    for partial_forest in partial_forests:
        partial_forest.release()
    return {family[index]: score / rows.n_held_out for index, score in scores}
