"""Training examples and their metadata."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import column
from siftwell.functions.draws import DEFAULT_SEED, seeded_hash, is_in_sample
from siftwell.functions.matrices import to_matrix
from siftwell.models.features import FeatureEncoder
from siftwell.models.target import Target
from siftwell.operators import splitting
from siftwell.scratch import checkpoint

# Sentinel fold ids: one for rows that are never held out, and one for fitting on all rows.
NO_FOLD, NOTHING_HELD_OUT = -1, -2

# Below this many rows per core, a table may have too few files to keep every core busy.
_SATURATION_LOAD_PER_CORE = 250_000


@dataclass(frozen=True)
class Examples:
    """Training rows produced by :func:`siftwell.models.dataset.prepare_training_data`.

    In addition to the source columns, ``rows`` has ``_label`` (the class index or regression value), ``_draw`` (a
    seeded hash of the row key) and ``_fold``. ``class_sizes`` has a single entry for a continuous target.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    target: Target
    class_sizes: list[int]
    n_folds: int = 0

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``rows`` belongs to."""
        return self.rows.sparkSession

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes)

    @property
    def n_features(self) -> int:
        """The number of features."""
        return len(self.encoder.names)

    @property
    def n_classes(self) -> int:
        """The number of classes; 0 for a continuous target."""
        return len(self.target.classes or ())

    @property
    def fold_sizes(self) -> list[int]:
        """The number of rows in each fold."""
        return splitting.fold_sizes([self.size], self.n_folds)[0]

    @property
    def fills_cluster(self) -> bool:
        """Whether there are enough rows for one pass to saturate every core."""
        return (
            self.size
            > self.spark.sparkContext.defaultParallelism * _SATURATION_LOAD_PER_CORE
        )

    def spread(self, df: DataFrame, min_rows_per_task: int = 2_500) -> DataFrame:
        """Repartition a small table across cores, since per-row model work is expensive. Large tables are unchanged."""
        if self.fills_cluster or self.size <= min_rows_per_task:
            return df
        n_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(self.size / min_rows_per_task),
        )
        return df.repartition(n_partitions)

    def encoded(self, features: Column, min_rows_per_task: int = 2_500) -> DataFrame:
        """Select an encoded feature array as ``_features``, along with ``_label``, ``_fold`` and ``_draw``."""
        return self.spread(self.rows, min_rows_per_task).select(
            features.alias("_features"), "_label", "_fold", "_draw"
        )

    def first_drawn(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the compact features and labels of ``n_rows`` random rows, sampled independently of partitioning.

        An oversampling pre-filter keeps each task from having to send ``n_rows`` rows of its own.
        """
        pool = self.rows.filter(
            is_in_sample(F.col("_draw"), (2 * n_rows + 100) / self.size)
        )
        sample = (
            pool.orderBy("_draw")
            .limit(n_rows)
            .select(self.encoder.compact().alias("x"), "_label")
            .toArrow()
        )
        return (
            to_matrix(sample["x"], len(self.encoder.columns)),
            sample["_label"].to_numpy(),
        )

    def with_folds(
        self, n_folds: int, order_by: str | None = None, seed: int = DEFAULT_SEED
    ) -> Self:
        """Assign stratified folds, either at random or as contiguous ranges of a unique integer column."""
        if n_folds > self.size:
            raise ValueError(f"{self.size} rows cannot fill {n_folds} folds")
        is_random = order_by is None
        sizes = splitting.fold_sizes(self.class_sizes, n_folds)
        sort_key = (
            seeded_hash(["_draw"], seed, "fold")
            if is_random
            else column(order_by).cast("bigint")
        )
        stratum = F.col("_label").cast("int") if self.n_classes else F.lit(0)
        fold = splitting.assign_split_index(
            self.rows, sort_key, stratum, sizes, is_draw=is_random
        )
        return replace(self, rows=self.rows.withColumn("_fold", fold), n_folds=n_folds)

    def stored(self) -> Self:
        """Checkpoint the examples to shared storage, so repeated fits do not recompute the read, split and folds."""
        return replace(self, rows=checkpoint(self.rows))

    def without(self, fold: int) -> Self:
        """Return the examples excluding the given fold."""
        if fold == NOTHING_HELD_OUT:
            return self
        train_sizes = [
            sum(sizes) - sizes[fold]
            for sizes in splitting.fold_sizes(self.class_sizes, self.n_folds)
        ]
        return replace(
            self,
            rows=self.rows.filter(F.col("_fold") != fold),
            class_sizes=train_sizes,
            n_folds=0,
        )
