"""Prepare a table for training: separate the target, encode the features and split into train and test sets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.concurrency import run_concurrently
from siftwell.functions.columns import (
    column,
    quoted,
    require_choice,
    require_columns,
    text_columns,
)
from siftwell.functions.draws import DEFAULT_SEED, seeded_hash
from siftwell.models.examples import NO_FOLD, Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.target import (
    CLASSIFICATION,
    REGRESSION,
    Target,
    infer_problem_type,
)
from siftwell.operators import splitting
from siftwell.operators.missing import STRATEGIES, drop_missing
from siftwell.operators.ranking import with_surrogate_key
from siftwell.sources.csv_tables import stage_csv_as_parquet

log = logging.getLogger(__name__)

PROBLEMS = ("auto", CLASSIFICATION, REGRESSION)
# Class labels are stored in the model, so their cardinality must be bounded.
MAX_CLASSES = 1_000_000
_RESULT_COLUMNS = ("split", "actual", "predicted")


@dataclass(frozen=True)
class TrainingData:
    """All usable ``rows`` with their ``split`` column, and the ``train`` subset as model input."""

    rows: DataFrame
    key: list[str]
    train: Examples
    n_test: int

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(F.col("split") == "test")

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in order."""
        return self.train.encoder.names

    def feature_table(self) -> DataFrame:
        """Return the key columns, the ``features`` array, the target and ``split``."""
        features = self.train.encoder.array().alias("features")
        return self.rows.select(
            *map(quoted, self.key), features, quoted(self.train.target.name), "split"
        )

    def to_predict(self) -> DataFrame:
        """Return all rows, partitioned for prediction, with the target as ``actual``."""
        return self.train.spread(self.rows).withColumn(
            "actual", self.train.target.actual
        )


def prepare_training_data(
    source: DataFrame | str,
    target: str,
    key: Sequence[str] = (),
    exclude: Sequence[str] = (),
    test_share: float = splitting.DEFAULT_TEST_SHARE,
    missing: str = "drop",
    standardise: bool = False,
    problem: str = "auto",
    seed: int = DEFAULT_SEED,
) -> TrainingData:
    """Encode a DataFrame, or the CSV at a path, and hold out exactly ``ceil(n * test_share)`` rows.

    Every column except the target, ``key`` and ``exclude`` is a feature. Rows with a missing target are dropped, as are
    rows with a missing numeric feature unless ``missing`` is ``mean`` or ``median``. The split is stratified for
    classification targets.

    Randomness is derived by hashing ``key``, so splits, folds and forests require it to be unique. A table without
    a key is sorted once to generate a surrogate key.
    """
    require_choice("strategy", missing, STRATEGIES)
    require_choice("problem", problem, PROBLEMS)
    df = (
        source
        if isinstance(source, DataFrame)
        else stage_csv_as_parquet(SparkSession.active(), source)
    )
    features = _feature_columns(df, target, key, exclude)
    required = (
        [name for name in features if name not in text_columns(df)]
        if missing == "drop"
        else []
    )
    rows = drop_missing(df, [target, *required]).select(
        *map(quoted, [*key, *features, target])
    )
    if not key:
        rows, key = with_surrogate_key(rows, "row_key"), ["row_key"]

    strategy = None if missing == "drop" else missing
    (target_info, strata), encoder = run_concurrently(
        df.sparkSession,
        [
            lambda: _fit_target(rows, target, problem),
            lambda: FeatureEncoder.fit(rows, features, strategy, standardise),
        ],
    )
    test_counts = splitting.allocate_test_counts(strata.sizes, test_share)
    class_sizes = [
        size - n_test for size, n_test in zip(strata.sizes, test_counts, strict=True)
    ]
    if not sum(class_sizes):
        raise ValueError(f"No rows with a value of {target!r} are left to train on")
    rows = rows.withColumns(
        {
            "split": (
                splitting.split_column(rows, key, strata, test_share, seed)
                if test_share
                else F.lit("train")
            ),
            "_label": (strata.index if target_info.classes else column(target)).cast(
                "double"
            ),
            "_draw": seeded_hash(key, seed, "row"),
            "_fold": F.lit(NO_FOLD),
        }
    )
    train = Examples(
        rows.filter(F.col("split") == "train"), encoder, target_info, class_sizes
    )
    log.info(
        "Training on %d rows, testing on %d, with %d features",
        train.size,
        sum(test_counts),
        train.n_features,
    )
    return TrainingData(rows, list(key), train, sum(test_counts))


def _feature_columns(
    df: DataFrame, target: str, key: Sequence[str], exclude: Sequence[str]
) -> list[str]:
    require_columns(df, [target, *key, *exclude])
    features = [name for name in df.columns if name not in (target, *key, *exclude)]
    conflicts = [name for name in (*features, *key) if name.lower() in _RESULT_COLUMNS]
    if conflicts or target.lower() == "split":
        raise ValueError(
            f"Rename the columns {conflicts or [target]}: the results use these names"
        )
    return features


def _fit_target(
    df: DataFrame, target: str, problem: str
) -> tuple[Target, splitting.Strata]:
    is_classification = (
        infer_problem_type(df, target) if problem == "auto" else problem
    ) == CLASSIFICATION
    strata = splitting.Strata.count(
        df, target if is_classification else None, MAX_CLASSES
    )
    if strata is None:
        raise ValueError(
            f"{target!r} has over {MAX_CLASSES} classes and looks like an identifier"
        )
    return (
        Target(
            target,
            dict(df.dtypes)[target],
            strata.labels if is_classification else None,
        ),
        strata,
    )
