"""Base classes for all model types: a learner that fits the model, and the predictor it returns."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from siftwell.concurrency import run_concurrently
from siftwell.models.examples import NOTHING_HELD_OUT, Examples
from siftwell.models.features import FeatureEncoder


class Predictor(ABC):
    """The fitted state of a model."""

    @abstractmethod
    def transform(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        """Add a double column ``_prediction`` holding the class index or regression value."""

    @abstractmethod
    def save(self, folder: str) -> dict:
        """Write large artifacts under ``folder`` and return the remaining state as a JSON-serializable dict."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Load a predictor written by :meth:`save`."""

    def importances(self) -> np.ndarray | None:
        """Return each feature's share of the impurity decrease, for tree-based models."""
        return None

    def coefficients(self) -> np.ndarray | None:
        """Return one row of weights per output with the intercept last, for linear models."""
        return None


class Learner(ABC):
    """A model type and its hyperparameters. Subclasses are frozen dataclasses."""

    name: ClassVar[str]

    @abstractmethod
    def fit(self, examples: Examples) -> Predictor:
        """Fit a predictor on all examples."""

    def fit_without(self, examples: Examples, folds: Sequence[int]) -> list[Predictor]:
        """Fit one predictor per fold, holding that fold out. Override to share data passes between fits."""
        return run_concurrently(
            examples.spark,
            [partial(self.fit, examples.without(fold)) for fold in folds],
        )

    def cross_validate(self, examples: Examples) -> list[float]:
        """Return each fold's accuracy or negative mean squared error, training on the other folds."""
        return _fold_scores(
            examples, self.fit_without(examples, range(examples.n_folds))
        )

    def cross_validate_and_fit(
        self, examples: Examples
    ) -> tuple[list[float], Predictor]:
        """Return both the :meth:`cross_validate` scores and the :meth:`fit` predictor."""
        *fold_predictors, final_predictor = self.fit_without(
            examples, [*range(examples.n_folds), NOTHING_HELD_OUT]
        )
        return _fold_scores(examples, fold_predictors), final_predictor

    def require_problem(self, examples: Examples, problem: str) -> None:
        """Raise ``ValueError`` if the target's problem type is not ``problem``."""
        if examples.target.problem != problem:
            raise ValueError(
                f"{self.name} is for {problem}, but {examples.target.name!r} calls for the opposite"
            )


def _fold_scores(examples: Examples, predictors: Sequence[Predictor]) -> list[float]:
    score_sql = (
        "double(_label = _prediction)"
        if examples.n_classes
        else "-pow(_label - _prediction, 2)"
    )
    scored_dfs = (
        predictor.transform(
            examples.rows.filter(f"_fold = {fold}"), examples.encoder
        ).selectExpr(f"{fold} AS fold", f"{score_sql} AS score")
        for fold, predictor in enumerate(predictors)
    )
    return [
        mean
        for _, mean in sorted(
            reduce(DataFrame.union, scored_dfs).groupBy("fold").avg("score").collect()
        )
    ]
