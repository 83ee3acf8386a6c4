"""Models backed by Spark ML: logistic regression and robust regression."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.concurrency import run_concurrently
from siftwell.models.base import Learner, Predictor
from siftwell.models.examples import Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.target import CLASSIFICATION, REGRESSION
from siftwell.scratch import checkpoint

# Spark ML iterations are short, so a task needs at least this many rows to justify its scheduling overhead.
_MIN_ROWS_PER_TASK = 50_000


def training_vectors(examples: Examples) -> DataFrame:
    """Return a checkpointed DataFrame of ``_vector``, ``_label`` and ``_fold``.

    Each training iteration sends the input's lineage to the tasks. Unless truncated, it includes every category name.
    """
    vectors_df = examples.encoder.with_vector(
        examples.spread(examples.rows, _MIN_ROWS_PER_TASK), "_vector"
    )
    return checkpoint(
        vectors_df.select("_vector", "_label", "_fold").withMetadata("_vector", {})
    )


@dataclass(frozen=True)
class SparkMlPredictor(Predictor):
    """A fitted Spark ML model. ``mean_objective`` is the final regularised loss per row of an iterative fit."""

    model: Model
    mean_objective: float | None = None

    @classmethod
    def fit(cls, estimator: Estimator, vectors_df: DataFrame) -> Self:
        """Fit any Spark ML estimator on the output of :func:`training_vectors`."""
        estimator.setParams(
            featuresCol="_vector", labelCol="_label", predictionCol="_prediction"
        )
        if estimator.hasParam("probabilityCol"):
            estimator.setParams(
                probabilityCol="_probability", rawPredictionCol="_margin"
            )
        model = estimator.fit(vectors_df)
        if not getattr(model, "hasSummary", False):
            return cls(model)
        mean_objective = (
            model.summary.objectiveHistory[-1]
            if estimator.hasParam("maxIter")
            else None
        )
        # The summary references the session, which Spark 4.1 cannot serialise once it has observed any metric.
        model._java_obj.setSummary(vectors_df.sparkSession._jvm.scala.Option.empty())
        return cls(model, mean_objective)

    def transform(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        return self.model.transform(encoder.with_vector(df, "_vector")).drop(
            "_vector", "_probability", "_margin"
        )

    def save(self, folder: str) -> dict:
        self.model.save(folder)
        return {
            "class": type(self.model).__name__,
            "mean_objective": self.mean_objective,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        model_class = getattr(classification, document["class"], None) or getattr(
            regression, document["class"]
        )
        return cls(
            model_class.read().session(spark).load(folder), document["mean_objective"]
        )

    def coefficients(self) -> np.ndarray | None:
        if isinstance(self.model, classification.LogisticRegressionModel):
            return np.column_stack(
                [
                    self.model.coefficientMatrix.toArray(),
                    self.model.interceptVector.toArray(),
                ]
            )
        if isinstance(self.model, regression.LinearRegressionModel):
            return np.append(self.model.coefficients.toArray(), self.model.intercept)[
                None
            ]
        return None


class SparkMlLearner(Learner):
    """Base class for learners that wrap a Spark ML estimator."""

    @abstractmethod
    def estimator(self, examples: Examples) -> Estimator:
        """Create a new estimator configured for the examples."""

    def fit(self, examples: Examples) -> SparkMlPredictor:
        return SparkMlPredictor.fit(
            self.estimator(examples), training_vectors(examples)
        )

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[SparkMlPredictor]:
        """Encode once, then fit per held-out fold. Each fit caches its input, so fits on large tables run serially."""
        estimators = {fold: self.estimator(examples.without(fold)) for fold in folds}
        vectors_df = training_vectors(examples)
        fit_jobs = [
            partial(
                SparkMlPredictor.fit,
                estimator,
                vectors_df.filter(F.col("_fold") != fold),
            )
            for fold, estimator in estimators.items()
        ]
        return (
            [job() for job in fit_jobs]
            if examples.fills_cluster
            else run_concurrently(examples.spark, fit_jobs)
        )


@dataclass(frozen=True)
class LogisticRegression(SparkMlLearner):
    """Minimises the total log loss plus an L2 penalty of ``sum(weights**2) / (2 * c)``, on unstandardised features.

    Intercepts are not penalised. Binary classification uses a single weight vector unless ``multinomial`` is set.
    """

    name = "logistic_regression"
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-10
    multinomial: bool = False

    def estimator(self, examples: Examples) -> Estimator:
        self.require_problem(examples, CLASSIFICATION)
        return classification.LogisticRegression(
            # Spark ML averages the loss over the rows, so the penalty must be averaged too.
            regParam=1 / (self.c * examples.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            family="multinomial" if self.multinomial else "auto",
        )


@dataclass(frozen=True)
class HuberRegression(SparkMlLearner):
    """Linear regression with Huber loss, which penalises large errors linearly and so is robust to target outliers."""

    name = "huber_regression"
    max_iterations: int = 1000

    def estimator(self, examples: Examples) -> Estimator:
        self.require_problem(examples, REGRESSION)
        return regression.LinearRegression(loss="huber", maxIter=self.max_iterations)
