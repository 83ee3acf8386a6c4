"""Single-pass ordinary least squares.

The pass computes a Gram matrix of the features and the target for each fold. These sufficient statistics are enough
to fit any union of folds and score any fold, so cross-validation or a fit per month needs no additional pass.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import nested_literal
from siftwell.models.base import Learner, Predictor
from siftwell.models.conjugate_gradients import smallest_weights
from siftwell.models.examples import Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.sums import RowSums
from siftwell.models.target import REGRESSION

# The Gram matrix is quadratic in the feature count; above this limit, a multi-pass solver finds the same weights.
MAX_DIRECT_FEATURES = 1024
_ROWS_FOR_ORIGIN = 101
_MIN_ROWS_PER_TASK = 250_000


def weighted_sum(weights: Column, encoder: FeatureEncoder) -> Column:
    """Dot the features with ``weights`` and add its last element. Pairwise summation keeps the expression shallow."""
    terms = [
        weights[position] * F.expr(feature_sql)
        for position, feature_sql in enumerate(encoder.numbers_sql())
    ]
    for offset, dummy_index in zip(
        encoder.first_dummies, encoder.dummies.numbers(), strict=True
    ):
        terms.append(
            F.when(dummy_index > 0, F.get(weights, offset + dummy_index - 1)).otherwise(
                0.0
            )
        )
    terms.append(F.element_at(weights, -1))
    while len(terms) > 1:
        terms = [
            sum(terms[index + 1 : index + 2], terms[index])
            for index in range(0, len(terms), 2)
        ]
    return terms[0]


@dataclass(frozen=True)
class LinearPredictor(Predictor):
    """A linear model with one weight per feature and an intercept."""

    weights: list[float]
    intercept: float

    def transform(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        weights = nested_literal([*self.weights, self.intercept], "array<double>")
        return df.withColumn("_prediction", weighted_sum(weights, encoder))

    def save(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        return cls(**document)

    def coefficients(self) -> np.ndarray:
        return np.array([[*self.weights, self.intercept]])


@dataclass(frozen=True)
class FoldSums:
    """Per-fold Gram matrices of ``(1, features, target)``, with ``origin`` subtracted from the features and target."""

    origin: np.ndarray
    products: np.ndarray

    @classmethod
    def measure(cls, examples: Examples) -> Self:
        """Compute the Gram matrices in one pass. Examples without folds are treated as a single fold."""
        n_features = examples.n_features
        n_folds = max(examples.n_folds, 1)
        # Any typical row works as the origin; the shift only prevents catastrophic cancellation on large values.
        sample_rows = examples.rows.select(
            examples.encoder.array().alias("x"), "_label"
        ).head(_ROWS_FOR_ORIGIN)
        origin = np.median([[*x, label] for x, label in sample_rows], axis=0)

        def compute_gram_matrices(
            x: np.ndarray, y: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            rows = np.column_stack([np.ones(len(y)), x - origin[:-1], y - origin[-1]])
            fold_matrices = (
                rows[np.maximum(folds, 0) == fold] for fold in range(n_folds)
            )
            return np.stack([matrix.T @ matrix for matrix in fold_matrices])

        sums = RowSums(
            examples.encoded(examples.encoder.array(), _MIN_ROWS_PER_TASK), n_features
        )
        return cls(
            origin,
            sums.total(
                compute_gram_matrices, (n_folds, n_features + 2, n_features + 2)
            ),
        )

    def folds_without(self, fold: int) -> list[int]:
        """Return all fold indices except ``fold``."""
        return [other for other in range(len(self.products)) if other != fold]

    def fit(self, folds: Sequence[int]) -> LinearPredictor:
        """Return the minimum-norm least-squares fit on the given folds."""
        gram = self.products[list(folds)].sum(axis=0)
        means = gram[0, 1:] / gram[0, 0]
        scatter = gram[1:, 1:] - gram[0, 0] * np.outer(means, means)
        non_constant = np.flatnonzero(
            np.diag(scatter)[:-1] > 1e-12 * np.diag(gram)[1:-1]
        )

        # Detect collinearity on standardised features, but minimise the weight norm in the original units.
        scales = np.sqrt(np.diag(scatter)[non_constant])
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter[np.ix_(non_constant, non_constant)] / np.outer(scales, scales)
        )
        eigenvectors = eigenvectors / scales[:, None]
        is_nonzero = eigenvalues > 1e-11
        components = eigenvectors[:, is_nonzero]
        null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero]).Q
        solution = components @ (
            scatter[non_constant, -1] @ components / eigenvalues[is_nonzero]
        )
        weights = np.zeros(len(means) - 1)
        weights[non_constant] = solution - null_basis @ (null_basis.T @ solution)
        centre = self.origin + means
        return LinearPredictor(
            weights.tolist(), float(centre[-1] - centre[:-1] @ weights)
        )

    def mean_squared_error(self, predictor: LinearPredictor, fold: int) -> float:
        """Return the predictor's mean squared error on one fold."""
        weights = np.append(np.negative(predictor.weights), 1.0)
        residual_weights = np.append(
            self.origin @ weights - predictor.intercept, weights
        )
        return max(
            float(
                residual_weights
                @ self.products[fold]
                @ residual_weights
                / self.products[fold, 0, 0]
            ),
            0.0,
        )

    def r2(self, predictor: LinearPredictor, fold: int = 0) -> float:
        """Return the predictor's coefficient of determination (R-squared) on one fold."""
        gram = self.products[fold]
        mse = self.mean_squared_error(predictor, fold)
        variance = float(gram[-1, -1] / gram[0, 0] - (gram[0, -1] / gram[0, 0]) ** 2)
        return 1 - mse / variance if variance > 0 else float(mse == 0)


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Linear regression with an intercept and no regularisation."""

    name = "linear_regression"

    def fit(self, examples: Examples) -> Predictor:
        self.require_problem(examples, REGRESSION)
        if examples.n_features > MAX_DIRECT_FEATURES:
            return LinearPredictor(*smallest_weights(examples))
        sums = FoldSums.measure(examples)
        return sums.fit(range(len(sums.products)))

    def cross_validate(self, examples: Examples) -> list[float]:
        return self.cross_validate_and_fit(examples)[0]

    def cross_validate_and_fit(
        self, examples: Examples
    ) -> tuple[list[float], Predictor]:
        self.require_problem(examples, REGRESSION)
        if examples.n_features > MAX_DIRECT_FEATURES:
            return super().cross_validate_and_fit(examples)
        sums = FoldSums.measure(examples)
        folds = range(examples.n_folds)
        return [
            -sums.mean_squared_error(sums.fit(sums.folds_without(fold)), fold)
            for fold in folds
        ], sums.fit(folds)
