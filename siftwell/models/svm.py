"""Support-vector classification and regression with an approximate RBF kernel.

An exact kernel SVM compares all pairs of rows. The Nystroem approximation instead represents a row by its similarity
to a fixed number of landmark rows (Williams and Seeger, 2001). A linear SVM is fitted on these features, over all
rows, by Newton-type steps on a smoothed hinge loss (Chapelle, 2007). Each step is one distributed aggregation shared
by the SVMs of all classes and folds; about a dozen steps are enough to converge.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.matrices import to_matrix
from siftwell.models.base import Learner, Predictor
from siftwell.models.examples import NOTHING_HELD_OUT, Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.sums import RowSums

# The hinge smoothing width starts at the target's scale and decays with each step, down to this fraction of it.
_NARROWING, _FINAL_WIDTH = 0.6, 0.01
# Small enough for a batch's kernel values to stay in the CPU cache while all SVMs use them.
_ROWS_PER_BATCH = 1024


class _RbfKernel(NamedTuple):
    """The RBF kernel between rows and landmarks, both in the encoder's compact representation."""

    landmarks: np.ndarray
    gamma: float
    n_numbers: int

    def basis(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's kernel value for every landmark, followed by a 1 for the intercept.

        Unlike matrix multiplication, ``einsum`` gives identical rows exactly equal results.
        """
        x, landmarks = (
            (points - self.landmarks[0])[:, : self.n_numbers]
            for points in (rows, self.landmarks)
        )
        distances = np.square(x).sum(axis=1)[:, None] + np.square(landmarks).sum(axis=1)
        distances -= np.einsum("rf,fl->rl", x, 2 * landmarks.T.copy())
        np.maximum(distances, 0, out=distances)
        category_codes = (
            points.T[self.n_numbers :].astype(np.int32, order="C")
            for points in (rows, self.landmarks)
        )
        for row_codes, landmark_codes in zip(*category_codes, strict=True):
            distances += (row_codes[:, None] != landmark_codes) * np.add(
                row_codes[:, None] > 0, landmark_codes > 0, dtype=np.int8
            )
        distances *= -self.gamma
        basis = np.empty((len(x), len(landmarks) + 1))
        np.exp(distances, out=basis[:, :-1])
        basis[:, -1] = 1
        return basis


@dataclass(frozen=True)
class KernelPredictor(Predictor):
    """Fitted SVMs, each with landmark weights followed by an intercept. Classification picks the top-scoring class."""

    kernel: _RbfKernel
    weights: np.ndarray
    classifies: bool

    def transform(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        kernel = self.kernel
        weights = self.weights
        is_classifier = self.classifies

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            x = to_matrix(features, kernel.landmarks.shape[1])
            scores = np.empty((len(features), len(weights)))
            for batch in _batch_slices(len(x)):
                scores[batch] = np.einsum("rl,ml->rm", kernel.basis(x[batch]), weights)
            return pa.array(
                scores.argmax(axis=1).astype(float) if is_classifier else scores[:, 0]
            )

        return df.withColumn("_prediction", predict(encoder.compact()))

    def save(self, folder: str) -> dict:
        arrays = {
            "landmarks": self.kernel.landmarks.tolist(),
            "weights": self.weights.tolist(),
        }
        return {**self.kernel._asdict(), **arrays, "classifies": self.classifies}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        kernel = _RbfKernel(
            np.array(document["landmarks"]), document["gamma"], document["n_numbers"]
        )
        return cls(kernel, np.array(document["weights"]), document["classifies"])


class _SvmSubproblem:
    """Optimiser state for a single one-vs-rest classifier or regressor, trained with one fold held out."""

    def __init__(
        self,
        held_out: int,
        positive_class: int | None,
        margin: float,
        start: np.ndarray,
        scale: float,
    ):
        self.held_out = held_out
        self._positive = positive_class
        self._margin = margin
        self._scale = scale
        self._width = scale
        self._final_width = scale * _FINAL_WIDTH
        self._trial, self._objective = start, math.inf
        self.weights, self.is_settled = start, False

    def derivatives(
        self, basis: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, negative gradient and approximate Hessian for a training batch at the trial weights."""
        # Both losses are sums of hinges max(0, sign * residual): one per row for classification, two for regression.
        if self._positive is None:
            sign = np.array([[1.0], [-1.0]])
            residual = labels - sign * self._margin - basis @ self._trial
        else:
            sign = np.where(labels == self._positive, 1.0, -1.0)[None]
            residual = sign - basis @ self._trial
        smooth_abs = np.hypot(residual, self._width)
        loss = (smooth_abs + sign * residual).sum() / 2
        neg_gradient = (residual / smooth_abs + sign).sum(axis=0) / 2
        weighted_basis = np.einsum(
            "rl,r->rl", basis, np.sqrt((self._width / smooth_abs**2).sum(axis=0) / 2)
        )
        return loss, neg_gradient @ basis, weighted_basis.T @ weighted_basis

    def advance(
        self, derivatives: np.ndarray, penalty: np.ndarray, tolerance: float
    ) -> None:
        """Given full-data derivatives, accept the trial and take a new step, or halve the step if the objective rose."""
        (loss,), neg_gradient, upper_triangle = np.split(
            derivatives, [1, 1 + len(penalty)]
        )
        objective = loss + self._trial @ penalty @ self._trial / 2
        improvement = self._objective - objective
        is_final_width = self._width == self._final_width
        self.is_settled = is_final_width and abs(improvement) <= tolerance * max(
            objective, self._scale
        )
        if improvement < 0:
            self._trial = (self._trial + self.weights) / 2
            return
        hessian = np.zeros_like(penalty)
        hessian[np.triu_indices_from(hessian)] = upper_triangle
        hessian += np.triu(hessian, 1).T + penalty
        # Inflate the diagonal, as duplicate landmarks would make the Hessian singular.
        hessian[np.diag_indices_from(hessian)] *= 1 + 1e-10
        self.weights, self._objective = self._trial, objective
        self._trial = self.weights + np.linalg.solve(
            hessian, neg_gradient - penalty @ self.weights
        )
        self._width = max(self._width * _NARROWING, self._final_width)


@dataclass(frozen=True)
class SupportVectorMachine(Learner):
    """An SVM with one-vs-rest hinge loss or, for regression, epsilon-insensitive loss with ``margin`` as epsilon.

    The kernel's ``gamma`` is ``1 / (n_features * variance)``, where the variance is taken over all feature values.
    """

    name = "support_vector_machine"
    kernel = "radial_approximate"
    c: float = 1.0
    margin: float = 0.1
    landmarks: int = 128
    tolerance: float = 1e-3
    max_passes: int = 100

    def fit(self, examples: Examples) -> KernelPredictor:
        return self.fit_without(examples, [NOTHING_HELD_OUT])[0]

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[KernelPredictor]:
        landmarks, landmark_labels = examples.first_drawn(self.landmarks)
        encoder = examples.encoder
        n_numeric = len(examples.encoder.numbers)
        encoded_df = examples.encoded(encoder.compact()).persist()
        try:
            sums = RowSums(encoded_df, len(encoder.columns))
            origins = (
                landmarks[:, :n_numeric].sum(axis=1).mean() / examples.n_features,
                landmark_labels.mean(),
            )
            feature_stats, label_stats = _compute_distribution_stats(
                sums, n_numeric, len(encoder.dummies.names), *origins
            )
            kernel = _RbfKernel(
                landmarks,
                1 / (examples.n_features * feature_stats.std**2 or 1),
                n_numeric,
            )
            intercept, scale = (0.0, 1.0) if examples.n_classes else label_stats
            initial_weights = np.append(np.zeros(len(landmarks)), intercept)
            classes = range(examples.n_classes) or [None]
            # Binary classification needs only one SVM; the other class uses the negated weights.
            classes_to_fit = classes[:1] if len(classes) == 2 else classes
            machines = [
                _SvmSubproblem(fold, label, self.margin, initial_weights, scale or 1)
                for fold in folds
                for label in classes_to_fit
            ]
            self._train(machines, kernel, sums)
        finally:
            encoded_df.unpersist()
        fold_weights = np.split(
            np.stack([machine.weights for machine in machines]), len(folds)
        )
        if len(classes) == 2:
            fold_weights = [np.vstack([weights, -weights]) for weights in fold_weights]
        for fold, weights in zip(folds, fold_weights, strict=True):
            # Never predict a class without training rows, even when all other classes have negative scores.
            weights[np.equal(examples.without(fold).class_sizes, 0), -1] = np.finfo(
                float
            ).min
        return [
            KernelPredictor(kernel, weights, examples.n_classes > 0)
            for weights in fold_weights
        ]

    def _train(
        self, machines: list[_SvmSubproblem], kernel: _RbfKernel, sums: RowSums
    ) -> None:
        n_weights = len(kernel.landmarks) + 1
        penalty = np.pad(kernel.basis(kernel.landmarks)[:, :-1], (0, 1)) / self.c
        for _ in range(self.max_passes):
            shape = len(machines), 1 + n_weights + n_weights * (n_weights + 1) // 2
            totals = sums.total(partial(_compute_derivatives, machines, kernel), shape)
            for machine, derivatives in zip(machines, totals, strict=True):
                machine.advance(derivatives, penalty, self.tolerance)
            machines = [machine for machine in machines if not machine.is_settled]
            if not machines:
                return
        warnings.warn(
            f"The support-vector machine did not settle in {self.max_passes} passes",
            stacklevel=2,
        )


def _compute_derivatives(
    machines: list[_SvmSubproblem],
    kernel: _RbfKernel,
    x: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    n_machines = len(machines)
    n_weights = len(kernel.landmarks) + 1
    losses, neg_gradients, hessians = totals = (
        np.zeros(n_machines),
        np.zeros((n_machines, n_weights)),
        np.zeros((n_machines, n_weights, n_weights)),
    )
    for batch in _batch_slices(len(x)):
        basis = kernel.basis(x[batch])
        for held_out, indices in groupby(
            range(n_machines), lambda index: machines[index].held_out
        ):
            train_mask = folds[batch] != held_out
            train_data = (
                (basis, labels[batch])
                if train_mask.all()
                else (basis[train_mask], labels[batch][train_mask])
            )
            for index in indices:
                for total, batch_sum in zip(
                    totals, machines[index].derivatives(*train_data), strict=True
                ):
                    total[index] += batch_sum
    return np.column_stack(
        [losses, neg_gradients, hessians[:, *np.triu_indices(n_weights)]]
    )


def _batch_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, n_rows, _ROWS_PER_BATCH)
    ]


class _DistributionStats(NamedTuple):
    mean: float
    std: float


def _compute_distribution_stats(
    sums: RowSums, n_numeric: int, n_dummies: int, origin: float, label_origin: float
) -> list[_DistributionStats]:
    """Return the mean and std of all feature values, then of the labels, each shifted by an origin for stability."""

    def compute_power_sums(
        x: np.ndarray, labels: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        shifted = x[:, :n_numeric] - origin, labels - label_origin
        totals = np.array(
            [[values.size, values.sum(), np.square(values).sum()] for values in shifted]
        )
        n_ones = np.count_nonzero(x[:, n_numeric:])
        totals[0] += [len(x) * n_dummies - n_ones, n_ones] @ np.vander(
            [-origin, 1 - origin], 3, increasing=True
        )
        return totals

    return [
        _DistributionStats(
            float(centre + total / n),
            math.sqrt(max(sum_squares / n - (total / n) ** 2, 0)),
        )
        for centre, (n, total, sum_squares) in zip(
            (origin, label_origin), sums.total(compute_power_sums, (2, 3)), strict=True
        )
    ]
