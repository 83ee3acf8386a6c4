"""A trained model bundled with everything needed for inference, with support for saving and loading."""

import logging
import uuid
import warnings
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import require_choice, require_columns
from siftwell.models.base import Learner, Predictor
from siftwell.models.examples import Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.forest import Forest
from siftwell.models.least_squares import LinearPredictor
from siftwell.models.spark_ml import SparkMlPredictor
from siftwell.models.svm import KernelPredictor
from siftwell.models.target import Target
from siftwell.operators.missing import not_missing_sql
from siftwell.sources import files
from siftwell.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_PREDICTOR_CLASSES = {
    kind.__name__: kind
    for kind in (Forest, KernelPredictor, LinearPredictor, SparkMlPredictor)
}
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TrainedModel:
    """A predictor together with the imputation values, categories and classes learned from its training data."""

    spark: SparkSession
    name: str
    parameters: dict[str, Any]
    target: Target
    encoder: FeatureEncoder
    predictor: Predictor

    @classmethod
    def fit(cls, learner: Learner, examples: Examples) -> Self:
        """Train on all the examples."""
        return cls.of(learner, examples, learner.fit(examples))

    @classmethod
    def of(cls, learner: Learner, examples: Examples, predictor: Predictor) -> Self:
        """Wrap a predictor that the learner has already fitted on the examples."""
        return cls(
            examples.spark,
            learner.name,
            asdict(learner),
            examples.target,
            examples.encoder,
            predictor,
        )

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column in the target's type. It is null where a non-imputed numeric feature is missing."""
        require_columns(df, self.encoder.columns)
        is_complete = F.expr(not_missing_sql(df, self.encoder.required_columns))
        prediction = F.when(is_complete, self.target.decode(F.col("_prediction")))
        return (
            self.predictor.transform(df, self.encoder)
            .withColumn(output_col, prediction)
            .drop("_prediction")
        )

    def explain(self, df: DataFrame, label: str) -> DataFrame:
        """Add a class's ``probability``, split into a ``base_value`` and the ``contributions`` of ``encoder.columns``."""
        if not isinstance(self.predictor, Forest) or self.target.classes is None:
            raise ValueError(
                f"Only a forest that predicts classes can be explained, not this {self.name} model"
            )
        require_columns(df, self.encoder.columns)
        require_choice("class", label, self.target.classes)
        return self.predictor.explain(
            df, self.encoder, self.target.classes.index(label)
        )

    def feature_importances(self, top_n: int = 10) -> DataFrame:
        """Return the top features as ``place``, ``feature`` and ``importance``. Importances sum to 1 over all features."""
        importances = self.predictor.importances()
        if importances is None:
            warnings.warn(
                f"A {self.name} model has no feature importances", stacklevel=2
            )
        pairs = (
            []
            if importances is None
            else zip(self.encoder.names, importances.tolist(), strict=True)
        )
        ranked = enumerate(
            sorted(pairs, key=lambda pair: (-pair[1], pair[0]))[:top_n], start=1
        )
        rows = [(rank, *pair) for rank, pair in ranked]
        return create_small_dataframe(
            self.spark, rows, "place int, feature string, importance double"
        )

    def coefficients(self) -> DataFrame:
        """Return a linear model's ``coefficient`` per ``label`` and ``term`` (a feature name or ``intercept``).

        For a binary classifier with a single weight vector, the label is the second class; for regression it is null.
        """
        matrix = self.predictor.coefficients()
        if matrix is None:
            raise ValueError(f"A {self.name} model has no coefficients")
        labels = self.target.classes or [None]
        rows = [
            (label, term, weight)
            for label, weights in zip(labels[-len(matrix) :], matrix.tolist())
            for term, weight in zip(
                [*self.encoder.names, "intercept"], weights, strict=True
            )
        ]
        return create_small_dataframe(
            self.spark, rows, "label string, term string, coefficient double"
        )

    def save(self, path: str) -> None:
        """Save the model as JSON and Parquet, replacing any previous version. Loading it executes no stored code.

        Large artifacts go to a new subdirectory, and the metadata that references them is written last. An interrupted
        save therefore leaves the previous version active, and jobs that have loaded it can keep using it. Older
        artifacts are deleted if this process wrote them; :func:`list_unreferenced_dirs` lists the rest.
        """
        parts_dir = f"parts-{uuid.uuid4().hex}"
        previous_dir = _read_metadata(self.spark, path).get("parts")
        files.create_dir(self.spark, f"{path}/{parts_dir}")
        metadata = {
            "name": self.name,
            "parameters": self.parameters,
            "target": asdict(self.target),
            "encoder": asdict(self.encoder),
            "kind": type(self.predictor).__name__,
            "parts": parts_dir,
            "replaced_parts": previous_dir,
            "predictor": self.predictor.save(f"{path}/{parts_dir}/predictor"),
        }
        files.write_json(self.spark, f"{path}/{_METADATA_FILE}", metadata)
        for stale_dir in list_unreferenced_dirs(self.spark, path):
            files.remove_dir_if_owned(self.spark, stale_dir)
        log.info("Saved the %s model at %s", self.name, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, pin: str | None = None) -> Self:
        """Load a saved model, raising ``FileNotFoundError`` if there is none at ``path``.

        If ``pin`` is set, the first call snapshots the model to that directory. Later calls load the snapshot, even
        if the model at ``path`` has since been overwritten.
        """
        if pin is not None:
            if not _read_metadata(spark, pin):
                cls.load(spark, path).save(pin)
            path = pin
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark,
            metadata["name"],
            metadata["parameters"],
            Target(**metadata["target"]),
            FeatureEncoder.from_document(metadata["encoder"]),
            _PREDICTOR_CLASSES[metadata["kind"]].load(
                spark, f"{path}/{metadata['parts']}/predictor", metadata["predictor"]
            ),
        )


def list_unreferenced_dirs(spark: SparkSession, path: str) -> list[str]:
    """List artifact directories that neither the current nor the previous model version uses, which can be expired."""
    metadata = _read_metadata(spark, path)
    referenced = metadata.get("parts"), metadata.get("replaced_parts")
    return [
        f"{path}/{name}"
        for name in files.list_dir(spark, path)
        if name.startswith("parts-") and name not in referenced
    ]


def _read_metadata(spark: SparkSession, path: str) -> dict:
    return (
        files.read_json(spark, f"{path}/{_METADATA_FILE}")
        if files.is_file(spark, f"{path}/{_METADATA_FILE}")
        else {}
    )
