"""Batch scoring and prediction explanations using a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.columns import quoted
from siftwell.models.trained import TrainedModel
from siftwell.sources.tables import require_not_input_path, write_table


def score_table(
    df: DataFrame, model_path: str, output_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each row using only the saved model, and write the ``keep`` columns (default: all) and ``predicted``."""
    require_not_input_path(df, output_path)
    scored_df = TrainedModel.load(df.sparkSession, model_path).predict(df)
    return write_table(
        (
            scored_df
            if keep is None
            else scored_df.select(*map(quoted, keep), "predicted")
        ),
        output_path,
    )


def explain_table(
    df: DataFrame, model_path: str, label: str, output_path: str, keep: Sequence[str]
) -> DataFrame:
    """Write each row's ``keep`` columns, ``probability`` of class ``label``, base value and feature contributions."""
    require_not_input_path(df, output_path)
    explanations = TrainedModel.load(df.sparkSession, model_path).explain(df, label)
    return write_table(
        explanations.select(
            *map(quoted, keep), "probability", "base_value", "contributions"
        ),
        output_path,
    )
