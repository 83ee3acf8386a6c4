"""Target column metadata and problem type inference (classification or regression)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, StringType

from siftwell.functions.cells import cells, unpivot_text
from siftwell.functions.columns import (
    column,
    columns_of_type,
    nested_literal,
    require_columns,
    nan_to_null_sql,
)

CLASSIFICATION = "classification"
REGRESSION = "regression"

# A non-string target is treated as categorical if it has at most this many distinct values.
MAX_NUMERIC_CLASSES = 10


@dataclass(frozen=True)
class Target:
    """The target column. ``classes`` holds its values as strings, in ascending order, or ``None`` for regression."""

    name: str
    data_type: str
    classes: list[str] | None

    @property
    def problem(self) -> str:
        """The problem type: ``classification`` or ``regression``."""
        return REGRESSION if self.classes is None else CLASSIFICATION

    @property
    def spark_type(self) -> DataType:
        """The Spark data type of a prediction."""
        return (
            DoubleType() if self.classes is None else DataType.fromDDL(self.data_type)
        )

    @property
    def actual(self) -> Column:
        """The target column cast to the prediction type."""
        return column(self.name).cast(self.spark_type)

    def decode(self, prediction: Column) -> Column:
        """Map a predicted class index to its label. Regression predictions are returned unchanged."""
        if self.classes is None:
            return prediction
        return nested_literal(self.classes, "array<string>")[
            prediction.cast("int")
        ].cast(self.data_type)


def infer_problem_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, str]:
    """Infer each column's problem type: classification for strings, booleans or at most ten distinct values.

    The result is exact and avoids a distinct count on continuous columns. A first scan hashes each column's values
    into 64 buckets; more than ten occupied buckets imply more than ten distinct values. Only the remaining
    low-cardinality columns need an exact distinct count.
    """
    columns = list(df.columns if columns is None else columns)
    require_columns(df, columns)
    categorical = columns_of_type(df, (StringType, BooleanType))
    candidates, continuous = [name for name in columns if name not in categorical], []
    for count_fn in (_count_occupied_buckets, _count_distinct_values):
        if candidates:
            counts = count_fn(df, candidates).collect()
            continuous += [
                candidates[position]
                for position, n_values in counts
                if n_values > MAX_NUMERIC_CLASSES
            ]
            candidates = [name for name in candidates if name not in continuous]
    return {
        name: REGRESSION if name in continuous else CLASSIFICATION for name in columns
    }


def infer_problem_type(df: DataFrame, target: str) -> str:
    """Infer the problem type of a single target column."""
    return infer_problem_types(df, [target])[target]


def _count_occupied_buckets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = [nan_to_null_sql(df.schema[name]) for name in columns]
    bucket_masks = [
        f"IF({value} IS NULL, 0L, shiftleft(1L, hash({value}) & 63))"
        for value in values
    ]
    return (
        cells(df, bucket_masks, "BIGINT")
        .groupBy("_position")
        .agg(F.bit_count(F.bit_or("_value")))
    )


def _count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_text(df, columns).groupBy("_position").agg(F.count_distinct("_value"))
    )
