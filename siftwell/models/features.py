"""Encode table columns as model features, consistently for training and inference."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from siftwell.concurrency import run_concurrently
from siftwell.functions.columns import (
    columns_of_type,
    aliased_exprs,
    numeric_columns,
    quoted,
    text_columns,
)
from siftwell.operators.encoding import DummyEncoder
from siftwell.operators.missing import Imputer
from siftwell.operators.scaling import Scaler
from siftwell.sources import files

_MAX_DUMMIES_IN_DENSE_VECTOR = 100


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature preprocessing fitted on a training table.

    The features are the numeric columns in ``numbers`` (booleans as 1 and 0), optionally imputed and scaled, followed
    by the dummy variables of the text columns.
    """

    numbers: list[str]
    filler: Imputer
    scaler: Scaler
    dummies: DummyEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str | None = None,
        standardise: bool = False,
    ) -> Self:
        """Fit the categories and, optionally, a ``mean`` or ``median`` imputer and a scaler on the imputed values."""
        features = df.select(*map(quoted, columns))
        numeric_cols = columns_of_type(features, (NumericType, BooleanType))
        text_cols = text_columns(features)
        unsupported = [
            name for name in columns if name not in (*numeric_cols, *text_cols)
        ]
        if unsupported or not columns:
            raise ValueError(
                f"A model needs features that are numbers, booleans or text; cannot use {unsupported}"
            )

        def fit_numeric() -> tuple[Imputer, Scaler]:
            imputer = (
                Imputer.fit(df, numeric_cols, strategy) if strategy else Imputer({})
            )
            return imputer, (
                Scaler.fit(imputer.transform(df), numeric_columns(features))
                if standardise
                else Scaler({})
            )

        stages, dummies = run_concurrently(
            df.sparkSession, [fit_numeric, lambda: DummyEncoder.fit(df, text_cols)]
        )
        return cls(numeric_cols, *stages, dummies)

    @property
    def columns(self) -> list[str]:
        """The input columns that the features are derived from."""
        return [*self.numbers, *self.dummies.categories]

    @property
    def required_columns(self) -> list[str]:
        """The numeric columns that are not imputed, and so must have a value at prediction time."""
        return [name for name in self.numbers if name not in self.filler.values]

    @property
    def names(self) -> list[str]:
        """The feature names."""
        return [*self.numbers, *self.dummies.names]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute and scale numeric columns in place, and replace text columns with a readable ``set_dummies``."""
        prepared = self.scaler.transform(self.filler.transform(df))
        return prepared.withColumn("set_dummies", self.dummies.set_names()).drop(
            *self.dummies.categories
        )

    def numbers_sql(self) -> list[str]:
        """Return SQL for each numeric feature as a double. Features that were constant or all-null at fit are 0."""
        exprs = {name: self.filler.filled_sql(name) for name in self.numbers}
        exprs.update(
            {
                name: self.scaler.scaled_sql(name, exprs[name])
                for name in self.scaler.scales
            }
        )
        return [f"coalesce({expr}, 0D)" for expr in exprs.values()]

    def array(self) -> Column:
        """Return all features as a single array column."""
        features = [
            *self.numbers_sql(),
            *(f"double({predicate})" for predicate in self.dummies.tests_sql()),
        ]
        return F.expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")

    def compact(self) -> Column:
        """Return an array with one element per input column: numeric values, then each text column's dummy index."""
        return F.array(*map(F.expr, self.numbers_sql()), *self.dummies.numbers()).cast(
            "array<double>"
        )

    @property
    def first_dummies(self) -> list[int]:
        """The feature offset of each text column's first dummy variable."""
        return list(
            accumulate(
                map(len, self.dummies.categories.values()), initial=len(self.numbers)
            )
        )[:-1]

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the features as a Spark ML vector, using a sparse vector if there are many dummy variables."""
        if len(self.dummies.names) <= _MAX_DUMMIES_IN_DENSE_VECTOR:
            return df.withColumn(output_col, array_to_vector(self.array()))
        return self._with_sparse_vector(df, output_col)

    def _with_sparse_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        categories = {
            name: values for name, values in self.dummies.categories.items() if values
        }
        numeric_exprs = {
            f"_number_{index}": sql for index, sql in enumerate(self.numbers_sql())
        }
        # Add a prefix because Spark ML does not allow empty category names.
        text_exprs = {
            f"_text_{index}": f"concat('=', {quoted(name)})"
            for index, name in enumerate(categories)
        }
        indices = [f"{name}_index" for name in text_exprs]
        vectors = [f"{name}_vector" for name in text_exprs]

        # Null, dropped and unseen values share the index after the last label, which the encoder then drops.
        indexed = df.select("*", *aliased_exprs(**numeric_exprs, **text_exprs))
        for values, name, index in zip(
            categories.values(), text_exprs, indices, strict=True
        ):
            labels = [f"={value}" for value in values]
            indexed = StringIndexerModel.from_labels(
                labels, name, index, handleInvalid="keep"
            ).transform(indexed)
        one_hot = (
            OneHotEncoder(inputCols=indices, outputCols=vectors, dropLast=True)
            .fit(indexed)
            .transform(indexed)
        )
        assembled = VectorAssembler(
            inputCols=[*numeric_exprs, *vectors], outputCol=output_col
        ).transform(one_hot)
        return assembled.drop(*numeric_exprs, *text_exprs, *indices, *vectors)

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Deserialize an encoder from the output of ``dataclasses.asdict``."""
        stages = (
            Imputer(**document["filler"]),
            Scaler(**document["scaler"]),
            DummyEncoder(**document["dummies"]),
        )
        return cls(document["numbers"], *stages)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted encoder to a single JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by :meth:`save`."""
        return cls.from_document(files.read_json(spark, path))
