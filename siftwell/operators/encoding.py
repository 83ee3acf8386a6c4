"""Dummy encoding of text columns.

A column's categories are its distinct values in code-point order. The first is dropped as the reference category, and
the rest become dummy variables named ``column_value``. Null, reference and unseen values activate no dummy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name, unpivot_text
from siftwell.functions.columns import (
    column,
    nested_literal,
    bucket_index,
    existing_columns,
    non_null_array,
    quoted,
    text_columns,
    text_sql,
)
from siftwell.operators.lookup import LookupTable
from siftwell.operators.ranking import with_row_index
from siftwell.scratch import checkpoint_with_metrics

# Category names are stored in the model, so they must fit in the memory of the process that submits its jobs.
MAX_CATEGORY_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 64


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_text(df, columns).filter("_value IS NOT NULL").distinct()


@dataclass(frozen=True)
class DummyEncoder:
    """Dummy encoder that stores each column's non-reference categories, which must fit in a query plan or model."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        max_bytes: int = MAX_CATEGORY_BYTES,
    ) -> Self:
        """Learn the categories of the given columns (default: all text columns)."""
        columns = text_columns(df) if columns is None else existing_columns(df, columns)
        if not columns:
            return cls({})
        size_expr = F.sum(F.octet_length("_value") + _BYTES_PER_ENTRY)
        categories_df, metrics = checkpoint_with_metrics(
            _distinct_categories(df, columns), n_bytes=size_expr
        )
        if (metrics["n_bytes"] or 0) > max_bytes:
            raise ValueError(
                f"The categories of {columns} take over {max_bytes} bytes; CategoryIndex has no limit"
            )
        categories = {name: [] for name in columns}
        for position, value in sorted(categories_df.collect()):
            categories[columns[position]].append(value)
        return cls(
            {name: sorted_values[1:] for name, sorted_values in categories.items()}
        )

    @property
    def names(self) -> list[str]:
        """The names of the dummy variables."""
        return [
            f"{source}_{value}"
            for source, values in self.categories.items()
            for value in values
        ]

    def tests_sql(self) -> list[str]:
        """Return one SQL predicate per dummy that is true when the row matches its category."""
        return [
            f"string({quoted(source)}) <=> {text_sql(value)}"
            for source, values in self.categories.items()
            for value in values
        ]

    def numbers(self) -> list[Column]:
        """Return the 1-based index of the active dummy for each encoded column, or 0 if none is active."""
        indices = []
        for source, values in self.categories.items():
            value = column(source).cast("string")
            index = bucket_index(value, values, "string")
            indices.append(
                F.when(
                    F.get(nested_literal(values, "array<string>"), index - 1) == value,
                    index,
                ).otherwise(0)
            )
        return indices

    def column_names(self, df: DataFrame) -> list[str]:
        """Return the output column name that :meth:`transform` uses for each dummy.

        Spark column names are case-insensitive, so a colliding name, such as ``region_metro`` after
        ``region_Metro``, gets a numeric suffix: ``region_metro_2``.
        """
        used_names = {
            name.lower() for name in df.columns if name not in self.categories
        }
        columns = []
        for name in self.names:
            candidates = (
                name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
            )
            columns.append(
                next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
            )
            used_names.add(columns[-1].lower())
        return columns

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the encoded columns and append one boolean column per dummy."""
        passthrough = [name for name in df.columns if name not in self.categories]
        # The names come from the data, so they must not pass through SQL text, where Spark would expand ${...}.
        return df.selectExpr(*map(quoted, passthrough), *self.tests_sql()).toDF(
            *passthrough, *self.column_names(df)
        )

    def set_names(self) -> Column:
        """Return the names of each row's active dummies, using one set lookup per column regardless of cardinality."""
        names = []
        for source, values in self.categories.items():
            value = column(source).cast("string")
            is_known = F.expr(
                f"string({quoted(source)}) IN ({', '.join(['NULL', *map(text_sql, values)])})"
            )
            names.append(F.when(is_known, F.concat(F.lit(f"{source}_"), value)))
        return non_null_array(names, "string")


@dataclass(frozen=True)
class CategoryIndex:
    """Sparse dummy encoder for any cardinality, using a lookup table to map each row to its active dummy positions."""

    columns: list[str]
    dummies: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Assign each dummy a 0-based position, ordered by column and then by category."""
        columns = text_columns(df) if columns is None else existing_columns(df, columns)
        indexed = with_row_index(
            _distinct_categories(df, columns), ["_position", "_value"], "number"
        )
        reference_indices = [
            row[1] for row in indexed.groupBy("_position").min("number").collect()
        ]
        offset_sql = " + ".join(
            ["0", *(f"int(number > {index})" for index in reference_indices)]
        )
        non_reference_df = indexed.filter(~F.col("number").isin(reference_indices))
        dummies = non_reference_df.selectExpr(
            "_position", "_value", f"int(number - ({offset_sql})) AS position"
        )
        return cls(columns, LookupTable.measure(dummies))

    @property
    def size(self) -> int:
        """The number of dummy variables."""
        return self.dummies.n_rows

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each dummy."""
        name = F.concat_ws("_", column_name(self.columns), "_value")
        return self.dummies.table.select("position", name.alias("name"))

    def transform(self, df: DataFrame, output_column: str = "positions") -> DataFrame:
        """Add an array column with the positions of each row's active dummies in ascending order."""
        temp_columns = [f"_dummy_{index}" for index in range(len(self.columns))]
        for index, source in enumerate(self.columns):
            # Size each lookup separately, so one with a few hot keys is broadcast even if the others are large.
            lookup_df = self.dummies.table.filter(f"_position = {index}")
            lookup_df = LookupTable.measure(
                lookup_df.selectExpr(
                    "_value AS _category", f"position AS {temp_columns[index]}"
                )
            ).side
            df = df.join(
                lookup_df, column(source).cast("string") == F.col("_category"), "left"
            ).drop("_category")
        return df.withColumn(
            output_column, non_null_array(map(F.col, temp_columns), "int")
        ).drop(*temp_columns)
