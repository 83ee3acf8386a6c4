"""Column selection by type, and SQL snippets for building per-column expressions.

Operators apply the same expression to every column of tables that may have thousands. Written as SQL text, such a
projection takes one JVM call instead of a dozen calls per column.
"""

import json
import warnings
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.col(quoted(name))


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns of the given types, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns. Booleans are excluded."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the distinct ``names`` that exist in ``df``. Missing columns are skipped with a warning."""
    existing = []
    for name in dict.fromkeys(names):
        if name in df.columns:
            existing.append(name)
        else:
            warnings.warn(
                f"Skipping {name!r}: the table has no such column", stacklevel=3
            )
    return existing


def resolve_numeric_columns(df: DataFrame, names: Iterable[str] | None) -> list[str]:
    """Return the requested columns that exist, or all numeric columns if ``names`` is None."""
    return numeric_columns(df) if names is None else existing_columns(df, names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError``, before any job starts, if a required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The table has no column {missing[0]!r}; it has {df.columns}")


def require_choice(option_name: str, choice: str, choices: Iterable[str]) -> None:
    """Raise ``ValueError``, before any job starts, if an option has an unknown value."""
    if choice not in choices:
        raise ValueError(
            f"Unknown {option_name} {choice!r}; choose one of {list(choices)}"
        )


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL that converts a column's NaNs to null, so that missing values have a single representation."""
    name = quoted(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def number_sql(name: str) -> str:
    """Return SQL that casts a column to double and converts NaN to null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def double_sql(value: float | None) -> str:
    """Return a full-precision SQL double literal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that no character in the value can be parsed as syntax."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Embed a nested Python list or dictionary in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bucket_index(value: Column, bounds: list, data_type: str) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search. Null values map to 0."""
    bounds_array = nested_literal(bounds, f"array<{data_type}>")
    strides = nested_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def non_null_array(values: Iterable[Column], element_type: str) -> Column:
    """Build an array of the non-null values. Unlike ``array_compact``, this supports codegen."""
    empty_array = F.array().cast(f"array<{element_type}>")
    return F.concat(
        empty_array,
        *(
            F.when(value.isNull(), empty_array).otherwise(F.array(value))
            for value in values
        ),
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return replace_columns(
        df, {field.name: nan_to_null_sql(field) for field in df.schema}
    )


def round_numeric_columns(df: DataFrame, digits: int) -> DataFrame:
    """Round the fractional columns for display, using half-even rounding."""
    fractional_cols = columns_of_type(df, FractionalType)
    return replace_columns(
        df, {name: f"bround({quoted(name)}, {digits:d})" for name in fractional_cols}
    )
