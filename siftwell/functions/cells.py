"""Unpivot a table to long format, with one row per cell.

In this format, a single ``groupBy("_position")`` computes statistics for many columns. The generated code stays the
same size however wide the table is, and partial aggregation combines the cells before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import (
    nested_literal,
    number_sql,
    quoted,
    nan_to_null_sql,
)


def cells(
    df: DataFrame, value_exprs: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions in ``value_exprs`` to ``_position`` and ``_value``, retaining the ``keep`` columns.

    The array is built in a separate projection, so downstream operators see few columns and stay in whole-stage
    codegen. The outer explode prevents Spark from building the array two more times to filter out empty arrays.
    """
    keep_cols = [quoted(name) for name in keep]
    explode_fn = "posexplode_outer" if value_exprs else "posexplode"
    arrays_df = df.selectExpr(
        *keep_cols,
        f"CAST(array({', '.join(value_exprs)}) AS ARRAY<{data_type}>) AS _values",
    )
    return arrays_df.selectExpr(
        *keep_cols, f"{explode_fn}(_values) AS (_position, _value)"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns as doubles, with null for missing values."""
    return cells(df, [number_sql(name) for name in columns], "DOUBLE", keep)


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns as strings, with null for missing values.

    Equal values, including 0.0 and -0.0, produce the same string.
    """
    value_exprs = []
    for name in columns:
        field = df.schema[name]
        normalize_zero_sql = (
            " + CAST(0 AS FLOAT)"
            if field.dataType.typeName() in ("double", "float")
            else ""
        )
        value_exprs.append(
            f"CAST({nan_to_null_sql(field)}{normalize_zero_sql} AS STRING)"
        )
    return cells(df, value_exprs, "STRING", keep)


def lookup_by_column(values: Sequence, data_type: str) -> Column:
    """Return the element of ``values`` at the cell's column position, or null if it is out of bounds."""
    return F.get(nested_literal(list(values), f"array<{data_type}>"), "_position")


def column_name(columns: Sequence[str]) -> Column:
    """Return the name of the cell's source column."""
    return lookup_by_column(columns, "string").alias("column_name")


def reindex_by_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label per-column aggregates by column name. Columns with no cells get 0 for counts and null for the rest."""
    count_cols = [name for name, data_type in stats_df.dtypes if data_type == "bigint"]
    positions_df = stats_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "CAST(id AS INT) AS _position"
    )
    reindexed_df = positions_df.join(F.broadcast(stats_df), "_position", "left").fillna(
        0, count_cols
    )
    return reindexed_df.select(
        column_name(columns),
        *(name for name in stats_df.columns if name != "_position"),
    )
