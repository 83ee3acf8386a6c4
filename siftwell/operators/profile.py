"""Table profiling: a schema and size overview, and the data for a four-panel profile chart."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from siftwell.functions.cells import column_name, lookup_by_column
from siftwell.functions.columns import aliased_exprs, quoted, text_columns
from siftwell.operators.categories import top_values
from siftwell.operators.histograms import histograms
from siftwell.operators.missing import missing_patterns

# Bytes per value for fixed-width types. Unlisted types default to eight.
_TYPE_BYTE_WIDTHS = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "decimal": 16,
}


def _column_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"coalesce(sum(octet_length({name})), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"coalesce(sum(octet_length(to_json({name}))), 0)"
    return f"count(1) * {_TYPE_BYTE_WIDTHS.get(field.dataType.typeName(), 8)}"


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``data_type`` and uncompressed size ``n_bytes``, with the table's ``n_rows``.

    Nested values are measured as serialized JSON.
    """
    sizes_sql = ", ".join(map(_column_size_sql, df.schema))
    return (
        df.selectExpr("count(1) AS n_rows", f"array({sizes_sql}) AS sizes")
        .selectExpr("n_rows", "posexplode(sizes) AS (_position, n_bytes)")
        .select(
            column_name(df.columns),
            *aliased_exprs(position="_position + 1"),
            lookup_by_column([data_type for _, data_type in df.dtypes], "string").alias(
                "data_type"
            ),
            "n_rows",
            "n_bytes",
        )
    )


def data_profile(df: DataFrame) -> DataFrame:
    """Return row counts ``n`` by ``panel``, ``column_name`` and ``bucket``.

    The panels are ``pattern`` (which columns are missing together), ``missing`` (per affected column),
    ``histogram`` (every numeric column, with bin edges) and ``top`` (top ten values of the first text column).
    """
    patterns_df = missing_patterns(df)
    missing_counts_df = (
        patterns_df.selectExpr(
            "n_rows", "posexplode(split(pattern, '')) AS (_position, mark)"
        )
        .filter("mark = '1'")
        .groupBy("_position")
        .agg(*aliased_exprs(n="sum(n_rows)"))
    )
    panels = [
        histograms(df).selectExpr(
            "'histogram' AS panel",
            "column_name",
            "string(bin) AS bucket",
            "lower_edge",
            "upper_edge",
            "n",
        ),
        patterns_df.selectExpr(
            "'pattern' AS panel",
            "'*' AS column_name",
            "pattern AS bucket",
            "n_rows AS n",
        ),
        missing_counts_df.select(
            column_name(df.columns),
            *aliased_exprs(panel="'missing'", bucket="'*'"),
            "n",
        ),
    ]
    for name in text_columns(df)[:1]:
        top_df = top_values(df, name)
        panels.append(
            top_df.select(
                F.lit(name).alias("column_name"),
                *aliased_exprs(panel="'top'", bucket="value"),
                "n",
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )
