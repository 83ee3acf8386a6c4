"""Parquet table I/O and helpers for small result tables built from fitted values."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftwell.functions.columns import round_numeric_columns
from siftwell.sources import files


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``. The table may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def require_not_input_path(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if ``df`` reads from files at or under ``path``."""
    spark = df.sparkSession
    name = files.resolve_hadoop_path(spark, path)[1].getName()
    sources = (unquote(source) for source in df.inputFiles())
    source_by_dir = {
        source.rpartition("/")[0]: source
        for source in sources
        if f"/{name}/" in f"{source}/"
    }
    files.require_disjoint_paths(spark, path, source_by_dir.values())


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, after checking that ``path`` holds no inputs of ``df`` or unrelated files."""
    require_not_input_path(df, path)
    partition_prefixes = tuple(f"{name}=" for name in partition_by)
    files.require_safe_overwrite(
        df.sparkSession, path, files.SPARK_OUTPUT_PREFIXES + partition_prefixes
    )
    return df.write.mode("overwrite").partitionBy(*partition_by)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and return the written table."""
    create_overwrite_writer(df, path, partition_by).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as one per column, feature or candidate model."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def format_table(df: DataFrame, digits: int = 4) -> str:
    """Format a small DataFrame as aligned text, with numeric columns rounded."""
    pandas_df = round_numeric_columns(df, digits).toPandas()
    return pandas_df.to_string(index=False) if len(pandas_df) else "(none)"
