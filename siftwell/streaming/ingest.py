"""Streaming ingestion of CSV exports."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.dates import date_parts, parse_date
from siftwell.sources import exports, files
from siftwell.streaming.runner import StreamJob, append_stream, file_stream_reader


def ingest_exports(
    spark: SparkSession,
    raw_path: str,
    schema: str | StructType,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Ingest CSV files as they land under ``raw_path``, adding date parts if there is a ``date`` column.

    Valid and quarantined records are two partitions of one table, so a single commit covers both. Pass that table to
    ``exports.LoadedRecords.of`` to separate them.
    """
    files.require_path_exists(spark, raw_path)
    files.require_disjoint_paths(spark, folder, [raw_path])
    records = exports.parse_records(
        exports.read_lines(file_stream_reader(spark), raw_path), schema
    )
    if "date" in records.columns:
        records = records.withColumns(date_parts(parse_date(F.col("date"))))
    return append_stream(
        exports.with_status(records),
        folder,
        interval,
        partition_by=[exports.STATUS_COLUMN],
    )
