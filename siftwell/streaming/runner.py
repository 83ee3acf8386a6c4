"""Helpers for starting streaming queries and writing their output.

Each job uses one directory, with its output under ``table`` and its Spark checkpoint under ``checkpoint``. Restarting
on the same directory resumes from the checkpoint without losing or duplicating input. With no ``interval``, a job
processes the available data and stops; with one, such as ``"1 minute"``, it keeps running on that trigger interval.

No job sets a watermark, because data may arrive weeks late and must not be dropped. State is kept off-heap in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from siftwell.sources import files
from siftwell.sources.keyed_table import KeyedTable

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_BYTES_PER_CORE = 256 * 2**20
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches of bounded size.

    Overrides ``maxFileAge``: by default, Spark silently skips files modified over a week before the newest file.
    """
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream. ``schema`` is required only if the directory is empty."""
    files.require_path_exists(spark, path)
    reader = file_stream_reader(spark).schema(
        schema or spark.read.parquet(str(path)).schema
    )
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so wrap the file name in a single-alternative glob.
        folder, separator, name = str(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(str(path))


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query. State store settings not set on the session get defaults for this query only."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in defaults.items():
            spark.conf.set(name, value)
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for name in defaults:
            spark.conf.unset(name)


def append_stream(
    stream: DataFrame,
    folder: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append a stream to the job's table. Spark's file sink commits each batch exactly once."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        start(spark, writer, folder, interval),
        lambda: spark.read.schema(stream.schema).parquet(path),
    )


def upsert_aggregates(
    agg_df: DataFrame, key: Sequence[str], folder: str, interval: str | None
) -> StreamJob:
    """Upsert a streaming aggregate into the job's table. Each micro-batch writes only the updated groups."""
    spark = agg_df.sparkSession

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    table = KeyedTable(
        spark,
        f"{folder}/table",
        add_batch_id(agg_df, 0).schema,
        key,
        version=["batch_id"],
    )
    writer = agg_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.merge(add_batch_id(batch_df, batch_id))
    )
    return StreamJob(
        start(spark, writer, folder, interval), lambda: table.read().drop("batch_id")
    )
