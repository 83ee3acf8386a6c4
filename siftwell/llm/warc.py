"""Write pages to sorted, sharded WARC archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or task retries.
Each file is renamed to its final name once complete, and the archive is valid only after its manifest is committed.
Executors access the folder through PyArrow, so it can be on a shared file system, HDFS or an object store.
"""

import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwell.functions.columns import column, bucket_index, require_columns
from siftwell.functions.draws import DEFAULT_SEED, uniform
from siftwell.llm.stored import MaterializedTable, join_materialized, materialize
from siftwell.llm.texts import text_or_empty
from siftwell.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from siftwell.operators.ranking import with_row_index
from siftwell.sources import files

MANIFEST = "_manifest"
_MIN_SHARDS = 32
_SHARD_BYTES = 2**31
_SAMPLED_KEYS_PER_SHARD = 32
_SORTED_URL_CHARACTERS = 256
_HEADER_BYTES = 500
_BATCH_BYTES = 2**23
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("n_records", pa.int64()),
        ("n_bytes", pa.int64()),
        ("sha256", pa.string()),
    ]
    + [("first_url", pa.string()), ("last_url", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
    ]
    + [
        ("refers_to", pa.int64()),
        ("refers_to_record", pa.string()),
        ("payload_bytes", pa.int64()),
    ]
    + [("payload_digest", pa.string()), ("payload", pa.binary()), ("file", pa.string())]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 2**28,
    shards: int | None = None,
    min_revisit_bytes: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row, sorted by URL and id, and return the manifest (one row per file).

    Rows are range-partitioned into about ``shards`` shards of equal byte size (default: one per 2 GiB, minimum 32).
    A shard rolls over to a new file after ``file_bytes`` of compressed records. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the rows with the largest id become responses and the rest revisits.
    Every record is dated ``date``. URLs are stored in full, but those sharing their first 256 characters sort by id.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. A null id is omitted from the headers
    and sorts first. Duplicate rows each get a record. An interrupted run is safe to retry; a completed archive is
    never overwritten.
    """
    spark = pages.sparkSession
    require_columns(pages, [id_column, url_column, html_column])
    if files.exists(spark, f"{folder}/{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive")
    df = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        column(url_column).alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    df = df.withColumns({"sha1": F.unhex(F.sha1("payload")), "key": _sort_key()})
    index = materialize(
        df.withColumn("size", F.length("payload")).drop("payload"), size=F.sum("size")
    )
    # Each revisit reference sorts just before its page, so payloads need no join and are shuffled only once.
    revisit_refs = _revisit_references(
        index.table.filter(F.col("size") >= min_revisit_bytes)
    )
    bounds = _shard_bounds(index, shards)
    entries = df.unionByName(revisit_refs, allowMissingColumns=True)
    entries = entries.withColumn("shard", bucket_index(F.col("key"), bounds, "string"))
    sort_columns = ["key", "sha1", F.col("original_id").asc_nulls_last(), "url"]
    sorted_df = entries.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        *sort_columns
    )
    folder_uri = _resolve_uri(spark, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, batch.num_rows, 256)
        )
        for shard, rows in groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks),
            itemgetter("shard"),
        ):
            manifest_rows = _write_shard(
                folder_uri, shard, _iter_records(rows, date), date, file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(manifest_rows), _MANIFEST_SCHEMA)

    sorted_df.mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA)).write.mode(
        "append"
    ).parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count, byte size, SHA-256 digest and URL range of each file in a completed archive."""
    files.require_path_exists(spark, f"{folder}/{MANIFEST}/_SUCCESS")
    # Deduplicate, since a run interrupted mid-commit leaves rows that its retry writes again.
    return (
        spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        .parquet(f"{folder}/{MANIFEST}")
        .distinct()
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page record from the files in the manifest. Revisit records have a null ``payload``.

    Files not listed in the manifest are ignored. A corrupt or truncated file fails the job.
    """
    manifest = materialize(read_manifest(spark, folder))
    folder_uri = _resolve_uri(spark, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(folder_uri, entry["file"], entry["n_records"])

    return manifest.table.repartition(max(manifest.n_rows, 1)).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit in :func:`read_warc` output from the response it refers to."""
    revisits = records.filter("record_type = 'revisit'")
    responses = records.filter("record_type = 'response'")
    key = ["refers_to_record"]
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    lookup = materialize(
        join_materialized(payloads, materialize(revisits.groupBy(*key).count()), key)
    )
    restored = join_materialized(
        revisits.drop("payload"),
        lookup,
        key,
        "left",
        spread_by=["record_id"],
        count="count",
    )
    return responses.union(restored.select(records.columns))


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI with a PyArrow-compatible scheme."""
    return re.sub(
        "^s3[an]:",
        "s3:",
        files.resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString(),
    )


def _sort_key() -> Column:
    """Build a sort key from the URL prefix and the id. The id lets a heavily skewed URL span multiple shards."""
    sortable_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat_ws(
        "\0", F.substring(text_or_empty("url"), 1, _SORTED_URL_CHARACTERS), sortable_id
    )


def _revisit_references(index: DataFrame) -> DataFrame:
    last_page = F.max(F.struct("page_id", "url")).alias("last")
    duplicates = materialize(
        index.groupBy("sha1").agg(F.count("*").alias("n"), last_page).filter("n > 1")
    )
    revisits = join_materialized(
        index, duplicates, ["sha1"], spread_by=["key"], count="n"
    ).filter("NOT page_id <=> last.page_id")
    return revisits.selectExpr(
        "key", "sha1", "last.page_id AS original_id", "last.url AS original_url"
    )


def _shard_bounds(index: MaterializedTable, shards: int | None) -> list[str]:
    """Return the lower bound of every shard but the first. Unlike Spark's range bounds, they depend only on the data."""
    n_bytes = max((index.totals["size"] or 0) + _HEADER_BYTES * index.n_rows, 1)
    shards = shards or max(_MIN_SHARDS, math.ceil(n_bytes / _SHARD_BYTES))
    probability = (F.col("size") + _HEADER_BYTES) * (
        shards * _SAMPLED_KEYS_PER_SHARD / n_bytes
    )
    sample = index.table.filter(
        uniform(["key"], DEFAULT_SEED, "shard") < probability
    ).select("key")
    ranked = with_row_index(sample, ["key"], "place")
    bounds = ranked.filter(f"place > 0 AND place % {_SAMPLED_KEYS_PER_SHARD} = 0")
    return sorted(
        {
            row.key
            for row in bounds.filter(
                F.col("place") < shards * _SAMPLED_KEYS_PER_SHARD
            ).collect()
        }
    )


def _iter_records(entries: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and serialized record of each page in a sorted stream of pages and revisit references."""
    for (_, sha1), group in groupby(entries, itemgetter("key", "sha1")):
        original, previous = None, None
        for entry in group:
            if entry["payload"] is None:
                original = Capture(entry["original_id"], entry["original_url"], sha1)
                continue
            capture = Capture(entry["page_id"], entry["url"], sha1)
            if previous and previous.target == capture.target:
                capture = capture._replace(repeat=previous.repeat + 1)
            previous = capture
            yield entry["url"], build_page_record(
                capture, entry["payload"], date, original
            )


def _write_shard(
    folder_uri: str,
    shard: int,
    records: Iterator[tuple[str, bytes]],
    date: str,
    file_bytes: int,
) -> Iterator[dict]:
    """Write a shard's files with one gzip member per record, yielding a manifest row for each file."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for file_index, first_record in zip(count(), records):
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        # Each task attempt uses its own temporary path. All write the same bytes, so rename order does not matter.
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        n_bytes = 0
        n_members = 0
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            for url, record in chain(
                [(None, build_warcinfo_record(name, date)), first_record], records
            ):
                member = zlib.compress(record, wbits=31)
                digest.update(member)
                n_bytes, n_members = n_bytes + stream.write(member), n_members + 1
                if n_bytes >= file_bytes and n_members > 1:
                    break
        file_system.move(temp_path, f"{folder}/{name}")
        file_stats = {
            "n_records": n_members - 1,
            "first_url": first_record[0],
            "last_url": url,
        }
        yield {
            "file": name,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
            **file_stats,
        }


def _read_file(folder_uri: str, name: str, n_records: int) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    pages, n_bytes, n_read = [], 0, 0
    with file_system.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    ) as raw_stream:
        for page in read_pages(
            io.BufferedReader(pa.CompressedInputStream(raw_stream, "gzip"), 2**20)
        ):
            pages.append({**page, "file": name})
            n_bytes, n_read = (
                n_bytes + page["payload_bytes"] + _HEADER_BYTES,
                n_read + 1,
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                pages, n_bytes = [], 0
    if n_read != n_records:
        raise ValueError(f"{name} has {n_read} records; its manifest says {n_records}")
    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
