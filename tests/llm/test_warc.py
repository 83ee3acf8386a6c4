"""Tests for WARC archives: lossless round trips, deterministic output and recovery from interrupted writes."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from siftwell.llm.warc import MANIFEST, read_warc, restore_payloads, write_warc
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import random_text, with_conflicting_columns

SHARED = "é" * 500
SMALL = "x" * 999
HOT = "http://hot.example/"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    regular_rows = [
        (n, f"http://h{n % 7}.example/{n}" if n % 3 else HOT, random_text(rng, 200))
        for n in range(300)
    ]
    duplicates = [
        (400, "http://a.example/", SHARED),
        (402, None, SHARED),
        (-5, "http://z.example/", SHARED),
    ]
    edge_cases = [
        (500, "http://a.example/x y\r\nWARC-Type: z", "\r\n\r\nWARC/1.1\r\n"),
        (501, "", None),
        (None, None, SHARED),
    ]
    edge_cases += [
        (502, "http://é.example/", ""),
        (503, "http://a.example/" + "a" * 999, random_text(rng, 100_000)),
    ]
    return (
        regular_rows
        + duplicates
        + duplicates[:2]
        + edge_cases
        + [(600, "http://s.example/", SMALL), (601, "http://s.example/", SMALL)]
    )


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    return (
        archive_dir,
        write_warc(
            create_pages_df(spark, rows), archive_dir, file_bytes=20_000, shards=8
        )
        .orderBy("file")
        .collect(),
    )


def read_dir_contents(folder: Path):
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_round_trip_preserves_all_pages(spark, rows, archive):
    records_df = read_warc(spark, archive[0])
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 402
        type_and_reference = ("revisit", 402) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                *type_and_reference,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                payload,
            )
        )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_rows_equal(restore_payloads(records_df).select(columns), expected)
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive, rows):
    archive_dir, manifest = archive
    file_contents = read_dir_contents(archive_dir)
    digests = {
        name: hashlib.sha256(data).hexdigest() for name, data in file_contents.items()
    }
    assert {row.file: row.sha256 for row in manifest} == digests
    assert sum(row.n_records for row in manifest) == len(rows)
    urls = [url or "" for row in manifest for url in (row.first_url, row.last_url)]
    assert urls == sorted(urls)
    assert sorted(row.n_bytes for row in manifest)[-2] < 22_000 and any(
        "-00001." in row.file for row in manifest
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in file_contents.values()
    )


def test_interrupted_write_is_unreadable_and_retry_is_byte_identical(
    spark, rows, archive, tmp_path
):
    write_warc(
        create_pages_df(spark, rows[::-1]).repartition(5),
        tmp_path,
        file_bytes=20_000,
        shards=8,
    )
    (tmp_path / MANIFEST / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, tmp_path)
    write_warc(create_pages_df(spark, rows), tmp_path, file_bytes=20_000, shards=8)
    assert read_dir_contents(tmp_path) == read_dir_contents(archive[0])
    (tmp_path / "pages-99999-00000.warc.gz").write_bytes(b"not listed")
    assert read_warc(spark, tmp_path).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, rows), tmp_path)


def test_skewed_url_and_payload_are_spread_across_shards(spark, tmp_path):
    manifest = write_warc(
        create_pages_df(spark, [(n, HOT, SHARED) for n in range(3000)]),
        tmp_path,
        shards=8,
    ).collect()
    assert max(row.n_records for row in manifest) < 1000


def test_read_raises_on_corrupt_record(spark, tmp_path):
    (entry,) = write_warc(
        create_pages_df(spark, [(1, "http://a.example/", "hello")]), tmp_path
    ).collect()
    path = tmp_path / entry.file
    # Corrupt the payload so it no longer matches its digest.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"hello", b"jello"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, tmp_path).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), tmp_path).count() == 0
    assert read_warc(spark, tmp_path).count() == 0
