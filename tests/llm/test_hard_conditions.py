"""Tests for task retries and multi-megabyte documents."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from siftwell.llm.jaccard import JaccardJoin
from siftwell.llm.suffixes import remove_repeats
from siftwell.llm.warc import write_warc
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, random_text


@pytest.fixture(scope="module")
def steady(spark):
    rng = random.Random(11)
    texts = [
        apply_random_edits(rng, base, n_edits)
        for base in (random_text(rng, 300) for _ in range(10))
        for n_edits in range(4)
    ]
    return documents(spark, texts).select("doc_id", "text")


@pytest.fixture(scope="module")
def flaky(steady):
    """The rows of `steady`, but the first task attempt for partition 0 always fails after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return steady.mapInArrow(fail_once, steady.schema)


def test_task_retries_do_not_create_false_duplicates(steady, flaky):
    assert_rows_equal(
        JaccardJoin.prepare(flaky).components(),
        JaccardJoin.prepare(steady).components(),
    )
    assert_rows_equal(remove_repeats(flaky), remove_repeats(steady))


def test_write_warc_is_idempotent_under_task_retries(steady, flaky, tmp_path):
    columns = {"id_column": "doc_id", "url_column": "text", "html_column": "text"}
    assert_rows_equal(
        write_warc(flaky, tmp_path / "flaky", **columns),
        write_warc(steady, tmp_path / "steady", **columns),
    )


def test_remove_repeats_keeps_only_differences_of_large_near_duplicates(spark):
    rng = random.Random(12)
    passages = [rng.randbytes(250).hex() for _ in range(10_000)]
    result = remove_repeats(documents(spark, ["<".join(passages), ">".join(passages)]))
    assert_rows_equal(
        result.select(F.size("spans"), "kept_text"),
        [(10_000, "<" * 9_999), (10_000, ">" * 9_999)],
    )
