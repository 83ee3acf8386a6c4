"""Test the corpus queries and pipeline on the documents, pages and embeddings tables."""

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siftwell.llm import queries, queries_sql
from siftwell.llm.pii.candidates import RULE_BASED_KINDS, find_rule_based_spans
from siftwell.sources.tables import read_table, write_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    query_sql_params,
    stored,
    table,
)
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.llm.test_suffixes import expected_duplicate_spans as expected_repeats
from tests.llm.test_suffixes import expected_shared_spans

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(("query", "sql"), query_sql_params(queries, queries_sql))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, query, sql, data_dir)


def test_repeated_passages(spark, tiny_dir):
    texts = stored(tiny_dir, "documents").sort_values("doc_id").text
    shared_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for _, spans in expected_shared_spans(texts, 50)
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            n_shared,
            n_shared > 0,
        )
        for (doc_id, n_bytes, spans, retained), n_shared in zip(
            expected_repeats(texts, 400), shared_counts, strict=True
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, tiny_dir), expected)


def test_shared_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    shared, unshared = (
        " ".join(f"{letter}{number}" for number in range(60)) for letter in "vw"
    )
    rows = [
        (1, f"a {shared} b"),
        (2, f"c {shared} d"),
        (3, f"{unshared} and {unshared}"),
        (4, None),
    ]
    write_table(
        table(spark, "doc_id bigint, text string", rows), tmp_path / "documents.parquet"
    )
    result = queries.repeated_passages(spark, str(tmp_path))
    expected = [(1, 0, 60, True), (2, 0, 60, True), (3, 0, 0, False), (4, 0, 0, False)]
    assert_rows_equal(
        result.select("doc_id", "n_removed", "n_shared_words", "shares_passage"),
        expected,
    )


def test_personal_data(spark, data_dir):
    texts = stored(data_dir, "documents").set_index("doc_id").text
    for row in queries.personal_data(spark, data_dir).collect():
        spans = sorted(
            find_rule_based_spans(texts[row.doc_id]), key=lambda span: span.start
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in RULE_BASED_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        tokens = re.finditer(r'(?i)token = "([0-9a-f]{40})"', texts[row.doc_id])
        secrets = {f"secret:{token.start(1)}:{token.end(1)}" for token in tokens}
        assert {*serialized_spans, *secrets} <= set(row.spans.split(",")) and bool(
            serialized_spans or secrets
        ) == bool(row.spans)


def test_toxicity_on_held_out_labels(spark, data_dir):
    result = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .toPandas()
        .merge(stored(data_dir, "labels"))
    )
    assert (result.predicted == result.toxic).mean() >= 0.95 and result[
        result.toxic == 1
    ].predicted.mean() >= 0.75


def test_detects_license_statements(spark, data_dir):
    mit_docs = read_table(spark, data_dir, "documents").filter(
        "text LIKE '%Released under the MIT License.'"
    )
    detected = queries.document_licenses(spark, data_dir).filter("licenses = 'MIT'")
    assert (
        mit_docs.count() > 0
        and mit_docs.join(detected, "doc_id", "left_anti").count() == 0
    )


def test_every_page_is_allowed_or_blocked(spark, tiny_dir):
    classified = queries.url_verdicts(spark, tiny_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert_rows_equal(
        classified.select("page_id"),
        read_table(spark, tiny_dir, "pages").select("page_id"),
    )


def test_source_mix_upsamples_word_count_by_50_percent(spark, data_dir):
    input_words, sampled_words = (
        queries.source_mix(spark, data_dir).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert sampled_words == pytest.approx(1.5 * input_words, rel=0.005)


def test_each_stage_affects_only_targeted_rows(spark, tiny_dir, tmp_path):
    rng = random.Random(10)
    clean = random_text(rng, 300)
    benchmark_text = stored(tiny_dir, "benchmark").text[0]
    texts = {
        1: clean,
        2: "you stupid, worthless idiot",
        3: f"{clean} again",
        4: f"{random_text(rng, 50)} {benchmark_text}",
    }
    texts |= {
        5: "mail jo@example.org now",
        6: None,
        7: "",
        8: random_text(rng, 30_000),
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]))
    columns, expected_ids = docs.columns, [*texts, 1]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [[2], [1, 3], [4], []], strict=True
    ):
        docs = write_table(stage(spark, docs, tiny_dir), tmp_path / name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.columns == columns
        assert_rows_equal(docs.select("doc_id"), expected_ids)
    expected = [(clean, len(clean)), ("mail <EMAIL> now", 16)]
    assert_rows_equal(
        docs.filter("doc_id IN (1, 5)").select("text", "n_chars"), expected
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, tiny_dir)
    assert_rows_equal(mixed.filter("copy = 1").drop("copy"), docs)


def test_every_stage_handles_empty_input(spark, tiny_dir):
    assert not any(
        stage(spark, table(spark, DOCUMENTS_SCHEMA, []), tiny_dir).count()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_keeps_most_documents_and_redacts_emails(spark, tiny_dir):
    mixed = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert mixed.doc_id.nunique() > len(stored(tiny_dir, "documents")) / 2
    assert (
        not mixed.text.str.contains("@mail").any()
        and not mixed.duplicated(["text", "copy"]).any()
    )


def test_readme_example_runs(spark, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], {})
    output = capsys.readouterr().out
    assert "write to <EMAIL>" in output and not re.search(
        "after that|idiot|Jupiter", output
    )
