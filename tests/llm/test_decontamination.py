"""Test decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from siftwell.llm import decontamination
from siftwell.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(texts, items, size):
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - size + 1, min(len(words), 1))):
            items_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in enumerate(texts):
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - length + 1):
                if ngram_items := items_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_items |= ngram_items
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_items - {None}
        )


def create_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", items))


@pytest.mark.parametrize(("size", "large"), [(10, False), (10, True), (3, False)])
def test_contamination_matches_brute_force_search(
    spark, request, monkeypatch, size, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "SHINGLES_PER_SLICE", 50)
    rng = random.Random(4)
    passages = [random_text(rng, n) for n in (1, 2, 4, 5, 6, 9, 10, 11, 30, 60)] + [
        random_text(rng, 30, vocabulary=2)
    ]
    items = [
        *enumerate(passages),
        (100, passages[8]),
        (8, passages[8]),
        (20, None),
        (21, "?!"),
        (None, "no id here"),
    ]
    texts = [
        None,
        "",
        "...",
        "No id, here",
        *passages,
        *(passage.upper() for passage in passages),
    ]
    texts += [
        f"{random_text(rng, 3)} {apply_random_edits(rng, passage, 1)}. {random_text(rng, 12)}"
        for passage in passages[2:]
    ]
    texts += [
        passages[8].replace(" ", "_\0-"),
        " ".join(passages[6].split()[1:]),
        " ".join(passages[6].split()[::-1]),
    ]
    texts += [
        random_text(rng, 400, vocabulary=2),
        f"{random_text(rng, 40_000)} {passages[9]} {passages[9]}",
    ]
    result = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, items), size
    )
    assert_rows_equal(result, list(expected_contamination(texts, items, size)))


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    docs = documents(spark, [(1, "The answer is B."), (2, "answer"), (None, None)] * 2)
    result = drop_contaminated(docs, create_benchmark_df(spark, [(1, "answer is b")]))
    assert_rows_equal(result, docs.filter("NOT doc_id <=> 1"))


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(documents(spark, ["a b"]), create_benchmark_df(spark, [])),
        [(0, 2, [], [])],
    )
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )


def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, either_plan):
    items = table(spark, "item_id bigint, text string", [(1, "largest planet")])
    clean_rows = [
        (1, "the smallest planet"),
        (1, "the smallest planet"),
        (None, "a moon"),
        (None, None),
        (2, "a star"),
    ]
    docs = documents(
        spark, [(1, "the largest planet"), (None, "Largest planet?"), *clean_rows]
    )
    result = drop_contaminated(docs, items)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), clean_rows)
