"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from siftwell.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    smallest_reachable,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def build_corpus():
    rng = random.Random(2)
    texts = [None, "", " \t\n", " ", "One", "one ", "one two", "ONE\x0btwo", "É", "é"]
    texts += ["a\xa0b", "a\0", "a", "a a a a a a a", "x" * 17, "x" * 16, "x" * 16 + "y"]
    for size in (12, 40, 40, 90, 200):
        base = random_text(rng, size, vocabulary=40)
        texts += [
            base,
            base.upper(),
            *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(14)),
        ]
    edit_chain = [random_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    long_text = random_text(rng, 30_000)
    words = random_text(rng, 12).split()
    texts += [
        *edit_chain,
        long_text,
        apply_random_edits(rng, long_text, 100),
        " ".join(words),
        " ".join(words[:11]),
        " ".join(words[:10]),
    ]
    texts += [random_text(rng, rng.randint(3, 12), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def similar_pairs(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(n := len(sets[a] & sets[b]), len(sets[a]) + len(sets[b]) - n)
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("words", "threshold", "large"), [(3, 0.9, False), (5, 0.8, True), (1, 0.5, False)]
)
def test_components_and_links_match_brute_force(
    spark, request, words, threshold, large
):
    if large:
        request.getfixturevalue("as_if_large")
    sets = [shingles(text, words) for text in build_corpus()]
    links = similar_pairs(sets, threshold)
    components = smallest_reachable(range(len(sets)), links)
    join = JaccardJoin.prepare(documents(spark, build_corpus()), words, threshold)
    assert_rows_equal(
        join.components(),
        [
            (doc_id, len(shingle_set), components[doc_id])
            for doc_id, shingle_set in enumerate(sets)
        ],
    )

    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert_rows_equal(join.members().drop("n_shingles"), list(enumerate(canonical_ids)))
    assert_rows_equal(
        join.links(),
        [
            (a, b, score)
            for (a, b), score in links.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(random.Random(3), 200)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
        (10, "other"),
        (10, "other"),
    ]
    docs = documents(spark, rows)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(5, text), (None, text), (8, None), (9, ""), (10, "other")],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.prepare(documents(spark, []), threshold=0)
