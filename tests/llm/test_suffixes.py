"""Tests for repeated substring removal, checked against brute-force window counts."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from siftwell.llm.suffixes import remove_repeats
from siftwell.scratch import get_checkpoint_dir
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, random_text


def expected_duplicate_spans(texts, window):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    for doc_id, data in enumerate(encoded_texts):
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )


def expected_shared_spans(texts, window):
    doc_words = [(text or "").encode().lower().split() for text in texts]
    doc_ngrams = [
        [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    doc_frequency = Counter(ngram for ngrams in doc_ngrams for ngram in set(ngrams))
    for doc_id, ngrams in enumerate(doc_ngrams):
        mask = bytearray(len(doc_words[doc_id]))
        for i, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                mask[i : i + window] = b"\1" * window
        yield doc_id, [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]


def build_corpus(window):
    rng = random.Random(window)

    def random_string(n, alphabet="abcdefghijklmnopqrstuvwxyz"):
        return "".join(rng.choices(alphabet, k=n))

    base = random_text(rng, 2 * window)
    passage = random_text(rng, window // 4)
    texts = [
        None,
        "",
        "short",
        base,
        base,
        *(apply_random_edits(rng, base, 12) for _ in range(4)),
    ]
    near_duplicate_base = random_text(rng, 3 * window)
    texts += [apply_random_edits(rng, near_duplicate_base, 10) for _ in range(3)]
    texts += [
        f"{random_string(n)}{passage}{random_string(50 - n)}" for n in range(0, 51, 10)
    ]
    for length in (window - 1, window, window + 1):
        for _ in range(5):
            shared = random_string(length)
            texts += [
                f"{random_string(rng.randrange(90))}<{shared}>",
                f"[{shared}]{random_string(rng.randrange(90))}",
            ]
    repeated = random_string(window + 7)
    split_text = random_string(window)
    duplicate = random_string(window)
    texts += [
        f"{repeated} and {repeated}",
        split_text[: window // 2],
        split_text[window // 2 :],
        f"-{split_text}-",
        duplicate,
        duplicate,
    ]
    texts += [
        "q" * window,
        "z" * (window + 1),
        "ab" * window,
        random_string(37) * (window // 10),
        f"é{repeated}ü",
        f"©{repeated}ö",
    ]
    texts += [random_string(3 * window, "01") for _ in range(3)]
    long_text = random_string(150_000)
    return [
        *texts,
        long_text,
        long_text[60_000:70_000] + "!" + long_text[130_000:132_000],
    ]


@pytest.mark.parametrize(("window", "large"), [(400, False), (50, True), (9, False)])
def test_duplicate_spans_match_brute_force(spark, request, window, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = build_corpus(window)
    assert_rows_equal(
        remove_repeats(documents(spark, texts), window).drop("kept_text"),
        list(expected_duplicate_spans(texts, window)),
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    first = random_text(random.Random(1), 30)
    second = random_text(random.Random(2), 30)
    rows = [
        (1, first),
        (1, first),
        (2, f"<{first}>"),
        (None, f"{second}é"),
        (3, f"{second}ê"),
    ]
    result_df = remove_repeats(documents(spark, rows), 100).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(result_df, [(1, ""), (1, ""), (2, "<>"), (None, "�"), (3, "�")])


def test_removes_spans_per_row_when_ids_collide(spark, either_plan):
    duplicate, first, second = (
        random_text(random.Random(seed), 30) for seed in range(3)
    )
    rows = [(1, duplicate), (1, first), (None, duplicate), (None, second), (None, None)]
    result_df = remove_repeats(documents(spark, rows), 100).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(
        result_df, [(1, ""), (1, first), (None, ""), (None, second), (None, "")]
    )


@pytest.mark.parametrize(("window", "large"), [(50, False), (8, True)])
def test_shared_word_spans_match_brute_force(spark, request, window, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(window)
    base, repeated, wrapped, long_text = (
        random_text(rng, n) for n in (10 * window, 3 * window, window, 70_000)
    )
    texts = [
        None,
        "",
        " \n",
        base,
        base,
        *(apply_random_edits(rng, base, 6) for _ in range(4)),
        f"{repeated} and {repeated}",
    ]
    texts += [
        wrapped,
        wrapped.replace(" ", "\t\r\n").replace("k", "K"),
        "x " * 3 * window,
        "y " * window,
        "y " * 200,
    ]
    for length in (window - 1, window, window + 1):
        for n in range(5):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, 7 * n)} < {passage} >",
                f"[ {passage} ] {random_text(rng, 7 * n)}",
            ]
    words = random_text(rng, 4 * window).split()
    excerpt = words[window : 2 * window]
    halves = [random_text(rng, window // 2) for _ in range(2)]
    texts += [
        " ".join([*words, "and", *excerpt]),
        " ".join(words),
        *halves,
        " ".join(halves),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        *(random_text(rng, 5 * window, vocabulary=2) for _ in range(3)),
    ]
    result_df = remove_repeats(documents(spark, texts), shared_words=window)
    assert_rows_equal(
        result_df.select("doc_id", "shared"), list(expected_shared_spans(texts, window))
    )


def test_detects_shared_spans_with_duplicate_and_null_ids(spark):
    duplicate, shared, first, second = (
        random_text(random.Random(seed), 10) for seed in range(4)
    )
    rows = [
        (1, duplicate),
        (1, duplicate),
        (1, first),
        (None, shared),
        (None, second),
        (2, f"see {shared}"),
        (3, None),
    ]
    result_df = remove_repeats(documents(spark, rows), shared_words=10).select(
        "doc_id", "shared.end"
    )
    assert_rows_equal(
        result_df,
        [(1, [10]), (1, [10]), (1, []), (None, [10]), (None, []), (2, [11]), (3, [])],
    )


def test_null_and_blank_texts_have_no_shared_spans(spark):
    result_df = remove_repeats(documents(spark, [None, "", " ", " "]), shared_words=50)
    assert_rows_equal(result_df.select("shared"), [[]] * 4)


def test_retains_only_duplicate_id_and_span_checkpoints(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    text = random_text(random.Random(5), 100)
    result_df = remove_repeats(documents(spark, [text, f"{text} too"]), shared_words=50)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 3
    assert_rows_equal(
        result_df.select("kept_text", "shared.end"), [("", [100]), (" too", [100])]
    )


def test_rejects_shared_words_below_minimum(spark):
    with pytest.raises(ValueError, match="shared_words"):
        remove_repeats(documents(spark, []), shared_words=3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
