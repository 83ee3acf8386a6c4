"""Test rule-based spans against reference regexes, and the classifier on unseen texts. All PII is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftwell.llm.pii import PiiModel
from siftwell.llm.pii.candidates import find_candidate_spans, find_rule_based_spans
from siftwell.llm.pii.examples import generate_synthetic_examples
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    reversed_digits = enumerate(extract_digits(value)[::-1])
    return (
        sum(
            2 * digit - 9 * (digit > 4) if index % 2 else digit
            for index, digit in reversed_digits
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    " ",
    *"a b.c @ @d.e _ . .1 .256 0.0.0 +1 - ( ) 0000 4242 00 é😀 ٣".split(),
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.without_annotations(spark)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_rule_based_spans_match_validated_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert list(find_rule_based_spans(text)) == expected


@pytest.mark.parametrize(
    "unit",
    ["1", "a", "1.", "1 ", "a.", "+1(", "a@", "a:", "a at ", " dot ", "a1_", "a1/é"],
)
def test_patterns_avoid_catastrophic_backtracking(unit):
    text = f"@ [dot] {unit * 50_000}.1.1.1"
    start_time = time.process_time()
    assert len([*find_rule_based_spans(text), *find_candidate_spans(text)]) <= 50_000
    assert time.process_time() - start_time < 2


def test_precision_and_recall_on_unseen_examples(spark, model):
    unseen = generate_synthetic_examples(spark, 1500, seed=1).withColumn(
        "doc_id", F.xxhash64("text")
    )
    expected = set(unseen.select("doc_id", F.inline("spans")).collect())
    predicted = set(
        model.find(unseen)
        .select("doc_id", F.inline("spans"))
        .drop("probability", "certain")
        .collect()
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_pii_by_context_and_preserves_clean_texts(spark, model):
    redactions = {
        "😀 Write to jo.doe@mail.example.com or +1 (202) 555-0143.": "😀 Write to <EMAIL> or <PHONE>.",
        "Paid with 4242 4242 4242 4242 from 192.0.2.7": "Paid with <CARD> from <IP>",
        "You can call her on 2025550143 tonight": "You can call her on <PHONE> tonight",
        "She was born on 12/03/1984 in town": "She was born on <BIRTH_DATE> in town",
        "Try zoë.müller@example.org or jo [at] example [dot] org": "Try <EMAIL> or <EMAIL>",
        "Number 000-12-3456, at 12 Mulberry Lane.": "Number <NATIONAL_ID>, at <ADDRESS>.",
        "word " * 100_000 + "jo@example.org": "word " * 100_000 + "<EMAIL>",
    }
    clean = [
        None,
        "",
        "Your order 2025550143 has left",
        "Published 12/03/1984 at 12:30:45",
        "It cost $1234567.89",
    ]
    clean += [
        "Meet at noon. The years 1990-2005 saw version 10.0.19041.1",
        f'sha = "{"0123456789ab" * 3}cdef"',
    ]
    docs = documents(spark, [(None, text) for text in [*redactions, *clean, *clean]])
    redacted = model.redact(docs)
    assert redacted.columns == docs.columns
    assert_rows_equal(redacted.select("text"), [*redactions.values(), *clean, *clean])


def test_redacts_access_keys_and_preserves_digests(spark, model):
    # These are fake test keys, not valid credentials.
    hex_key = "9f2c4e7a1b8d3f6a0c5e9b2d7a4f1c8e3b6d0a5f"
    base62_key = "q7Rk2Zp9Lm4Xw8Tb1Nc6Vd3Hs5Jf0GyAe2Uo"
    redactions = {
        f'token = "{hex_key}"': 'token = "<SECRET>"',
        f"export SERVICE_API_KEY={hex_key.upper()}": "export SERVICE_API_KEY=<SECRET>",
        f"Authorization: Bearer {base62_key}.{base62_key}.{base62_key}": "Authorization: Bearer <SECRET>",
        f"Clone it with ghp_{base62_key} today": "Clone it with <SECRET> today",
    }
    clean = [
        f"Fixed in commit {hex_key}",
        f"Saved as {base62_key}",
        "The key is in docs/guides/getting-started-2024",
    ]
    assert_rows_equal(
        model.redact(documents(spark, [*redactions, *clean])).select("text"),
        [*redactions.values(), *clean],
    )


def test_empty_tables(spark, model):
    assert model.find(documents(spark, [])).count() == 0
    assert_rows_equal(model.find(documents(spark, [None])), [(0, [])])
    with pytest.raises(ValueError, match="too few"):
        PiiModel.fit(generate_synthetic_examples(spark, 0))
