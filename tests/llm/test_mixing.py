"""Test mix targets against iterative budget reallocation, and sampling against a full-sort reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.functions.draws import DEFAULT_SEED, uniform
from siftwell.llm.mixing import TrainingMix, cycled_weights
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
ORDERED_SOURCES = ["", "Z", "a", "big", "empty", "null", "tiny", "é", None]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = rng.choices(ORDERED_SOURCES, [5, 8, 8, 40, 0, 8, 1, 8, 8], k=1500)
    rows = [("w " * int(rng.paretovariate(1.5) * 10), source) for source in sources]
    rows += [
        (None, "empty"),
        (" \n", "empty"),
        (None, "big"),
        ("long\t" * 20_000, "big"),
    ]
    return with_conflicting_columns(
        table(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )


def expected_budget_allocation(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        over_cap = {
            name: 2 * sizes[name]
            for name, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped |= over_cap


def expected_pareto_counts(source_docs, unit):
    """Compute copy counts for one source's documents using Pareto sampling with a full sort."""
    size = source_docs["size"].to_numpy(float)
    target = source_docs.target.iloc[0]
    full_epochs = target // size.sum()
    always_sampled = np.zeros(len(source_docs), bool)
    while True:
        scale = (
            target - full_epochs * size.sum() - size[always_sampled].sum()
        ) / np.square(size[~always_sampled]).sum()
        if ((scale * size >= 1) == always_sampled).all():
            break
        always_sampled = scale * size >= 1
    copies = full_epochs + always_sampled
    candidates = np.flatnonzero(~always_sampled & (scale * size > 0))
    inclusion_probs = scale * size[candidates]
    draws = source_docs.drawn.to_numpy()[candidates]
    order = np.argsort(draws / (1 - draws) / (inclusion_probs / (1 - inclusion_probs)))
    cost = size[candidates] if unit == "words" else np.ones(len(order))
    copies[
        candidates[order][
            np.cumsum(cost[order]) - cost[order] / 2 <= cost @ inclusion_probs
        ]
    ] += 1
    return copies


@pytest.mark.parametrize(
    ("unit", "large"), [("words", False), ("words", True), ("documents", False)]
)
def test_targets_and_samples_match_reference(spark, request, docs, unit, large):
    if large:
        request.getfixturevalue("as_if_large")
    mix = TrainingMix.plan(
        docs.repartition(5),
        cycled_weights(docs, [3, 1, 2]),
        total_share=1.5,
        sample_unit=unit,
    )
    counts = mix.counts().withColumn(
        "drawn", uniform(["doc_id", "size"], DEFAULT_SEED, "mix")
    )
    result = counts.join(docs.select("doc_id", "source", "text"), "doc_id").toPandas()
    result = result.fillna({"source": "-", "text": ""})
    assert (
        list(result["size"]) == [len(text.split()) for text in result.text]
        and len(result) == docs.count()
    )

    weights = {
        "-" if name is None else name: [3, 1, 2][index % 3]
        for index, name in enumerate(ORDERED_SOURCES)
    }
    targets = expected_budget_allocation(
        result.groupby("source")["size"].sum(), weights, 1.5 * result["size"].sum()
    )
    for source, group in result.groupby("source"):
        assert list(group.target) == pytest.approx([targets[source]] * len(group))
        assert (
            group.copies.between(0, 2).all()
            and (group.source_size == group["size"].sum()).all()
        )
        if group["size"].any():
            assert list(group.copies) == list(expected_pareto_counts(group, unit))
        if unit == "words":
            assert (
                abs(group["size"] @ group.copies - targets[source])
                <= group["size"].max() / 2
            )


def test_documents_are_replicated_by_copy_count(spark, docs):
    edge_case_docs = docs.union(docs.limit(3)).union(
        docs.limit(1).withColumn("doc_id", F.lit(None))
    )
    edge_case_docs = edge_case_docs.withColumn("copy", F.lit("x"))
    mix = TrainingMix.plan(
        edge_case_docs,
        table(spark, "source string, weight int", [("a", 2), ("big", 3), (None, 1)]),
        total_share=0.6,
    )
    mixed = mix.documents()
    assert mixed.columns == edge_case_docs.columns
    assert_rows_equal(
        mixed.groupBy("doc_id").count(),
        mix.counts().filter("copies > 0").groupBy("doc_id").sum("copies"),
    )
    assert_rows_equal(mixed.select("source").distinct(), ["a", "big", None])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs = table(spark, SCHEMA, rows)
    mix = TrainingMix.plan(docs, cycled_weights(docs, [1]))
    assert_rows_equal(mix.counts(), [(1, 0, 0, 0.0, 0)] * len(rows))
    assert mix.documents().count() == 0
