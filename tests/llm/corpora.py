"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

_SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ré", "so", "ti", "vü", "za"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "count",
    "n",
    "size",
    "words",
    "score",
    "spans",
    "row",
    "key",
    "host",
    "rank",
    "digest",
    "_part",
    "a.b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a three-partition documents DataFrame with conflicting columns. IDs default to the zero-based index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _word(word_id: int) -> str:
    return "".join(_SYLLABLES[int(digit)] for digit in f"{word_id:02d}")


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
