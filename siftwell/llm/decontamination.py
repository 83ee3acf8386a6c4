"""Detect benchmark passages in training documents with a prefix-filtered set join, using only built-in functions.

A *window* is a sequence of consecutive words from a benchmark item, treated as a set of shingles. A document can
contain a window only if it has all its shingles, so the prefix filter needs just the rarest one.

1. Scan the corpus once for occurrences of the benchmark's shingles, and rank the shingles by frequency.
2. Join each window to the occurrences of its rarest shingle.
3. Derive each candidate's start from the shingle's offset in the window, and check that it is within bounds.
4. Verify the candidate's words against the window's, so hash collisions cannot cause false positives.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_columns
from siftwell.llm.stored import (
    join_materialized,
    materialize,
    with_document_keys,
    anti_join_ids,
)
from siftwell.llm.texts import tokenize_words, select_id_and_text, text_or_empty

# Benchmarks with more distinct shingles are broadcast in slices of this size, with one corpus scan per slice.
SHINGLES_PER_SLICE = 2_000_000
_SHINGLE_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, ``hit_words`` (0-based matched positions) and the matched ``items``.

    Matching ignores ASCII punctuation and case. An item with fewer than ``window_size`` words is a single window.
    Null and empty texts have no words, so they never match. Items with a null id can match but are not listed.
    Rows that share a document id, including null, are aggregated into one row with all their matches.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    require_columns(benchmark, [item_column, item_text_column])
    items = benchmark.select(
        column(item_column).alias("item"),
        tokenize_words(text_or_empty(item_text_column)).alias("words"),
    )
    windows = materialize(_benchmark_windows(items, window_size))
    shingles = materialize(
        _window_shingles(windows.table.select("phrase").distinct())
    ).table
    shingle_matches = _find_shingle_matches(
        select_id_and_text(docs, id_column, text_column), shingles, window_size
    )
    hits = _find_window_matches(
        shingle_matches.filter("shingle IS NOT NULL"), shingles, window_size
    )

    hit_positions = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    hit_words = hits.select("doc_id", F.explode(hit_positions).alias("word"))
    hit_items = join_materialized(
        hits.select("doc_id", "phrase").distinct(),
        windows,
        ["phrase"],
        spread_by=["doc_id"],
    )
    partial_results = [
        shingle_matches.select("doc_id", "n_words"),
        hit_words,
        hit_items.select("doc_id", "item"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_results
    )
    return combined.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_set("word")).alias("hit_words"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. ``options`` are passed to :func:`find_contamination`.

    A clean row is kept even if it shares its id, including a null id, with a contaminated row.
    """
    keyed_docs, key = with_document_keys(docs, id_column, text_column)
    matches = find_contamination(
        keyed_docs, benchmark, id_column=key, text_column=text_column, **options
    )
    return anti_join_ids(
        keyed_docs,
        key,
        materialize(matches.filter(F.size("hit_words") > 0).select("doc_id")),
    ).drop(key)


def _benchmark_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return distinct (``phrase``, ``item``) pairs, where ``phrase`` is a sliding window of the item's words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("first", F.explode(starts))
    return exploded.select(
        F.concat_ws(" ", F.slice("words", "first", window_size)).alias("phrase"), "item"
    ).distinct()


def _window_shingles(phrases: DataFrame) -> DataFrame:
    """Explode each window into one row per shingle. A window below the shingle size yields one shorter shingle."""
    tokenized = phrases.withColumn("words", F.split("phrase", " ")).withColumn(
        "length", F.size("words")
    )
    tokenized = tokenized.withColumn("width", F.least("length", F.lit(_SHINGLE_WORDS)))
    exploded = tokenized.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    return exploded.select(
        "phrase",
        "length",
        "width",
        "offset",
        _shingle_hash(F.col("offset")).alias("shingle"),
    )


def _shingle_hash(position: Column) -> Column:
    """Hash the ``width`` words starting at ``position``."""
    words = (
        F.when(F.col("width") > offset, F.get("words", position + offset))
        for offset in range(_SHINGLE_WORDS)
    )
    return F.xxhash64("width", *words)


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, window_size: int
) -> DataFrame:
    """Find benchmark shingles in the corpus, with context in ``around``. Every document yields at least one row."""
    distinct_shingles = materialize(
        shingles.select("shingle", "width").distinct(), widths=F.collect_set("width")
    )
    widths = F.lit(sorted(distinct_shingles.totals["widths"]) or [_SHINGLE_WORDS])
    tokenized = docs.select("doc_id", tokenize_words(F.col("text")).alias("words"))
    positions = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    probes = positions.withColumn("width", F.explode(widths)).withColumn(
        "probe", _shingle_hash(F.col("position"))
    )
    context_words = F.slice(
        "words", _context_start(window_size) + 1, 2 * window_size - 1
    )
    n_slices = max(1, math.ceil(distinct_shingles.n_rows / SHINGLES_PER_SLICE))

    def match_slice(index: int) -> DataFrame:
        slice_shingles = distinct_shingles.table.select("shingle").filter(
            F.pmod("shingle", F.lit(n_slices)) == index
        )
        joined = probes.join(
            F.broadcast(slice_shingles), F.col("probe") == F.col("shingle"), "left"
        )
        return joined.filter("shingle IS NOT NULL OR coalesce(position, 0) = 0").select(
            "doc_id",
            F.size("words").alias("n_words"),
            "position",
            "shingle",
            F.when(F.col("shingle").isNotNull(), F.concat_ws(" ", context_words)).alias(
                "around"
            ),
        )

    # Materialize one slice at a time, because a single query would hold every slice's broadcast at once.
    # Rebalance the sparse matches first, or every corpus partition would write a nearly empty file.
    return reduce(
        DataFrame.union,
        (
            materialize(match_slice(index).hint("rebalance")).table
            for index in range(n_slices)
        ),
    )


def _context_start(window_size: int) -> Column:
    """Return the earliest possible start index of a window that has a shingle at ``position``."""
    return F.greatest(F.col("position") - window_size + 1, F.lit(0))


def _find_window_matches(
    shingle_matches: DataFrame, shingles: DataFrame, window_size: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length`` and ``phrase`` for every occurrence of a window."""
    frequencies = shingles.join(
        shingle_matches.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = frequencies.groupBy("phrase", "length").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    prefixes = materialize(
        rarest.filter("rarest.count > 0").select(
            "phrase", "length", "rarest.shingle", "rarest.offset"
        )
    )
    candidates = join_materialized(
        shingle_matches, prefixes, ["shingle"], spread_by=["doc_id", "position"]
    )
    in_bounds = candidates.withColumn("start", F.expr("position - offset")).filter(
        "start >= 0 AND start + length <= n_words"
    )
    candidate_words = F.slice(
        F.split("around", " "),
        F.col("start") - _context_start(window_size) + 1,
        "length",
    )
    exact_matches = in_bounds.filter(
        F.when(
            F.col("start") >= 0, F.concat_ws(" ", candidate_words) == F.col("phrase")
        )
    )
    return materialize(
        exact_matches.select("doc_id", "start", "length", "phrase")
    ).table
