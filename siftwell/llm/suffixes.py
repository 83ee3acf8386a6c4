"""Exact substring deduplication (Lee et al., 2022) with a sparse suffix array built by prefix doubling.

A byte is removed if it falls in a window of ``min_bytes`` that also occurs elsewhere. Sorting one suffix per byte
would shuffle the corpus hundreds of times over, so only suffixes that can affect the result are sorted:

1. Texts are split into chunks around anchors (:mod:`siftwell.llm.stretches`). A chunk with a unique anchor has no
   repeated windows, and an exact duplicate has only repeated windows. The rest are candidates for partial matches.
2. Within candidates, one suffix is sampled per block (a ninth of a window), aligned to the anchor so that duplicates
   are sampled at the same positions. Spark ranks the suffixes by their first block, then sorts and reranks the pairs
   of ranks one, two and four blocks apart. A suffix is dropped as soon as its rank is unique.
3. Each window consists of eight such blocks (its core) and a few bytes on either side, which a final step compares.

A passage of many short words can be shorter than ``min_bytes``. Optionally, step 1 also runs at word level to report
passages shared between documents. There are few enough words to compare every window of a candidate chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import column
from siftwell.llm.stored import (
    MaterializedTable,
    join_materialized,
    join_on_doc_id,
    materialize,
    with_document_keys,
)
from siftwell.llm.stretches import split_into_chunks, hash_word_windows
from siftwell.llm.texts import text_or_empty
from siftwell.scratch import temporary_checkpoints

_CORE_BLOCKS = 8
_MIN_SHARED_WORDS = 4


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences of every substring of ``min_bytes`` UTF-8 bytes that repeats within or across texts.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets with exclusive ends,
    the ``kept`` bytes, and ``kept_text``, in which a partially removed character becomes U+FFFD.

    Setting ``shared_words`` adds a ``shared`` column: the maximal spans, as word offsets in the input, covered by word
    n-grams of that length that also occur in another row. It does not affect what is removed. Words are split on
    ASCII whitespace, with A-Z lowercased.

    Null text is treated as empty. Repeated rows count as duplicates of each other. Each row is evaluated on its own
    text, even if its id is null or not unique.
    """
    if min_bytes < _CORE_BLOCKS:
        raise ValueError(f"min_bytes must be at least {_CORE_BLOCKS}")
    if shared_words is not None and shared_words < _MIN_SHARED_WORDS:
        raise ValueError(f"shared_words must be at least {_MIN_SHARED_WORDS}")
    keyed, key = with_document_keys(docs, id_column, text_column)
    rows = keyed.select(
        column(id_column).cast("bigint").alias("given_id"),
        column(key).alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    texts = rows.drop("given_id")
    with temporary_checkpoints(keep_last=True):
        with_spans = join_on_doc_id(rows, _repeated_spans(texts, min_bytes), "left")
    if shared_words:
        with temporary_checkpoints(keep_last=True):
            with_spans = join_on_doc_id(
                with_spans, _shared_spans(texts, shared_words), "left"
            )
    n_bytes = F.col("n_bytes")
    spans_in_bounds = F.filter(
        F.coalesce("spans", F.array()), lambda span: span.start < n_bytes
    )
    spans = F.transform(
        spans_in_bounds, lambda span: span.withField("end", F.least(span.end, n_bytes))
    )
    clipped = with_spans.withColumn("n_bytes", F.length("text")).withColumn(
        "spans", spans
    )
    # Spark copies a binary column on every read, but does not copy a lambda variable.
    remaining_text = F.transform(F.array("text"), _remove_spans)[0]
    return clipped.withColumn("kept", remaining_text).select(
        F.col("given_id").alias("doc_id"),
        n_bytes.cast("bigint"),
        "spans",
        F.col("kept").cast("binary"),
        F.make_valid_utf8("kept").alias("kept_text"),
        *([F.coalesce("shared", F.array()).alias("shared")] if shared_words else []),
    )


def _remove_spans(text: Column) -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.col("n_bytes"))
    return F.concat_ws(
        "",
        F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(text, start, end).cast("string"),
        ),
    )


def _repeated_spans(texts: DataFrame, window_size: int) -> MaterializedTable:
    block_size = (window_size + 1) // (_CORE_BLOCKS + 1)
    duplicate_chunks, candidates = _resolve_exact_duplicates(
        materialize(split_into_chunks(texts, window_size)).table, "anchor"
    )
    chunks = _with_content(candidates, texts)
    cores = _with_context_bytes(
        _rank_by_prefix_doubling(chunks, block_size), chunks, block_size, window_size
    )
    duplicate_cores, candidates = _resolve_exact_duplicates(cores, "rank")
    return _merge_spans(
        duplicate_chunks.union(duplicate_cores).union(
            _repeated_windows(candidates, block_size, window_size)
        )
    )


def _shared_spans(texts: DataFrame, window_size: int) -> MaterializedTable:
    # Duplicate rows share a key, so a row id is needed to distinguish them from a repeat within one text.
    with_row_ids = texts.withColumn(
        "doc_id", F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    )
    chunks = split_into_chunks(with_row_ids, window_size, by_words=True).select(
        "doc_id.*", "start", "length", "anchor", "digest"
    )
    duplicates, candidates = _resolve_exact_duplicates(
        materialize(chunks).table, "anchor", across="row"
    )
    hashed = materialize(
        hash_word_windows(
            _join_chunks_to_texts(texts, candidates, ["start", "length", "copied"]),
            window_size,
        )
    ).table
    return _merge_spans(
        duplicates.union(_shared_windows(hashed, window_size)), "shared"
    )


def _shared_windows(chunks: DataFrame, window_size: int) -> DataFrame:
    """For each chunk without an exact duplicate, return the word span covered by windows shared with another text."""
    windows = chunks.select(
        "doc_id", "start", "copied", F.posexplode("windows").alias("shift", "digest")
    )
    # A duplicated chunk represents several texts, even when it is in the same text as the chunk it partially matches.
    is_shared = F.bool_or("copied") | (F.min("doc_id") != F.max("doc_id"))
    counts = windows.groupBy("digest").agg(
        F.count_if(~F.col("copied")).alias("n"), is_shared.alias("shared")
    )
    shared_digests = materialize(counts.filter("shared AND n > 0").drop("shared"))
    matches = join_materialized(
        windows.filter("NOT copied"),
        shared_digests,
        ["digest"],
        spread_by=["doc_id", "start"],
        count="n",
    )
    return _covered_spans(matches, window_size)


def _resolve_exact_duplicates(
    strings: DataFrame, group_column: str, across: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicates, and one representative of each candidate for a partial match.

    Strings are compared by ``digest``. Only strings with the same ``group_column`` value can share a window, so a
    string is a candidate if its group contains a different string. If ``across`` names a column, only strings that
    differ in that column count as duplicates or candidates.
    """
    has_variants = F.min("digest") != F.max("digest")
    groups = _find_duplicate_keys(
        strings, [group_column], has_variants.alias("varied"), across
    )
    members = materialize(
        join_materialized(
            strings, groups, [group_column], spread_by=["doc_id", "start"], count="n"
        ).drop("n")
    ).table
    key = [group_column, "digest"]
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    duplicate_keys = _find_duplicate_keys(members, key, first_occurrence, across)
    with_counts = join_materialized(
        members, duplicate_keys, key, "left", spread_by=["doc_id", "start"], count="n"
    )
    is_representative = F.coalesce(
        F.struct("doc_id", "start") == F.col("first"), F.lit(True)
    )
    flags = {
        "copied": F.col("n").isNotNull(),
        "disputed": F.col("varied") & is_representative,
    }
    flagged = materialize(
        with_counts.withColumns(flags).drop("digest", "varied", "n", "first")
    ).table
    return flagged.filter("copied").select("doc_id", "start", "length"), flagged.filter(
        "disputed"
    )


def _find_duplicate_keys(
    strings: DataFrame, key: Sequence[str], agg_expr: Column, across: str | None
) -> MaterializedTable:
    """Return the keys that occur more than once, with their row count ``n`` and the given aggregate."""
    is_duplicate = F.min(across) != F.max(across) if across else F.count("*") > 1
    groups = strings.groupBy(*key).agg(
        F.count("*").alias("n"), agg_expr, is_duplicate.alias("recurs")
    )
    return materialize(groups.filter("recurs").drop("recurs"))


def _join_chunks_to_texts(
    texts: DataFrame, chunks: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the texts that contain any of the chunks, with those chunks' ``fields`` in a ``wanted`` array."""
    chunk_list = F.collect_list(F.struct(*fields))
    chunks_by_doc = materialize(
        chunks.groupBy("doc_id").agg(F.sort_array(chunk_list).alias("wanted"))
    )
    matched_texts = join_on_doc_id(
        texts, materialize(chunks_by_doc.table.select("doc_id"))
    )
    return join_materialized(matched_texts, chunks_by_doc, ["doc_id"])


def _with_content(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the chunks with their ``content`` bytes and a unique chunk id in ``stretch``."""
    matched_texts = _join_chunks_to_texts(
        texts, chunks, ["start", "length", "anchor_at"]
    )
    exploded = matched_texts.select("doc_id", "text", F.inline("wanted"))
    content = _slice_bytes(
        "text", F.col("start"), F.col("start") + F.col("length")
    ).alias("content")
    chunk_id = F.monotonically_increasing_id().alias("stretch")
    return materialize(
        exploded.select(chunk_id, "doc_id", "start", "anchor_at", content)
    ).table


def _rank_by_prefix_doubling(chunks: DataFrame, block_size: int) -> DataFrame:
    """Return ``stretch``, offset ``at`` and ``rank`` for sampled suffixes whose first eight blocks are not unique."""
    offset = F.explode(
        F.sequence(
            F.col("anchor_at") % block_size,
            F.length("content") + block_size,
            F.lit(block_size),
        )
    )
    starts = chunks.select("stretch", "content", offset.alias("at")).filter(
        F.col("at") + block_size <= F.length("content")
    )
    first_block = _slice_bytes("content", F.col("at"), F.col("at") + block_size)
    suffixes = _rerank(
        starts.select("stretch", "at", first_block.alias("head")), ["head"]
    )
    prefix_length = block_size
    while prefix_length < _CORE_BLOCKS * block_size:
        tail_frame = (
            Window.partitionBy("stretch")
            .orderBy("at")
            .rangeBetween(prefix_length, prefix_length)
        )
        rank_columns = [
            F.col("rank").alias("head"),
            F.max("rank").over(tail_frame).alias("tail"),
        ]
        # A null tail means the second half was already dropped as unique, so this suffix is unique too.
        pairs = materialize(
            suffixes.select("stretch", "at", *rank_columns).dropna()
        ).table
        suffixes = _rerank(pairs, ["head", "tail"])
        prefix_length = 2 * prefix_length
    return suffixes


def _rerank(suffixes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the key with an order-preserving rank, and drop suffixes whose key is unique.

    Only distinct keys are sorted, so a very frequent key does not cause skew.
    """
    duplicate_keys = suffixes.groupBy(*key).count().filter("count > 1")
    ranks = materialize(
        duplicate_keys.orderBy(*key).withColumn("rank", F.monotonically_increasing_id())
    )
    return join_materialized(
        suffixes, ranks, key, spread_by=["stretch", "at"], count="count"
    ).select("stretch", "at", "rank")


def _with_context_bytes(
    cores: DataFrame, chunks: DataFrame, block_size: int, window_size: int
) -> DataFrame:
    """Extend each core to span all its windows, represented by its rank and the bytes ``before`` and ``after`` it."""
    cores_by_chunk = materialize(
        cores.groupBy("stretch").agg(
            F.collect_set(F.struct("at", "rank")).alias("cores")
        )
    )
    exploded = join_materialized(chunks, cores_by_chunk, ["stretch"]).select(
        "doc_id", "start", "content", F.inline("cores")
    )
    offset = F.col("at")
    start = F.greatest(offset - block_size + 1, F.lit(0))
    end = F.least(offset + window_size, F.length("content"))
    before = _slice_bytes("content", start, offset)
    after = _slice_bytes("content", offset + _CORE_BLOCKS * block_size, end)
    strings = exploded.filter(end - start >= window_size).select(
        "doc_id",
        (F.col("start") + start).alias("start"),
        (end - start).alias("length"),
        "rank",
        before.alias("before"),
        after.alias("after"),
        F.xxhash64(before, after).alias("digest"),
    )
    return materialize(strings).table


def _repeated_windows(cores: DataFrame, block_size: int, window_size: int) -> DataFrame:
    """For each core, return the byte span covered by windows that also occur around another core of the same rank."""
    shifted = cores.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("length") - window_size))
    )
    before = _slice_bytes("before", F.col("shift"), F.length("before"))
    after = _slice_bytes(
        "after", F.lit(0), window_size - _CORE_BLOCKS * block_size - F.length(before)
    )
    windows = shifted.select(
        "doc_id", "start", "shift", "rank", F.xxhash64(before, after).alias("margins")
    )
    key = ["rank", "margins"]
    duplicate_keys = materialize(windows.groupBy(*key).count().filter("count > 1"))
    return _covered_spans(
        join_materialized(
            windows, duplicate_keys, key, spread_by=["doc_id", "start"], count="count"
        ),
        window_size,
    )


def _covered_spans(windows: DataFrame, window_size: int) -> DataFrame:
    """Merge all windows shifted from the same ``start`` into one span, since they overlap."""
    bounds = windows.groupBy("doc_id", "start").agg(
        F.min("shift").alias("low"), F.max("shift").alias("high")
    )
    return bounds.selectExpr(
        "doc_id", "start + low AS start", f"high - low + {window_size:d} AS length"
    )


def _merge_spans(spans: DataFrame, output_column: str = "spans") -> MaterializedTable:
    """Merge adjacent or overlapping spans and return them as a sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    intervals = spans.groupBy("doc_id", "start").agg(
        F.max(F.col("start") + F.col("length")).alias("end")
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    merged = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return materialize(
        merged.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_column)
        )
    )


def _slice_bytes(content: Column | str, start: Column, end: Column) -> Column:
    """Return the zero-based byte range ``[start, end)`` of a binary column."""
    return F.substring(content, start + 1, end - start)
