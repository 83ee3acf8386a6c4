"""Word shingle sets, and corpus-wide counts of the shingles that are unique to each document.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is stored as a 64-bit hash; the
collision probability for a pair of 1,000-word documents is about 1e-13.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwell.functions.matrices import mix_hash, is_run_start
from siftwell.llm.arrays import TextBuffer, list_column, text_lots

# Each task counts one bucket: the shingles of 16 MB of text, or up to 128 MB to stay within the target bucket count.
_BUCKET_BYTES, _FEW_BUCKETS = (2**24, 2**27), 4096
_NO_SOLE_OWNER = 2**16 - 1
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("fingerprint", pa.binary())]
)
# A block holds either one bucket's shingles from one batch, or that batch's document list. "lot" is the batch ID.
_PACKED_BLOCK_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("lot", pa.binary()),
        ("keys", pa.binary()),
        ("owners", pa.binary()),
        ("documents", pa.list_(_DOCUMENT_TYPE)),
    ]
)
_SHINGLE_STATS_SCHEMA = pa.schema([*_DOCUMENT_TYPE, ("n_private", pa.int64())])


def shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each text's ``doc_id`` and distinct ``shingles``.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_lots(batches):
            shingles = list_column(
                [
                    hashes.view(np.int64)
                    for hashes in _shingle_hashes(batch, shingle_size)
                ]
            )
            yield pa.record_batch({"doc_id": batch.ids, "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def compute_shingle_stats(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each text's ``doc_id``, ``n_shingles``, shingle set ``fingerprint`` and ``n_private``.

    ``n_private`` is a lower bound on the number of shingles that occur in no other text. Shingles are shuffled in
    packed blocks at six bytes per shingle, and are deduplicated within each batch so that common ones do not cause skew.
    Truncated hashes, or a retried task that forms different batches, can make ``n_private`` too low but never too high.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(n_bytes / np.clip(n_bytes / _FEW_BUCKETS, *_BUCKET_BYTES)),
        parallelism,
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_lots(batches):
            yield pa.RecordBatch.from_pylist(
                list(_parcels(batch, shingle_size, n_buckets)), _PACKED_BLOCK_SCHEMA
            )

    blocks_df = texts.mapInArrow(
        pack_batches, from_arrow_schema(_PACKED_BLOCK_SCHEMA)
    ).repartitionById(n_buckets, "bucket")
    unique_shingles_df = blocks_df.groupBy("bucket").applyInArrow(
        _filter_unique_shingles, from_arrow_schema(_PACKED_BLOCK_SCHEMA)
    )
    return unique_shingles_df.groupBy("lot").applyInArrow(
        _count_per_owner, from_arrow_schema(_SHINGLE_STATS_SCHEMA)
    )


def word_lots(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBuffer]:
    """Yield text batches that hold one hash per word instead of raw bytes, with offsets measured in words."""
    return (TextBuffer(batch.ids, *_word_hashes(batch)) for batch in text_lots(batches))


def _word_hashes(lot: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in eight-byte chunks, and return the hashes and each document's word offset."""
    delimited = np.insert(lot.data, lot.offsets, ord(" "))
    padded = delimited.tobytes().lower() + bytes(8)
    in_word = (delimited != ord(" ")) & (
        (delimited < ord("\t")) | (delimited > ord("\r"))
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_chunks = (lengths + 7) >> 3
    first_chunk = np.cumsum(n_chunks) - n_chunks
    word_indices = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = (np.arange(len(word_indices)) - first_chunk[word_indices]) * 8
    remaining_bytes = (lengths[word_indices] - chunk_offsets).astype(np.uint64)
    chunks = np.ndarray(len(delimited), "<u8", padded, strides=1)[
        starts[word_indices] + chunk_offsets
    ]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.add.reduceat(mix_hash(chunks + mix_hash(remaining_bytes)), first_chunk)
    return hashes, np.searchsorted(starts, lot.offsets + np.arange(len(lot.offsets)))


def _shingle_hashes(lot: TextBuffer, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each document."""
    hashes, word_offsets = _word_hashes(lot)
    # Zero padding keeps shingles from crossing document boundaries and extends short texts to one full shingle.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = mix_hash(shingles + padded[offset : offset + len(shingles)])
    hashes_by_doc = []
    for start, n_words in zip(
        word_offsets[:-1] + shingle_size * np.arange(len(lot.ids)),
        np.diff(word_offsets),
        strict=True,
    ):
        doc_hashes = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        hashes_by_doc.append(doc_hashes[is_run_start(doc_hashes)])
    return hashes_by_doc


def _parcels(lot: TextBuffer, shingle_size: int, n_buckets: int) -> Iterator[dict]:
    hashes_by_doc = _shingle_hashes(lot, shingle_size)
    documents = [
        (doc_id, len(hashes), xxhash.xxh3_128_digest(hashes))
        for doc_id, hashes in zip(lot.ids.to_pylist(), hashes_by_doc, strict=True)
    ]
    batch_id = xxhash.xxh3_128_digest(repr(documents).encode())
    # Send all of a partition's document lists to one bucket so that they come from exactly one task attempt.
    yield {
        "bucket": TaskContext.get().partitionId() % n_buckets,
        "lot": batch_id,
        "documents": documents,
    }

    doc_indices = np.repeat(
        np.arange(len(hashes_by_doc), dtype=np.uint64),
        [len(hashes) for hashes in hashes_by_doc],
    )
    postings = np.sort(np.concatenate(hashes_by_doc) << 16 | doc_indices)
    run_starts = np.flatnonzero(is_run_start(postings >> 16))
    distinct = postings[run_starts]
    owners = np.where(
        np.diff(run_starts, append=len(postings)) == 1, distinct, _NO_SOLE_OWNER
    ).astype(np.uint16)
    keys = (distinct >> 16).astype(np.uint32)
    bucket_ids = (distinct >> 32) * n_buckets >> 32
    bucket_offsets = [*np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids)]
    for bucket_slice in map(slice, bucket_offsets, bucket_offsets[1:]):
        payload = {
            "keys": keys[bucket_slice].tobytes(),
            "owners": owners[bucket_slice].tobytes(),
        }
        yield {
            "bucket": int(bucket_ids[bucket_slice.start]),
            "lot": batch_id,
            **payload,
        }


def _filter_unique_shingles(bucket: pa.Table) -> pa.Table:
    """Filter each block to the owners of shingles that appear in no other block."""
    blocks = bucket.to_pylist()
    shingle_blocks = [block for block in blocks if block["keys"]]
    keys = np.frombuffer(
        b"".join(block.pop("keys") for block in shingle_blocks), np.uint32
    )
    indexed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    indexed_keys.sort()
    is_first = is_run_start(indexed_keys >> 32)
    is_unique = np.zeros(len(keys), bool)
    is_unique[indexed_keys[is_first & np.roll(is_first, -1)].astype(np.uint32)] = True
    for block in shingle_blocks:
        owners = np.frombuffer(block["owners"], np.uint16)
        block["owners"] = owners[
            is_unique[: len(owners)] & (owners != _NO_SOLE_OWNER)
        ].tobytes()
        is_unique = is_unique[len(owners) :]
    return pa.Table.from_pylist(blocks, _PACKED_BLOCK_SCHEMA)


def _count_per_owner(lot: pa.Table) -> pa.Table:
    document_lists = lot["documents"].drop_null().combine_chunks()
    owners = np.frombuffer(b"".join(lot["owners"].drop_null().to_pylist()), np.uint16)
    counts = [
        np.bincount(owners, minlength=len(documents)) for documents in document_lists
    ]
    return pa.table(
        [
            *pc.list_flatten(document_lists).flatten(),
            pa.chunked_array(counts, pa.int64()),
        ],
        schema=_SHINGLE_STATS_SCHEMA,
    )
