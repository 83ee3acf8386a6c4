"""Content-defined chunking of texts, so that identical strings are split the same way wherever they occur.

A *window* is the fixed-length substring at a byte offset. Its *anchor* is its minimizer: the substring with the lowest
hash among those a quarter of the window long. A *chunk* is a run of consecutive windows with the same anchor. Every
window belongs to exactly one chunk, and identical windows have identical anchors at the same offsets.

The same applies to texts tokenized into words, with lengths and offsets measured in words.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from siftwell.functions.matrices import mix_hash, is_run_start
from siftwell.llm.arrays import TextBuffer, list_column, text_lots
from siftwell.llm.shingles import word_lots

_WINDOWS_PER_BATCH = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15
_SCHEMA = "doc_id {id_type}, start int, length int, anchor_at int, anchor bigint, digest bigint"


def split_into_chunks(
    texts: DataFrame, window_size: int, by_words: bool = False
) -> DataFrame:
    """Return one row per chunk with its ``start``, ``length``, ``digest``, and its anchor's hash and relative offset."""
    iter_buffers = word_lots if by_words else text_lots

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = _Chunker(window_size)
        for buffer in iter_buffers(batches):
            results = [
                chunker.cut(buffer, start)
                for start in range(
                    0, len(buffer.data) - window_size + 1, _WINDOWS_PER_BATCH
                )
            ]
            if results:
                yield pa.concat_batches(results)

    return texts.mapInArrow(
        chunk_batches, _SCHEMA.format(id_type=dict(texts.dtypes)["doc_id"])
    )


def hash_word_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per word chunk in each text's ``wanted`` array, with its window hashes in ``windows``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix_hash(np.arange(1, window_size + 1, dtype=np.uint64)) | 1
        for buffer in word_lots(batches):
            ids, chunk_lists = buffer.ids.flatten()
            doc_indices = np.repeat(np.arange(len(ids)), chunk_lists.value_lengths())
            chunks = chunk_lists.flatten()
            starts = buffer.offsets[doc_indices] + chunks.field("start").to_numpy()
            ends = starts + chunks.field("length").to_numpy()
            hashes = [
                np.correlate(buffer.data[span], weights).view(np.int64)
                for span in map(slice, starts, ends)
            ]
            yield pa.record_batch(
                {
                    "doc_id": ids.take(doc_indices),
                    "stretch": chunks,
                    "windows": list_column(hashes),
                }
            )

    chunk_type = texts.schema["wanted"].dataType.elementType.simpleString()
    packed = texts.selectExpr("struct(doc_id, wanted) AS doc_id", "text")
    hashed = packed.mapInArrow(
        hash_batches, f"doc_id bigint, stretch {chunk_type}, windows array<bigint>"
    )
    return hashed.select("doc_id", "stretch.*", "windows")


class _Chunker:
    def __init__(self, window_size: int):
        self.window = window_size
        self.gram = window_size // 4
        self.codes = mix_hash(np.arange(1, 257, dtype=np.uint64))
        self.places = np.arange(_WINDOWS_PER_BATCH + window_size, dtype=np.uint64)
        self.powers = np.cumprod(np.full(len(self.places), _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(len(self.places), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def cut(self, buffer: TextBuffer, batch_start: int) -> pa.RecordBatch:
        """Return the chunks for one batch of windows, excluding windows that cross a document boundary."""
        data = buffer.data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + self.window - 1
        ]
        hashes = self._rolling_hashes(data)
        anchors = self._lowest_places(hashes)
        offsets = buffer.offsets - batch_start
        boundaries = np.concatenate([offsets, offsets - self.window + 1])
        is_chunk_start = is_run_start(anchors)
        is_chunk_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = (
            True
        )
        starts = np.flatnonzero(is_chunk_start)
        ends = np.append(starts[1:], len(anchors)) + self.window - 1
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_within_doc = ends <= offsets[doc_indices + 1]
        starts = starts[is_within_doc]
        ends = ends[is_within_doc]
        doc_indices = doc_indices[is_within_doc]
        content = data.tobytes()
        byte_spans = map(
            slice, (starts * data.itemsize).tolist(), (ends * data.itemsize).tolist()
        )
        digests = [xxhash.xxh3_64_intdigest(content[span]) for span in byte_spans]
        return pa.record_batch(
            {
                "doc_id": buffer.ids.take(doc_indices),
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor_at": (anchors[starts] - starts).astype(np.int32),
                "anchor": hashes[anchors[starts]].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        codes = self.codes.take(data) if data.dtype == np.uint8 else data
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        ) * self.inverse_powers[: len(prefix_sums) - self.gram]

    def _lowest_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of the minimum hash in each window, taking the leftmost on ties."""
        minima = hashes >> 32 << 32 | self.places[: len(hashes)]
        width = 1
        target_width = self.window - self.gram + 1
        while width < target_width:
            step = min(width, target_width - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32)
