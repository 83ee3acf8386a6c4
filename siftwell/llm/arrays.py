"""Conversions between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class TextBuffer(NamedTuple):
    """Documents in a contiguous UTF-8 buffer: document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def text_lots(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**22, max_rows: int = 2**15
) -> Iterator[TextBuffer]:
    """Split batches of ``doc_id`` and non-null ``text`` into bounded chunks. An oversized text gets its own chunk."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"].cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        start = 0
        while start < len(texts):
            byte_limit_end = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = min(max(byte_limit_end, start + 1), start + max_rows)
            bounds = offsets[start : end + 1]
            yield TextBuffer(
                batch["doc_id"][start:end],
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )
            start = end


def list_column(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
