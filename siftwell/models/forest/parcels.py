"""Bulk serialization of NumPy records: records with the same destination address are packed into binary blocks.

Each block is byte-transposed: it stores the first byte of every record, then the second, and so on. In that order, the
unused high bytes of small numbers compress to almost nothing.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from siftwell.functions.matrices import is_run_start

PARCELS = "address bigint, content binary"
_PARCEL_BYTES, _LOT_BYTES = 2**19, 2**24
_COUNT_BYTES = 4


def pack(addresses: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Group records by address and pack them into compressed blocks. Addresses must be non-negative."""
    # NumPy sorts narrow integers in linear time.
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    bounds = [*np.flatnonzero(is_run_start(addresses.take(order))), len(order)]
    group_indices = (order[start:end] for start, end in pairwise(bounds))
    return pack_groups(
        (addresses[indices[0]], records.take(indices, axis=0))
        for indices in group_indices
    )


def pack_groups(groups: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Pack ``(address, records)`` pairs into compressed blocks of bounded size."""
    codec = pa.Codec("zstd", 1)
    addresses = []
    contents = []
    for address, records in groups:
        chunk_size = _PARCEL_BYTES // max(records[:1].nbytes, 1) + 1
        for start in range(0, len(records), chunk_size):
            chunk = np.ascontiguousarray(records[start : start + chunk_size])
            transposed = chunk.view(np.uint8).reshape(len(chunk), -1).T.ravel()
            addresses.append(int(address))
            contents.append(
                len(chunk).to_bytes(_COUNT_BYTES)
                + codec.compress(transposed, asbytes=True)
            )
    return pa.record_batch(
        [pa.array(addresses, pa.int64()), pa.array(contents, pa.binary())],
        ["address", "content"],
    )


def unpack(blocks: pa.Table | pa.RecordBatch, dtype: DTypeLike) -> np.ndarray:
    """Decode all blocks into a single array of records."""
    return _decode_records(blocks["content"].to_pylist(), np.dtype(dtype))


def unpack_in_batches(
    batches: Iterable[pa.Table | pa.RecordBatch], dtype: DTypeLike
) -> Iterator[np.ndarray]:
    """Decode all blocks, yielding the records in batches of bounded byte size."""
    dtype = np.dtype(dtype)
    contents = []
    n_records = 0
    for batch in batches:
        for content in batch["content"]:
            contents.append(content.as_py())
            n_records += _read_record_count(contents[-1])
            if n_records * dtype.itemsize >= _LOT_BYTES:
                yield _decode_records(contents, dtype)
                contents, n_records = [], 0
    if contents:
        yield _decode_records(contents, dtype)


def _read_record_count(content: bytes) -> int:
    return int.from_bytes(content[:_COUNT_BYTES])


def _decode_records(contents: Sequence[bytes], dtype: np.dtype) -> np.ndarray:
    codec = pa.Codec("zstd")
    bounds = np.cumsum([0, *map(_read_record_count, contents)])
    buffer = np.empty((bounds[-1], dtype.itemsize), np.uint8)
    for content, (start, end) in zip(contents, pairwise(bounds), strict=True):
        transposed = codec.decompress(
            memoryview(content)[_COUNT_BYTES:], buffer[start:end].size, asbytes=True
        )
        buffer[start:end] = (
            np.frombuffer(transposed, np.uint8).reshape(dtype.itemsize, -1).T
        )
    return np.frombuffer(buffer.ravel(), dtype)
