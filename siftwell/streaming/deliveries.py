"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column
from siftwell.streaming.runner import StreamJob, append_stream


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first record per key, no matter how late its duplicates arrive. Only keys are stored in state.

    Unlike a batch query, a streaming query would shuffle every duplicate to its key's partition. Each task therefore
    deduplicates within its Arrow batches first, so a heavily duplicated record does not cause skew. Only the key
    columns are sent to Python for this step.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(*keys: pa.Array) -> pa.Array:
        ids = np.arange(len(keys[0]))
        names = [f"key_{position}" for position in range(len(keys))]
        first = (
            pa.table([*keys, ids], [*names, "row"])
            .group_by(names, use_threads=False)
            .aggregate([("row", "min")])
        )
        return pa.array(np.isin(ids, first["row_min"].to_numpy()))

    return stream.filter(
        is_first_in_batch.asNondeterministic()(*map(column, key))
    ).dropDuplicates(list(key))


def append_deduplicated(
    stream: DataFrame, key: Sequence[str], folder: str, interval: str | None = None
) -> StreamJob:
    """Append each record of an at-least-once stream to the job's table exactly once."""
    return append_stream(deduplicate_stream(stream, key), folder, interval)
