"""Matrix-valued sums over a DataFrame: each task computes a partial sum, and a tree aggregation merges them."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwell.functions.matrices import to_matrix

# Maximum number of partial sums that any task or the driver receives.
FAN_IN = 32

Summand = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class RowSums:
    """Computes sums over ``Examples.encoded()`` rows. Result size depends on the feature count, not the row count."""

    def __init__(self, encoded_df: DataFrame, n_features: int):
        self._rows = encoded_df.select("_features", "_label", "_fold")
        self._n_features = n_features
        self._partitions = self._rows.rdd.getNumPartitions()

    def total(self, summand: Summand, shape: tuple[int, ...]) -> np.ndarray:
        """Sum ``summand(features, labels, folds)`` over all row batches and return an array of the given shape."""
        n_features = self._n_features

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            columns = (batch.columns for batch in batches)
            return _sum_arrays(
                summand(to_matrix(x, n_features), y.to_numpy(), fold.to_numpy())
                for x, y, fold in columns
            )

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                array for batch in batches for array in _decode_arrays(batch)
            )

        sums_df = self._rows.mapInArrow(sum_partition, "total binary")
        n_partitions = self._partitions
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            grouped_df = sums_df.selectExpr(
                "total", f"int(spark_partition_id() / {FAN_IN}) AS destination"
            )
            sums_df = grouped_df.repartitionById(
                n_partitions, "destination"
            ).mapInArrow(merge_sums, "total binary")
        return sum(
            _decode_arrays(sums_df.toArrow()), np.zeros(math.prod(shape))
        ).reshape(shape)


def _decode_arrays(sums: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer()) for value in sums["total"])


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})
