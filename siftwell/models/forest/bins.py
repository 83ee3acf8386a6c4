"""Discretize rows for forest training: one bin index per column (stored as ``cells``) and an integer label.

A numeric column's bins are the intervals between its thresholds. A text column has one bin per dummy variable and one
for rows with no dummy set, so row width is independent of cardinality. Bins are indexed consecutively across columns.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.cells import cells
from siftwell.functions.matrices import to_lists, to_matrix
from siftwell.models.examples import Examples
from siftwell.models.features import FeatureEncoder
from siftwell.models.forest.parcels import PARCELS, pack
from siftwell.models.forest.trees import BinLayout
from siftwell.scratch import checkpoint, checkpoint_with_metrics

_MIN_ROWS_PER_TASK = 6_000


@dataclass(frozen=True)
class Bins:
    """The ascending thresholds of each numeric column, and the dummy variable count of each text column."""

    thresholds: list[list[float]]
    n_dummies: list[int]

    @classmethod
    def fit(cls, df: DataFrame, encoder: FeatureEncoder, n_bins: int) -> Self:
        """Split each numeric column into ``n_bins`` quantiles, both by row count and by distinct value count.

        A low-cardinality column therefore gets every split point, and a value that fills a quantile gets its own bin.
        """
        value_counts = (
            cells(df, encoder.numbers_sql(), "DOUBLE")
            .groupBy("_position", "_value")
            .count()
        )
        ranges = checkpoint(
            value_counts.orderBy("_position", "_value").withColumn(
                "range", F.spark_partition_id()
            )
        )
        by_col = Window.partitionBy("_position")
        by_range = Window.partitionBy("_position", "range").orderBy("_value")
        offsets = ranges.groupBy("_position", "range").agg(
            F.sum("count").alias("rows"), F.count("*").alias("values")
        )
        edges_crossed = []
        for unit, weight in (("rows", F.col("count")), ("values", F.lit(1))):
            offset = F.sum(unit).over(by_col.orderBy("range")) - F.col(unit)
            offsets = offsets.withColumns(
                {f"earlier_{unit}": offset, f"all_{unit}": F.sum(unit).over(by_col)}
            )
            cumulative = F.col(f"earlier_{unit}") + F.sum(weight).over(by_range)
            total = F.col(f"all_{unit}")
            edges_crossed.append(
                F.floor(cumulative * n_bins / total)
                - F.floor((cumulative - weight) * n_bins / total)
            )
        # The offsets are small enough to broadcast: one row per column and partition.
        joined = ranges.join(F.broadcast(offsets), ["_position", "range"])
        edges = joined.select(
            "_position", "_value", F.greatest(*edges_crossed).alias("n")
        ).filter("n > 0")
        thresholds = [set() for _ in encoder.numbers]
        for position, value, n_edges in edges.collect():
            thresholds[position].update(
                [value, math.nextafter(value, math.inf)][:n_edges]
            )
        return cls(
            list(map(sorted, thresholds)),
            list(map(len, encoder.dummies.categories.values())),
        )

    @property
    def _sizes(self) -> list[int]:
        return [count + 1 for count in (*map(len, self.thresholds), *self.n_dummies)]

    def cells(self, encoder: FeatureEncoder) -> Column:
        """Return an array column of each row's bin indices."""
        assign_bins = self.locator()

        @F.arrow_udf("array<int>")
        def assign_bins_udf(features: pa.Array) -> pa.Array:
            return to_lists(assign_bins(features))

        return assign_bins_udf(encoder.compact())

    def locator(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that maps compact feature arrays to a matrix of bin indices."""
        thresholds = list(map(np.array, self.thresholds))
        offsets = np.cumsum([0, *self._sizes[:-1]], dtype=np.int32)

        def assign_bins(features: pa.Array) -> np.ndarray:
            values = to_matrix(features, len(offsets))
            local_bins = np.empty(values.shape, np.int32)
            for position, column_thresholds in enumerate(thresholds):
                local_bins[:, position] = column_thresholds.searchsorted(
                    values[:, position], side="right"
                )
            local_bins[:, len(thresholds) :] = values[:, len(thresholds) :]
            return local_bins + offsets

        return assign_bins

    def grid(self) -> BinLayout:
        """Build the layout that maps each bin to its column and feature."""
        column = np.repeat(np.arange(len(self._sizes)), self._sizes)
        bin_index = np.arange(len(column))
        column_start = np.searchsorted(column, column)
        n_numeric = len(self.thresholds)
        is_numeric = column < len(self.thresholds)
        is_dummy = ~is_numeric & (bin_index > column_start)
        feature = np.select(
            [is_numeric, is_dummy], [column, n_numeric + np.cumsum(is_dummy) - 1], -1
        )
        return BinLayout(column, feature, np.where(is_numeric, column_start, bin_index))


class LabelScale(NamedTuple):
    """Quantization of a continuous target to integer steps of ``unit`` from ``lowest``. Class indices are unchanged."""

    lowest: float
    highest: float
    unit: float


@dataclass(frozen=True)
class BinnedRows:
    """Binned rows with ``cells``, ``label``, the ``actual`` target, ``draw``, a unique ``row`` id and ``held_out``.

    They are stored both as a ``table`` and as packed blocks (``parcels``), which are much cheaper to scan repeatedly.
    """

    table: DataFrame
    parcels: DataFrame
    bins: Bins
    scale: LabelScale
    n_classes: int
    n_training: int
    n_held_out: int
    first_draw: int

    @classmethod
    def of(cls, examples: Examples, held_out_fold: int, n_bins: int) -> Self:
        """Fit bins on the examples outside the held-out fold, then apply them to all examples."""
        training = examples.without(held_out_fold)
        bins = Bins.fit(training.rows, examples.encoder, n_bins)
        df = examples.spread(examples.rows, _MIN_ROWS_PER_TASK).select(
            bins.cells(examples.encoder).alias("cells"),
            F.col("_label").alias("actual"),
            F.col("_draw").alias("draw"),
            F.monotonically_increasing_id().alias("row"),
            (F.col("_fold") == held_out_fold).alias("held_out"),
        )
        label, row_hash = (
            F.when(~F.col("held_out"), F.col(name)) for name in ("actual", "draw")
        )
        table, stats = checkpoint_with_metrics(
            df, lowest=F.min(label), highest=F.max(label), first_draw=F.min(row_hash)
        )
        scale = LabelScale(0.0, stats["highest"], 1.0)
        if not examples.n_classes:
            # Use as much precision as possible without overflowing the sum over a bootstrap sample.
            steps = 2 ** min(40, 59 - training.size.bit_length())
            scale = LabelScale(
                stats["lowest"],
                stats["highest"],
                (stats["highest"] - stats["lowest"]) / steps or 1.0,
            )
        table = table.withColumn(
            "label", F.floor((F.col("actual") - scale.lowest) / scale.unit + 0.5)
        )
        sizes = training.size, examples.size - training.size
        blocks = materialize_blocks(table, bins.grid())
        return cls(
            table, blocks, bins, scale, examples.n_classes, *sizes, stats["first_draw"]
        )

    @property
    def training(self) -> DataFrame:
        """The packed blocks of the training rows."""
        return self.parcels.filter("address = 0")

    @property
    def held_out(self) -> DataFrame:
        """The packed blocks of the held-out rows."""
        return self.parcels.filter("address = 1")


def binned_row_dtype(layout: BinLayout) -> np.dtype:
    """Return the structured dtype of a binned row in a packed block."""
    scalar_fields = [
        ("row", np.int64),
        ("draw", np.int64),
        ("label", np.int64),
        ("actual", np.float64),
    ]
    return np.dtype([*scalar_fields, ("cells", layout.cell_type, (layout.n_columns,))])


def materialize_blocks(df: DataFrame, layout: BinLayout) -> DataFrame:
    """Pack binned rows into blocks and checkpoint them. ``address`` is 1 for held-out rows and 0 otherwise."""
    row_dtype = binned_row_dtype(layout)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(batch.num_rows, row_dtype)
            for name in row_dtype.names:
                records[name] = (
                    to_matrix(batch[name], layout.n_columns)
                    if name == "cells"
                    else batch[name].to_numpy()
                )
            yield pack(
                batch["held_out"].to_numpy(zero_copy_only=False).astype(int), records
            )

    return checkpoint(df.mapInArrow(pack_batches, PARCELS))
