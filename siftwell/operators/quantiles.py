"""Exact quantiles without sorting or shuffling the data.

Spark's ``percentile`` gathers every distinct value of a column in one task. This module uses iterative histogram
refinement instead: each pass counts values per bucket, and the next subdivides only buckets containing a target rank.
Only bucket counts are shuffled, and only one row per target rank is collected. Most columns take two or three passes
regardless of size, and a column of doubles takes at most five.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.cells import cells, lookup_by_column
from siftwell.functions.columns import double_sql, aliased_exprs, number_sql

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BUCKETS_PER_PASS = 8192

# When the value range is unknown, the first pass uses log-scale buckets, 64 per factor of e.
_LOGARITHMIC_BUCKET = "floor(64 * ln(abs(double(_value))))"

# Maps the unresolved series indices to rows of ``_position`` (series index) and ``_value`` (double or bigint).
CellSource = Callable[[Collection[int]], DataFrame]


@dataclass
class OrderStatistics:
    """The size of a series and its value at each target rank."""

    size: int
    values: dict[int, float] = field(default_factory=dict)


class _ValueRange(NamedTuple):
    """An inclusive value range within one series, and the number of values it contains."""

    series: int
    low: float
    high: float
    size: int


class _RankLocation(NamedTuple):
    """The location of a target rank, as an ``offset`` into the sorted values of the range ``bracket``."""

    bracket: _ValueRange
    offset: int

    @property
    def value(self) -> float | None:
        """The value at this rank if it is known to be an endpoint of the range, otherwise ``None``."""
        if self.offset == 0 or self.bracket.low == self.bracket.high:
            return self.bracket.low
        return self.bracket.high if self.offset == self.bracket.size - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each column's non-missing values, or ``None`` if it has none."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {list(probabilities)}"
        )

    def unpivot_columns(positions: Collection[int]) -> DataFrame:
        value_exprs = [
            number_sql(name) if position in positions else "NULL"
            for position, name in enumerate(columns)
        ]
        return cells(df, value_exprs, "DOUBLE")

    ranks_sql = ", ".join(
        f"{func}({double_sql(p)} * (_size - 1))"
        for p in probabilities
        for func in ("floor", "ceil")
    )
    stats = order_statistics(
        unpivot_columns, len(columns), F.expr(f"array({ranks_sql})")
    )
    return {
        name: [
            _interpolate(stats[position], p) if position in stats else None
            for p in probabilities
        ]
        for position, name in enumerate(columns)
    }


def _interpolate(stats: OrderStatistics, probability: float) -> float:
    fractional_rank = probability * (stats.size - 1)
    lower = stats.values[math.floor(fractional_rank)]
    upper = stats.values[math.ceil(fractional_rank)]
    return lower + (upper - lower) * (fractional_rank % 1)


def order_statistics(
    cell_source: CellSource,
    series_count: int,
    ranks: Column,
    first_bucket: Column | None = None,
) -> dict[int, OrderStatistics]:
    """Find the values at the given ranks for several series at once. Empty series are omitted from the result.

    ``ranks`` is an array of zero-based ranks and may reference ``_position`` and the series' ``_size``. If the target
    values are roughly known, a ``first_bucket`` expression with narrow buckets around them saves passes. Any
    expression that is non-decreasing in ``_value`` gives the correct result.
    """
    if not series_count:
        return {}
    bucket = F.expr(_LOGARITHMIC_BUCKET) if first_bucket is None else first_bucket
    stats, locations = {}, {}
    for series, size, rank, offset, *bounds in _locate_rank_buckets(
        cell_source(range(series_count)), bucket, ranks
    ):
        stats[series] = OrderStatistics(size)
        locations[series, rank] = _RankLocation(_ValueRange(series, *bounds), offset)
    while unresolved := {
        location for location in locations.values() if location.value is None
    }:
        refined = _refine_rank_locations(cell_source, unresolved)
        locations = {
            target: refined.get(location, location)
            for target, location in locations.items()
        }
    for (series, rank), location in locations.items():
        stats[series].values[rank] = location.value
    return stats


def _refine_rank_locations(
    cell_source: CellSource, locations: Collection[_RankLocation]
) -> dict[_RankLocation, _RankLocation]:
    """Subdivide every range into buckets in one pass, and narrow each location to the bucket containing it."""
    offsets = defaultdict(list)
    for value_range, offset in locations:
        offsets[value_range].append(offset)
    ranges = list(offsets)
    ranges_by_series = [
        [] for _ in range(1 + max(value_range.series for value_range in ranges))
    ]
    for range_id, value_range in enumerate(ranges):
        ranges_by_series[value_range.series].append(
            {"number": range_id, **value_range._asdict()}
        )

    long_df = cell_source({value_range.series for value_range in ranges})
    value_type = dict(long_df.dtypes)["_value"]
    series_ranges = lookup_by_column(
        ranges_by_series,
        f"array<struct<number int, low {value_type}, high {value_type}, size bigint>>",
    )
    in_range_df = long_df.select("_value", F.inline(series_ranges)).filter(
        "_value >= low AND _value <= high"
    )
    # A range with few values gets one bucket per value, so it is resolved in this pass.
    equal_width_sql = f"floor((_value - low) / (high - low) * {BUCKETS_PER_PASS})"
    bucket = F.expr(f"IF(size <= {BUCKETS_PER_PASS}, _value, {equal_width_sql})")
    ranks = lookup_by_column(list(offsets.values()), "array<bigint>")
    return {
        _RankLocation(ranges[range_id], rank): _RankLocation(
            _ValueRange(ranges[range_id].series, *bounds), offset
        )
        for range_id, _, rank, offset, *bounds in _locate_rank_buckets(
            in_range_df.withColumnRenamed("number", "_position"), bucket, ranks
        )
    }


def _locate_rank_buckets(
    long_df: DataFrame, bucket: Column, ranks: Column
) -> list[tuple]:
    """Return (series, series size, rank, offset in bucket, bucket min, bucket max, bucket size) per series and rank.

    Buckets are split by sign, so the difference between a bucket's bounds cannot overflow.
    """
    window = Window.partitionBy("_position").orderBy("low")
    cumulative_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    series_size = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        long_df.filter("_value IS NOT NULL")
        .groupBy("_position", bucket, F.expr("_value > 0"))
        .agg(*aliased_exprs(n="count(1)", low="min(_value)", high="max(_value)"))
        .withColumns({"through": cumulative_count, "_size": series_size})
        .withColumn("rank", F.explode(ranks))
        .selectExpr(
            "_position",
            "_size",
            "rank",
            "rank - (through - n) AS offset",
            "low",
            "high",
            "n",
        )
        .filter("offset >= 0 AND offset < n")
        .collect()
    )
