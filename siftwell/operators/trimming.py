"""Iterative z-score outlier removal (sigma clipping). On heavy-tailed data, each iteration can expose new outliers."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from siftwell.functions.columns import (
    double_sql,
    aliased_exprs,
    number_sql,
    require_columns,
)
from siftwell.operators.outliers import Z_LIMIT, ZScoreRule
from siftwell.scratch import checkpoint
from siftwell.sources.tables import create_small_dataframe

_HISTORY_SCHEMA = (
    "round_no int, n_values bigint, mean double, std double, n_removed bigint"
)


class TrimResult(NamedTuple):
    """The remaining ``rows``, including those with a missing value, and a ``history`` with one row per iteration."""

    rows: DataFrame
    history: DataFrame


class _DistributionStats(NamedTuple):
    n: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @property
    def is_stable(self) -> bool:
        return (
            not self.std
            or not max(self.high - self.mean, self.mean - self.low) / self.std > Z_LIMIT
        )

    def within_sql(self, value: str) -> str:
        return (
            f"{value} >= {double_sql(self.low)} AND {value} <= {double_sql(self.high)}"
        )


def trim_until_stable(df: DataFrame, column: str) -> TrimResult:
    """Iteratively remove a column's z-score outliers until none remain.

    The table is scanned once to compute value counts. The remaining values always form an interval, so each iteration
    is a single aggregation over those counts, with a filter that does not grow with the number of iterations.
    """
    require_columns(df, [column])
    values_df = df.selectExpr(f"{number_sql(column)} AS value").filter(
        "value IS NOT NULL"
    )
    counts_df = checkpoint(
        values_df.groupBy("value").agg(*aliased_exprs(copies="count(1)"))
    )

    stats_history = [_compute_weighted_stats(counts_df, 0.0)]
    while not (stats := stats_history[-1]).is_stable:
        remaining_df = ZScoreRule({"value": [stats.mean, stats.std]}).remove(
            counts_df.filter(stats.within_sql("value"))
        )
        stats_history.append(_compute_weighted_stats(remaining_df, stats.mean))

    history_rows = [
        (iteration, before.n, before.mean, before.std, before.n - after.n)
        for iteration, (before, after) in enumerate(
            zip(stats_history, [*stats_history[1:], stats], strict=True), start=1
        )
    ]
    trimmed_df = df.filter(f"({stats.within_sql(number_sql(column))}) IS NOT FALSE")
    return TrimResult(
        trimmed_df,
        create_small_dataframe(df.sparkSession, history_rows, _HISTORY_SCHEMA),
    )


def _compute_weighted_stats(counts_df: DataFrame, centre: float) -> _DistributionStats:
    """Compute the weighted mean and std around ``centre``, recentring on the mean if needed for numerical stability."""
    while True:
        centred_sql = f"(value - {double_sql(centre)})"
        n, low, high, total, sum_squares = counts_df.selectExpr(
            "coalesce(sum(copies), 0)",
            "min(value)",
            "max(value)",
            f"sum(copies * {centred_sql})",
            f"sum(copies * {centred_sql} * {centred_sql})",
        ).first()
        if low == high:
            return _DistributionStats(n, low, 0.0 if n > 1 else None, low, high)
        mean = min(max(centre + total / n, low), high)
        sum_squared_deviations = sum_squares - total * total / n
        if mean == centre or not sum_squared_deviations < 1e-4 * sum_squares:
            return _DistributionStats(
                n,
                mean,
                math.sqrt(max(sum_squared_deviations, 0.0) / (n - 1)),
                low,
                high,
            )
        centre = mean
