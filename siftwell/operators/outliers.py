"""Outlier detection and removal using IQR fences or z-scores.

A rule is fitted on all columns of the full table at once, so results do not depend on column order. The fitted
statistics are literals and can be applied to any table or stream without a shuffle. Missing values are never outliers.
"""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from siftwell.concurrency import run_concurrently
from siftwell.functions.cells import (
    column_name,
    reindex_by_columns,
    unpivot_numeric,
    lookup_by_column,
)
from siftwell.functions.columns import (
    resolve_numeric_columns,
    double_sql,
    aliased_exprs,
    number_sql,
    quoted,
    require_choice,
)
from siftwell.operators.quantiles import exact_quantiles
from siftwell.operators.statistics import (
    DEFAULT_RANK_ERROR,
    approx_describe,
    fit_moments,
)
from siftwell.reporting import observe_metrics

log = logging.getLogger(__name__)

# Outlier thresholds: IQRs beyond the quartiles, and standard deviations from the mean.
IQR_FACTOR = 1.5
Z_LIMIT = 3.0


@dataclass(frozen=True)
class OutlierRule(ABC):
    """An outlier predicate based on two fitted statistics per column (``None`` if the column cannot have outliers)."""

    statistics: dict[str, Sequence[float | None]]

    # Extra output columns of :meth:`detect`, as SQL over ``_value`` and the fitted statistics ``_a`` and ``_b``.
    evidence: ClassVar[dict[str, str]]

    @staticmethod
    @abstractmethod
    def test_sql(value: str, stat_a: str, stat_b: str) -> str:
        """Return a SQL predicate that is true for outliers and false or null otherwise."""

    @staticmethod
    @abstractmethod
    def bounds(stat_a: float, stat_b: float) -> tuple[float, float]:
        """Return the inclusive lower and upper bounds of non-outlier values, up to rounding error."""

    def _with_statistics(self, long_df: DataFrame) -> DataFrame:
        stats = lookup_by_column(
            [list(pair) for pair in self.statistics.values()], "array<double>"
        )
        return long_df.withColumns({"_a": stats[0], "_b": stats[1]})

    def mark_cells(self, long_df: DataFrame, output_column: str) -> DataFrame:
        """Add an outlier flag to the unpivoted values of the rule's columns."""
        return self._with_statistics(long_df).withColumn(
            output_column, F.expr(self.test_sql("_value", "_a", "_b"))
        )

    def _tests(self) -> list[str]:
        return [
            self.test_sql(number_sql(name), *map(double_sql, stats))
            for name, stats in self.statistics.items()
        ]

    def _suspect_sql(self, df: DataFrame) -> str:
        """Build a prefilter that keeps every outlier row. It compares raw columns with literals to allow pushdown."""
        predicates = ["false"]
        for name, stats in self.statistics.items():
            if None not in stats:
                low, high = self.bounds(*stats)
                tolerance = 1e-12 * max(abs(low), abs(high))
                lower_bound = double_sql(low + tolerance)
                upper_bound = double_sql(high - tolerance)
                if (
                    isinstance(df.schema[name].dataType, IntegralType)
                    and -(2**62) < low <= high < 2**62
                ):
                    lower_bound = math.ceil(low + tolerance)
                    upper_bound = math.floor(high - tolerance)
                predicates.append(
                    f"{quoted(name)} < {lower_bound} OR {quoted(name)} > {upper_bound}"
                )
        return " OR ".join(predicates)

    def detect(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per outlier with the ``key`` columns, ``column_name``, ``value`` and the evidence columns."""
        columns = list(self.statistics)
        candidates_df = unpivot_numeric(
            df.filter(self._suspect_sql(df)), columns, keep=key
        )
        outliers_df = self.mark_cells(candidates_df, "_outlier").filter("_outlier")
        return outliers_df.select(
            *map(quoted, key),
            column_name(columns),
            *aliased_exprs(value="_value", **self.evidence),
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Drop rows with an outlier in any fitted column, leaving the other rows unchanged."""
        return df.filter(
            " AND ".join(
                ["true", *(f"({predicate}) IS NOT TRUE" for predicate in self._tests())]
            )
        )

    def remove_and_report(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`remove` and log per-column outlier counts once the query has run."""

        def log_counts(*counts: int) -> None:
            for name, count in zip(self.statistics, counts, strict=True):
                log.info("%d rows have an outlier in %s and were removed", count, name)

        return self.remove(
            observe_metrics(
                df,
                log,
                log_counts,
                *(F.expr(f"count_if({predicate})") for predicate in self._tests()),
            )
        )


def _fences_sql(q1: str, q3: str) -> dict[str, str]:
    margin = f"{double_sql(IQR_FACTOR)} * ({q3} - {q1})"
    return {"lower_fence": f"{q1} - {margin}", "upper_fence": f"{q3} + {margin}"}


class IqrRule(OutlierRule):
    """Flags values strictly outside the IQR fences, using each column's first and third quartiles."""

    evidence = _fences_sql("_a", "_b")

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Fit the rule using exact quartiles."""
        return cls(
            exact_quantiles(df, resolve_numeric_columns(df, columns), [0.25, 0.75])
        )

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        rank_error: float = DEFAULT_RANK_ERROR,
    ) -> Self:
        """Fit the rule in a single pass using approximate quartiles with bounded rank error."""
        quartiles_df = approx_describe(df, columns, rank_error).select(
            "column_name", "q1", "q3"
        )
        return cls({name: [q1, q3] for name, q1, q3 in quartiles_df.collect()})

    @staticmethod
    def test_sql(value: str, stat_a: str, stat_b: str) -> str:
        lower, upper = _fences_sql(stat_a, stat_b).values()
        return f"{value} < {lower} OR {value} > {upper}"

    @staticmethod
    def bounds(stat_a: float, stat_b: float) -> tuple[float, float]:
        return stat_a - IQR_FACTOR * (stat_b - stat_a), stat_b + IQR_FACTOR * (
            stat_b - stat_a
        )


class ZScoreRule(OutlierRule):
    """Flags values with an absolute z-score above three, using each column's mean and standard deviation."""

    evidence = {"z": "abs(_value - _a) / _b"}

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Fit the rule using the mean and sample standard deviation. Constant columns have no outliers."""
        columns = resolve_numeric_columns(df, columns)
        non_constant_stats = {
            name: [row.mean, row.std]
            for name, row in fit_moments(df, columns).items()
            if row.std
        }
        return cls(
            {name: non_constant_stats.get(name, [None, None]) for name in columns}
        )

    @staticmethod
    def test_sql(value: str, stat_a: str, stat_b: str) -> str:
        return f"abs({value} - {stat_a}) / {stat_b} > {double_sql(Z_LIMIT)}"

    @staticmethod
    def bounds(stat_a: float, stat_b: float) -> tuple[float, float]:
        return stat_a - Z_LIMIT * stat_b, stat_a + Z_LIMIT * stat_b


METHODS = {"iqr": IqrRule, "zscore": ZScoreRule}


def fit_rule(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "iqr"
) -> OutlierRule:
    """Fit the outlier rule for ``method`` on the given columns (default: all numeric columns)."""
    require_choice("outlier method", method, METHODS)
    return METHODS[method].fit(df, columns)


def detect_outliers(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    method: str = "iqr",
) -> DataFrame:
    """Return one row per outlier value, with the ``key`` columns of its source row."""
    return fit_rule(df, columns, method).detect(df, key)


def remove_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "iqr"
) -> DataFrame:
    """Drop rows with an outlier in any of the columns and log per-column outlier counts."""
    return fit_rule(df, columns, method).remove_and_report(df)


def outlier_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count each column's non-missing values (``n_present``) and outliers by method (``n_iqr``, ``n_zscore``)."""
    columns = resolve_numeric_columns(df, columns)
    long_df = unpivot_numeric(df, columns)
    rules = run_concurrently(
        df.sparkSession, [partial(fit_rule, df, columns, method) for method in METHODS]
    )
    for method, rule in zip(METHODS, rules, strict=True):
        long_df = rule.mark_cells(long_df, method)
    count_exprs = aliased_exprs(
        n_present="count(_value)",
        **{f"n_{method}": f"count_if({method})" for method in METHODS},
    )
    return reindex_by_columns(long_df.groupBy("_position").agg(*count_exprs), columns)
