"""Profiling, dropping and imputing missing values. Null and NaN count as missing; empty strings do not."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.concurrency import run_concurrently
from siftwell.functions.cells import column_name, lookup_by_column
from siftwell.functions.columns import (
    resolve_numeric_columns,
    double_sql,
    existing_columns,
    aliased_exprs,
    number_sql,
    numeric_columns,
    quoted,
    replace_columns,
    require_choice,
    text_columns,
    nan_to_null_sql,
)
from siftwell.operators.quantiles import exact_quantiles
from siftwell.operators.statistics import fit_moments, numeric_profile
from siftwell.reporting import observe_metrics

log = logging.getLogger(__name__)

FILL_STRATEGIES = ("mean", "median")
STRATEGIES = ("drop", *FILL_STRATEGIES)


def missing_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, kind and missing count, plus a total row named ``*``, in a single pass."""
    kinds = dict.fromkeys(df.columns, "other")
    kinds.update(
        dict.fromkeys(numeric_columns(df), "numeric")
        | dict.fromkeys(text_columns(df), "text")
    )
    missing_counts_sql = ", ".join(
        f"count(1) - count({nan_to_null_sql(field)})" for field in df.schema
    )
    return (
        df.selectExpr("count(1) AS n_rows", f"array({missing_counts_sql}) AS missing")
        .selectExpr(
            "n_rows",
            "posexplode(array_prepend(missing, aggregate(missing, 0L, (a, b) -> a + b))) AS (_position, n_missing)",
        )
        .select(
            column_name(["*", *df.columns]),
            F.col("_position").alias("position"),
            lookup_by_column(["table", *kinds.values()], "string").alias("kind"),
            *aliased_exprs(n_cells=f"n_rows * IF(_position = 0, {len(df.columns)}, 1)"),
            "n_missing",
        )
        .selectExpr("*", "try_divide(100 * n_missing, n_cells) AS missing_percentage")
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per missingness ``pattern``: a 1 (missing) or 0 (present) for each column in schema order."""
    flags_sql = ", ".join(
        f"IF({nan_to_null_sql(field)} IS NULL, '1', '0')" for field in df.schema
    )
    patterns = df.groupBy(*aliased_exprs(pattern=f"concat({flags_sql})")).agg(
        *aliased_exprs(n_rows="count(1)")
    )
    return patterns.select(
        "pattern",
        *aliased_exprs(n_missing_columns="length(replace(pattern, '0', ''))"),
        "n_rows",
        (100 * F.col("n_rows") / df.selectExpr("count(1)").scalar()).alias(
            "percentage"
        ),
    )


def not_missing_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL condition that none of the columns is missing, in a form that allows predicate pushdown."""
    exprs = dict.fromkeys(
        sql
        for name in columns
        for sql in (quoted(name), nan_to_null_sql(df.schema[name]))
    )
    return " AND ".join(["true", *(f"{expr} IS NOT NULL" for expr in exprs)])


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of the given columns (default: all columns)."""
    return df.filter(
        not_missing_sql(
            df, df.columns if columns is None else existing_columns(df, columns)
        )
    )


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values using a fitted fill value per column, which is ``None`` if the column had no values."""

    values: dict[str, float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        strategy: str = "median",
    ) -> Self:
        """Compute the mean or exact median of the given columns (default: all numeric columns)."""
        require_choice("fill strategy", strategy, FILL_STRATEGIES)
        columns = resolve_numeric_columns(df, columns)
        if strategy == "median":
            return cls(
                {
                    name: median
                    for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
                }
            )
        return cls(
            dict.fromkeys(columns)
            | {name: row.mean for name, row in fit_moments(df, columns).items()}
        )

    def filled_sql(self, name: str) -> str:
        """Return SQL that casts the column to double and imputes missing values if a fill value was fitted."""
        return f"coalesce({number_sql(name)}, {double_sql(self.values.get(name))})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns, casting all of them to double so the schema does not depend on the data."""
        return replace_columns(
            df, {name: self.filled_sql(name) for name in self.values}
        )


def handle_missing(
    df: DataFrame, strategy: str = "drop", columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop incomplete rows and log their count after an action runs, or impute the ``mean`` or ``median``."""
    require_choice("strategy", strategy, STRATEGIES)
    if strategy != "drop":
        return Imputer.fit(df, columns, strategy).transform(df)
    is_complete = not_missing_sql(
        df, df.columns if columns is None else existing_columns(df, columns)
    )
    log_dropped = partial(log.info, "%d of %d rows are incomplete and were dropped")
    return observe_metrics(
        df,
        log,
        log_dropped,
        F.expr(f"count_if(NOT ({is_complete}))"),
        F.count(F.lit(1)),
    ).filter(is_complete)


def compare_strategies(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the resulting row count, imputed count, mean, median and standard deviation per ``strategy`` and column.

    The results of all strategies are projected as columns of one DataFrame, so they are profiled in the same passes.
    """
    columns = resolve_numeric_columns(df, columns)
    input_stats, median_imputer = run_concurrently(
        df.sparkSession,
        [lambda: fit_moments(df, columns), lambda: Imputer.fit(df, columns)],
    )
    mean_imputer = Imputer({name: row.mean for name, row in input_stats.items()})
    is_complete = not_missing_sql(df, df.columns)
    exprs = {}
    for name in columns:
        exprs["drop", name] = f"IF({is_complete}, {number_sql(name)}, NULL)"
        exprs["mean", name] = mean_imputer.filled_sql(name)
        exprs["median", name] = median_imputer.filled_sql(name)
    profile = numeric_profile(
        df.selectExpr(
            *(f"{sql} AS `{position}`" for position, sql in enumerate(exprs.values()))
        )
    )

    strategy = lookup_by_column([strategy for strategy, _ in exprs], "string")
    n_before = lookup_by_column(
        [input_stats[name].n if name in input_stats else 0 for _, name in exprs],
        "bigint",
    )
    return profile.withColumn("_position", F.col("column_name").cast("int")).select(
        strategy.alias("strategy"),
        column_name([name for _, name in exprs]),
        F.when(strategy == "drop", F.col("n"))
        .otherwise(F.col("n_rows"))
        .alias("n_rows"),
        F.when(strategy == "drop", 0)
        .otherwise(F.col("n") - n_before)
        .alias("n_filled"),
        "mean",
        "median",
        "std",
    )
