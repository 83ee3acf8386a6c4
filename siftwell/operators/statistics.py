"""Summary statistics for numeric columns, one row per column. Missing values are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from siftwell.functions.cells import (
    reindex_by_columns,
    unpivot_numeric,
    lookup_by_column,
)
from siftwell.functions.columns import resolve_numeric_columns
from siftwell.functions.moments import moments
from siftwell.operators.quantiles import QUARTILES, exact_quantiles

DEFAULT_RANK_ERROR = 0.001
_DESCRIBE_COLUMNS = (
    "column_name",
    "n",
    "mean",
    "std",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)

# Above this ratio of mean to standard deviation, sums of raw values lose too much precision for z-scores.
_MAX_MEAN_TO_STD_RATIO = 1e4


def _column_moments(
    df: DataFrame, columns: Sequence[str], centres: Sequence[float | None] | None = None
) -> DataFrame:
    centre = F.lit(0.0) if centres is None else lookup_by_column(centres, "double")
    long_df = unpivot_numeric(df, columns).withColumn("_centre", centre)
    return long_df.groupBy("_position").agg(*moments(centre="_centre"))


def _with_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each column's moments, centred on the median, along with the named exact quantiles."""
    by_column = exact_quantiles(df, columns, list(probabilities.values()))
    quantiles = {
        label: [by_column[name][index] for name in columns]
        for index, label in enumerate(probabilities)
    }
    stats_df = _column_moments(df, columns, quantiles["median"])
    stats_df = stats_df.withColumns(
        {
            label: lookup_by_column(values, "double")
            for label, values in quantiles.items()
        }
    )
    return reindex_by_columns(stats_df, columns)


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``mean``, ``std``, ``min_value`` and ``max_value`` of each non-empty column, for fitting a stage.

    Columns with a very large mean-to-std ratio are recomputed centred on their mean for numerical stability.
    """
    if not columns:
        return {}
    stats = {
        columns[row["_position"]]: row
        for row in _column_moments(df, columns).collect()
        if row.n
    }
    ill_conditioned = [
        name
        for name, row in stats.items()
        if row.std and abs(row.mean) > _MAX_MEAN_TO_STD_RATIO * row.std
    ]
    if ill_conditioned:
        recentred_df = _column_moments(
            df, ill_conditioned, [stats[name].mean for name in ill_conditioned]
        )
        stats.update(
            {ill_conditioned[row["_position"]]: row for row in recentred_df.collect()}
        )
    return stats


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute mean, standard deviation, min, max and counts of rows, values, zeros and negatives in one pass."""
    columns = resolve_numeric_columns(df, columns)
    return reindex_by_columns(_column_moments(df, columns), columns)


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the :func:`column_summary` statistics plus the exact ``median``."""
    return _with_quantiles(df, resolve_numeric_columns(df, columns), {"median": 0.5})


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles."""
    return _with_quantiles(df, resolve_numeric_columns(df, columns), QUARTILES).select(
        *_DESCRIBE_COLUMNS
    )


def approx_describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Approximate :func:`describe` in a single pass. Each quartile's relative rank error is at most ``rank_error``."""
    columns = resolve_numeric_columns(df, columns)
    # Use twice the required accuracy to allow for the error added by merging per-task sketches.
    percentiles = F.percentile_approx(
        "_value", list(QUARTILES.values()), round(2 / rank_error)
    )
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    stats_df = (
        unpivot_numeric(df, columns).groupBy("_position").agg(*moments(), *quartiles)
    )
    return reindex_by_columns(stats_df, columns).select(*_DESCRIBE_COLUMNS)
