"""Pearson correlations between numeric columns, using pairwise-complete observations.

The data is scanned once: each task computes partial sums per column pair with a few matrix products, and Spark merges
them. (One ``corr`` aggregate per pair takes minutes to compile for a few dozen columns, and Spark ML's correlation
does not support pairwise deletion of missing values.)
"""

import warnings
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import (
    resolve_numeric_columns,
    nested_literal,
    aliased_exprs,
    number_sql,
)
from siftwell.functions.matrices import to_matrix

DEFAULT_THRESHOLD = 0.8
_PARTIAL_SCHEMA = (
    "i long, j long, n double, origin_x double, origin_y double, mean_x double, mean_y double, "
    "xx double, yy double, xy double"
)


class _PairSums(NamedTuple):
    """Partial aggregates in which entry ``[i, j]`` describes column ``i`` over the rows with both ``i`` and ``j``.

    The column mean is ``origin + mean``, stored in two parts to preserve precision for large values. ``squares`` and
    ``products`` are the sums of squares and cross products of deviations from the means.
    """

    n: np.ndarray
    origin: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` for every ``feature_1`` and ``feature_2``, including the diagonal.

    The correlation is null if a pair has fewer than two complete rows or either column is constant over those rows.
    """
    columns = resolve_numeric_columns(df, columns)
    width = len(columns)
    pairs = df.sparkSession.range(width * width).selectExpr(
        f"id div {width} AS first", f"id % {width} AS second"
    )
    pairs = pairs.selectExpr(
        "*", "least(first, second) AS i", "greatest(first, second) AS j"
    )
    joined = pairs.join(_upper_triangle(df, columns), ["i", "j"], "left")
    return joined.select(
        *_feature_name_columns(columns, "first", "second"),
        *aliased_exprs(n_pairs="coalesce(n_pairs, 0)"),
        "correlation",
    )


def high_correlations(
    df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return pairs of distinct columns, in column order, whose absolute correlation is at least ``threshold``."""
    columns = resolve_numeric_columns(df, columns)
    if len(columns) < 2:
        warnings.warn("Correlations need at least two numeric columns", stacklevel=2)
    correlated = _upper_triangle(df, columns).filter(
        (F.col("i") < F.col("j")) & (F.abs("correlation") >= threshold)
    )
    return correlated.select(*_feature_name_columns(columns, "i", "j"), "correlation")


def _feature_name_columns(
    columns: list[str], first: str, second: str
) -> tuple[Column, Column]:
    names = nested_literal(columns, "array<string>")
    return names[F.col(first)].alias("feature_1"), names[F.col(second)].alias(
        "feature_2"
    )


def _upper_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for column indices ``i <= j`` with at least one complete row."""
    array_df = df.selectExpr(
        f"CAST(array({', '.join(map(number_sql, columns))}) AS ARRAY<DOUBLE>)"
    )
    partials = array_df.mapInArrow(
        partial(_compute_partition_sums, width=len(columns)), _PARTIAL_SCHEMA
    )

    # Center each partition's means on those of the pair's largest partition; the window has one row per partition.
    n = F.col("n")
    pair_window = Window.partitionBy("i", "j")
    for axis in "xy":
        origin = F.col(f"origin_{axis}")
        mean = F.col(f"mean_{axis}")
        partials = partials.withColumn(
            axis, origin - F.max_by(origin + mean, n).over(pair_window) + mean
        )

    def pooled_comoment(a: str, b: str) -> Column:
        """Sum the within-partition and between-partition products of deviations."""
        mean_a, mean_b = F.col(a), F.col(b)
        total = F.sum(F.col(a + b) + n * mean_a * mean_b) - F.sum(n * mean_a) * F.sum(
            n * mean_b
        ) / F.sum(n)
        return total.alias(a + b)

    pearson_r = F.greatest(
        F.least(F.col("xy") / F.sqrt("xx") / F.sqrt("yy"), F.lit(1.0)), F.lit(-1.0)
    )
    correlation = F.when(
        F.least("xx", "yy") > 0,
        F.when(F.col("i") == F.col("j"), 1.0).otherwise(pearson_r),
    )
    return (
        partials.groupBy("i", "j")
        .agg(
            F.sum(n).cast("bigint").alias("n_pairs"),
            pooled_comoment("x", "x"),
            pooled_comoment("y", "y"),
            pooled_comoment("x", "y"),
        )
        .select("i", "j", "n_pairs", correlation.alias("correlation"))
    )


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    zero_sums = _PairSums(*np.zeros((5, width, width)))
    sums = reduce(
        _merge_pair_sums,
        (_compute_batch_sums(to_matrix(batch.column(0), width)) for batch in batches),
        zero_sums,
    )
    i, j = np.nonzero(np.triu(sums.n))
    xy_stats = [
        matrix[index]
        for matrix in (sums.origin, sums.mean, sums.squares)
        for index in ((i, j), (j, i))
    ]
    names = [field.split()[0] for field in _PARTIAL_SCHEMA.split(", ")]
    yield pa.record_batch(
        [i, j, sums.n[i, j], *xy_stats, sums.products[i, j]], names=names
    )


def _compute_batch_sums(values: np.ndarray) -> _PairSums:
    present = ~np.isnan(values)
    mask = present.astype(float)
    column_means = np.nansum(values, axis=0) / np.maximum(mask.sum(axis=0), 1)
    centered = np.where(present, values - column_means, 0.0)
    n = mask.T @ mask
    mean = centered.T @ mask / np.maximum(n, 1)
    raw_squares = np.square(centered).T @ mask
    origin = np.repeat(column_means[:, None], len(column_means), axis=1)
    sums = _PairSums(
        n,
        origin,
        mean,
        raw_squares - n * mean**2,
        centered.T @ centered - n * mean * mean.T,
    )

    # If a column is nearly constant over a pair's rows, the subtraction above suffers catastrophic cancellation.
    # Recompute those pairs relative to their first complete row, so a constant column has exactly zero variance.
    unstable = (n > 0) & (sums.squares <= 1e-6 * raw_squares)
    for i, j in np.argwhere(np.triu(unstable | unstable.T)):
        both_present = present[:, i] & present[:, j]
        pair = np.stack([values[both_present, i], values[both_present, j]])
        offsets = pair - pair[:, :1]
        deviations = offsets - offsets.mean(axis=1, keepdims=True)
        indices = [i, j], [j, i]
        sums.origin[indices] = pair[:, 0]
        sums.mean[indices] = offsets.mean(axis=1)
        sums.squares[indices] = np.square(deviations).sum(axis=1)
        sums.products[indices] = deviations[0] @ deviations[1]
    return sums


def _merge_pair_sums(first: _PairSums, second: _PairSums) -> _PairSums:
    """Merge the partial aggregates of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = first.n + second.n
    origin = np.where(first.n > 0, first.origin, second.origin)
    delta = second.origin - origin + second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _PairSums(
        n,
        origin,
        first.mean + delta * weight,
        first.squares + second.squares + first.n * weight * delta * delta,
        first.products + second.products + first.n * weight * delta * delta.T,
    )
