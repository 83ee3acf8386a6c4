"""Exact-size random splits for test sets, cross-validation folds and null injection.

Each row gets a seeded hash of its key. Split boundaries are computed as order statistics of the hashes, and rows are
assigned by comparing against those literals. The table is not shuffled, sizes are exact, and the result is independent
of partitioning. ``key`` columns must uniquely identify a row; ``ranking.with_surrogate_key`` can generate such a key.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import lookup_by_column
from siftwell.functions.columns import (
    column,
    nested_literal,
    require_columns,
    nan_to_null_sql,
)
from siftwell.functions.draws import DEFAULT_SEED, seeded_hash
from siftwell.operators.lookup import LookupTable, null_safe_join
from siftwell.operators.quantiles import BUCKETS_PER_PASS, order_statistics
from siftwell.operators.ranking import with_row_index

DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5
# Maximum strata to inline in the query plan. Above this, fall back to a sort, which gives identical assignments.
MAX_STRATA = 1_000
_ROWS_PER_STRETCH = 2**20


@dataclass(frozen=True)
class Strata:
    """A table's strata: their string ``labels``, their ``sizes``, and an expression for each row's stratum ``index``."""

    labels: list[str | None]
    sizes: list[int]
    index: Column

    @classmethod
    def count(cls, df: DataFrame, name: str | None, limit: int) -> Self | None:
        """Count a column's strata in ascending order, missing last. Return ``None`` if there are more than ``limit``.

        If ``name`` is ``None``, the whole table is a single stratum.
        """
        if name is None:
            return cls([None], [df.count()], F.lit(0))
        value = F.expr(nan_to_null_sql(df.schema[name]))
        counts_df = df.groupBy(value.alias("value")).count()
        strata_rows = counts_df.selectExpr(
            "value", "string(value) AS label", "count AS size"
        ).head(limit + 1)
        if len(strata_rows) > limit:
            return None
        strata_rows.sort(key=lambda row: (row.value is None, row.value))
        labels = [row.label for row in strata_rows]
        values = nested_literal(labels, "array<string>").cast(
            f"array<{dict(df.dtypes)[name]}>"
        )
        index = F.coalesce(F.array_position(values, value), F.lit(len(labels))) - 1
        return cls(labels, [row.size for row in strata_rows], index.cast("int"))


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``'test'`` for exactly ``ceil(n * test_share)`` random rows, ``'train'`` for the rest.

    With ``stratify_by``, each stratum's test count differs from its proportional allocation by less than one row.
    """
    require_columns(df, [*key, *filter(None, [stratify_by])])
    strata = Strata.count(df, stratify_by, MAX_STRATA)
    if strata is not None:
        return df.withColumn("split", split_column(df, key, strata, test_share, seed))
    ranked_df, strata_df = _rank_by_stratum(
        df, stratify_by, seeded_hash(key, seed, "split")
    )
    is_test = F.expr("_place - _start < _quota")
    return _with_split_assignment(
        ranked_df,
        _with_test_counts(strata_df, test_share),
        "split",
        _split_name(is_test),
    )


def assign_folds(
    df: DataFrame,
    key: Sequence[str],
    folds: int = DEFAULT_FOLDS,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``fold`` column. Fold sizes differ by at most one row, both overall and within each stratum."""
    _validate_fold_count(folds)
    require_columns(df, [*key, *filter(None, [stratify_by])])
    strata = Strata.count(df, stratify_by, MAX_STRATA)
    if strata is not None:
        sizes = fold_sizes(strata.sizes, folds)
        return df.withColumn(
            "fold",
            assign_split_index(df, seeded_hash(key, seed, "fold"), strata.index, sizes),
        )
    size_exprs = (
        f"_size DIV {folds} + int(pmod({fold} - _start, {folds}) < _size % {folds})"
        for fold in range(folds)
    )
    boundary_flags = (
        (F.expr("_place - _start") >= boundary).cast("int")
        for boundary in accumulate(map(F.expr, size_exprs))
    )
    return _with_split_assignment(
        *_rank_by_stratum(df, stratify_by, seeded_hash(key, seed, "fold")),
        "fold",
        sum(boundary_flags),
    )


def inject_nulls(
    df: DataFrame,
    key: Sequence[str],
    shares: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set exactly ``floor(n * share)`` random values to null, independently for each column in ``shares``.

    Useful for evaluating how imputation strategies and models handle missing data against a known ground truth.
    """
    require_columns(df, [*key, *shares])
    n_rows = df.count()
    null_counts = [
        math.floor(n_rows * _to_fraction(share)) for share in shares.values()
    ]
    hashes = [seeded_hash(key, seed, f"blank {name}") for name in shares]
    long_df = df.select(F.posexplode(F.array(*hashes)).alias("_position", "_value"))
    boundaries = _split_boundaries(
        long_df, [[count, n_rows - count] for count in null_counts], are_draws=True
    )
    return df.withColumns(
        {
            name: F.when(
                row_hash >= column_boundaries[0] if column_boundaries else F.lit(False),
                column(name),
            )
            for name, row_hash, column_boundaries in zip(
                shares, hashes, boundaries, strict=True
            )
        }
    )


def allocate_test_counts(sizes: Sequence[int], share: float) -> list[int]:
    """Allocate test rows to strata proportionally, using the largest remainder method."""
    n_rows = sum(sizes)
    n_test = math.ceil(n_rows * _to_fraction(share))
    quotas = [divmod(n_test * size, n_rows or 1) for size in sizes]
    n_unallocated = n_test - sum(base_count for base_count, _ in quotas)
    rounded_up = set(
        sorted(range(len(sizes)), key=lambda index: -quotas[index][1])[:n_unallocated]
    )
    return [
        base_count + (index in rounded_up)
        for index, (base_count, _) in enumerate(quotas)
    ]


def fold_sizes(sizes: Sequence[int], folds: int) -> list[list[int]]:
    """Return each stratum's row count per fold, using a round-robin allocation that continues across strata."""
    _validate_fold_count(folds)
    return [
        [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds)
        ]
        for size, offset in zip(sizes, accumulate(sizes, initial=0), strict=False)
    ]


def split_column(
    df: DataFrame, key: Sequence[str], strata: Strata, test_share: float, seed: int
) -> Column:
    """Return an expression that labels each row ``'test'`` or ``'train'``, using precomputed strata."""
    test_counts = allocate_test_counts(strata.sizes, test_share)
    sizes = [
        [n_test, size - n_test]
        for n_test, size in zip(test_counts, strata.sizes, strict=True)
    ]
    return _split_name(
        assign_split_index(df, seeded_hash(key, seed, "split"), strata.index, sizes)
        == 0
    )


def assign_split_index(
    df: DataFrame,
    order: Column,
    stratum: Column,
    split_sizes: Sequence[Sequence[int]],
    is_draw: bool = True,
) -> Column:
    """Return each row's split index, dividing each stratum into ``split_sizes`` along the unique bigint ``order``."""
    boundaries = _split_boundaries(
        df.select(stratum.alias("_position"), order.alias("_value")),
        split_sizes,
        is_draw,
    )
    stratum_boundaries = F.get(
        nested_literal(boundaries, "array<array<bigint>>"), stratum
    )
    boundary_flags = (
        order >= F.get(stratum_boundaries, i)
        for i in range(max(map(len, boundaries), default=0))
    )
    return sum((F.when(flag, 1).otherwise(0) for flag in boundary_flags), F.lit(0))


def _split_boundaries(
    values: DataFrame, split_sizes: Sequence[Sequence[int]], are_draws: bool
) -> list[list[int]]:
    """Return the starting value of each split after the first, per series. Trailing empty splits have no boundary."""
    ranks = [
        [rank for rank in accumulate(sizes[:-1]) if rank < sum(sizes)]
        for sizes in split_sizes
    ]
    if not any(ranks):
        return ranks
    first_bucket = (
        _buckets_near_ranks(ranks, list(map(sum, split_sizes))) if are_draws else None
    )
    stats = order_statistics(
        lambda _: values,
        len(ranks),
        lookup_by_column(ranks, "array<bigint>"),
        first_bucket,
    )
    return [
        [stats[series].values[rank] for rank in target_ranks]
        for series, target_ranks in enumerate(ranks)
    ]


def _buckets_near_ranks(ranks: list[list[int]], sizes: list[int]) -> Column:
    """Build a bucket expression with narrow buckets around the expected hash value at each rank.

    Among ``n`` uniform hashes normalized to [0, 1], rank ``r`` lies within ``3 / sqrt(n)`` of ``r / n`` (six standard
    deviations). Subdividing only that interval usually finds it in one pass for up to a million rows, otherwise two.
    """
    normalized_hash = F.col("_value") / 2.0**64 + 0.5
    expected = [
        [rank / size for rank in target_ranks]
        for target_ranks, size in zip(ranks, sizes, strict=True)
    ]
    series_expected = lookup_by_column(expected, "array<double>")
    margin = 3 / F.sqrt(lookup_by_column(sizes, "bigint"))
    distances = (
        (normalized_hash - F.get(series_expected, i)) / margin
        for i in range(max(map(len, ranks)))
    )
    return sum(
        F.floor(F.greatest(F.least(distance, F.lit(1)), F.lit(-1)) * BUCKETS_PER_PASS)
        for distance in distances
    )


def _rank_by_stratum(
    df: DataFrame, stratify_by: str, row_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows indexed by stratum and hash (``_place``), and each stratum's ``_start`` and ``_size``."""
    labeled_df = df.withColumn(
        "_class", F.expr(nan_to_null_sql(df.schema[stratify_by]))
    )
    ranked_df = with_row_index(
        labeled_df, [F.col("_class").asc_nulls_last(), row_hash], "_place"
    )
    return ranked_df, ranked_df.groupBy("_class").agg(
        F.min("_place").alias("_start"), F.count("*").alias("_size")
    )


def _with_test_counts(strata_df: DataFrame, share: float) -> DataFrame:
    """Add each stratum's test row count as ``_quota``. Distributed equivalent of :func:`allocate_test_counts`."""
    n_rows = strata_df.agg(F.sum("_size")).first()[0]
    n_test = math.ceil(n_rows * _to_fraction(share))
    numerator = f"CAST(_size AS DECIMAL(18)) * {n_test}"
    quotas_df = strata_df.selectExpr(
        "*",
        f"{numerator} DIV {n_rows} AS _quota",
        f"{numerator} % {n_rows} AS _remainder",
    )
    ranked_df = with_row_index(quotas_df, [F.desc("_remainder"), "_start"], "_turn")
    n_unallocated = n_test - ranked_df.agg(F.sum("_quota")).first()[0]
    return ranked_df.selectExpr(
        *strata_df.columns, f"_quota + int(_turn < {n_unallocated}) AS _quota"
    )


def _with_split_assignment(
    rows: DataFrame, strata_df: DataFrame, name: str, split_expr: Column
) -> DataFrame:
    """Join rows to their strata and add the split column. The join is salted by row index range to avoid skew."""
    salts_sql = f"sequence(_start DIV {_ROWS_PER_STRETCH}, (_start + _size - 1) DIV {_ROWS_PER_STRETCH})"
    lookup_df = LookupTable.measure(
        strata_df.withColumn("_stretch", F.explode(F.expr(salts_sql)))
    ).side
    salted_df = rows.withColumn("_stretch", F.expr(f"_place DIV {_ROWS_PER_STRETCH}"))
    return (
        null_safe_join(salted_df, lookup_df, ["_class", "_stretch"])
        .withColumn(name, split_expr)
        .drop("_place", *lookup_df.columns)
    )


def _validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {folds}")


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _to_fraction(share: float) -> Fraction:
    """Parse a share as an exact decimal fraction to avoid floating-point error, so 7% of 100 rows is exactly 7."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {share}")
    return Fraction(str(share))
