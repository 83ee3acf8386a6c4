"""Intermediate tables materialized in the shared checkpoint directory, and skew-resistant joins against them."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from siftwell.functions.columns import column, require_columns
from siftwell.scratch import checkpoint_with_metrics

# Broadcasting avoids shuffling the other side, which justifies a higher limit when that side holds the document text.
MAX_BROADCAST_BYTES = 2**20
MAX_BROADCAST_BYTES_TO_TEXTS = 2**24
# Hot keys are salted into buckets of this many rows, or more if the total bucket count would exceed MAX_HOT_KEYS.
MIN_PART_ROWS = 256
MAX_HOT_KEYS = 100_000
_TASK_BYTES = 16 * 2**20
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A checkpointed table that survives executor loss, with its measured size and the metrics collected on write."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict

    def is_small(self, for_texts: bool = False) -> bool:
        """Return whether the table is small enough to broadcast."""
        return self.n_bytes <= (
            MAX_BROADCAST_BYTES_TO_TEXTS if for_texts else MAX_BROADCAST_BYTES
        )

    def join_method(self, for_texts: bool = False) -> str:
        """Return the hint for the cheapest join strategy that fits in memory, with this table on the right side."""
        if self.is_small(for_texts):
            return "broadcast"
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return "shuffle_hash" if self.n_bytes <= n_partitions * _TASK_BYTES else "merge"


def materialize(df: DataFrame, **totals: Column) -> MaterializedTable:
    """Compute ``df`` once, truncate its lineage and measure its size. Upstream shuffle files are cleaned up."""
    spark = df.sparkSession
    row_bytes = sum(
        (_bytes(column(field.name), field.dataType) for field in df.schema),
        F.lit(0).cast("bigint"),
    )
    with _shuffle_cleanup_enabled(spark):
        table, metrics = checkpoint_with_metrics(
            df, _rows=F.count(F.lit(1)), _bytes=F.sum(row_bytes), **totals
        )
    n_bytes = metrics["_bytes"] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _TASK_BYTES)
    )
    table = _drop_size_estimate(table).coalesce(n_partitions)
    return MaterializedTable(
        table, metrics["_rows"], n_bytes, {name: metrics[name] for name in totals}
    )


def _drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Return the checkpointed rows without the size estimate of the plan that produced them.

    A checkpoint inherits that estimate, and Spark estimates a join as the arbitrary-precision product of its inputs'
    sizes. In a chain of checkpointed joins the number of digits multiplies at every step, until memory is exhausted.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def _bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in kind), F.lit(8)
        )
    if not isinstance(kind, ArrayType):
        return F.lit(8)
    if isinstance(kind.elementType, NumericType):
        array_bytes = F.array_size(value) * 8
    else:
        array_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _bytes(element, kind.elementType),
        )
    return F.coalesce(array_bytes, F.lit(0)) + 8


def join_materialized(
    rows: DataFrame,
    materialized: MaterializedTable,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized table, broadcasting it only if small. Join keys must match in name and type.

    For skewed keys, pass columns that distinguish rows with the same key in ``spread_by``: hot keys are then salted,
    and the table's matching rows are replicated for each salt. ``count`` names a column of the table that holds
    precomputed row counts per key; without it the rows are counted in an extra pass.
    """
    key = list(key)
    if materialized.is_small() or not spread_by:
        return rows.join(materialized.table.hint(materialized.join_method()), key, how)
    key_counts = (
        materialized.table.select(*key, F.col(count).alias("count"))
        if count
        else rows.groupBy(*key).count()
    )
    rows_per_salt = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS, F.lit(MIN_PART_ROWS)
    )
    salt_counts = key_counts.select(
        F.xxhash64(*key).alias("_hot"),
        F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_parts"),
    )
    hot_keys = F.broadcast(salt_counts.filter("_parts > 1"))
    n_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys, F.xxhash64(*key) == F.col("_hot"), "left")
        return joined_df.withColumn("_part", salt).drop("_hot", "_parts")

    left = add_salt(rows, F.pmod(F.hash(*spread_by), n_salts))
    right = add_salt(materialized.table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    # Without a count column the table may have many rows per key, which only a sort-merge join can spill to disk.
    return left.join(
        right.hint(materialized.join_method() if count else "merge"),
        [*key, "_part"],
        how,
    ).drop("_part")


def join_on_doc_id(
    texts: DataFrame, materialized: MaterializedTable, how: str = "inner"
) -> DataFrame:
    """Join texts to a materialized table on ``doc_id``. A small table is broadcast to avoid shuffling the texts."""
    return texts.join(
        materialized.table.hint(materialized.join_method(for_texts=True)), "doc_id", how
    )


def semi_join_ids(docs: DataFrame, id_column: str, ids: MaterializedTable) -> DataFrame:
    """Return the rows whose ID is in the first column of ``ids``, using null-safe equality."""
    return _join_on_ids(docs, id_column, ids, "left_semi")


def anti_join_ids(docs: DataFrame, id_column: str, ids: MaterializedTable) -> DataFrame:
    """Return the rows whose ID is not in the first column of ``ids``, using null-safe equality."""
    return _join_on_ids(docs, id_column, ids, "left_anti")


def with_document_keys(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Add an integer surrogate key per distinct (ID, text) pair, and return the DataFrame and the key column's name.

    A unique ID is used as the key. If the ID is null or duplicated, the key is a 64-bit hash of the ID and text.
    """
    require_columns(docs, [id_column, text_column])
    key_column = _unused_column_name(docs)
    doc_id = column(id_column).cast("bigint")
    hash_key = F.xxhash64(doc_id, column(text_column))
    duplicate_ids = materialize(
        docs.groupBy(doc_id.alias("id"))
        .count()
        .filter("count > 1 AND id IS NOT NULL")
        .select("id")
    )
    duplicate_ids_df = duplicate_ids.table.toDF(key_column).hint(
        duplicate_ids.join_method(for_texts=True)
    )
    joined_df = docs.join(
        duplicate_ids_df, F.coalesce(doc_id, hash_key) == column(key_column), "left"
    )
    return (
        joined_df.withColumn(
            key_column,
            F.coalesce(F.when(column(key_column).isNull(), doc_id), hash_key),
        ),
        key_column,
    )


def _join_on_ids(
    docs: DataFrame, id_column: str, ids: MaterializedTable, how: str
) -> DataFrame:
    key_column = _unused_column_name(docs)
    ids_df = ids.table.select(F.col(ids.table.columns[0]).alias(key_column)).hint(
        ids.join_method(for_texts=True)
    )
    return docs.join(ids_df, column(id_column).eqNullSafe(column(key_column)), how)


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))
