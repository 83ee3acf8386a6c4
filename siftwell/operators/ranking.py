"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, nested_literal, quoted
from siftwell.scratch import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based row index in the given sort order.

    Rows are sorted into range partitions, numbered within each partition and checkpointed to keep the IDs stable.
    Each partition's offset is then computed from the row counts, collecting only one count per partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    row_id = column(output_column)
    partition_id = F.shiftright(row_id, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    row_offset = row_id.bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_df.withColumn(
        output_column,
        nested_literal(offsets, "array<bigint>")[partition_id] + row_offset,
    )


def with_surrogate_key(df: DataFrame, output_column: str) -> DataFrame:
    """Add a unique surrogate key that depends on the data but not on its row order or partitioning.

    Duplicate rows are interchangeable, so the source partition ID is a safe tiebreaker. It also reduces skew by
    spreading a heavily duplicated row across range partitions.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return with_row_index(
        tagged_df, [*map(quoted, df.columns), "_source"], output_column
    ).drop("_source")
