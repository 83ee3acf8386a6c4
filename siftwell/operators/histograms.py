"""Equal-width histograms of numeric columns, for a whole DataFrame or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name, unpivot_numeric
from siftwell.functions.columns import resolve_numeric_columns, quoted, require_columns
from siftwell.operators.lookup import LookupTable, null_safe_join

DEFAULT_BINS = 20


def histograms(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return ``bin``, ``lower_edge``, ``upper_edge`` and ``n`` per column and group, including empty bins.

    Each histogram spans its own minimum to maximum, padded by 0.5 on both sides if they are equal. Only the last
    bin includes its upper edge. Columns or groups whose values are all missing are omitted.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, got {bins}")
    require_columns(df, by)
    columns = resolve_numeric_columns(df, columns)
    group_keys = [quoted(name) for name in by]
    values = unpivot_numeric(df, columns, keep=by).filter("_value IS NOT NULL")
    min_value = F.min("_value")
    max_value = F.max("_value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = values.groupBy("_position", *group_keys).agg(
        (min_value - padding).alias("_low"), (max_value + padding).alias("_high")
    )

    histogram_keys = ["_position", *group_keys, "_low", "_high"]
    low = F.col("_low")
    width = F.col("_high") - F.col("_low")
    bin_index = F.least(
        F.floor(F.try_divide(bins * (F.col("_value") - low), width)), F.lit(bins - 1)
    )
    return (
        null_safe_join(values, LookupTable.measure(bounds).side, ["_position", *by])
        .groupBy(*histogram_keys, bin_index.cast("int").alias("bin"))
        .count()
        .groupBy(*histogram_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_filled_bins"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            column_name(columns),
            *group_keys,
            "bin",
            (low + F.col("bin") * width / bins).alias("lower_edge"),
            (low + (F.col("bin") + 1) * width / bins).alias("upper_edge"),
            F.coalesce(F.col("_filled_bins")[F.col("bin")], F.lit(0)).alias("n"),
        )
    )
