"""Data drift detection between incoming data and a model's training baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.cells import column_name, unpivot_numeric, lookup_by_column
from siftwell.functions.columns import column, require_columns
from siftwell.functions.dates import month_start
from siftwell.operators.groups import statistics_by_group
from siftwell.operators.scaling import Scaler
from siftwell.scratch import checkpoint


def compute_monthly_drift(
    baseline: DataFrame, incoming: DataFrame, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Profile incoming data per ``month_start`` and ``column_name`` to help decide when to retrain.

    ``mean_shift`` is the monthly mean minus the baseline mean, in baseline standard deviations. It is null if the
    baseline has zero variance.
    """
    require_columns(baseline, columns)
    scales = Scaler.fit(baseline, columns, "standard").scales
    mean_and_std = lookup_by_column([scales[name] for name in columns], "array<double>")
    monthly_df = checkpoint(
        incoming.select(
            month_start(column(time_column)).alias("month_start"), *map(column, columns)
        )
    )
    values = unpivot_numeric(monthly_df, columns, keep=["month_start"])
    return statistics_by_group(values, ["month_start", "_position"], "_value").select(
        "month_start",
        column_name(columns),
        "n_rows",
        (100 * F.col("n_missing") / F.col("n_rows")).alias("missing_percentage"),
        "mean",
        "median",
        ((F.col("mean") - mean_and_std[0]) / mean_and_std[1]).alias("mean_shift"),
    )
