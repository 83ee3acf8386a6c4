"""Mergeable summary statistics of a single column, for both batch and streaming aggregations."""

from pyspark.sql import Column

from siftwell.functions.columns import aliased_exprs


def moments(value: str = "_value", centre: str = "0") -> list[Column]:
    """Build summary aggregates for a double expression whose missing values are null.

    The aggregates are ``n_rows``, ``n`` (non-null count), ``mean``, ``std`` (sample standard deviation),
    ``min_value``, ``max_value``, ``zeros`` and ``negative_values``. A constant column has exactly that constant as
    its mean and exactly 0 as its standard deviation. ``centre`` must be constant within a group and is subtracted
    before summing. Set it to a typical value to avoid precision loss on large values with a small variance.
    """
    min_sql = f"min({value})"
    max_sql = f"max({value})"
    return aliased_exprs(
        n_rows="count(1)",
        n=f"count({value})",
        mean=f"IF({min_sql} = {max_sql}, {min_sql}, avg({value} - {centre}) + max({centre}))",
        std=f"IF(count({value}) > 1 AND {min_sql} = {max_sql}, 0, stddev_samp({value} - {centre}))",
        min_value=min_sql,
        max_value=max_sql,
        zeros=f"count_if({value} = 0)",
        negative_values=f"count_if({value} < 0)",
    )
