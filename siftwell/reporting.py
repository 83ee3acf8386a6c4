"""Collect metrics for logging without an extra pass over the data."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    df: DataFrame, log: logging.Logger, callback: Callable[..., None], *metrics: Column
) -> DataFrame:
    """Lazily attach aggregate metrics to ``df`` and pass their values to ``callback`` after its first action.

    Observing metrics blocks predicate pushdown, so it is skipped unless INFO logging is enabled.
    """
    if not metrics or df.isStreaming or not log.isEnabledFor(logging.INFO):
        return df
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(f"total_{i}") for i, metric in enumerate(metrics))
    )
    threading.Thread(
        target=lambda: callback(*observation.get.values()),
        name="siftwell-report",
        daemon=True,
    ).start()
    return observed_df
