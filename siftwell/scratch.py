"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import logging
import queue
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from siftwell.sources import files

log = logging.getLogger(__name__)

_SECONDS_FOR_TOTALS = 10
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHANGING_SETTING = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _local_checkpoint_dir(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark), purpose)


def _local_checkpoint_dir(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_temp_dir(spark, tempfile.gettempdir(), "siftwell")


def _create_temp_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if scopes := _active_scopes():
        scopes[-1].append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints(keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the checkpoints this thread created within the context. They cannot be read afterwards.

    With ``keep_last``, the last checkpoint is retained as the result and moved to the enclosing scope, if any.
    """
    _active_scopes().append(checkpoints := [])
    try:
        yield
        if keep_last and checkpoints:
            last_checkpoint = checkpoints.pop()
            if outer_scopes := _active_scopes()[:-1]:
                outer_scopes[-1].append(last_checkpoint)
    finally:
        for checkpointed_df in _active_scopes().pop():
            checkpoint_path = (
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            file_system, hadoop_path = files.resolve_hadoop_path(
                checkpointed_df.sparkSession, checkpoint_path
            )
            file_system.delete(hadoop_path, True)


def _active_scopes() -> list[list[DataFrame]]:
    """Return the current thread's stack of checkpoint scopes.

    Stored on the thread object because module globals may be serialised to tasks and thread-locals cannot be pickled.
    """
    return vars(threading.current_thread()).setdefault("temporary_checkpoints", [])


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` for a single action, after which Spark deletes its upstream shuffle files.

    A DataFrame captures this setting from the session at creation, so it is enabled only while creating the copy.
    """
    conf = df.sparkSession.conf
    with _CHANGING_SETTING:
        previous_value = conf.get(_RELEASE_SHUFFLES)
        conf.set(_RELEASE_SHUFFLES, "true")
        try:
            return df.select("*")
        finally:
            conf.set(_RELEASE_SHUFFLES, previous_value)


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect global aggregate metrics in the same pass.

    Metrics arrive via a listener event that Spark may drop under load. On timeout, recompute them from the checkpoint.
    """
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(df.observe(observation, *agg_exprs))
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return checkpointed_df, metrics_queue.get(timeout=_SECONDS_FOR_TOTALS)
    except queue.Empty:
        log.warning("The totals of a checkpoint did not arrive, and are computed again")
        return checkpointed_df, checkpointed_df.agg(*agg_exprs).first().asDict()
