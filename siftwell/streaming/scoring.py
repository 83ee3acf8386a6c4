"""Streaming inference with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.columns import quoted
from siftwell.models.trained import TrainedModel
from siftwell.sources.keyed_table import KeyedTable, get_latest_per_key
from siftwell.streaming.runner import StreamJob, start


def keep_latest_scores(
    stream: DataFrame,
    model_path: str,
    key: Sequence[str],
    version: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert the prediction for the latest record per ``key``, ordered by the ``version`` columns.

    The model is pinned on the first run, so retraining to ``model_path`` never mixes scores from two models in one
    table. The query is stateless: stale and duplicate records are discarded when the table is read.
    """
    spark = stream.sparkSession
    model = TrainedModel.load(spark, model_path, pin=f"{folder}/model")
    schema = stream.select(*map(quoted, [*key, *version])).schema.add(
        "predicted", model.target.spark_type
    )
    scores = KeyedTable(spark, f"{folder}/table", schema, key, version)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        scores.merge(model.predict(get_latest_per_key(batch_df, key, version)))

    return StreamJob(
        start(spark, stream.writeStream.foreachBatch(score_batch), folder, interval),
        scores.read,
    )
