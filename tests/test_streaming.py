"""Tests that streaming results match batch results despite restarts, late data and duplicate input."""

import os
from datetime import date, datetime
from functools import partial

import pytest

from siftwell.models.dataset import prepare_training_data
from siftwell.models.least_squares import LeastSquares
from siftwell.models.trained import TrainedModel
from siftwell.sources.exports import LoadedRecords
from siftwell.streaming import deliveries, ingest, monitors, scoring
from siftwell.streaming.runner import read_table_stream
from tests.helpers import NAN, assert_rows_equal, stopped_before_commit, table


@pytest.fixture
def job(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a Parquet file to the source table and returns the table as a stream."""

    def append_batch(schema, rows):
        table(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return read_table_stream(spark, tmp_path / "feed")

    return append_batch


def delete_last_checkpoint_commit(job_dir) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for path in (job_dir / "checkpoint/commits").glob("*0*"):
        path.unlink()


def test_exports_are_ingested_exactly_once_regardless_of_file_age(spark, tmp_path, job):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    start_job = partial(
        ingest.ingest_exports, spark, raw_dir, "n bigint, date string", job
    )
    (raw_dir / "a.csv").write_text("n,date\n1,2024-01-01\nmade-up bad line\n")
    start_job().finish()
    delete_last_checkpoint_commit(job)
    (raw_dir / "b.csv").write_text("n,date\n2,soon\n")
    os.utime(raw_dir / "b.csv", (1e9, 1e9))
    valid_df, malformed_df = LoadedRecords.of(start_job().finish())
    assert_rows_equal(
        valid_df,
        [
            ("a.csv", 1, "2024-01-01", 2024, 1, 0),
            ("b.csv", 2, "soon", None, None, None),
        ],
    )
    assert_rows_equal(malformed_df, [("a.csv", "made-up bad line")])


def test_deduplicates_across_restarts(deliver, job):
    deliveries.append_deduplicated(
        deliver("id int, x double", [(1, NAN), (1, NAN)]), ["id"], job
    ).finish()
    result = deliveries.append_deduplicated(
        deliver("id int, x double", [(1, NAN), (0, None)]), ["id"], job
    ).finish()
    assert_rows_equal(result, [(1, NAN), (0, None)])


def test_hot_key_duplicates_are_dropped_before_stateful_operator(deliver, job):
    running_job = deliveries.append_deduplicated(
        deliver("id int", [7] * 25_000 + [None, None, 8]), ["id"], job
    )
    assert_rows_equal(running_job.finish(), [7, 8, None])
    (state_operator,) = running_job.query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 5


def test_replayed_batch_is_counted_once_in_running_statistics(deliver, job):
    start_job = partial(monitors.track_statistics, by=["key"], measure="x", folder=job)
    first_result = start_job(
        deliver("key int, x double", [(1, -1.0), (1, 0.0), (2, NAN)])
    ).finish()
    assert_rows_equal(first_result.select("key", "n_rows"), [(1, 2), (2, 1)])
    delete_last_checkpoint_commit(job)
    second_result = start_job(deliver("key int, x double", [(1, 1.0)])).finish()
    assert_rows_equal(
        second_result,
        [(1, 3, 0.0, 1.0, -1.0, 1.0, 1, 1), (2, 1, None, None, None, None, 0, 0)],
    )


def test_late_row_is_counted_under_its_event_date(deliver, job):
    start_job = partial(
        monitors.track_daily_quality, date_column="date", columns=["x"], folder=job
    )
    start_job(
        deliver("date string, x int", [("2023-01-01", 0), ("2024-12-31", -1)])
    ).finish()
    counts = start_job(
        deliver("date string, x int", [("2023-01-01 10:00:00", None), ("never", 0)])
    ).finish()
    expected = [
        ("2023-01-01", 2, 1, 50.0, 1, 0, False),
        ("2024-12-31", 1, 0, 0.0, 0, 1, False),
    ]
    assert_rows_equal(
        counts.drop("column_name"), [*expected, ("undated", 1, 0, 0.0, 1, 0, True)]
    )


def test_running_job_updates_output_as_data_arrives(deliver, job):
    schema = "at timestamp_ntz, actual string, predicted string"
    ts = datetime(2024, 5, 31, 23, 59)
    running_job = monitors.track_accuracy(
        deliver(schema, [(ts, "a", "a")]), [], "at", job, interval="0 seconds"
    )
    try:
        running_job.query.processAllAvailable()
        assert_rows_equal(running_job.read(), [(date(2024, 5, 1), 1, 1, 1, 1.0)])
        deliver(schema, [(ts, "a", "A"), (ts, None, "a")])
        running_job.query.processAllAvailable()
        assert_rows_equal(running_job.read(), [(date(2024, 5, 1), 3, 2, 1, 0.5)])
    finally:
        running_job.query.stop()


def test_outlier_alerts_reuse_committed_bounds_and_are_emitted_once(
    spark, deliver, job
):
    start_job = partial(
        monitors.alert_on_outliers, columns=["x"], key=["id"], folder=job
    )
    with stopped_before_commit():
        start_job(deliver("id int, x int", [(0, 1)]), table(spark, "x int", [500]))
    start_job(
        deliver("id int, x int", [(1, 50), (2, 2)]),
        table(spark, "x int", [0, 1, 2, 3, 4]),
    ).finish()
    alerts = start_job(
        deliver("id int, x int", [(1, 50), (3, 7), (4, None)]),
        table(spark, "x int", [0, 900]),
    ).finish()
    assert_rows_equal(alerts, [(1, "x", 50.0, -2.0, 6.0), (3, "x", 7.0, -2.0, 6.0)])


def test_scoring_uses_pinned_model_and_keeps_latest_record(
    spark, deliver, job, tmp_path
):
    def save_model(slope):
        df = spark.range(20).selectExpr("id", "id AS x", f"{slope} * id AS y")
        TrainedModel.fit(
            LeastSquares(), prepare_training_data(df, "y", ["id"], test_share=0).train
        ).save(model_path)

    model_path = tmp_path / "model"
    schema = "key int, version int, x int"
    start_job = partial(
        scoring.keep_latest_scores,
        model_path=model_path,
        key=["key"],
        version=["version"],
        folder=job,
    )
    save_model(slope=2)
    start_job(deliver(schema, [(1, 5, 10), (2, 1, 20)])).finish()
    save_model(slope=-1)
    assert_rows_equal(
        start_job(deliver(schema, [(1, 4, 99), (2, 2, 30)])).finish(),
        [(1, 5, 20.0), (2, 2, 60.0)],
    )
