"""Tests for table writes, upserts, model persistence and the shared checkpoint directory."""

import json
import time
from dataclasses import replace
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell import scratch
from siftwell.models.dataset import prepare_training_data
from siftwell.models.least_squares import LeastSquares
from siftwell.models.trained import TrainedModel, list_unreferenced_dirs
from siftwell.sources import files
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.tables import write_table
from tests.helpers import assert_rows_equal, stopped_before_commit, table

KEYED_SCHEMA = "key int, value string, label int, version int"


def test_write_table_refuses_to_overwrite_its_input(spark, tmp_path):
    written_df = write_table(spark.range(3), tmp_path / "my table")
    with pytest.raises(ValueError, match="overlaps"):
        write_table(written_df.filter("id > 0"), tmp_path / "my table")
    assert written_df.count() == 3


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(3), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_order_independent_and_idempotent_across_compaction(
    spark, tmp_path, order
):
    batches = [
        [(1, "first", 7, None), (2, "only", 8, None)],
        [(1, None, None, 5)],
        [(1, "late", None, 4)],
    ]
    keyed = KeyedTable(
        spark,
        tmp_path,
        StructType.fromDDL(KEYED_SCHEMA),
        ["key"],
        ["version"],
        ["label"],
        0,
    )
    for batch_index in (*order, order[0]):
        keyed.merge(table(spark, KEYED_SCHEMA, batches[batch_index]))
    assert list(tmp_path.glob("base-*"))
    assert_rows_equal(keyed.read(), [(1, None, 7, 5), (2, "only", 8, None)])


def test_interrupted_compaction_is_ignored(spark, tmp_path):
    keyed = KeyedTable(
        spark, tmp_path, StructType.fromDDL(KEYED_SCHEMA), ["key"], ["version"]
    )
    assert keyed.read().collect() == []
    keyed.merge(table(spark, "key int, version int", [(1, 1)]))
    (tmp_path / "base-000001/_temporary").mkdir(parents=True)
    assert_rows_equal(keyed.read(), [(1, None, None, 1)])


def test_old_generations_are_deleted_only_if_written_by_current_run(spark, tmp_path):
    (tmp_path / "changes-000000").mkdir()
    keyed = KeyedTable(
        spark,
        tmp_path,
        StructType.fromDDL(KEYED_SCHEMA),
        ["key"],
        ["version"],
        min_bytes_to_compact=0,
    )
    for version in range(4):
        keyed.merge(
            table(
                spark, "key int, version int", [(1, version), (2, version)]
            ).repartition(2, "key", "version")
        )
        keyed.merge(table(spark, "key int, version int", [(1, version)]))
    assert (
        len(list(tmp_path.glob("base-*"))) == 2
        and not (tmp_path / "base-000001").exists()
    )
    assert keyed.unused_folders() == [f"{tmp_path}/changes-000000"]
    assert_rows_equal(keyed.read().select("key", "version"), [(1, 3), (2, 3)])


@pytest.fixture(scope="module")
def model(spark):
    df = spark.range(20).selectExpr("id", "id AS x", "id AS y")
    return TrainedModel.fit(
        LeastSquares(), prepare_training_data(df, "y", ["id"]).train
    )


def test_interrupted_save_or_pin_preserves_previous_state(spark, model, tmp_path):
    model.save(tmp_path / "model")
    with stopped_before_commit():
        replace(model, name="later").save(tmp_path / "model")
    with stopped_before_commit():
        TrainedModel.load(spark, tmp_path / "model", pin=tmp_path / "pin")
    assert (
        TrainedModel.load(spark, tmp_path / "model", pin=tmp_path / "pin").name
        == model.name
    )


def test_old_model_parts_are_deleted_only_if_written_by_current_run(
    spark, model, tmp_path
):
    (tmp_path / "parts-of-another-run").mkdir()
    for _ in range(4):
        model.save(tmp_path)
    assert len(list(tmp_path.glob("parts-*"))) == 3
    assert list_unreferenced_dirs(spark, tmp_path) == [
        f"{tmp_path}/parts-of-another-run"
    ]


def test_replace_overwrites_file_when_plain_rename_fails(spark, tmp_path):
    (tmp_path / "old").write_text("old")
    (tmp_path / "new").write_text("new")
    local_fs, target = files.resolve_hadoop_path(spark, tmp_path / "old")
    stub_fs = SimpleNamespace(
        isDirectory=local_fs.isDirectory,
        getConf=local_fs.getConf,
        rename=lambda *_: False,
    )
    files._replace(
        spark, stub_fs, files.resolve_hadoop_path(spark, tmp_path / "new")[1], target
    )
    assert (tmp_path / "old").read_text() == "new"


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    monkeypatch.setattr(scratch, "_SECONDS_FOR_TOTALS", 0.01)
    assert scratch.checkpoint_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }


def test_checkpoint_dir_uses_configured_path(spark, tmp_path):
    scratch.get_checkpoint_dir(spark)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert scratch.get_checkpoint_dir(session) == str(tmp_path)


def test_cluster_requires_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
