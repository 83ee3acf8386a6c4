"""End-to-end tests for typical sequences of CLI commands."""

import json

import pandas as pd
import pytest

from siftwell.cli import main
from tests.helpers import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_each_run_ingests_only_new_exports(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for batch_id in (1, 2):
        (tmp_path / f"raw/{batch_id}.csv").write_text(f"n\n{batch_id}\n")
        assert (
            main(
                ["ingest", f"{tmp_path}/raw", f"{tmp_path}/job", "--schema", "n bigint"]
            )
            == 0
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/job/table").select("n", "record_status"),
        [(1, "good"), (2, "good")],
    )


def test_report_preprocess_and_retrain_on_csv(run, tmp_path, capsys):
    (tmp_path / "raw.csv").write_text(
        "week,x,y\n" + "".join(f"{n % 2},{n},{3 * n}\n" for n in range(20))
    )
    assert run("report @raw.csv @report.json --format csv") == 0
    assert (
        json.loads((tmp_path / "report.json").read_text())["columns"]["x"]["median"]
        == 9.5
    )
    assert run("preprocess @raw.csv @processed --exclude week y") == 0
    assert run("retrain @processed @weekly --format csv --target y --period week") == 0
    assert (
        "n_train" in capsys.readouterr().out
        and (tmp_path / "weekly/models/week=1/model.json").exists()
    )
