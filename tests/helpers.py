"""Helpers for creating test DataFrames and comparing actual and expected results."""

import math
import os
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from siftwell.session import build_session
from siftwell.sources import files
from siftwell.sources.tables import create_small_dataframe

NAN = float("nan")


def start_session() -> SparkSession:
    """Start a local session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*, 2]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from rows. Single-column rows may be given as bare values."""
    return create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def create_numeric_dataframe(
    spark: SparkSession, partitions: int = 3, **columns: np.ndarray
) -> DataFrame:
    """Create a DataFrame from NumPy arrays, preserving NaN values."""
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def stored(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def expected_features(df: pd.DataFrame) -> pd.DataFrame:
    """Return the expected feature matrix, with categorical columns dummy-encoded."""
    return pd.get_dummies(df, drop_first=True).astype(float)


def assert_logged(caplog: pytest.LogCaptureFixture, text: str) -> None:
    """Wait for the text to be logged, since a background thread logs counts shortly after the action completes."""
    deadline = time.monotonic() + 30
    while text not in caplog.text and time.monotonic() < deadline:
        time.sleep(0.02)
    assert text in caplog.text


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Interrupt the block after it writes a small file but before the rename that commits it."""
    with mock.patch.object(
        files, "_replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [row if isinstance(row, tuple) else (row,) for row in result]


def _order(row: tuple) -> tuple:
    """Return a sort key that compares exact values first, so floating-point noise cannot misalign rows."""
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    exact = [
        "" if isinstance(value, float) and not math.isnan(value) else repr(value)
        for value in row
    ]
    return exact, [float(f"{value:.6g}") for value in floats], floats


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats use the tolerance; NaN does not equal null."""
    actual = sorted(collect_rows(actual), key=_order)
    expected = sorted(collect_rows(expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:8]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = (
                (
                    pytest.approx(v, tolerance, tolerance, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_row
            ), f"{actual_row} is not {expected_row}"


def query_sql_params(queries: ModuleType, statements: ModuleType) -> list:
    """Return pytest parameters pairing each query with the SQL constant of the same name in uppercase, if any."""
    return [
        pytest.param(query, getattr(statements, name.upper()), id=name)
        for name, query in vars(queries).items()
        if callable(query) and hasattr(statements, name.upper())
    ]


def assert_matches_sql(
    spark: SparkSession, query: Callable, sql: str, folder: str
) -> None:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = pa.table(connection.sql(sql))
    actual = query(spark, folder).toArrow()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema, strict=True):
        assert getattr(field.type, "value_type", field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), field.name
    assert_rows_equal(actual, expected)
