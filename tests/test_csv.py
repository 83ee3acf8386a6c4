"""Tests for reading, writing and preprocessing CSV files. All records, including malformed ones, are synthetic."""

from datetime import datetime

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from siftwell.plans.preprocessing import preprocess_csv
from siftwell.sources.csv_tables import read_csv, read_typed_csv, write_csv
from siftwell.sources.exports import load_exports
from tests.helpers import assert_rows_equal, table

SCHEMA = "ref string, amount double, date string"
RAW_CSV = "ref,amount,date\na,1,2024-01-01\nb,NA,2024-02-30\nc,3,\nd,900,2024-01-02\n"

# The missing amount is imputed with the median (3) and 900 is dropped as an outlier, leaving 1, 3 and 3 to standardise.
PROCESSED_ROWS = [
    ("a", -2 / 3**0.5, datetime(2024, 1, 1), 2024, 1, 0),
    *((ref, 1 / 3**0.5, *[None] * 4) for ref in "bc"),
]


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/first.csv").write_text(RAW_CSV)
    return tmp_path / "raw"


def test_infers_schema_from_all_values(spark, tmp_path):
    lines = [
        "id,x,flag,date,almost,none,note",
        '1,1,TRUE,2024-01-01,1,,"a,""b""',
        'c"',
        "NA,.5,false,,1d,null,\\",
    ]
    (tmp_path / "data.csv").write_text("\n".join(lines))
    df = read_csv(spark, tmp_path / "data.csv", multiline=True)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
        "string",
    ]
    assert_rows_equal(
        df,
        [
            (1, 1.0, True, "2024-01-01", "1", None, 'a,"b"\nc'),
            (None, 0.5, False, None, "1d", None, "\\"),
        ],
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="does not have the header"):
        read_csv(spark, tmp_path)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, tmp_path, multiline=True)


def test_infers_schema_across_all_files(spark, tmp_path):
    (tmp_path / "first.csv").write_text('n,"x, y",line,Line,none\n1,2,true,,#N/A\n')
    (tmp_path / "second.csv").write_text('n,"x, y",line,Line,none\n+3,.5,1,FALSE\n')
    df = read_csv(spark, tmp_path)
    assert (
        df.schema.simpleString()
        == "struct<n:bigint,x, y:double,line2:string,Line3:boolean,none:double>"
    )
    assert_rows_equal(df, [(1, 2.0, "true", None, None), (3, 0.5, "1", False, None)])


@pytest.mark.parametrize("broken", ['10,"unclosed', "10,x,surplus", '10,a"b'])
def test_malformed_record_raises_or_is_quarantined_without_losing_valid_rows(
    spark, tmp_path, broken
):
    path = tmp_path / "data.csv"
    path.write_text(
        "\n".join(
            [
                "id,note",
                *(broken if row_id == 10 else f"{row_id},x" for row_id in range(1000)),
            ]
        )
    )
    with pytest.raises(
        ValueError, match="1 records have broken quoting or too many fields"
    ):
        read_csv(spark, path)
    with pytest.raises((ValueError, Py4JJavaError), match="never closed|MALFORMED"):
        read_csv(spark, path, multiline=True)
    assert_rows_equal(
        read_csv(spark, path, tmp_path / "quarantine"),
        [(row_id, "x") for row_id in range(1000) if row_id != 10],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), [("data.csv", broken)]
    )


def test_handles_unnamed_index_column_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(",a\n0,x\n")
    (tmp_path / "marked.csv").write_text("n,a\r\n0,x\r\n", encoding="utf-8-sig")
    assert read_csv(spark, tmp_path / "indexed.csv").first().asDict() == {
        "_c0": 0,
        "a": "x",
    }
    assert read_csv(spark, tmp_path / "marked.csv").first().asDict() == {
        "n": 0,
        "a": "x",
    }


def test_part_files_have_headers_and_are_readable_by_pandas(spark, tmp_path, logged):
    rows = [(1, ' "quoted", \\'), (2, "two\nlines"), (3, "é ")]
    assert (
        write_csv(table(spark, "id bigint, note string", rows).repartition(3), tmp_path)
        == 3
    )
    assert_rows_equal(
        pd.concat(map(pd.read_csv, tmp_path.glob("*.csv"))).itertuples(index=False),
        rows,
    )
    assert "Wrote 3 rows" in logged.text


def test_round_trip_preserves_single_column_null_row(spark, tmp_path):
    write_csv(table(spark, "x double", [1.5, None]), tmp_path)
    assert_rows_equal(read_typed_csv(spark, tmp_path, "x double"), [1.5, None])
    assert_rows_equal(read_csv(spark, tmp_path), [1.5, None])


def test_writes_header_for_empty_dataframe(spark, tmp_path):
    assert write_csv(table(spark, "a int, b string", []), tmp_path) == 0
    assert read_csv(spark, tmp_path).columns == ["a", "b"]


def test_quarantines_malformed_records_with_source_file_name(
    spark, raw, tmp_path, logged
):
    malformed_lines = ['e,"12,50",', '"open,1,', "f,1,,too many"]
    (raw / "a b+c%.csv").write_text(
        "\r\n".join(["ref,amount,date", *malformed_lines, "", "short"])
    )
    valid_df, quarantined_df = load_exports(spark, raw, SCHEMA, tmp_path / "loaded")
    assert_rows_equal(
        valid_df.select("file_name", "ref"),
        [*(("first.csv", ref) for ref in "abcd"), ("a b+c%.csv", "short")],
    )
    assert_rows_equal(
        quarantined_df, [("a b+c%.csv", line) for line in malformed_lines]
    )
    assert "Loaded 5 records" in logged.text


def test_rejects_unsupported_schema_type(spark, raw, tmp_path):
    with pytest.raises(ValueError, match="'date' must be"):
        load_exports(spark, raw, "date date", tmp_path / "loaded")


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, tmp_path / "absent")
    with pytest.raises(FileNotFoundError):
        preprocess_csv(spark, tmp_path / "absent", tmp_path / "processed", SCHEMA)


def test_preprocessing_reports_row_counts_and_overwrites_partial_output(
    spark, raw, tmp_path
):
    (raw / "second.csv").write_text("ref,amount,date\ne,1d,\n")
    (tmp_path / "processed/_temporary").mkdir(parents=True)
    (tmp_path / "processed/part-0.csv").write_text("left by a stopped run")
    processed_df, *counts = preprocess_csv(spark, raw, tmp_path / "processed", SCHEMA)
    assert_rows_equal(processed_df, PROCESSED_ROWS)
    assert counts == [4, 1, 1, 3]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "processed.quarantine")),
        [("second.csv", "e,1d,")],
    )
    assert (raw / "first.csv").read_text() == RAW_CSV


def test_preprocessing_infers_schema_when_omitted(spark, raw, tmp_path):
    assert_rows_equal(
        preprocess_csv(spark, raw, tmp_path / "processed").rows, PROCESSED_ROWS
    )


def test_excluded_numeric_columns_are_unchanged(spark, raw, tmp_path):
    processed_df = preprocess_csv(
        spark, raw, tmp_path / "processed", exclude=["amount"]
    ).rows
    assert_rows_equal(processed_df.select("amount"), [1, None, 3, 900])


def test_header_only_exports_produce_empty_output(spark, raw, tmp_path):
    (raw / "first.csv").write_text("ref,amount,date\n")
    processed_df, *counts = preprocess_csv(spark, raw, tmp_path / "processed", SCHEMA)
    assert processed_df.collect() == [] and counts == [0, 0, 0, 0]


def test_rejects_output_path_overlapping_input(spark, raw):
    for output_dir in (raw, raw / "inside", raw.parent):
        with pytest.raises(ValueError, match="overlaps"):
            preprocess_csv(spark, raw, output_dir, SCHEMA)
