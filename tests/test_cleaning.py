"""Tests for missing values, deduplication and outliers, using DataFrames small enough to verify by hand."""

import pytest

from siftwell.operators import duplicates, missing, outliers, trimming, validation
from siftwell.plans.cleaning import validate_and_clean
from tests.helpers import NAN, assert_logged, assert_rows_equal, table


@pytest.fixture
def gaps(spark):
    rows = [
        (1, 1.0, "x"),
        (2, NAN, ""),
        (4, None, None),
        (10, 3.0, "NA"),
        (None, 8.0, "y"),
    ]
    return table(spark, "a int, `b.c d` double, s string", rows)


def test_drops_and_logs_incomplete_rows_by_default(gaps, logged):
    assert_rows_equal(missing.handle_missing(gaps), [(1, 1.0, "x"), (10, 3.0, "NA")])
    assert_logged(logged, "3 of 5 rows are incomplete")


def test_drop_missing_accepts_column_subset(gaps):
    assert_rows_equal(
        missing.drop_missing(gaps, ["b.c d"]).select("s"), ["x", "NA", "y"]
    )


@pytest.mark.parametrize(
    ("strategy", "a", "b"), [("mean", 4.25, 4.0), ("median", 3.0, 3.0)]
)
def test_imputation_skips_string_columns(gaps, strategy, a, b):
    expected = [
        (1.0, 1.0, "x"),
        (2.0, b, ""),
        (4.0, b, None),
        (10.0, 3.0, "NA"),
        (a, 8.0, "y"),
    ]
    assert_rows_equal(missing.handle_missing(gaps, strategy), expected)


def test_imputer_applies_training_statistics_to_fitted_columns_only(spark, gaps):
    new_df = table(spark, "a int, `b.c d` double", [(None, None), (99, 1.0)])
    assert_rows_equal(
        missing.Imputer.fit(gaps, ["a"]).transform(new_df), [(3.0, None), (99.0, 1.0)]
    )


def test_rejects_unknown_missing_value_strategy(gaps):
    with pytest.raises(ValueError, match="Unknown strategy 'mode'"):
        missing.handle_missing(gaps, "mode")


def test_deduplication_normalises_nan_and_signed_zero_but_not_strings(spark, logged):
    rows = [
        (NAN, "a"),
        (None, "a"),
        (0.0, "a"),
        (-0.0, "a"),
        (0.0, "A"),
        (0.0, "a "),
        (0.0, ""),
        (0.0, None),
    ]
    expected = [
        (None, "a", 2),
        (0.0, "a", 2),
        (0.0, "A", 1),
        (0.0, "a ", 1),
        (0.0, "", 1),
        (0.0, None, 1),
    ]
    assert_rows_equal(
        duplicates.drop_duplicates(table(spark, "x double, s string", rows)), expected
    )
    assert_logged(logged, "2 of 8 rows (25.00%) were copies")


def test_valid_table_has_no_issues(spark):
    assert (
        validation.validate(
            table(spark, "id int, s string", [(1, ""), (1, "NA")])
        ).collect()
        == []
    )


def test_duplicate_detection_hashes_long_strings_before_shuffle(spark):
    long_text = "é" * 20_000
    notes_df = table(
        spark,
        "`a note` string",
        [long_text, long_text, f"{long_text} ", "x" * 31, "x" * 32, "", None, None],
    )
    assert_rows_equal(
        validation.validate(notes_df),
        [("duplicate_rows", "*", 2), ("missing_values", "a note", 2)],
    )
    assert (
        max(
            len(note or b"")
            for (note,) in duplicates.hash_long_strings(notes_df).collect()
        )
        == 32
    )


def test_cleaning_deduplicates_before_imputing_and_overwrites_output(spark, tmp_path):
    validate_and_clean(spark.range(3), tmp_path / "clean")
    cleaned = validate_and_clean(
        table(spark, "x double", [1.0, 1.0, 1.0, 1.0, 5.0, 9.0, None]),
        tmp_path / "clean",
    )
    assert_rows_equal(
        cleaned.issues, [("duplicate_rows", "*", 3), ("missing_values", "x", 1)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "clean")), [1.0, 5.0, 5.0, 9.0])


def test_outlier_removal_uses_full_table_bounds_and_keeps_missing_values(spark, logged):
    expected = [(1.0, 5.0), (2.0, None), (3.0, 5.0), (4.0, 6.0), (NAN, 6.0)]
    df = table(spark, "a double, b double", [*expected, (100.0, 7.0), (2.0, 900.0)])
    assert_rows_equal(outliers.remove_outliers(df, ["b", "a"]), expected)
    assert_logged(logged, "1 rows have an outlier in a")


def test_iqr_bounds_are_inclusive(spark):
    df = table(spark, "id int, x double", [(1, -2.0), (2, 6.0), (3, 6.000001)])
    assert_rows_equal(
        outliers.IqrRule({"x": [1.0, 3.0]}).detect(df, ["id"]),
        [(3, "x", 6.000001, -2.0, 6.0)],
    )


def test_detects_integers_just_outside_iqr_bounds(spark):
    df = table(spark, "x bigint", [-2, -1, 4, 5, 2**63 - 1])
    assert_rows_equal(
        outliers.IqrRule({"x": [0.75, 2.25]}).detect(df, ["x"]).select("x"),
        [-2, 5, 2**63 - 1],
    )


def test_z_scores_are_shift_invariant_and_skip_constant_columns(spark):
    rows = [
        (index, x, x + 1e15, 0.1) for index, x in enumerate([0.0, 1.0] * 10 + [50.0])
    ]
    df = table(spark, "id int, x double, shifted double, constant double", rows)
    z_scores = {
        row.column_name: row.z
        for row in outliers.detect_outliers(
            df, ["id"], df.columns[1:], "zscore"
        ).collect()
    }
    assert z_scores == {
        "x": pytest.approx(4.3598, 1e-4),
        "shifted": pytest.approx(z_scores["x"], 2e-3),
    }


def test_skips_unknown_column_with_warning(gaps):
    with pytest.warns(UserWarning, match="'nowhere'"):
        assert outliers.remove_outliers(gaps, ["nowhere"]).count() == 5


def test_rejects_unknown_outlier_method_even_without_columns(gaps):
    with pytest.raises(ValueError, match="Unknown outlier method 'isolation'"):
        outliers.detect_outliers(gaps, ["s"], [], "isolation")


def test_trimming_removes_outliers_iteratively_and_keeps_missing_values(spark):
    expected = [0.0, 1.0] * 10 + [None, NAN]
    trimmed = trimming.trim_until_stable(
        table(spark, "x double", [*expected, 50.0, 1e12]), "x"
    )
    assert_rows_equal(trimmed.rows, expected)
    assert_rows_equal(
        trimmed.history.select("n_values", "n_removed"), [(22, 1), (21, 1), (20, 0)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None], (1, 0, None, None, 0)),
        ([2.0], (1, 1, 2.0, None, 0)),
        ([0.1] * 3, (1, 3, 0.1, 0.0, 0)),
    ],
)
def test_trimming_stops_after_one_iteration_without_variance(spark, values, expected):
    trimmed = trimming.trim_until_stable(table(spark, "x double", values), "x")
    assert_rows_equal(trimmed.history, [expected])
    assert_rows_equal(trimmed.rows, values)
