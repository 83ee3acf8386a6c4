"""Tests for scaling, date features, dummy encoding and problem type inference."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array

from siftwell.models.features import FeatureEncoder
from siftwell.models.target import infer_problem_types
from siftwell.operators import features, lookup, scaling
from siftwell.operators.encoding import CategoryIndex, DummyEncoder
from siftwell.sources.sample_customers import generate_sample_customers
from tests.helpers import (
    NAN,
    assert_logged,
    assert_rows_equal,
    get_executed_plan,
    table,
)


@pytest.mark.parametrize(
    ("method", "expected"),
    [("standard", [-1.0, 0.0, 1.0]), ("minmax", [0.0, 0.5, 1.0])],
)
def test_constant_columns_and_missing_values_scale_to_null(spark, method, expected):
    df = table(
        spark,
        "x double, constant double",
        [(2.0, 0.1), (4.0, 0.1), (6.0, 0.1), (NAN, None)],
    )
    with pytest.warns(UserWarning, match="'absent'"):
        scaled_df = scaling.scale(df, ["x", "constant", "absent"], method)
    assert_rows_equal(scaled_df, [(value, None) for value in (*expected, None)])


def test_rejects_unknown_scaling_method(spark):
    with pytest.raises(ValueError, match="Unknown scaling method"):
        scaling.scale(spark.range(1), method="robust")


def test_date_parsing_ignores_session_time_zone(spark, logged):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    df = table(
        session,
        "date string",
        ["2024-01-01", "2024-03-31 02:30:00", "2023-02-29", None],
    )
    parsed_rows = [
        (datetime(2024, 1, 1), 2024, 1, 0),
        (datetime(2024, 3, 31, 2, 30), 2024, 3, 6),
    ]
    assert_rows_equal(
        features.add_date_features(features.report_unparsable_dates(df)),
        parsed_rows + [(None,) * 4] * 2,
    )
    assert_logged(logged, "1 values of date")


def test_parses_custom_date_format(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    df = table(
        session,
        "bought string",
        ["31/03/2024 02:30", "30/02/2024 00:00", "1/3/2024 00:00", "2024-01-01"],
    )
    result_df = features.add_date_features(df, "bought", "dd/MM/yyyy HH:mm")
    assert_rows_equal(
        result_df, [(datetime(2024, 3, 31, 2, 30), 2024, 3, 6)] + [(None,) * 4] * 3
    )


def test_date_features_accept_date_type_column(spark):
    df = table(spark, "date date", [date(2024, 1, 7)])
    assert_rows_equal(
        features.add_date_features(df), [(datetime(2024, 1, 7), 2024, 1, 6)]
    )


def test_dataframe_without_date_column_is_unchanged(spark, logged):
    df = spark.range(2)
    assert features.add_date_features(df) is df
    assert_rows_equal(features.report_unparsable_dates(df), df)
    assert_logged(logged, "0 values of date")


def test_unparsable_date_raises_in_error_mode(spark):
    with pytest.raises(PySparkException, match="Not a valid date: 31/12/2023"):
        features.add_date_features(
            table(spark, "date string", ["31/12/2023"]), unparsable="error"
        ).collect()


def test_dummy_encoder_appends_columns_and_drops_first_category(spark):
    df = table(
        spark, "r string, x int", [("S", 1), ("N", 2), (None, 3), ("E", 4), ("n", 5)]
    )
    encoded_df = DummyEncoder.fit(df).transform(df)
    assert encoded_df.dtypes == [
        ("x", "int"),
        ("r_N", "boolean"),
        ("r_S", "boolean"),
        ("r_n_2", "boolean"),
    ]
    assert_rows_equal(encoded_df, [(x, x == 2, x == 1, x == 5) for x in range(1, 6)])


def test_dummy_encoder_rejects_categories_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="CategoryIndex"):
        DummyEncoder.fit(spark.range(20).selectExpr("string(id) AS s"), max_bytes=1000)


def test_category_index_returns_same_positions_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    df = table(
        spark, "a string, b string", [("x", "p"), ("y", "q"), ("z", None), ("", "q")]
    )
    index = CategoryIndex.fit(df)
    assert "Broadcast" not in get_executed_plan(index.transform(df))
    assert_rows_equal(
        index.transform(df).select("a", "positions"),
        [("x", [0]), ("y", [1, 3]), ("z", [2]), ("", [3])],
    )
    assert_rows_equal(index.names(), [(0, "a_x"), (1, "a_y"), (2, "a_z"), (3, "b_q")])


def test_sparse_vectors_match_feature_arrays(spark):
    train_df = table(
        spark,
        "x double, s string",
        [(float(i), f"c{i}") for i in range(120)] + [(NAN, ""), (1.0, None)],
    )
    encoder = FeatureEncoder.fit(train_df, ["x", "s"], "median", standardise=True)
    encoded_df = encoder.with_vector(
        train_df.union(table(spark, "x double, s string", [(2.0, "unseen")])), "vector"
    )
    assert encoded_df.where(vector_to_array("vector") == encoder.array()).count() == 123


def test_compact_encoding_stores_category_index(spark):
    categories = ["", "B", "a", "é", "😀", "\uffff", '"']
    encoder = FeatureEncoder.fit(table(spark, "s string", categories), ["s"])
    encoded_df = table(spark, "s string", [*categories, None, "unseen"]).select(
        "s", encoder.compact()[0]
    )
    indexed_categories = [
        (category, float(index)) for index, category in enumerate(sorted(categories))
    ]
    assert_rows_equal(encoded_df, [*indexed_categories, (None, 0.0), ("unseen", 0.0)])


def test_infers_regression_above_ten_distinct_numeric_values(spark):
    df = spark.range(2000).selectExpr(
        "CASE id WHEN 0 THEN -0D WHEN 1 THEN double('NaN') ELSE id % 10 END AS ten",
        "IF(id = 7, 99, id % 10) AS eleven",
        "string(id) AS text",
        "double(NULL) AS nothing",
    )
    assert [
        name
        for name, problem_type in infer_problem_types(df).items()
        if problem_type == "regression"
    ] == ["eleven"]


def test_sample_customers_have_expected_null_counts_and_distributions(spark):
    customers_pdf = generate_sample_customers(spark, 4000).toPandas()
    assert customers_pdf.customer_id.tolist() == list(range(1, 4001))
    assert customers_pdf.isna().sum()[
        lambda null_counts: null_counts > 0
    ].to_dict() == {"income": 200, "spending_score": 120}
    numeric_pdf = customers_pdf[
        ["age", "income", "spending_score", "years_as_customer", "num_purchases"]
    ]
    np.testing.assert_allclose(numeric_pdf.mean(), [34.5, 50000, 50, 3, 12], rtol=0.05)
    np.testing.assert_allclose(
        numeric_pdf.std(), [12, 15000, 25, 3, 12**0.5], rtol=0.08
    )
    assert (customers_pdf.education == "Bachelor").mean() == pytest.approx(
        0.4, abs=0.03
    )
    complete_pdf = customers_pdf.dropna()
    assert (
        complete_pdf.eval("income > 55000 & spending_score > 60 & num_purchases > 15")
        == complete_pdf.iloc[:, -1]
    ).all()
