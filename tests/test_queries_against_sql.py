"""Tests that every query expressible in SQL matches its reference SQL on typical and edge-case data."""

import pytest

from siftwell.queries import (
    cleaning,
    cleaning_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, query_sql_params

QUERY_SQL_PARAMS = [
    *query_sql_params(profiling, profiling_sql),
    *query_sql_params(cleaning, cleaning_sql),
    *query_sql_params(preparation, preparation_sql),
    *query_sql_params(monitoring, monitoring_sql),
    *query_sql_params(storage, storage_sql),
    *query_sql_params(streams, streams_sql),
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PARAMS)
def test_query_matches_sql_on_typical_data(spark, data_dir, query, sql):
    assert_matches_sql(spark, query, sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PARAMS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query, sql):
    assert_matches_sql(spark, query, sql, awkward_dir)
