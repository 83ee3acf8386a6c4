"""Tests for materialized tables, joins against them, and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from siftwell.llm.components import connected_components
from siftwell.llm.stored import (
    join_materialized,
    materialize,
    semi_join_ids,
    anti_join_ids,
)
from tests.helpers import assert_rows_equal, get_executed_plan, table
from tests.llm.corpora import documents, smallest_reachable


def test_byte_size_includes_nested_strings(spark):
    materialized = materialize(
        table(
            spark,
            "names array<struct<name: string>>",
            [([{"name": "x" * 5000}],), (None,)],
        )
    )
    assert materialized.n_rows == 2 and 5000 < materialized.n_bytes < 5100


def test_skewed_join_key_is_salted(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1L, id) AS key")
    counts = materialize(df.groupBy("key").count().filter("key < 2000"))
    for count_column in ("count", None):
        joined = join_materialized(
            df, counts, ["key"], "left", spread_by=["id"], count=count_column
        )
        assert_rows_equal(joined, df.join(counts.table, "key", "left"))
        assert "hashpartitioning(key" in get_executed_plan(
            joined
        ) and "_part" in get_executed_plan(joined)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = (
            join_materialized(df, counts, ["key"], spread_by=["id"])
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"))
        )
        assert max(n for _, n in partition_sizes.collect()) < 500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_size_estimates_are_stable_across_chained_materialized_joins(
    spark, as_if_large
):
    materialized = materialize(spark.range(10))
    estimates = []
    for _ in range(3):
        materialized = materialize(
            join_materialized(
                materialized.table, materialized, ["id"], spread_by=["id"]
            )
        )
        estimates.append(
            materialized.table._jdf.queryExecution().optimizedPlan().stats().toString()
        )
    assert len(set(estimates)) == 1
    assert_rows_equal(materialized.table, spark.range(10))


def test_semi_and_anti_joins_on_id_are_null_safe(spark, either_plan):
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids = materialize(table(spark, "id bigint", [1, None]))
    assert_rows_equal(semi_join_ids(docs, "doc_id", ids).select("text"), ["a", "c"])
    assert_rows_equal(anti_join_ids(docs, "doc_id", ids), docs.filter("doc_id = 2"))


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(1)
    edges = {
        "path": [(node, node + 1) for node in range(60)],
        "random": [
            (rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(120)
        ],
        "none": [],
    }[shape]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    result = connected_components(
        table(
            spark, "a bigint, b bigint", [*edges, *edges[:3], (999, 999), (998, None)]
        )
    )
    assert dict(result.collect()) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
