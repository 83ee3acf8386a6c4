"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.stored import join_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a two-column edge list with its ``component``, the smallest node reachable from it.

    Each step reconnects some of a node's neighbours to the smallest node in its neighbourhood, which preserves the
    components and never increases the edge count. The graph converges to one star per component in a number of steps
    logarithmic in the longest path. Self-loops and edges with a null endpoint are ignored.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("lowest")
    valid_edges = edges.toDF("node", "other").filter(node != neighbour)
    current_edges = valid_edges.select(
        F.greatest(node, neighbour), F.least(node, neighbour)
    )
    for is_large_star in cycle((True, False)):
        to_smaller = materialize(current_edges.toDF("node", "other").distinct()).table
        to_larger = to_smaller.select(neighbour.alias("node"), node.alias("other"))
        neighbourhoods = to_smaller.union(to_larger).groupBy("node")
        nodes = materialize(
            neighbourhoods.agg(
                F.least(node, F.min(neighbour)).alias("lowest"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if((min_node < node) & (F.col("degree") > 1)),
        )
        if not nodes.totals["unsettled"]:
            return nodes.table.select(node, min_node.alias("component"))
        joined = join_materialized(
            to_larger if is_large_star else to_smaller,
            nodes,
            ["node"],
            spread_by=["other"],
            count="degree",
        )
        current_edges = joined.select(
            F.when(neighbour == min_node, node).otherwise(neighbour), min_node
        )
