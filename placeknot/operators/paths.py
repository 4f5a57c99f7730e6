"""Shortest-path reconstruction in a directed graph of any depth. Edges have the columns `src` and `dst`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from placeknot.functions.ids import min_entity_id
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize_pass


def shortest_paths(
    sources: DataFrame, distances: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each source's shortest `path` as an array from its `node` to its `root`, breaking ties by id order.

    `distances` holds the minimum `hops` from every `node` to each `root`, and `sources` is a subset of it. Both must be
    materialized. Each node keeps a single next hop towards the root, so paths are acyclic and only the requested ones
    are enumerated. Pointer jumping then merges the edges into segments of 2, 4, 8 ... hops, and each source appends one
    segment per set bit of its distance.
    """
    max_hops = sources.selectExpr("coalesce(max(hops), 0)").first()[0]
    out_edges = skew_join(
        edges.toDF("node", "head"), distances.filter(f"hops <= {max_hops}"), "node"
    )
    closer_nodes = distances.selectExpr("root", "node AS head", "hops + 1 AS hops")
    next_hops = skew_join(
        out_edges, closer_nodes, ["root", "head", "hops"], "left_semi"
    ).groupBy("root", "node", "hops")
    segments = next_hops.agg(min_entity_id("head").alias("head")).withColumn(
        "is_start", lit(False)
    )
    state = sources.selectExpr(
        "root", "node", "hops", "node AS head", "true AS is_start"
    ).unionByName(segments)
    state = state.withColumn("path", array("head"))
    for bit in range(max_hops.bit_length()):
        state = materialize_pass(state, bit + 1)
        is_extension = expr(f"NOT is_start AND bit_get(hops, {bit}) = 1")
        extensions = state.filter(is_extension).selectExpr(
            "root", "node AS head", "head AS further", "path AS onward"
        )
        state = skew_join(
            state.filter(~is_extension), extensions, ["root", "head"], "left"
        ).selectExpr(
            "root",
            "node",
            "hops",
            "is_start",
            "coalesce(further, head) AS head",
            "coalesce(concat(path, onward), path) AS path",
        )
    return state.filter("is_start").select("root", "node", "hops", "path")
