"""Connected components of linked documents, each identified by its smallest document id."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import (
    coalesce_checkpoint,
    materialize,
    materialize_pass,
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the `doc_id` and component id (`class_id`) of each document connected to a smaller id.

    Each row of `edges` links a `doc_id` to a smaller `class_id`. In each iteration, every node takes its smallest
    neighbour as its parent and all edges are rewired to these parents (Liu and Tarjan, 2019). The edge count never
    grows, path lengths halve, and components that are nearly star graphs converge in one or two iterations.
    """
    edges = coalesce_checkpoint(materialize(edges))
    for iteration in count(1):
        endpoints = edges.selectExpr(
            "stack(2, doc_id, class_id, class_id, NULL) AS (node, smaller)"
        )
        is_leaf_expr = (
            "count(smaller) = count(*) AND min(smaller) = max(smaller) AS is_leaf"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("smaller").alias("hook"), expr(is_leaf_expr)
        )
        nodes = coalesce_checkpoint(materialize(nodes.filter("hook IS NOT NULL")))
        parents = nodes.select("node", "hook")
        if nodes.filter("NOT is_leaf").isEmpty():
            return parents.toDF("doc_id", "class_id")
        edges_with_parent = make_id_joiner(parents.toDF("doc_id", "own"), "doc_id")(
            edges
        )
        rewired = make_id_joiner(parents.toDF("class_id", "next"), "class_id", "left")(
            edges_with_parent
        ).selectExpr(
            "IF(own = class_id, doc_id, own) AS one",
            "coalesce(next, class_id) AS other",
        )
        oriented = rewired.filter("one <> other").selectExpr(
            "greatest(one, other) doc_id", "least(one, other) class_id"
        )
        edges = materialize_pass(oriented, iteration)
