"""Count the instances under every class without computing the transitive closure of the hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from placeknot.graph.model import Graph
from placeknot.operators.components import label_components
from placeknot.operators.intervals import ReachIndex
from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.reachability import strongly_connected_components


def count_instances(graph: Graph) -> DataFrame:
    """Count distinct instances per `class_id`: `n_direct` for the class itself, `n_total` including its subclasses.

    Each strongly connected component is first collapsed into one node. A node's ancestors can then be encoded as a few
    intervals, and its instances are added with range updates. Most entities belong to a single node and are
    pre-aggregated into one count per node. For an entity with several nodes, the intervals are merged first to avoid
    double counting.
    """
    components = materialize(
        label_components(
            strongly_connected_components(graph.subclass_edges())
        ).selectExpr("node AS member", "name")
    )
    join_components = make_id_joiner(components, "member", "left")

    def collapse_cycles(df: DataFrame, column: str) -> DataFrame:
        with_component = join_components(df.withColumn("member", col(column)))
        return with_component.withColumn(column, coalesce("name", column)).select(
            *df.columns
        )

    edges = materialize(
        collapse_cycles(collapse_cycles(graph.subclass_edges(), "src"), "dst")
        .filter("src <> dst")
        .distinct()
    )
    instances = (
        graph.statements("instance_of").selectExpr("entity", "obj AS node").distinct()
    )
    totals = _count_total_instances(
        materialize(collapse_cycles(instances, "node").distinct()), edges
    )

    class_totals = skew_join(components.toDF("member", "node"), totals, "node", "right")
    direct_counts = instances.groupBy(expr("node AS class_id")).agg(
        expr("count(*) AS n_direct")
    )
    counts = class_totals.selectExpr(
        "coalesce(member, node) AS class_id", "n_total"
    ).join(direct_counts, "class_id", "left")
    return counts.select("class_id", "n_direct", "n_total").fillna(0)


def _count_total_instances(instances: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute `n_total` for each `node` of an acyclic hierarchy."""
    multi_node_entities = (
        instances.groupBy("entity")
        .count()
        .filter("count > 1")
        .selectExpr("entity", "entity AS owner")
    )
    grouped = skew_join(instances, multi_node_entities, "entity", "left").groupBy(
        "owner", "node"
    )
    weights = materialize(grouped.agg(expr("count(*) AS weight")))
    return (
        ReachIndex.build(weights.select("node"), edges)
        .totals(weights)
        .withColumnRenamed("total", "n_total")
    )
