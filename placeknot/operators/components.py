"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeknot.functions.ids import min_entity_id
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize, materialize_pass


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` connected to another by `edges` (`src`, `dst`) to a representative node, `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour ranked first
    in a new pseudo-random order. The graph shrinks by a constant factor per pass, even along a long chain.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        pass_no = len(contractions) + 1
        min_hash_endpoint = f"IF(xxhash64(src, {pass_no}) <= xxhash64(dst, {pass_no}), src, dst) AS choice"
        leaders = materialize(
            edges.selectExpr("explode(array(src, dst)) AS node", min_hash_endpoint)
            .groupBy("node")
            .agg(expr(f"min_by(choice, xxhash64(choice, {pass_no})) AS leader"))
        )
        contractions.append(leaders)
        for endpoint in ("src", "dst"):
            edges = (
                skew_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize_pass(_normalize_edges(edges), pass_no)

    components = (contractions.pop() if contractions else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(contractions):
        merged = skew_join(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def label_components(members: DataFrame) -> DataFrame:
    """Return each `node` with the `name` (smallest node in id order) and `size` of its `component`."""
    members = materialize(members)
    summaries = members.groupBy("component").agg(
        min_entity_id("node").alias("name"), expr("count(*) AS size")
    )
    return skew_join(members, summaries, "component").select("node", "name", "size")
