"""Explain why an entity matches a search rule, using the class hierarchy paths from the entity to the rule's classes."""

from pyspark.sql import DataFrame

from placeknot.functions.ids import id_sort_key
from placeknot.graph.model import Graph
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.paths import shortest_paths
from placeknot.operators.ranking import first_row
from placeknot.operators.reachability import hops_from


def get_rule_classes(rules: DataFrame) -> DataFrame:
    """Return one row per `rule_id` and distinct `class_id` among the rule's direct class and root classes."""
    classes_expr = "array_distinct(array_compact(array_append(coalesce(root_classes, array()), direct_class)))"
    return rules.selectExpr("rule_id", f"explode({classes_expr}) AS class_id")


def compute_class_depths(graph: Graph, classes: DataFrame) -> DataFrame:
    """Return each class in a single-column DataFrame as `root`, with every `node` under it and its minimum `hops`."""
    return hops_from(
        classes.toDF("root").distinct(), graph.subclass_edges().toDF("dst", "src")
    )


def find_shortest_class_paths(
    graph: Graph, targets: DataFrame, depths: DataFrame
) -> DataFrame:
    """For each `entity` and `class_id` in `targets`, find the shortest path up from one of the entity's classes.

    The path is returned as `chain`, an array that includes both endpoints, with its length in `hops`. Ties are broken
    by id order, and pairs without a path are dropped. `depths` is the output of `compute_class_depths` for the target
    classes.
    """
    claims = graph.statements("instance_of").selectExpr("entity", "obj AS node")
    candidates = skew_join(
        claims, targets.selectExpr("entity", "class_id AS root"), "entity"
    )
    reachable_candidates = skew_join(candidates, depths, ["root", "node"])
    start_nodes = materialize(
        first_row(
            reachable_candidates, ["entity", "root"], ["hops", id_sort_key("node")]
        )
    )
    paths = shortest_paths(
        start_nodes.select("root", "node", "hops").distinct(),
        depths,
        graph.subclass_edges(),
    )
    entity_paths = skew_join(start_nodes.drop("hops"), paths, ["root", "node"])
    return entity_paths.selectExpr(
        "entity", "root AS class_id", "path AS chain", "INT(hops) AS hops"
    )
