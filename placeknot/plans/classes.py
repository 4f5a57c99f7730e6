"""Jobs for the class hierarchy and the search rules defined on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placeknot.graph.instances import count_instances
from placeknot.graph.model import Graph
from placeknot.graph.rules import evaluate_rules, read_rules, root_classes
from placeknot.operators.components import label_components
from placeknot.operators.joins import skew_join
from placeknot.operators.reachability import (
    strongly_connected_components,
    transitive_closure,
)
from placeknot.sources.inputs import read_places


def subclass_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the transitive closure of the class hierarchy, with the minimum hop count per (class, ancestor) pair."""
    return transitive_closure(Graph.read(spark, input_dir).subclass_edges()).toDF(
        "class_id", "ancestor", "hops"
    )


def subclass_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cycles (strongly connected components) in the class hierarchy, including self-loops."""
    components = strongly_connected_components(
        Graph.read(spark, input_dir).subclass_edges()
    )
    return label_components(components).toDF("class_id", "cycle_id", "cycle_size")


def class_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the entities that belong to the root classes of the search rules, directly or through subclasses."""
    return (
        Graph.read(spark, input_dir)
        .instances_under(root_classes(read_rules(spark, input_dir)))
        .groupBy("root_class", "entity")
        .agg(
            expr("any(obj = root_class) AS is_direct"),
            expr("any(claim_rank = 'best') AS is_best"),
        )
    )


def class_instance_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count direct and transitive instances per class to estimate the cost of a search rule."""
    return count_instances(Graph.read(spark, input_dir))


def step_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the entities each search step can find, with the first matching rule for each."""
    rule_matches = evaluate_rules(
        Graph.read(spark, input_dir), read_rules(spark, input_dir)
    )
    first_rules_sql = (
        "filter(rules, (rule, at) -> NOT rule.step <=> get(rules, at - 1).step)"
    )
    return rule_matches.selectExpr("entity", f"inline({first_rules_sql})").selectExpr(
        "step", "entity", "rule_id AS first_rule"
    )


def rule_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each search rule's matching entities, those that are linked, and the linked ones no other rule matches."""
    rule_matches = evaluate_rules(
        Graph.read(spark, input_dir), read_rules(spark, input_dir)
    )
    rule_counts = (
        rule_matches.join(_link_counts(spark, input_dir), "entity", "left")
        .selectExpr(
            "inline(rules)",
            "n_places IS NOT NULL AS linked",
            "size(rules) = 1 AS only_rule",
        )
        .groupBy("rule_id")
        .agg(
            expr("count(*) AS n_entities"),
            expr("count_if(linked) AS n_linked"),
            expr("count_if(linked AND only_rule) AS n_only"),
        )
    )
    all_rules = read_rules(spark, input_dir).select("rule_id", "step")
    return all_rules.join(rule_counts, "rule_id", "left").fillna(0)


def uncovered_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the classes of linked entities that match no search rule, as candidates for new rules."""
    graph = Graph.read(spark, input_dir)
    rule_matches = evaluate_rules(graph, read_rules(spark, input_dir))
    unmatched = _link_counts(spark, input_dir).join(rule_matches, "entity", "left_anti")
    classes = graph.statements("instance_of", best=True).selectExpr(
        "entity", "obj AS class_id"
    )
    class_counts = (
        skew_join(classes, unmatched, "entity")
        .distinct()
        .groupBy("class_id")
        .agg(expr("sum(n_places) AS n_places"), expr("count(*) AS n_entities"))
    )
    labelled = graph.with_label(class_counts, "class_id", "class_label")
    return labelled.select("class_id", "class_label", "n_places", "n_entities")


def _link_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    linked_places = read_places(spark, input_dir).filter("link <> ''")
    return linked_places.groupBy(expr("link AS entity")).agg(
        expr("count(*) AS n_places")
    )
