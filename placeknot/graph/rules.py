"""Search rules that select the entities for each class-based search step.

Each rule condition is a required or forbidden *trait*. A single scan of the graph collects the traits of each entity,
which is then evaluated only against the rules whose first trait it has. Rules are kept in a DataFrame, so there is no
limit on their number.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr

from placeknot.graph.model import Graph
from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import materialize
from placeknot.sources.inputs import read_table
from placeknot.sources.literals import literal_table
from placeknot.sources.schemas import SCHEMAS

# Traits are encoded as 'kind:value'. A null value produces no trait.
_CLAIM_TRAITS_SQL = """array(
    'claim:',
    IF(prop IN ('instance_of', 'country'), prop || ':' || obj, NULL),
    IF(prop = 'instance_of' AND claim_rank = 'best', 'best_class:' || obj, NULL),
    IF(claim_rank = 'best', 'best_prop:' || prop, NULL))"""
_REQUIRED_CLAIM_TRAITS_SQL = """array_compact(concat(
    array('instance_of:' || direct_class),
    transform(coalesce(root_classes, array()), root -> 'under:' || root),
    array('best_prop:' || has_prop, 'country:' || in_country)))"""
_FORBIDDEN_TRAITS_SQL = """array_compact(array_append(
    transform(coalesce(not_classes, array()), class -> 'best_class:' || class), 'best_prop:' || not_prop))"""


@dataclass(frozen=True)
class SearchRule:
    """A rule that matches entities with claims that meet all its conditions. None or an empty list skips a condition.

    direct_class  The entity is an instance of this class, by a claim of any rank.
    root_classes  The entity is an instance of a class under each of these roots, by claims of any rank.
    has_prop      The entity has a best-rank claim with this property.
    in_country    The entity has a country claim of any rank with this value.
    label_lang    The entity has a label in this language.
    not_classes   The entity has no best-rank claim that makes it an instance of one of these classes.
    not_prop      The entity has no best-rank claim with this property.
    """

    rule_id: int
    step: int
    direct_class: str | None = None
    root_classes: Sequence[str] = ()
    has_prop: str | None = None
    in_country: str | None = None
    label_lang: str | None = None
    not_classes: Sequence[str] = ()
    not_prop: str | None = None


def create_rules_df(spark: SparkSession, rules: Sequence[SearchRule]) -> DataFrame:
    """Convert `SearchRule` objects to the DataFrame format used by this module."""
    return literal_table(
        spark, [astuple(rule) for rule in rules], SCHEMAS["search_rules"]
    )


def read_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the rules from the input directory, one row per `SearchRule`."""
    return read_table(spark, input_dir, "search_rules")


def root_classes(rules: DataFrame) -> DataFrame:
    """Return the distinct root classes referenced by the rules."""
    return rules.select(explode("root_classes")).distinct()


def evaluate_rules(graph: Graph, rules: DataFrame) -> DataFrame:
    """Return each matching `entity` with `rules`, a sorted array of the (`step`, `rule_id`) pairs it matches."""
    conditions = rules.selectExpr(
        "*", f"{_REQUIRED_CLAIM_TRAITS_SQL} AS of_claims"
    ).selectExpr(
        "struct(step, rule_id) AS rule",
        "coalesce(get(of_claims, 0), 'claim:') AS trait",
        "array_compact(array_append(of_claims, 'label:' || label_lang)) AS required",
        f"{_FORBIDDEN_TRAITS_SQL} AS forbidden",
    )
    rule_traits = conditions.selectExpr(
        "explode(concat(array(trait), required, forbidden)) AS trait"
    )
    subclasses = graph.classes_under(root_classes(rules))
    inherited_traits = subclasses.selectExpr(
        "'instance_of:' || class_id", "'under:' || root_class"
    )
    trait_lookup = materialize(
        rule_traits.selectExpr("trait AS stated", "trait")
        .distinct()
        .union(inherited_traits)
    )

    claim_traits = graph.statements().selectExpr(
        "entity", f"explode({_CLAIM_TRAITS_SQL}) AS stated"
    )
    raw_traits = claim_traits.union(
        graph.terms(["label"]).selectExpr("entity", "'label:' || lang")
    )
    traits = (
        make_id_joiner(trait_lookup, "stated")(raw_traits)
        .groupBy("entity")
        .agg(collect_set("trait").alias("traits"))
    )
    return (
        make_id_joiner(conditions, "trait")(
            traits.selectExpr("*", "explode(traits) AS trait")
        )
        .filter(
            "size(array_except(required, traits)) = 0 AND NOT arrays_overlap(forbidden, traits)"
        )
        .groupBy("entity")
        .agg(expr("sort_array(collect_list(rule)) AS rules"))
    )
