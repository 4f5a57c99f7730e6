"""Build flat entity profiles.

Joining optional facts one at a time would multiply an entity's rows and shuffle it once per fact. Instead, the
requested facts from all tables are unioned as (entity, tag, value) rows and pivoted in a single aggregation.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from placeknot.functions.geo import is_valid_point
from placeknot.graph.model import Graph
from placeknot.operators.joins import make_id_joiner, bloom_prefilter, skew_join

LANGUAGES = ("en", "de", "es", "fr", "pt", "ru", "zh")
BOT_SITE = "ceb"
NAME_FIELDS = tuple(f"name_{language}" for language in LANGUAGES)
LIST_FIELDS = ("types", "ext_ids", "aliases")
PAGE_FIELDS = tuple(f"page_{site}" for site in (*LANGUAGES, BOT_SITE))


def _get_terms(graph: Graph, tags: Sequence[str]) -> DataFrame:
    kinds, languages = (
        sorted(set(parts)) for parts in zip(*(tag.split(":") for tag in tags))
    )
    terms = graph.terms(kinds, languages).selectExpr(
        "entity", "concat(kind, ':', lang) AS tag", "term AS value"
    )
    return terms.filter(col("tag").isin(*tags))


def _get_pages(graph: Graph, sites: Sequence[str]) -> DataFrame:
    return graph.pages(sites).selectExpr("entity", "site AS tag", "url AS value")


def _get_claim_values(graph: Graph, props: Sequence[str]) -> DataFrame:
    return graph.statements(*props, best=True).selectExpr(
        "entity", "prop AS tag", "obj AS value"
    )


def _get_claim_labels(graph: Graph, props: Sequence[str]) -> DataFrame:
    labelled_claims = skew_join(
        graph.statements(*props, best=True), graph.labels().toDF("obj", "value"), "obj"
    )
    return labelled_claims.selectExpr("entity", "prop AS tag", "value")


def _get_disambiguations(graph: Graph, _: Sequence[str]) -> DataFrame:
    claims = graph.instances_under([graph.conventions.disambiguation_class], best=True)
    return claims.selectExpr("entity", "'disambiguation' AS tag", "obj AS value")


def _points(graph: Graph, _: Sequence[str]) -> DataFrame:
    valid_coords = graph.rows("coords").filter(is_valid_point())
    return valid_coords.selectExpr(
        "entity", "'point' AS tag", "concat('POINT(', lon, ' ', lat, ')') AS value"
    )


class _FieldSpec(NamedTuple):
    """The source, tag and SQL aggregate template of a profile field; {} is the placeholder for the values."""

    source: Callable[[Graph, Sequence[str]], DataFrame]
    tag: str
    aggregate: str

    def folded(self) -> Column:
        return expr(self.aggregate.format(f"IF(tag = '{self.tag}', value, NULL)"))


_MIN_AGG = "coalesce(min({}), '')"
_SORTED_SET_AGG = "sort_array(collect_set({}))"
_JOINED_SET_AGG = f"concat_ws('#', {_SORTED_SET_AGG})"
_EXISTS_AGG = "count({}) > 0"
_MAX_NUMBER_AGG = (
    r"max(CAST(nullif(regexp_extract({}, r'\A[0-9]{{1,18}}\z', 0), '') AS BIGINT))"
)

_FIELD_SPECS = {
    "entity_label": _FieldSpec(_get_terms, "label:en", "coalesce(min({}), entity)"),
    "description": _FieldSpec(_get_terms, "description:en", _MIN_AGG),
    "aliases": _FieldSpec(_get_terms, "alt:en", _SORTED_SET_AGG),
    "types": _FieldSpec(_get_claim_labels, "instance_of", _SORTED_SET_AGG),
    "countries": _FieldSpec(_get_claim_labels, "country", _JOINED_SET_AGG),
    "ext_ids": _FieldSpec(_get_claim_values, "ext_id", _SORTED_SET_AGG),
    "has_ext_id": _FieldSpec(_get_claim_values, "ext_id", _EXISTS_AGG),
    "population": _FieldSpec(_get_claim_values, "population", _MAX_NUMBER_AGG),
    "has_population": _FieldSpec(
        _get_claim_values, "population", f"{_MAX_NUMBER_AGG} IS NOT NULL"
    ),
    "has_sister_city": _FieldSpec(_get_claim_values, "sister_city", _EXISTS_AGG),
    "is_disambiguation": _FieldSpec(
        _get_disambiguations, "disambiguation", _EXISTS_AGG
    ),
    "location": _FieldSpec(_points, "point", _JOINED_SET_AGG),
    "is_located": _FieldSpec(_points, "point", _EXISTS_AGG),
    **{
        f"name_{language}": _FieldSpec(_get_terms, f"label:{language}", _MIN_AGG)
        for language in LANGUAGES
    },
    **{
        f"page_{site}": _FieldSpec(_get_pages, site, _MIN_AGG)
        for site in (*LANGUAGES, BOT_SITE)
    },
}


def profile_entities(
    graph: Graph,
    entities: DataFrame,
    fields: Sequence[str],
    counted: bool = False,
    screened: bool = False,
) -> DataFrame:
    """Return one row with the requested fields per distinct id in `entities`, including ids not in the graph.

    Only best-rank claims are used, and only the facts needed for `fields` are read. Missing text defaults to ''.
    LIST_FIELDS are sorted arrays and `location` lists all points; request these only when the output needs them.
    If `entities` is materialized, set `counted`: for a small set of entities, facts are then filtered during the scan.
    For a large set, use `screened` instead, which broadcasts no ids: a Bloom filter drops irrelevant facts before
    the shuffle.
    """
    specs = {name: _FIELD_SPECS[name] for name in fields}
    tags_by_source = defaultdict(set)
    for spec in specs.values():
        tags_by_source[spec.source].add(spec.tag)
    facts = reduce(
        DataFrame.union,
        (source(graph, sorted(tags_by_source[source])) for source in tags_by_source),
    )
    if screened:
        facts = bloom_prefilter(facts, entities, "entity", entities.count())
    semi_join_args = entities, "entity", "left_semi"
    entity_facts = (
        make_id_joiner(*semi_join_args)(facts)
        if counted
        else skew_join(facts, *semi_join_args)
    )
    combined = entity_facts.unionByName(entities, allowMissingColumns=True)
    return combined.groupBy("entity").agg(
        *(spec.folded().alias(name) for name, spec in specs.items())
    )
