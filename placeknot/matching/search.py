"""Candidate generation: the nine search steps that find a place's candidate entities.

Steps 1 to 7 find entities that match the search rules, step 8 searches by external id and step 9 by name. All are
keyed radius searches, so any subset of them runs as a single join: entities are indexed as *targets* by `method`
and `search_key`, and each place produces one query per method.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeknot.conventions import EXT_ID_STEP, LABEL_STEP, LAST_CLASS_STEP, Conventions
from placeknot.functions.geo import is_valid_point
from placeknot.functions.ids import NO_EXT_ID, ext_id
from placeknot.graph.model import Graph
from placeknot.graph.rules import evaluate_rules
from placeknot.matching.index import SearchIndex
from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.radius import (
    owner_join,
    prefilter_by_radius,
    with_sibling_points,
)

# The languages whose labels step 9 compares with the place's name.
LABEL_LANGUAGES = (
    "en",
    "es",
    "sv",
    "de",
    "fr",
    "pt",
    "it",
    "da",
    "pl",
    "cz",
    "sk",
    "hu",
    "lt",
    "et",
    "lv",
    "no",
    "nl",
    "fi",
)


class SearchMethod(IntEnum):
    """A search method, numbered by its first step."""

    CLASS = 1
    EXT_ID = EXT_ID_STEP
    LABEL = LABEL_STEP


_SEARCH_KEYS = {
    SearchMethod.CLASS: "''",
    SearchMethod.EXT_ID: f"IF(ext_id IN ('', '{NO_EXT_ID}'), NULL, ext_id)",
    SearchMethod.LABEL: "nullif(place_name, '')",
}
# A place is shuffled, with all its columns, once per grid cell that its search overlaps. To limit replication, cells
# are as wide as the search diameter, and wider where the join key does most of the filtering.
_CELL_RADII = {SearchMethod.CLASS: 2, SearchMethod.EXT_ID: 6, SearchMethod.LABEL: 6}
_QUERY_KEY = ("method", "search_key")
# Number of full-width pairs that one task can sort in memory.
PAIRS_PER_TASK = 200_000


def class_targets(graph: Graph, rules: DataFrame) -> DataFrame:
    """Return the targets for steps 1 to 7, each with its lowest matching step and first `rule_id`."""
    first_match = evaluate_rules(graph, rules).selectExpr(
        "entity", "rules[0].step AS step", "rules[0].rule_id AS rule_id"
    )
    return first_match.selectExpr(
        "entity",
        f"{SearchMethod.CLASS:d} AS method",
        "'' AS search_key",
        "step",
        "rule_id",
    )


def ext_id_targets(graph: Graph) -> DataFrame:
    """Return one target per entity and external id."""
    ids = graph.ext_ids().toDF("entity", "search_key")
    return ids.selectExpr(
        "entity",
        f"{SearchMethod.EXT_ID:d} AS method",
        "search_key",
        f"{EXT_ID_STEP} AS step",
    )


def label_targets(graph: Graph) -> DataFrame:
    """Return one target per entity and label, with `n_langs`, the number of LABEL_LANGUAGES that use the label."""
    labels = graph.terms(["label"], LABEL_LANGUAGES).groupBy(
        "entity", expr("term AS search_key")
    )
    lang_counts = labels.agg(expr("size(collect_set(lang)) AS n_langs"))
    return lang_counts.selectExpr(
        "entity",
        f"{SearchMethod.LABEL:d} AS method",
        "search_key",
        f"{LABEL_STEP} AS step",
        "n_langs",
    )


def all_targets(graph: Graph, rules: DataFrame) -> DataFrame:
    """Return the targets for all nine steps."""
    by_class = class_targets(graph, rules).drop("rule_id")
    by_label = label_targets(graph).drop("n_langs")
    return by_class.union(ext_id_targets(graph)).union(by_label)


def prefilter_graph(graph: Graph, places: DataFrame) -> Graph:
    """Return a subgraph containing every entity that any step could find for these places.

    The scans are filtered by the places' grid cells, names and ids, so the rest of the graph is never shuffled.
    """
    places = places.filter(is_valid_point()).withColumn("ext_id", ext_id())
    class_radius_km = max(
        *graph.conventions.step_radii_km[:LAST_CLASS_STEP],
        graph.conventions.dense_radius_km,
    )
    nearby_points = prefilter_by_radius(
        places, graph.rows("coords").filter(is_valid_point()), class_radius_km
    )

    query_keys = places.selectExpr(
        f"stack(2, {_SEARCH_KEYS[SearchMethod.EXT_ID]}, {_SEARCH_KEYS[SearchMethod.LABEL]}) AS search_key"
    )
    ids = graph.statements("ext_id", best=True).selectExpr(
        "entity", "obj AS search_key"
    )
    entity_keys = ids.union(
        graph.terms(["label"], LABEL_LANGUAGES).select("entity", "term")
    )
    key_matches = make_id_joiner(
        materialize(query_keys.distinct()), "search_key", "left_semi"
    )(entity_keys)
    return graph.about(
        materialize(
            nearby_points.select("entity")
            .union(key_matches.select("entity"))
            .distinct()
        )
    )


def search(
    places: DataFrame,
    index: SearchIndex,
    methods: Sequence[SearchMethod] = tuple(SearchMethod),
) -> DataFrame:
    """Return one row per place and matched target, with `radius_km` and the mean `distance_km` of points within it."""
    grouped = _find_points(places, index, methods).groupBy(
        "fid", *index.target_columns, "radius_km"
    )
    return grouped.agg(expr("avg(distance_km) AS distance_km"))


def count_target_hits(places: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each target matched by any place, with the `count` of its (place, point) pairs."""
    return _find_points(places, index).groupBy(*index.target_columns).count()


@dataclass(frozen=True)
class DescribedIndex:
    """Target `points` denormalized with their entity `profiles`, so that a search returns fully enriched pairs.

    Entities with many points would replicate their profiles too often. They stay in a plain index, `rest`, and their
    pairs are enriched after the search.
    """

    points: DataFrame
    profiles: DataFrame
    rest: SearchIndex | None

    @classmethod
    def build(
        cls, index: SearchIndex, targets: DataFrame, profiles: DataFrame
    ) -> "DescribedIndex":
        """Build from materialized `targets` of the index and their entity `profiles`, which must include `ext_ids`."""
        class_steps = targets.filter(f"method = {SearchMethod.CLASS:d}").selectExpr(
            "entity", "step AS class_step"
        )
        # Every side has few rows per entity, so the joins need no skew handling and share one shuffle of the profiles.
        profiles = profiles.join(class_steps.hint("merge"), "entity", "left")
        points = skew_join(index.filed, targets, index.target_columns, "left_semi")
        fallback_index = None
        if index.many_points is not None:
            fallback_index = replace(
                index,
                filed=materialize(
                    skew_join(points, index.many_points, "entity", "left_semi")
                ),
            )
            points = skew_join(points, index.many_points, "entity", "left_anti")
        return cls(
            materialize(
                with_sibling_points(points).join(profiles.hint("merge"), "entity")
            ),
            profiles,
            fallback_index,
        )

    def pairs(self, places: DataFrame, estimated_pairs: int = 0) -> DataFrame:
        """Return one row per place and candidate entity, at the lowest matching step, with all columns of both.

        `estimated_pairs` only determines the number of tasks.
        """
        conventions = Conventions.of(places.sparkSession)
        max_radius = _radius_km_sql("method", conventions)
        step_radius = _radius_km_sql("step", conventions)
        cell_km = _cell_km_sql(conventions)
        n_tasks = estimated_pairs // PAIRS_PER_TASK + 1
        hits = owner_join(
            _build_queries(places),
            self.points,
            max_radius,
            _QUERY_KEY,
            cell_km,
            step_radius,
            n_tasks,
        )
        if self.rest:
            distance_aggs = expr("avg(distance_km) AS distance_km"), expr(
                "min(distance_km) AS nearest_km"
            )
            grouped = _find_points(places, self.rest).groupBy(
                "fid", "is_dense", *self.rest.target_columns
            )
            fallback_hits = skew_join(
                grouped.agg(*distance_aggs),
                places.withColumn("ext_id", ext_id()).drop("lon", "lat"),
                "fid",
            )
            hits = hits.unionByName(skew_join(fallback_hits, self.profiles, "entity"))

        # A pair's own columns show whether an earlier step also matches it, so a filter deduplicates across steps.
        class_hit = f"nearest_km <= {_radius_km_sql('class_step', conventions)}"
        has_id = f"array_contains(ext_ids, {_SEARCH_KEYS[SearchMethod.EXT_ID]})"
        ext_id_hit = (
            f"{has_id} AND nearest_km <= {conventions.step_radii_km[EXT_ID_STEP - 1]}"
        )
        is_duplicate = f"step > {LAST_CLASS_STEP} AND {class_hit} OR step > {EXT_ID_STEP} AND {ext_id_hit}"
        deduplicated = hits.filter(f"({is_duplicate}) IS NOT TRUE").withColumn(
            "radius_km", expr(step_radius)
        )
        return deduplicated.drop("search_key", "is_dense", "class_step", "nearest_km")


def _build_queries(
    places: DataFrame, methods: Sequence[SearchMethod] = tuple(SearchMethod)
) -> DataFrame:
    stack_args = ", ".join(f"{method:d}, {_SEARCH_KEYS[method]}" for method in methods)
    return (
        places.filter(is_valid_point())
        .withColumns(
            {
                "ext_id": ext_id(),
                "is_dense": expr(Conventions.of(places.sparkSession).dense_region),
            }
        )
        .selectExpr("*", f"stack({len(methods)}, {stack_args}) AS (method, search_key)")
        .filter("search_key IS NOT NULL")
    )


def _find_points(
    places: DataFrame,
    index: SearchIndex,
    methods: Sequence[SearchMethod] = tuple(SearchMethod),
) -> DataFrame:
    conventions = Conventions.of(places.sparkSession)
    queries = _build_queries(places, methods).select(
        "fid", "lon", "lat", "is_dense", *_QUERY_KEY
    )
    return (
        index.around(
            queries,
            _radius_km_sql("method", conventions),
            _QUERY_KEY,
            _cell_km_sql(conventions),
        )
        .withColumn("radius_km", expr(_radius_km_sql("step", conventions)))
        .filter("distance_km <= radius_km")
    )


def _radius_km_sql(step_column: str, conventions: Conventions) -> str:
    default_radius = _case_by_step_sql(
        step_column, dict(enumerate(conventions.step_radii_km, start=1))
    )
    return f"IF(is_dense AND {step_column} <= {LAST_CLASS_STEP}, {conventions.dense_radius_km}, {default_radius})"


def _cell_km_sql(conventions: Conventions) -> str:
    max_radii = {
        method: max(conventions.step_radii_km[method - 1], 1) for method in SearchMethod
    }
    max_radii[SearchMethod.CLASS] = max(
        max_radii[SearchMethod.CLASS], conventions.dense_radius_km
    )
    return _case_by_step_sql(
        "method",
        {method: factor * max_radii[method] for method, factor in _CELL_RADII.items()},
    )


def _case_by_step_sql(step_column: str, km_by_step: Mapping[int, int]) -> str:
    return f"CASE {step_column} {' '.join(f'WHEN {step:d} THEN {km}' for step, km in km_by_step.items())} END"
