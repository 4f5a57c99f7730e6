"""Candidate generation jobs, one per search method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from placeknot.functions.geo import is_valid_point
from placeknot.functions.ids import id_sort_key
from placeknot.functions.text import fold, join_list, or_empty
from placeknot.graph.chains import (
    find_shortest_class_paths,
    compute_class_depths,
    get_rule_classes,
)
from placeknot.graph.model import Graph
from placeknot.graph.profiles import profile_entities
from placeknot.graph.rules import read_rules
from placeknot.matching.by_sound import (
    find_phonetic_candidates,
    encode_entity_labels,
    encode_place_names,
)
from placeknot.matching.index import SearchIndex
from placeknot.matching.nearby import (
    NEARBY_KM,
    places_with_valid_coordinates,
    nearby_pairs,
    nearest_first_order,
)
from placeknot.matching.search import (
    SearchMethod,
    class_targets,
    ext_id_targets,
    label_targets,
    search,
)
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.neighbours import nearest_candidates
from placeknot.operators.parallel import run_concurrently
from placeknot.operators.range_count import count_within
from placeknot.operators.ranking import top_k
from placeknot.sources.inputs import read_places

ALIAS_KM = 100
SEARCH_RADII_KM = (50, 100, 120, 150)

_SCORED_SITES = ("ceb", "en", "es", "ru", "zh")


def entity_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the graph into one wide profile per entity with valid coordinates."""
    graph = Graph.read(spark, input_dir)
    fields = (
        "entity_label",
        "name_ru",
        "description",
        "types",
        "countries",
        "ext_ids",
        "aliases",
        "population",
    )
    page_fields = [f"page_{site}" for site in _SCORED_SITES]
    profiles = profile_entities(
        graph, graph.located_entities(), [*fields, "has_sister_city", *page_fields]
    )
    sites_sql = ", ".join(
        f"IF(page_{site} <> '', '{site}', NULL)" for site in _SCORED_SITES
    )
    point_counts = (
        graph.points().groupBy("entity").agg(expr("INT(count(*)) AS n_points"))
    )
    return profiles.join(point_counts, "entity").select(
        "entity",
        "entity_label",
        col("name_ru").alias("label_ru"),
        "description",
        join_list("types"),
        "countries",
        join_list("ext_ids"),
        join_list("aliases"),
        expr(f"concat_ws('#', {sites_sql}) AS sites"),
        "population",
        "has_sister_city",
        "n_points",
    )


def radius_pairs(
    spark: SparkSession, input_dir: str, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Pair each place with every entity within `radius_km`, with the count and mean distance of its points in range."""
    pairs = nearby_pairs(
        read_places(spark, input_dir), Graph.read(spark, input_dir).points(), radius_km
    )
    return pairs.drop("nearest_km")


def class_step_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search steps 1 to 7: find the entities near each place that match a search rule, by step and region."""
    candidates = _search_by_class(
        read_places(spark, input_dir),
        Graph.read(spark, input_dir),
        read_rules(spark, input_dir),
    )
    return candidates.select("fid", "entity", "step", "radius_km", "distance_km")


def candidate_class_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explain each class search candidate with its matching rule and the shortest class path that satisfies it.

    Returns one row per candidate and `class_id` in the rule. `chain` is the '>'-delimited path from one of the
    entity's classes to that class. A rule without classes yields one row with '' in both columns and null `hops`.
    """
    graph = Graph.read(spark, input_dir)
    rules = read_rules(spark, input_dir)
    candidates, depths = run_concurrently(
        spark,
        lambda: materialize(
            _search_by_class(read_places(spark, input_dir), graph, rules)
        ),
        lambda: compute_class_depths(graph, get_rule_classes(rules).select("class_id")),
    )
    target_classes = skew_join(
        candidates.select("entity", "rule_id").distinct(),
        get_rule_classes(rules),
        "rule_id",
    )
    return skew_join(
        candidates,
        find_shortest_class_paths(graph, target_classes, depths),
        "entity",
        "left",
    ).select(
        "fid",
        "entity",
        or_empty("class_id"),
        "step",
        "rule_id",
        concat_ws(">", "chain").alias("chain"),
        "hops",
    )


def _search_by_class(places: DataFrame, graph: Graph, rules: DataFrame) -> DataFrame:
    return search(
        places,
        SearchIndex.build(graph, class_targets(graph, rules)),
        [SearchMethod.CLASS],
    )


def ext_id_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search step 8: find the entities within 1200 km that match the place's external ID."""
    graph = Graph.read(spark, input_dir)
    candidates = search(
        read_places(spark, input_dir),
        SearchIndex.build(graph, ext_id_targets(graph)),
        [SearchMethod.EXT_ID],
    )
    return candidates.selectExpr("fid", "entity", "search_key AS ext_id", "distance_km")


def label_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search step 9: find the entities within 100 km whose label equals the place name in any of 18 languages."""
    graph = Graph.read(spark, input_dir)
    candidates = search(
        read_places(spark, input_dir),
        SearchIndex.build(graph, label_targets(graph)),
        [SearchMethod.LABEL],
    )
    return candidates.select("fid", "entity", "n_langs", "distance_km")


def alias_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the entities within 100 km with an English alias that matches the place name, ignoring accents."""
    graph = Graph.read(spark, input_dir)
    named_places = read_places(spark, input_dir).filter("place_name <> ''")
    places = places_with_valid_coordinates(
        named_places, "place_name", fold("place_name").alias("search_key")
    )
    aliases = graph.terms(["alt"], ["en"]).select(
        "entity", "term", fold("term").alias("search_key")
    )
    matched_aliases = skew_join(
        aliases, places.select("search_key").distinct(), "search_key", "left_semi"
    ).distinct()
    return (
        SearchIndex.build(graph, matched_aliases)
        .around(places, ALIAS_KM)
        .groupBy("fid", "entity")
        .agg(
            expr("any(term = place_name) AS is_exact"),
            expr("min(distance_km) AS distance_km"),
        )
    )


def phonetic_block(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Find each place's top `k` phonetic matches in the whole graph, even if its coordinates are wrong or missing.

    Candidates are entities with coordinates whose English label matches under the match rating approach. Exact code
    matches always rank first. In rare cases, a candidate whose code differs in length by two letters may be missed.
    """
    places = encode_place_names(read_places(spark, input_dir)).withColumn(
        "has_point", is_valid_point().eqNullSafe(True)
    )
    candidates = find_phonetic_candidates(
        places, encode_entity_labels(Graph.read(spark, input_dir)), k
    )
    return candidates.select(
        "fid", "entity", "place_code", "entity_code", "rating", "has_point"
    )


def nearest_settlements(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Find each place's `k` nearest settlements at any distance, for cases where a fixed radius works poorly."""
    graph = Graph.read(spark, input_dir)
    points = skew_join(
        graph.points(),
        graph.members(graph.conventions.settlement_class),
        "entity",
        "left_semi",
    )
    # Settlements with identical coordinates always tie on distance, so only the first k by ID can reach the top k.
    settlements = materialize(
        top_k(points, ["lon", "lat"], [id_sort_key()], k).drop("rank")
    )
    candidates = nearest_candidates(
        places_with_valid_coordinates(read_places(spark, input_dir)),
        settlements,
        "entity",
        k,
    )
    distances = candidates.groupBy("fid", "entity").agg(
        expr("min(distance_km) AS distance_km")
    )
    return top_k(distances, ["fid"], nearest_first_order(), k, "nearness").select(
        "fid", "nearness", "entity", "distance_km"
    )


def search_radius_counts(
    spark: SparkSession, input_dir: str, radii_km: Sequence[int] = SEARCH_RADII_KM
) -> DataFrame:
    """Count the entities within each search radius of every place, to identify empty and overly dense areas."""
    places = places_with_valid_coordinates(read_places(spark, input_dir))
    points = Graph.read(spark, input_dir).points()
    return count_within(places, "fid", points, "entity", radii_km)
