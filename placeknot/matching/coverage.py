"""Coverage analysis: find settlements in the graph that are missing from the gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from placeknot.functions.ids import id_sort_key
from placeknot.graph.excerpt import Excerpt
from placeknot.graph.model import Graph
from placeknot.graph.profiles import profile_entities
from placeknot.matching import audit
from placeknot.matching.nearby import places_with_valid_coordinates
from placeknot.matching.views import GOOD_MATCH_FILTER
from placeknot.operators.joins import bloom_prefilter, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.neighbours import nearest_candidates
from placeknot.operators.ordering import with_group_position
from placeknot.operators.ranking import first_row

_PROFILE_FIELDS = ("entity_label", "countries", "population")


def valid_settlements(graph: Graph) -> DataFrame:
    """Return the settlements that the audit accepts as link targets, with label, countries and population."""
    conventions = graph.conventions
    subgraph = Excerpt.under(
        graph, [conventions.settlement_class, conventions.disambiguation_class]
    )
    members = materialize(subgraph.members(conventions.settlement_class))
    fields = (*_PROFILE_FIELDS, *audit.DELETION_FIELDS)
    profiles = profile_entities(
        _load_profile_data(subgraph, members), members, fields, counted=True
    )
    return profiles.filter(audit.deletion_reason().isNull()).select(
        "entity", *_PROFILE_FIELDS
    )


def _load_profile_data(graph: Excerpt, members: DataFrame) -> Excerpt:
    """Materialize the claims and labels for the members' profiles, so tables used by several fields are scanned once."""
    member_count = members.count()
    statements = graph.statements("instance_of", "country", "population", best=True)
    claims = materialize(bloom_prefilter(statements, members, "entity", member_count))
    entities_to_label = members.union(claims.filter("prop = 'country'").select("obj"))
    labels = materialize(
        bloom_prefilter(
            graph.terms(["label"], ["en"]), entities_to_label, "entity", member_count
        )
    )
    return graph.with_tables(claims=claims, entity_names=labels)


def unmatched_settlements(
    settlements: DataFrame, places: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Return the settlements that are neither linked nor a good best match, with their `country_rank` by population."""
    matched = (
        places.selectExpr("link AS entity")
        .union(best_matches.filter(GOOD_MATCH_FILTER).select("entity"))
        .distinct()
    )
    unmatched = materialize(settlements.join(matched, "entity", "left_anti"))
    ranked = with_group_position(
        unmatched, ["countries"], [desc("population"), id_sort_key()]
    )
    return ranked.selectExpr(*settlements.columns, "position + 1 AS country_rank")


def with_nearest_place(
    entities: DataFrame, points: DataFrame, places: DataFrame
) -> DataFrame:
    """Add `nearest_fid` and its `distance_km` to any entity point, with no radius limit; null if no place is located."""
    entity_points = skew_join(points, entities.select("entity"), "entity", "left_semi")
    # Deduplicate by coordinates: co-located places tie for every entity, so only the lowest fid can be selected.
    deduplicated_places = materialize(
        first_row(places_with_valid_coordinates(places), ["lon", "lat"], ["fid"])
    )
    candidates = nearest_candidates(entity_points, deduplicated_places, "fid", 1)
    nearest = first_row(
        candidates, ["entity"], [F.round("distance_km", 6), "fid", "distance_km"]
    )
    return entities.join(
        nearest.selectExpr("entity", "fid AS nearest_fid", "distance_km"),
        "entity",
        "left",
    )
