"""Audit existing links: enrich each with its entity's graph profile and decide whether it should be kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, current_timestamp, expr

from placeknot.conventions import Conventions
from placeknot.functions.geo import distance_km, unit_vector
from placeknot.functions.ids import entity_address, ext_id, place_key
from placeknot.functions.text import join_list, or_empty
from placeknot.graph.model import Graph
from placeknot.graph.profiles import (
    LANGUAGES,
    LIST_FIELDS,
    NAME_FIELDS,
    PAGE_FIELDS,
    profile_entities,
)
from placeknot.matching.nearby import places_with_valid_coordinates
from placeknot.matching.scoring import ext_id_status
from placeknot.matching.views import GOOD_MATCH_FILTER
from placeknot.operators.joins import salted_join, skew_join, with_membership
from placeknot.operators.lineage import materialize

UNKNOWN_DISTANCE = -1.0
SUSPICIOUS_KM = 50
NAME_EXEMPT = "name_exempt"

_HUMAN_PAGE_FIELDS = tuple(f"page_{language}" for language in LANGUAGES)
# Profile fields required by `deletion_reason`, `with_triage` and ONLY_BOT_PAGE_SQL, respectively.
DELETION_FIELDS = ("is_disambiguation", "is_located", *_HUMAN_PAGE_FIELDS)
TRIAGE_FIELDS = (*DELETION_FIELDS, "countries")
BOT_PAGE_FIELDS = ("page_en", "page_es", "page_ru", "page_ceb")

DELETION_REASON_SQL = f"""
    CASE WHEN is_disambiguation THEN 'DEL-disambiguation'
         WHEN concat({", ".join(_HUMAN_PAGE_FIELDS)}) = '' THEN 'DEL-no-page'
         WHEN NOT is_located THEN 'DEL-no-location'
    END"""
COUNTRY_MISMATCH_SQL = (
    "link <> '' AND triage = '' AND countries <> coalesce(country, '')"
)
SHOULD_DELETE_SQL = "startswith(triage, 'DEL-')"
ONLY_BOT_PAGE_SQL = "page_ceb <> '' AND concat(page_en, page_es, page_ru) = ''"

_SCALAR_FIELDS = (
    "entity_label",
    "description",
    "countries",
    "population",
    "is_disambiguation",
    "is_located",
    "location",
    *NAME_FIELDS,
    *PAGE_FIELDS,
)


def build_link_profiles(
    df: DataFrame, graph: Graph, fields: Sequence[str]
) -> DataFrame:
    """Return the entity profile of each distinct `link`. A null link becomes '' and gets an empty profile."""
    entities = df.select(or_empty("link")).toDF("entity").distinct()
    return profile_entities(graph, entities, fields).withColumnRenamed("entity", "link")


def with_link_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the profiles from `build_link_profiles` to `df` on `link`."""
    return skew_join(df.withColumn("link", or_empty("link")), profiles, "link")


def compute_link_distances(
    places: DataFrame, points: DataFrame, *columns: str
) -> DataFrame:
    """Return the mean `distance_km` from each place to its linked entity's points, where both have valid coordinates."""
    linked = places_with_valid_coordinates(
        places.filter("link <> ''"), expr("link AS entity"), *columns
    )
    pairs = salted_join(
        linked.withColumns(unit_vector(prefix="place_")).drop("lon", "lat"),
        points.withColumns(unit_vector(prefix="point_")).drop("lon", "lat"),
        ["entity"],
    )
    return pairs.groupBy("fid", *columns).agg(
        avg(distance_km("place_", "point_")).alias("distance_km")
    )


def with_link_distance(places: DataFrame, points: DataFrame) -> DataFrame:
    """Add `distance_km`, the distance to the linked entity, or -1 if unknown."""
    return places.join(compute_link_distances(places, points), "fid", "left").fillna(
        {"distance_km": UNKNOWN_DISTANCE}
    )


def build_description_table(places: DataFrame, graph: Graph) -> DataFrame:
    """Return every place enriched with the full profile of its linked entity."""
    profiles = materialize(
        build_link_profiles(places, graph, (*_SCALAR_FIELDS, *LIST_FIELDS))
    )
    return (
        with_link_profile(with_link_distance(places, graph.points()), profiles)
        .withColumn("ext_id", ext_id())
        .withColumn(
            "ext_id_status",
            ext_id_status("array_contains(ext_ids, ext_id)", "size(ext_ids) > 0"),
        )
        .select(
            *(column for column in places.columns if column != "ext_id_raw"),
            place_key().alias("place_key"),
            "ext_id",
            "ext_id_status",
            "distance_km",
            *_SCALAR_FIELDS,
            *map(join_list, LIST_FIELDS),
            current_timestamp().alias("written_at"),
        )
    )


def deletion_reason() -> Column:
    """Return the reason the linked entity is not a valid target for any place, or null if it is valid."""
    return expr(DELETION_REASON_SQL)


def find_replacements(best_matches: DataFrame, graph: Graph) -> DataFrame:
    """Return the good matches whose current link must be deleted, with the `reason`. Expects materialized input."""
    return find_replacements_from_profiles(
        best_matches,
        build_link_profiles(
            best_matches.filter(GOOD_MATCH_FILTER), graph, DELETION_FIELDS
        ),
    )


def find_replacements_from_profiles(
    best_matches: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Like `find_replacements`, but with precomputed profiles from `build_link_profiles`."""
    invalid_links = profiles.select("link", deletion_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )
    return with_link_profile(
        best_matches.filter(f"{GOOD_MATCH_FILTER} AND link <> ''"), invalid_links
    ).select(*best_matches.columns, "reason")


def triage_verdict_sql(is_exempt_sql: str) -> str:
    """Return the SQL for a profiled link's triage verdict. `is_exempt_sql` tests for a known country name variant."""
    return f"""
        CASE WHEN link = '' THEN ''
             WHEN {DELETION_REASON_SQL} IS NOT NULL THEN {DELETION_REASON_SQL}
             WHEN distance_km <= {SUSPICIOUS_KM} THEN ''
             WHEN countries <> coalesce(country, '') AND NOT ({is_exempt_sql}) THEN 'DEL/WARN-country'
             WHEN distance_km > 500 THEN 'DEL/WARN-500'
             WHEN distance_km > 100 THEN 'DEL/WARN-100'
             ELSE 'WARN-50'
        END"""


def with_triage(
    links: DataFrame, exempt_countries: DataFrame | None = None
) -> DataFrame:
    """Add the `triage` verdict, which is '' for a valid or missing link, and `link_address`.

    `exempt_countries` lists country names in the graph that are known to differ from the gazetteer's.
    """
    if exempt_countries is not None:
        links = with_membership(links, "countries", exempt_countries, "_exempt")
    verdict = expr(
        triage_verdict_sql("false" if exempt_countries is None else "_exempt")
    )
    address = entity_address("link", Conventions.of(links.sparkSession).address_prefix)
    return links.withColumns({"triage": verdict, "link_address": address}).drop(
        "_exempt"
    )


def triage_places(
    places: DataFrame, graph: Graph, exempt_countries: DataFrame | None = None
) -> DataFrame:
    """Return the gazetteer with each link's triage verdict and only the graph fields needed to compute it."""
    profiles = build_link_profiles(places, graph, TRIAGE_FIELDS)
    return with_triage(
        with_link_profile(with_link_distance(places, graph.points()), profiles),
        exempt_countries,
    )


def count_country_mismatches(triaged: DataFrame) -> DataFrame:
    """Count each pair of mismatched country names among the valid links."""
    return (
        triaged.filter(COUNTRY_MISMATCH_SQL)
        .groupBy(or_empty("country"), "countries")
        .agg(expr("count(*) AS n"))
    )


def build_audit_views(triaged: DataFrame, ranked: DataFrame) -> dict[str, DataFrame]:
    """Build the audit views, keyed by name, from a triaged description table and the same places' ranked table."""
    disambiguations = triaged.filter("is_disambiguation")
    return {
        "link_triage": triaged.orderBy("fid"),
        "bot_pages": triaged.filter(ONLY_BOT_PAGE_SQL),
        "disambiguation": disambiguations,
        "suggestions": ranked.join(disambiguations, "fid", "left_semi"),
        "update_list": ranked.filter(GOOD_MATCH_FILTER).join(
            triaged.filter(SHOULD_DELETE_SQL).selectExpr("fid", "triage AS reason"),
            "fid",
        ),
        "country_name_diffs": count_country_mismatches(triaged),
    }
