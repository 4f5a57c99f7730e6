"""Jobs that audit the gazetteer's existing links."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placeknot.functions.geo import is_valid_point
from placeknot.functions.ids import NO_EXT_ID, ext_id
from placeknot.graph.model import Graph
from placeknot.graph.profiles import NAME_FIELDS, PAGE_FIELDS
from placeknot.matching import audit
from placeknot.matching.run import Run
from placeknot.matching.views import publish
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.radius import radius_join
from placeknot.operators.ranking import first_row
from placeknot.sources.inputs import flagged_countries, read_places
from placeknot.sources.selection import ALL_PLACES, PlaceSelection

log = logging.getLogger(__name__)

# Correctable coordinate errors in priority order, mapped to the corrected longitude and latitude expressions.
COORDINATE_FAULTS = {
    "swapped": ("lat", "lon"),
    "lon_sign": ("-lon", "lat"),
    "lat_sign": ("lon", "-lat"),
}


def describe_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: PlaceSelection = ALL_PLACES,
) -> DataFrame:
    """Write the `descriptions` table, which enriches each place with its linked entity's graph attributes."""
    run = Run(spark, input_dir, output_dir, selection)
    run.stage_descriptions()
    return (
        run.publish()
        .read("descriptions")
        .select(
            "fid",
            "link",
            "entity_label",
            "description",
            "types",
            "countries",
            "ext_ids",
            "aliases",
            "population",
            "distance_km",
            "is_disambiguation",
            "ext_id_status",
            "page_en",
        )
    )


def triage_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit all links, flag failing ones for deletion or a warning, and publish the `link_triage` view."""
    exempt_countries = flagged_countries(spark, input_dir, audit.NAME_EXEMPT)
    triaged = audit.triage_places(
        read_places(spark, input_dir), Graph.read(spark, input_dir), exempt_countries
    )
    results = materialize(
        triaged.select(
            "fid", "link", "link_address", "distance_km", "countries", "triage"
        )
    )
    publish({"link_triage": results.orderBy("fid")})
    log.info(
        "Places per verdict: %s",
        dict(sorted(results.groupBy("triage").count().collect())),
    )
    return results.drop("link_address")


def country_name_diffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count country name mismatches between the gazetteer and the graph for links that pass the audit."""
    return audit.count_country_mismatches(
        audit.triage_places(read_places(spark, input_dir), Graph.read(spark, input_dir))
    )


def localized_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each linked place with its entity's labels in seven languages and pages on eight sites."""
    fields = (*NAME_FIELDS, *PAGE_FIELDS)
    return _linked_places(spark, input_dir, fields).select("fid", "link", *fields)


def bot_page_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return links to entities that have a bot-generated page but no English, Spanish or Russian page."""
    linked = _linked_places(spark, input_dir, audit.BOT_PAGE_FIELDS)
    return linked.filter(audit.ONLY_BOT_PAGE_SQL).select("fid", "link", "page_ceb")


def disambiguation_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return places that link to a disambiguation page instead of a place entity."""
    pages = Graph.read(spark, input_dir).disambiguation_pages()
    linked = skew_join(
        read_places(spark, input_dir), pages.toDF("link"), "link", "left_semi"
    )
    return linked.select("fid", "place_name", "country", "link")


def missing_ext_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose an external id for each place missing one, if its link passes the audit and has exactly one id."""
    places = read_places(spark, input_dir)
    graph = Graph.read(spark, input_dir)
    places_without_id = audit.triage_places(
        places.filter(ext_id().isin("", NO_EXT_ID)), graph
    ).filter("triage = ''")
    ids_by_link = graph.real_ext_ids().groupBy(expr("entity AS link"))
    unambiguous_ids = ids_by_link.agg(
        expr("min(ext_id) AS ext_id"), expr("count(*) AS n")
    ).filter("n = 1")
    return skew_join(places_without_id, unambiguous_ids, "link").select(
        "fid", "link", "ext_id"
    )


def coordinate_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose corrections for places far from their linked entity due to swapped or sign-flipped coordinates."""
    variants = {"": ("lon", "lat"), **COORDINATE_FAULTS}
    stack_args = ", ".join(
        f"{i}, '{fault}', {lon}, {lat}"
        for i, (fault, (lon, lat)) in enumerate(variants.items())
    )
    candidates = (
        read_places(spark, input_dir)
        .filter("link <> ''")
        .selectExpr(
            "fid",
            "link AS entity",
            f"stack({len(variants)}, {stack_args}) AS (turn, fault, lon, lat)",
        )
        .filter(is_valid_point())
        .selectExpr("*", "lon AS new_lon", "lat AS new_lat")
    )
    # `entity` is already a selective join key, so large cells are cheapest: a circle rarely overlaps more than one.
    matches = radius_join(
        candidates,
        Graph.read(spark, input_dir).points(),
        audit.SUSPICIOUS_KM,
        ["entity"],
        cell_km=500,
    )
    best_matches = first_row(matches, ["fid"], ["turn", "distance_km"])
    return best_matches.filter("turn > 0").select(
        "fid", "fault", "new_lon", "new_lat", "distance_km"
    )


def _linked_places(
    spark: SparkSession, input_dir: str, fields: Sequence[str]
) -> DataFrame:
    places = read_places(spark, input_dir).filter("link <> ''")
    return audit.with_link_profile(
        places, audit.build_link_profiles(places, Graph.read(spark, input_dir), fields)
    )
