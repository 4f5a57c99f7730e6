"""Jobs that compare the best matches with the existing links and propose changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, length

from placeknot.functions.text import or_empty
from placeknot.graph.model import Graph
from placeknot.matching import audit, views
from placeknot.matching.deliveries import read_matches
from placeknot.matching.ranking import best_matches, graded_matches, ranked_matches
from placeknot.operators.assignment import greedy_assignment
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.sources.keyed_table import KeyedTable
from placeknot.sources.outputs import Outputs

_STARTING_LINKS, _PROPOSED_LINKS = 0, 1


def link_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether the best match confirms each feature's link; publish the `validated` and `not_validated` views."""
    best = best_matches(read_matches(spark, input_dir))
    flagged = best.select(
        "fid",
        or_empty("link"),
        "entity",
        "score",
        expr(f"{views.VALIDATED_FILTER} AS validated"),
    )
    views.publish(
        {
            "validated": flagged.filter("validated"),
            "not_validated": flagged.filter("NOT validated"),
        }
    )
    return flagged


def link_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List good matches that conflict with the existing link, flagging links that rank in the top three."""
    graded = graded_matches(read_matches(spark, input_dir))
    return graded.filter(views.LINK_CONFLICT_FILTER).select(
        "fid", "link", "entity", "score", "in_top_three"
    )


def new_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose links for unlinked features that have an unambiguous best match."""
    ranked = ranked_matches(read_matches(spark, input_dir))
    return ranked.filter(views.NEW_LINK_FILTER).select(
        "fid", "entity", "score", "distance_km"
    )


def validated_name_diffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List validated links whose names differ only in accents, so that the gazetteer's spelling can be corrected."""
    name_diffs = views.accent_differences(_good_matches(spark, input_dir))
    return name_diffs.select(
        "fid",
        *map(or_empty, ("country", "place_name", "entity_label", "entity", "page_en")),
    )


def ext_id_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List good matches where the entity's external IDs conflict with the feature's."""
    conflicts = _good_matches(spark, input_dir).filter(views.EXT_ID_CONFLICT_FILTER)
    return conflicts.select("fid", "entity", "ext_id", "entity_ext_ids", "score")


def disambiguation_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the best match, regardless of score, for each feature linked to a disambiguation page."""
    pages = Graph.read(spark, input_dir).disambiguation_pages().toDF("link")
    linked = best_matches(read_matches(spark, input_dir)).filter("link <> ''")
    return skew_join(linked, pages, "link", "left_semi").select(
        "fid", "link", "entity", "score"
    )


def link_update_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List good replacements for links that the audit flags for deletion, with the reason."""
    best = materialize(
        _good_matches(spark, input_dir).select("fid", "link", "entity", "score")
    )
    return audit.find_replacements(best, Graph.read(spark, input_dir))


def apply_link_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write existing links to the `links` table, upsert new and replacement links, and return each row's outcome."""
    ranked = ranked_matches(read_matches(spark, input_dir))
    best = materialize(
        ranked.selectExpr(
            "fid", "link", "entity", "score", f"{views.NEW_LINK_FILTER} AS is_new"
        )
    )
    proposed_links = best.filter("is_new").unionByName(
        audit.find_replacements(best, Graph.read(spark, input_dir)).drop("reason")
    )

    links_table = KeyedTable(
        Outputs.at(spark, output_dir), "links", "fid BIGINT, link STRING", ["fid"]
    )
    existing_links = best.filter("link <> ''").select("fid", "link")
    links_table.upsert(existing_links, _STARTING_LINKS)
    links_table.upsert(
        proposed_links.selectExpr("fid", "entity AS link"), _PROPOSED_LINKS
    )

    joined = existing_links.toDF("fid", "old_link").join(
        links_table.read().toDF("fid", "new_link"), "fid", "right"
    )
    outcome_sql = "CASE WHEN old_link IS NULL THEN 'inserted' WHEN old_link <> new_link THEN 'updated' ELSE 'kept' END"
    return joined.selectExpr("*", f"{outcome_sql} AS outcome")


def contested_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entities that are a good best match for multiple features, with the top-scoring feature for each."""
    return (
        _good_matches(spark, input_dir)
        .groupBy("entity")
        .agg(
            expr("count(*) AS n_features"),
            expr("min_by(fid, struct(-score, fid)) AS top_fid"),
            expr("max(score) AS top_score"),
            expr("count_if(link = entity) AS n_linked"),
        )
        .filter("n_features > 1")
    )


def one_to_one_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Greedily assign entities one-to-one by descending score; a feature tries its next candidate if one is taken."""
    candidates = materialize(
        read_matches(spark, input_dir)
        .filter(views.GOOD_MATCH_FILTER)
        .select("fid", "entity", "score")
    )
    assigned = greedy_assignment(
        candidates, "fid", "entity", [desc("score"), "fid", length("entity"), "entity"]
    )
    best = best_matches(candidates).selectExpr("fid", "entity AS favourite")
    return assigned.join(best, "fid").selectExpr(
        "fid", "entity", "score", "entity = favourite AS is_first_choice"
    )


def _good_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best matches that pass `GOOD_MATCH_FILTER`, filtering before ranking to reduce the shuffle."""
    return best_matches(read_matches(spark, input_dir).filter(views.GOOD_MATCH_FILTER))
