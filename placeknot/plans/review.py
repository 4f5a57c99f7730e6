"""Jobs that select matches for manual review and process the reviewers' decisions."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, try_divide, xxhash64

from placeknot.matching import reviews
from placeknot.matching.deliveries import read_matches
from placeknot.matching.grading import score_band
from placeknot.matching.ranking import best_matches, ranked_matches
from placeknot.matching.reviews import KNOWN_EXCEPTIONS
from placeknot.matching.views import GOOD_MATCH_FILTER
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import run_concurrently
from placeknot.operators.ranking import first_row, top_k
from placeknot.sources.inputs import read_places, read_table
from placeknot.sources.outputs import Outputs
from placeknot.sources.review_list import accepted_lines, verdicts

log = logging.getLogger(__name__)

SCORE_THRESHOLDS = (30, 60, 75, 90, 120, 150)


def import_review_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the Markdown review list into the `accepted_links_csv` CSV file and the `accepted_links` table."""
    outputs = Outputs.at(spark, output_dir)
    accepted = outputs.csv(
        "accepted_links_csv",
        accepted_lines(read_table(spark, input_dir, "review_lines")),
    )
    imported = outputs.table("accepted_links", accepted.fillna(""))
    log.info(
        "Imported %d accepted links with the columns %s",
        imported.count(),
        ", ".join(imported.columns),
    )
    return imported.drop("ok")


def review_list_diffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exceptions: Sequence[int] = KNOWN_EXCEPTIONS,
) -> DataFrame:
    """Write review lines whose accepted entity differs from a plausible best match to `review_list_diffs`."""
    best = best_matches(read_matches(spark, input_dir))
    lines = read_table(spark, input_dir, "review_lines")
    diffs = reviews.differing_lines(best, lines, exceptions)
    result_cols = (
        "line_id",
        "fid",
        "reviewed_entity",
        "entity",
        "score",
        "distance_km",
    )
    detail_cols = (
        "place_name",
        "entity_label",
        "description",
        "entity_types",
        "page_en",
    )
    stored = Outputs.at(spark, output_dir).table(
        "review_list_diffs", diffs.select(*result_cols, *detail_cols)
    )
    return stored.select(*result_cols)


def apply_review_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `reviewed_places`, a copy of the gazetteer updated with the last accepted entity for each place.

    Lines that match no place on fid and current name are written to `unmatched_lines`.
    """
    places = read_places(spark, input_dir)
    decisions = materialize(
        reviews.placed_verdicts(places, read_table(spark, input_dir, "review_lines"))
    )
    reviewed = reviews.with_last_verdict(places, decisions)
    outputs = Outputs.at(spark, output_dir)
    run_concurrently(
        spark,
        partial(outputs.table, "reviewed_places", reviews.reviewed_layer(reviewed)),
        partial(
            outputs.table,
            "unmatched_lines",
            decisions.filter("fid IS NULL").drop("fid"),
        ),
    )
    links = reviewed.selectExpr(
        "*", "coalesce(link, '') AS old_link", "coalesce(entity, link, '') AS new_link"
    )
    return links.selectExpr(
        "fid", "old_link", "new_link", "line_id", "old_link <> new_link AS changed"
    )


def threshold_quality(
    spark: SparkSession, input_dir: str, thresholds: Sequence[int] = SCORE_THRESHOLDS
) -> DataFrame:
    """Measure precision and recall of the best matches against the reviewers' decisions at each score threshold."""
    lines = verdicts(read_table(spark, input_dir, "review_lines"))
    ground_truth = first_row(lines, ["fid_text"], [desc("line_id")]).selectExpr(
        "fid_text", "entity AS truth"
    )
    reviewed = reviews.keyed_like_lines(
        best_matches(read_matches(spark, input_dir))
    ).join(ground_truth, "fid_text")
    counts_sql = ", ".join(
        f"struct({threshold} AS threshold, count(*) AS n_reviewed, count_if(score > {threshold}) AS n_proposed, "
        f"count_if(score > {threshold} AND entity = truth) AS n_right)"
        for threshold in thresholds
    )
    return (
        reviewed.selectExpr(f"array({counts_sql}) AS counts")
        .selectExpr("inline(counts)")
        .withColumn("precision_rate", try_divide("n_right", "n_proposed"))
        .withColumn("recall_rate", try_divide("n_right", "n_reviewed"))
    )


def review_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """List good matches that need manual review due to a near tie or competing candidate, with the URLs to check."""
    ranked = ranked_matches(read_matches(spark, input_dir))
    return ranked.filter(
        f"{GOOD_MATCH_FILTER} AND (near_ties > 1 OR rival_entity IS NOT NULL)"
    ).select(
        "fid",
        "place_key",
        "near_ties",
        "top_scores",
        "link_address",
        "entity_address",
        "second_address",
        "third_address",
        "rival_address",
    )


def review_sample(
    spark: SparkSession, input_dir: str, per_band: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of `per_band` best matches per score band; deterministic per seed in any row order."""
    best = best_matches(read_matches(spark, input_dir))
    banded = materialize(best.select("fid", score_band().alias("score_band"), "entity"))
    sample = top_k(
        banded, ["score_band"], [xxhash64(lit(seed), "fid"), "fid"], per_band
    )
    stratum_sizes = banded.groupBy("score_band").agg(expr("count(*) AS stratum_size"))
    return sample.join(stratum_sizes, "score_band").select(
        *banded.columns, "stratum_size"
    )
