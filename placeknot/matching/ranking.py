"""Rank the candidates in a match table and select each feature's best match.

A feature may have any number of candidates. Every function first reduces them to a shortlist with a top-k, which Spark
applies before the shuffle; only the few remaining rows are then compared with each other.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    row_number,
    struct,
    xxhash64,
)

from placeknot.conventions import Conventions
from placeknot.functions.ids import entity_address
from placeknot.matching.grading import grade_columns
from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import materialize
from placeknot.operators.ranking import first_row, top_k

SHORTLIST_SIZE = 3
NEAR_TIE_RATIO = 0.8
SCORE_CUTOFF = -500


def best_first_order() -> list[Column]:
    """Return the sort order for a feature's candidates: score descending, then entity id."""
    return [desc("score"), length("entity"), col("entity")]


def best_candidate_agg(score_column: str, *columns: str) -> Column:
    """Aggregate a group to a struct of its best candidate's `entity`, score and the given columns."""
    return F.expr(
        f"min_by(struct({', '.join(['entity', score_column, *columns])}), struct(-{score_column}, length(entity), entity))"
    )


def best_matches(matches: DataFrame) -> DataFrame:
    """Return the top-ranked row for each feature."""
    return first_row(matches, ["fid"], best_first_order())


def top_candidates(matches: DataFrame) -> DataFrame:
    """Return the top three rows for each feature, with `candidate_rank` and `near_tie`."""
    shortlist = top_k(
        matches, ["fid"], best_first_order(), SHORTLIST_SIZE, "candidate_rank"
    )
    return shortlist.withColumn(
        "near_tie",
        col("score") >= NEAR_TIE_RATIO * F.max("score").over(_full_feature_window()),
    )


def graded_matches(matches: DataFrame) -> DataFrame:
    """Return each feature's best row with its grades and `top`, an array of its top three entities and scores."""
    return _with_grades(
        _best_with_shortlist(
            top_k(matches, ["fid"], best_first_order(), SHORTLIST_SIZE)
        )
    ).drop("shortlist")


def ranked_matches(matches: DataFrame, *, bulky: bool = False) -> DataFrame:
    """Build the ranked table: a flattened `graded_matches`, plus each feature's rival and the entity addresses.

    The rival is the best candidate that shares the feature's external id, when a different candidate ranks first.

    Only the best rows are shuffled with all columns; runners-up and rivals are ranked on four. This reads `matches`
    twice, so materialize it if it is expensive to compute. `fid` must not be null. With `bulky`, the best rows are
    selected during the scan, which costs an extra job but avoids sorting every row at full width.
    """
    flagged = matches.selectExpr(
        "fid", "entity", "score", "ext_id_status", "ext_id_status = 'EQ' AS same_ext_id"
    )
    shortlists = _best_with_shortlist(
        top_k(flagged, ["fid", "same_ext_id"], best_first_order(), SHORTLIST_SIZE),
        "ext_id_status",
    )
    if bulky:
        pair_hash = xxhash64("fid", "entity").alias("_pair")
        shortlists = materialize(shortlists.select("fid", "shortlist", pair_hash))
        matches = make_id_joiner(shortlists.select("_pair"), "_pair", "left_semi")(
            matches.select("*", pair_hash)
        ).drop("_pair")
    best = best_matches(matches).join(
        shortlists.select("fid", "shortlist").hint("merge"), "fid"
    )
    prefix = Conventions.of(matches.sparkSession).address_prefix
    entity_id_exprs = {
        "link": "link",
        "entity": "entity",
        "second": "get(top, 1).entity",
        "third": "get(top, 2).entity",
        "rival": "rival_entity",
    }
    return (
        _with_grades(best.select(*matches.columns, "shortlist"))
        .selectExpr(
            "*", "get(filter(shortlist, row -> row.ext_id_status = 'EQ'), 0) AS same_id"
        )
        .selectExpr(
            "*",
            "concat_ws('#', top.entity) AS top_entities",
            "concat_ws('#', CAST(try_cast(top.score AS ARRAY<DECIMAL(38, 2)>) AS ARRAY<STRING>)) AS top_scores",
            "same_id.entity AS same_ext_id_entity",
            "same_id.score AS same_ext_id_score",
            f"IF(same_id.entity <> entity AND same_id.score > {SCORE_CUTOFF}, same_id.entity, NULL) AS rival_entity",
        )
        .withColumns(
            {
                f"{name}_address": entity_address(expr, prefix)
                for name, expr in entity_id_exprs.items()
            }
        )
        .drop("shortlist", "top", "same_id")
    )


def _full_feature_window() -> WindowSpec:
    window = Window.partitionBy("fid").orderBy(*best_first_order())
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _best_with_shortlist(shortlist: DataFrame, *extra_columns: str) -> DataFrame:
    window = Window.partitionBy("fid").orderBy(*best_first_order())
    shortlist_array = collect_list(struct("entity", "score", *extra_columns)).over(
        _full_feature_window()
    )
    ranked = shortlist.withColumns(
        {"rank": row_number().over(window), "shortlist": shortlist_array}
    )
    return ranked.filter("rank = 1").drop("rank")


def _with_grades(best: DataFrame) -> DataFrame:
    return (
        best.selectExpr("*", f"slice(shortlist, 1, {SHORTLIST_SIZE}) AS top")
        .selectExpr(
            "*",
            "size(top) AS n_top",
            f"size(filter(top, row -> row.score >= {NEAR_TIE_RATIO}D * score)) AS near_ties",
            "array_contains(top.entity, coalesce(link, '')) AS in_top_three",
        )
        .withColumns(grade_columns())
    )
