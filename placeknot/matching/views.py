"""Named filters and views that editors use to review the best matches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeknot.functions.text import fold, or_empty
from placeknot.matching.grading import GOOD_SCORE, PROBLEM_SCORE

GOOD_MATCH_FILTER = f"score > {GOOD_SCORE}"
VALIDATED_FILTER = f"{GOOD_MATCH_FILTER} AND link_status = 'EQ'"
LINK_CONFLICT_FILTER = f"{GOOD_MATCH_FILTER} AND link_status = 'NE'"
EXT_ID_CONFLICT_FILTER = f"{GOOD_MATCH_FILTER} AND ext_id_status = 'NE'"
NEW_LINK_FILTER = f"{GOOD_MATCH_FILTER} AND link_status = 'Na' AND near_ties = 1 AND rival_entity IS NULL"

MIN_PROBLEMS = 3

RANKED_VIEWS = {
    "all_matches": "true",
    "f1_ok": "match_status = 'F1_OK'",
    "f2_good": "match_status = 'F2_GOOD'",
    "f3_medium": "match_status = 'F3_MEDIUM'",
    "link_diffs": f"{LINK_CONFLICT_FILTER} AND NOT in_top_three",
    "close_diffs": f"{LINK_CONFLICT_FILTER} AND in_top_three",
    "new_links": NEW_LINK_FILTER,
    "validated": VALIDATED_FILTER,
    "not_validated": f"NOT ({VALIDATED_FILTER})",
    "ext_id_diffs": EXT_ID_CONFLICT_FILTER,
}


def accent_differences(best_matches: DataFrame) -> DataFrame:
    """Return the validated matches whose names differ only in accents."""
    lowercase_differs = expr(
        "lower(coalesce(place_name, '')) <> lower(coalesce(entity_label, ''))"
    )
    folded_equal = fold("coalesce(place_name, '')") == fold(
        "coalesce(entity_label, '')"
    )
    return best_matches.filter(VALIDATED_FILTER).filter(
        lowercase_differs & folded_equal
    )


def problem_counts(best_matches: DataFrame) -> DataFrame:
    """Count features with no plausible match per country as `n`, keeping countries with at least MIN_PROBLEMS."""
    problems = best_matches.filter(f"score < {PROBLEM_SCORE}").groupBy(
        or_empty("country")
    )
    return problems.agg(expr("count(*) AS n")).filter(f"n >= {MIN_PROBLEMS}")


def ranked_views(ranked: DataFrame) -> dict[str, DataFrame]:
    """Return the views of a ranked table, keyed by name."""
    views = {name: ranked.filter(condition) for name, condition in RANKED_VIEWS.items()}
    return {**views, "name_diffs": accent_differences(ranked)}


def publish(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in the current session."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
