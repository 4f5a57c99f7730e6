"""Grade and band columns for reporting each feature's best match."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

GOOD_SCORE = 75
PROBLEM_SCORE = 30

# Lower bounds of score bands S0 to S4, and upper bounds of the distance bands in km.
SCORE_BAND_FLOORS = (150, 120, 90, 60, 30)
DISTANCE_BAND_LIMITS = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)


def match_status() -> Column:
    """Return the match's confidence grade. A match without an English page is graded F4_MAYBE at best."""
    return expr(f"""
        CASE WHEN score <= {GOOD_SCORE} THEN 'F9_BAD'
             WHEN coalesce(page_en, '') = '' THEN 'F4_MAYBE'
             WHEN score > 120 AND distance_km < 20 AND near_ties = 1 THEN 'F1_OK'
             WHEN score > 90 AND distance_km < 50 THEN 'F2_GOOD'
             ELSE 'F3_MEDIUM'
        END""")


def score_band() -> Column:
    """Return the score band, from S0 (highest) to S5 (lowest)."""
    when_clauses = " ".join(
        f"WHEN score >= {floor} THEN 'S{index}'"
        for index, floor in enumerate(SCORE_BAND_FLOORS)
    )
    return expr(f"CASE {when_clauses} ELSE 'S{len(SCORE_BAND_FLOORS)}' END")


def distance_band() -> Column:
    """Return the distance band, D00-05 to D100- with inclusive upper bounds, or DX for -1 (unknown) and below."""
    bounds = zip((0, *DISTANCE_BAND_LIMITS), DISTANCE_BAND_LIMITS)
    when_clauses = " ".join(
        f"WHEN distance_km <= {upper} THEN 'D{lower:02}-{upper:02}'"
        for lower, upper in bounds
    )
    return expr(
        f"CASE WHEN distance_km <= -1 THEN 'DX' {when_clauses} ELSE 'D{DISTANCE_BAND_LIMITS[-1]}-' END"
    )


def grade_columns() -> dict[str, Column]:
    """Return all grade and band columns for a best match, keyed by name. Requires a `near_ties` column."""
    return {
        "match_status": match_status(),
        "has_link": expr("IF(link <> '', 'NE0Y', 'NE1N')"),
        "score_band": score_band(),
        "tie_band": expr("IF(near_ties = 0, 'CN', concat('C', near_ties))"),
        "distance_band": distance_band(),
    }
