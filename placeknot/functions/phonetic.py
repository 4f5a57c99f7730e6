"""Phonetic name matching with the match rating approach (Moore et al., 1977)."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from placeknot.functions.similarity import count_unmatched_letters

MAX_CODE_LENGTH = 6
# Codes whose lengths differ by more than this are not comparable.
MAX_LENGTH_DIFFERENCE = 2
# Maps an upper bound on the combined length of two codes to the minimum rating for a match.
MINIMUM_RATINGS = {4: 5, 7: 4, 11: 3, 12: 2}


def match_rating_code(folded_name: str) -> Column:
    """Encode an accent-folded name as at most six letters, without doubled letters or non-leading vowels."""
    letters = f"regexp_replace({folded_name}, '[^A-Za-z]', '')"
    uppercased = (
        f"translate({letters}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    deduplicated = rf"regexp_replace({uppercased}, r'(.)(?=\1)', '')"
    consonants = f"regexp_replace({deduplicated}, '(?<=.)[AEIOU]', '')"
    return expr(f"regexp_replace({consonants}, '^(...).+(...)$', '$1$2')")


def match_rating(code: str, other_code: str) -> Column:
    """Return six minus the number of letters still unmatched after comparing from the left, then from the right."""
    both_not_null = expr(f"{code} IS NOT NULL AND {other_code} IS NOT NULL")
    return when(
        both_not_null, MAX_CODE_LENGTH - count_unmatched_letters(code, other_code)
    )


def minimum_rating(code: str, other_code: str) -> Column:
    """Return the minimum rating for two codes to match, or null if they are not comparable."""
    length_sum = f"length({code}) + length({other_code})"
    length_diff = f"abs(length({code}) - length({other_code}))"
    cases = " ".join(
        f"WHEN {length_sum} <= {max_sum} THEN {rating}"
        for max_sum, rating in MINIMUM_RATINGS.items()
    )
    return expr(
        f"CASE WHEN '' IN ({code}, {other_code}) OR {length_diff} > {MAX_LENGTH_DIFFERENCE} THEN NULL {cases} END"
    )
