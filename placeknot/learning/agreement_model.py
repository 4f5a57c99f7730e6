"""Unsupervised match probabilities from a Fellegi-Sunter model fitted by expectation maximisation (EM).

The model represents each pair only by its pattern of agreement levels. Spark counts the pairs per pattern, and
fitting needs only these counts, of which there are fewer than 2,000 regardless of the data size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from placeknot.operators.lineage import materialize_columnar
from placeknot.sources.literals import literal_table

# The conditions of each comparison, ordered from weakest to strongest agreement. Level 0 means none is met.
COMPARISONS = {
    "name_level": (
        *(f"best_similarity >= {threshold}" for threshold in (0.8, 0.9, 0.95)),
        "status_points >= 50 OR in_aliases",
        "status_points >= 90",
    ),
    "distance_level": tuple(f"nearest_km <= {km}" for km in (25, 12, 6, 3, 1.5, 0.75)),
    "ext_id_level": ("ext_id_status = 'Na'", "ext_id_status = 'EQ'"),
    "country_level": ("country_similarity >= 0.9",),
    "page_level": ("concat(page_es, page_ru, page_zh) <> ''", "page_en <> ''"),
    "population_level": ("has_population",),
}

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_SMOOTHING = 0.5


def with_match_probability(comparison_pairs: DataFrame) -> DataFrame:
    """Return each pair with its agreement levels, `match_weight` in bits and match `probability`."""
    level_exprs = (
        f"CASE {' '.join(f'WHEN {cond} THEN {level}' for level, cond in reversed(list(enumerate(conditions, 1))))} "
        f"ELSE 0 END AS {name}"
        for name, conditions in COMPARISONS.items()
    )
    level_cols = list(COMPARISONS)
    pairs = materialize_columnar(
        comparison_pairs.selectExpr("fid", "entity", *level_exprs)
    )
    pattern_counts = np.array(
        sorted(pairs.groupBy(level_cols).count().collect()), np.int64
    ).reshape(-1, len(level_cols) + 1)
    patterns = pattern_counts[:, :-1]
    weights, probabilities = fit_mixture(patterns, pattern_counts[:, -1])
    rows = [
        (*pattern, *estimates)
        for pattern, estimates in zip(patterns.tolist(), zip(weights, probabilities))
    ]
    schema = ", ".join(
        [
            *(f"{name} INT" for name in level_cols),
            "match_weight DOUBLE",
            "probability DOUBLE",
        ]
    )
    scored_pairs = pairs.join(
        broadcast(literal_table(pairs.sparkSession, rows, schema)), level_cols
    )
    return scored_pairs.select(*pairs.columns, "match_weight", "probability")


def fit_mixture(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a mixture of matches and non-matches, and return the match weight and probability of each pattern.

    Initialising with higher match probabilities for stronger agreement determines which class represents matches.
    """
    max_levels = np.array([len(conditions) for conditions in COMPARISONS.values()])

    def log_likelihood(class_counts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(patterns))
        for levels, max_level in zip(patterns.T, max_levels):
            frequencies = np.bincount(levels, class_counts, max_level + 1) + _SMOOTHING
            total += np.log2(frequencies / frequencies.sum())[levels]
        return total

    probabilities = (patterns / max_levels).mean(axis=1) * (
        patterns[:, 0] / max_levels[0]
    )
    for _ in range(_MAX_ITERATIONS):
        matches = counts * probabilities
        non_matches = counts - matches
        weights = log_likelihood(matches) - log_likelihood(non_matches)
        odds = (
            2**weights * (matches.sum() + _SMOOTHING) / (non_matches.sum() + _SMOOTHING)
        )
        prev_probabilities = probabilities
        probabilities = odds / (1 + odds)
        if np.allclose(prev_probabilities, probabilities, rtol=0, atol=_TOLERANCE):
            break
    return weights, probabilities
