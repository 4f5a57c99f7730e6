"""Compute the additive match score for a place and a candidate entity.

The functions take pairs that already have both sides' columns and normalized text, so the same rules apply to
candidates from the graph tables and from stored service responses.
"""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import levenshtein

from placeknot.functions import similarity
from placeknot.functions.ids import NO_EXT_ID, id_sort_key
from placeknot.functions.text import TextNormalizer, fold

# Columns to add in stages, where each stage may reference earlier ones. Columns prefixed with _ are temporary.
Comparison = list[dict[str, Column]]

SCORE_DECIMALS = 9
SIMILARITY_FEATURES = ("edit_distance", "ratio", "jaro", "jaro_winkler")

# Profile fields required by the name and evidence components of the score.
NAME_FIELDS = ("entity_label", "name_ru")
EVIDENCE_FIELDS = (
    "countries",
    "has_ext_id",
    "has_population",
    "has_sister_city",
    "page_en",
    "page_es",
    "page_ru",
    "page_zh",
    "page_ceb",
)

# Text to normalize for comparison: (place or entity column, output column, expression to normalize).
_SPELLINGS = (
    ("place_name", "folded_name", "coalesce(place_name, '')"),
    *(
        (name, f"_{name}", f"coalesce({name}, '')")
        for name in ("ls_name", "name_alt", "country", "province")
    ),
    ("entity_label", "folded_label", "entity_label"),
    ("name_ru", "_name_ru", "IF(entity_label = entity, name_ru, NULL)"),
    ("countries", "_countries", "countries"),
)

# Name match rules in priority order: (status, condition, points).
NAME_MATCH_RULES = (
    ("R01", "coalesce(place_name, '') = entity_label", 100),
    ("R12", "lower(coalesce(place_name, '')) = lower(entity_label)", 99),
    ("R13", "folded_name = folded_label", 90),
    ("R31", "_ls_name = folded_label", 60),
    ("R32", "_name_alt = folded_label", 60),
    ("R41", "best_similarity = 1", 50),
    ("R42", "best_similarity >= 0.9D", 40),
    ("R43", "best_similarity >= 0.8D", 30),
)

# Score terms. Each becomes a column of the scored pairs.
NAME_TERMS = {
    "status_points": f"CASE name_status {' '.join(f'WHEN {s!r} THEN {p}' for s, _, p in NAME_MATCH_RULES)} ELSE 0 END",
    "similarity_points": "10 * best_similarity",
    "alias_points": "IF(in_aliases, 58, 0) + IF(is_alias, 72, 0)",
}
EVIDENCE_TERMS = {
    "country_points": "20 * (country_similarity - 1)",
    # An entity whose only page is bot-generated is nearly always a duplicate of a better one.
    "page_points": """
        IF(page_en <> '', 40, -120 + CASE WHEN page_es <> '' THEN 100
                                          WHEN page_ru <> '' THEN 80
                                          WHEN page_zh <> '' THEN 60
                                          WHEN page_ceb <> '' THEN -1000
                                          ELSE 0 END)""",
    "prominence_points": "IF(has_population, 8, 0) + IF(has_sister_city, 15, 0)",
    "distance_points": """
        CASE WHEN distance_km < 5 THEN 10
             WHEN distance_km < 10 THEN 5
             WHEN distance_km <= 15 THEN 0
             WHEN distance_km <= 30 THEN -5
             WHEN distance_km <= 60 THEN -15
             ELSE -30 END""",
    "ext_id_points": "IF(ext_id_status = 'EQ', 40, 0)",
    # When two entities describe the same place, the older one (smaller id) tends to be better maintained.
    "link_points": "CASE link_status WHEN 'EQ' THEN 15 WHEN 'NE' THEN IF(_older_than_link, 3, -3) ELSE 0 END",
}


def link_status() -> Column:
    """Compare the candidate with the place's current link: EQ, NE, or Na for an unlinked place."""
    return F.expr(
        "CASE WHEN coalesce(link, '') = '' THEN 'Na' WHEN link = entity THEN 'EQ' ELSE 'NE' END"
    )


def ext_id_status(
    ids_match: str = "same_ext_id", entity_has_id: str = "has_ext_id"
) -> Column:
    """Compare the external ids: EQ, NE, or Na if either side has none."""
    both_have_id = f"ext_id NOT IN ('', '{NO_EXT_ID}') AND {entity_has_id}"
    return F.expr(
        f"CASE WHEN {ids_match} THEN 'EQ' WHEN {both_have_id} THEN 'NE' ELSE 'Na' END"
    )


def round_score(expr: str) -> Column:
    """Round to SCORE_DECIMALS so equal scores tie. Avoids Spark's `round`, which converts each double to a string."""
    return F.expr(
        f"sign({expr}) * floor(abs({expr}) * 1e{SCORE_DECIMALS} + 0.5D) / 1e{SCORE_DECIMALS}"
    )


def apply_comparisons(pairs: DataFrame, *comparisons: Comparison) -> DataFrame:
    """Add the columns of several comparisons, stage by stage, so that the pairs are serialized to Python only once."""
    for stage in zip_longest(*comparisons, fillvalue={}):
        pairs = pairs.withColumns(
            {name: column for columns in stage for name, column in columns.items()}
        )
    return pairs.drop(*(column for column in pairs.columns if column.startswith("_")))


def with_spellings(df: DataFrame, normalizer: TextNormalizer = fold) -> DataFrame:
    """Add normalized versions of the compared text columns in `df`. Call before joining to normalize each row once."""
    return df.withColumns(
        {
            name: normalizer(expr)
            for column, name, expr in _SPELLINGS
            if column in df.columns
        }
    )


def similarity_features() -> Comparison:
    """Build the SIMILARITY_FEATURES between the place name and the entity label."""
    metrics = (
        levenshtein,
        similarity.subsequence_ratio,
        similarity.jaro,
        similarity.jaro_winkler,
    )
    features = {
        name: metric("folded_name", "folded_label")
        for name, metric in zip(SIMILARITY_FEATURES, metrics)
    }
    return [features]


def names(best_only: bool = False) -> Comparison:
    """Build `best_similarity`, `name_status` and `name_points`. Requires NAME_FIELDS, `is_alias` and `in_aliases`.

    With `best_only`, all name variants are compared in one call, which is cheaper but omits the `jaro_winkler` column.
    """
    name_variants = {
        "jaro_winkler": "folded_name",
        "_by_ls_name": "nullif(_ls_name, folded_name)",
        "_by_name_alt": "_name_alt",
        "_with_country": "concat(folded_name, ',', _country)",
        "_with_province": "concat(folded_name, ',', _province)",
    }
    if best_only:
        name_variants = {"_by_any_text": [*name_variants.values()]}
    similarity_args = {
        name: (variant, "folded_label") for name, variant in name_variants.items()
    }
    similarity_args["ru_similarity"] = (
        ["folded_name"] if best_only else "folded_name",
        "_name_ru",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'" for status, condition, _ in NAME_MATCH_RULES
    )
    return [
        {
            name: similarity.jaro_winkler(*args)
            for name, args in similarity_args.items()
        },
        {"best_similarity": round_score(f"greatest({', '.join(similarity_args)})")},
        {"name_status": F.expr(f"CASE {when_clauses} ELSE '' END")},
        *_sum_terms(NAME_TERMS, "name_points"),
    ]


def evidence_features() -> Comparison:
    """Build `ext_id_status`, `link_status` and `evidence_points`. Requires EVIDENCE_FIELDS and `same_ext_id`."""
    return [
        {
            "country_similarity": similarity.jaro_winkler(
                "_country", "_countries", repetitive=True
            )
        },
        {"_older_than_link": id_sort_key("entity") < id_sort_key("link")},
        {"ext_id_status": ext_id_status(), "link_status": link_status()},
        *_sum_terms(EVIDENCE_TERMS, "evidence_points"),
    ]


def with_score(pairs: DataFrame) -> DataFrame:
    """Apply all comparisons and add the sum of their points as `score`."""
    compared = apply_comparisons(
        pairs, names(), evidence_features(), similarity_features()
    )
    return compared.withColumn("score", round_score("name_points + evidence_points"))


def _sum_terms(terms: dict[str, str], total_column: str) -> Comparison:
    return [
        {name: F.expr(f"DOUBLE({expr})") for name, expr in terms.items()},
        {total_column: F.expr(" + ".join(terms))},
    ]
