"""Jobs that compare the names and other attributes of places and entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, translate

from placeknot.functions import phonetic, similarity
from placeknot.functions.evaluation import evaluate_once
from placeknot.functions.ids import min_entity_id
from placeknot.functions.text import fold
from placeknot.graph.model import Graph
from placeknot.matching import scoring
from placeknot.matching.by_sound import encode_entity_labels, encode_place_names
from placeknot.matching.lookups import alias_lookup, ext_id_lookup
from placeknot.matching.nearby import (
    build_nearby_pairs,
    nearby_pairs,
    join_nearby_profiles,
    with_place_and_profile,
)
from placeknot.operators.fuzzy import trigram_similarity_join, edit_distance_join
from placeknot.operators.joins import salted_join, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import ensure_min_parallelism
from placeknot.operators.ranking import first_row
from placeknot.operators.romanize import (
    has_non_latin_letter,
    romanized,
    romanizer,
    skeleton,
    sounds,
)
from placeknot.sources.inputs import read_places, read_table


def fold_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the mapping from terms to the accent-folded spellings used in all name comparisons."""
    names = (
        read_places(spark, input_dir)
        .filter("place_name <> ''")
        .selectExpr("place_name AS term")
    )
    terms = names.union(
        Graph.read(spark, input_dir).terms(["label", "alt"]).select("term")
    )
    return terms.distinct().withColumn("folded", fold("term"))


def name_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute edit distance, subsequence ratio, Jaro and Jaro-Winkler for each place-entity pair within 50 km."""
    compared = scoring.apply_comparisons(
        _name_pairs(spark, input_dir), scoring.similarity_features()
    )
    return compared.select("fid", "entity", *scoring.SIMILARITY_FEATURES)


def typo_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Damerau-Levenshtein and Hamming distances between the names of each place-entity pair within 50 km."""
    name_cols = "folded_name", "folded_label"
    distances = {
        "damerau": similarity.damerau(*name_cols),
        "hamming": similarity.hamming(*name_cols),
    }
    return scoring.apply_comparisons(_name_pairs(spark, input_dir), [distances]).select(
        "fid", "entity", *distances
    )


def phonetic_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entities within 50 km whose English label phonetically matches the place name."""
    places = read_places(spark, input_dir)
    graph = Graph.read(spark, input_dir)
    pairs = join_nearby_profiles(
        encode_place_names(places), graph.points(), encode_entity_labels(graph)
    )
    code_cols = "place_code", "entity_code"
    rated = pairs.select(
        "fid",
        "entity",
        *code_cols,
        evaluate_once(phonetic.match_rating(*code_cols)).alias("rating"),
    )
    return rated.filter(col("rating") >= phonetic.minimum_rating(*code_cols))


def name_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the name component of the match score for each place-entity pair within 50 km."""
    graph = Graph.read(spark, input_dir)
    pairs = build_nearby_pairs(
        read_places(spark, input_dir),
        graph,
        scoring.NAME_FIELDS,
        [alias_lookup(graph.aliases())],
        distances=False,
    )
    scored = scoring.apply_comparisons(pairs, scoring.names(best_only=True))
    return scored.selectExpr(
        "fid",
        "entity",
        "best_similarity",
        "name_status",
        "in_aliases",
        "name_points AS points",
    )


def romanized_name_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute `name_points` on romanized text so that names in non-Latin scripts can also score.

    `ru_similarity` compares the place name with the Russian label when the entity has no English label.
    """
    places = read_places(spark, input_dir)
    graph = Graph.read(spark, input_dir)
    romanize = romanizer(read_table(spark, input_dir, "spellings"))
    pairs = build_nearby_pairs(
        places,
        graph,
        scoring.NAME_FIELDS,
        [alias_lookup(graph.aliases(), romanize)],
        romanize,
        distances=False,
    )
    scored = scoring.apply_comparisons(pairs, scoring.names(best_only=True))
    return scored.withColumn(
        "ru_similarity", scoring.round_score("ru_similarity")
    ).selectExpr(
        "fid",
        "entity",
        "ru_similarity",
        "best_similarity",
        "name_status",
        "in_aliases",
        "name_points AS points",
    )


def evidence_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the evidence component of the match score (country, pages, distance, IDs) for each pair within 50 km."""
    places = read_places(spark, input_dir)
    graph = Graph.read(spark, input_dir)
    pairs = build_nearby_pairs(
        places, graph, scoring.EVIDENCE_FIELDS, [ext_id_lookup(graph.ext_ids())]
    )
    points = scoring.round_score("evidence_points").alias("points")
    return scoring.apply_comparisons(pairs, scoring.evidence_features()).select(
        "fid", "entity", "ext_id_status", "link_status", points
    )


def closest_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each place to a located entity by smallest edit distance (max 2), for wrong or missing coordinates."""
    graph = Graph.read(spark, input_dir)
    places = (
        read_places(spark, input_dir)
        .filter("place_name <> ''")
        .selectExpr("fid", "lower(place_name) AS name")
    )
    labels = materialize(
        skew_join(graph.labels(), graph.located_entities(), "entity", "left_semi")
        .groupBy(expr("lower(label) AS label"))
        .agg(expr("count(*) AS n_entities"), min_entity_id().alias("entity"))
    )
    # Most names match a label exactly. No closer match is possible, so they can skip the fuzzy join.
    exact_matches = labels.selectExpr(
        "label AS name", "0 AS edit_distance", "n_entities", "entity"
    )
    unmatched = materialize(
        places.select("name").distinct().join(exact_matches, "name", "left_anti")
    )
    fuzzy_matches = (
        skew_join(
            edit_distance_join(
                ensure_min_parallelism(unmatched),
                ensure_min_parallelism(labels.select("label")),
            ),
            labels,
            "label",
        )
        .groupBy("name", "edit_distance")
        .agg(expr("sum(n_entities) AS n_entities"), min_entity_id().alias("entity"))
    )
    closest_matches = exact_matches.unionByName(
        first_row(fuzzy_matches, ["name"], ["edit_distance"])
    )
    return skew_join(places, closest_matches, "name").drop("name")


def similar_name_pairs(
    spark: SparkSession, input_dir: str, min_jaccard: float = 0.7, band_size: int = 4
) -> DataFrame:
    """Join place names to labels and aliases in any language by trigram similarity, ignoring coordinates."""
    names = (
        read_places(spark, input_dir)
        .selectExpr("lower(place_name) AS place_term")
        .distinct()
    )
    terms = (
        Graph.read(spark, input_dir)
        .terms(["label", "alt"])
        .selectExpr("lower(term) AS graph_term")
        .distinct()
    )
    return trigram_similarity_join(
        ensure_min_parallelism(materialize(names)), terms, min_jaccard, band_size
    )


def transliterated_matches(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Match places to entities within 50 km that have no Latin-script label by comparing romanized names.

    Returns one row per pair, with the entity's most similar label. `similarity` is the subsequence ratio of the two
    spellings after normalizing differences between romanization systems.
    """
    places = read_places(spark, input_dir)
    graph = Graph.read(spark, input_dir)
    labels = graph.terms(["label"]).select("entity", "lang", col("term").alias("label"))
    is_non_latin = has_non_latin_letter("label")
    latin_entities = labels.filter(~is_non_latin).select("entity").distinct()
    non_latin = materialize(
        skew_join(
            labels.filter(is_non_latin), latin_entities, "entity", "left_anti"
        ).distinct()
    )
    romanized_labels = non_latin.withColumn("romanized", romanized(non_latin, "label"))

    points = materialize(
        skew_join(
            graph.points(), non_latin.select("entity").distinct(), "entity", "left_semi"
        )
    )
    pairs = with_place_and_profile(
        nearby_pairs(places, points),
        places.withColumn("folded_name", fold("place_name")).withColumn(
            "name_skeleton", skeleton("folded_name")
        ),
        romanized_labels.withColumn("label_skeleton", skeleton("romanized")),
    )
    scored = pairs.withColumn(
        "similarity", similarity.subsequence_ratio("name_skeleton", "label_skeleton")
    )
    matches = scored.filter(col("similarity") >= min_similarity)
    best = first_row(matches, ["fid", "entity"], [desc("similarity"), "lang", "label"])
    return best.select(
        "fid",
        "entity",
        "place_name",
        "lang",
        "label",
        "romanized",
        "similarity",
        "distance_km",
    )


def sound_alike_labels(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Match places to entities within 50 km that have a phonetically similar name in `script_labels`.

    These names are phonetic transcriptions in other scripts, romanized using `spellings`. Syllabic scripts add
    vowels, so `similarity` is the mean of two subsequence ratios: one on the full phonetic form and one on consonants
    only. Returns one row per pair, with the entity's most similar term. Names without consonants never match.
    """
    romanize = romanizer(read_table(spark, input_dir, "spellings"))

    def add_phonetics(df: DataFrame, text_col: str, side: str) -> DataFrame:
        encoded = df.withColumn(f"{side}_latin", romanize(text_col)).withColumn(
            f"{side}_sounds", sounds(f"{side}_latin")
        )
        return materialize(
            encoded.withColumn(
                f"{side}_consonants", translate(f"{side}_sounds", "aeiouh", "")
            )
        )

    places = add_phonetics(
        read_places(spark, input_dir).select("fid", "place_name", "lon", "lat"),
        "place_name",
        "name",
    )
    terms = add_phonetics(
        read_table(spark, input_dir, "script_labels").filter("term <> ''").distinct(),
        "term",
        "term",
    )
    points = skew_join(
        Graph.read(spark, input_dir).points(),
        terms.select("entity").distinct(),
        "entity",
        "left_semi",
    )
    nearby = nearby_pairs(places.filter("name_consonants <> ''"), materialize(points))
    pairs = salted_join(
        materialize(skew_join(nearby, places, "fid")), terms, ["entity"]
    )

    ratios = [
        similarity.subsequence_ratio(f"name_{suffix}", f"term_{suffix}")
        for suffix in ("sounds", "consonants")
    ]
    matches = pairs.withColumn("similarity", sum(ratios) / len(ratios)).filter(
        col("similarity") >= min_similarity
    )
    best = first_row(matches, ["fid", "entity"], [desc("similarity"), "lang", "term"])
    return best.select(
        "fid",
        "entity",
        "place_name",
        "lang",
        "term",
        "term_latin",
        "similarity",
        "distance_km",
    )


def _name_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_nearby_pairs(
        read_places(spark, input_dir), Graph.read(spark, input_dir), ["entity_label"]
    )
