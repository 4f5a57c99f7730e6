"""Phonetic candidate search: match place names to entity labels across the whole graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from placeknot.functions.ids import id_sort_key
from placeknot.functions.phonetic import match_rating_code
from placeknot.functions.text import fold
from placeknot.graph.model import Graph
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import run_concurrently
from placeknot.operators.ranking import top_k
from placeknot.operators.sound_index import most_similar_codes


def encode_place_names(places: DataFrame) -> DataFrame:
    """Add `place_code`, the match-rating code of each place's name."""
    return _with_phonetic_code(places, "place_name", "place_code")


def encode_entity_labels(graph: Graph) -> DataFrame:
    """Return each `entity` that has valid coordinates and an English label, with the label's code as `entity_code`."""
    labels = skew_join(graph.labels(), graph.located_entities(), "entity", "left_semi")
    return _with_phonetic_code(labels, "label", "entity_code").drop("label")


def find_phonetic_candidates(
    places: DataFrame, entities: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` encoded entities for each encoded place, with their similarity `rating`.

    The search runs on distinct codes, with each entity code representing its first k entities in id order. A name
    shared by many places or entities is therefore queried and indexed only once.
    """
    # Each code expands into many index rows, so repartition across all cores even when there are few codes.
    num_partitions = places.sparkSession.sparkContext.defaultParallelism
    query_codes, top_entities = run_concurrently(
        places.sparkSession,
        lambda: materialize(
            places.select("place_code").distinct().repartition(num_partitions)
        ),
        lambda: materialize(
            top_k(entities, ["entity_code"], [id_sort_key()], k).repartition(
                num_partitions
            )
        ),
    )
    code_pairs = most_similar_codes(
        query_codes, top_entities.filter("rank = 1").select("entity_code"), k
    )
    candidates = skew_join(
        code_pairs.toDF("place_code", "entity_code", "rating"),
        top_entities.drop("rank"),
        "entity_code",
    )
    return skew_join(
        places,
        top_k(candidates, ["place_code"], [desc("rating"), id_sort_key()], k).drop(
            "rank"
        ),
        "place_code",
    )


def _with_phonetic_code(df: DataFrame, name_col: str, code_col: str) -> DataFrame:
    return df.withColumn(code_col, fold(name_col)).withColumn(
        code_col, match_rating_code(code_col)
    )
