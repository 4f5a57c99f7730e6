"""Spatial joins that pair each place with its nearby entities."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from placeknot.functions.geo import is_valid_point
from placeknot.functions.ids import ext_id
from placeknot.functions.text import TextNormalizer, fold
from placeknot.graph.model import Graph
from placeknot.graph.profiles import profile_entities
from placeknot.matching.index import frequent_entities
from placeknot.matching.lookups import (
    LOOKUP_COLUMNS,
    ListLookup,
    with_lookup_results,
    with_lookup_lists,
    with_lookups,
    with_lookup_keys,
)
from placeknot.matching.scoring import with_spellings
from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.radius import (
    owner_join,
    radius_join,
    prefilter_by_radius,
    with_sibling_points,
)

NEARBY_KM = 50


def places_with_valid_coordinates(
    places: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `fid`, `lon`, `lat` and the given columns from places with valid coordinates."""
    return places.filter(is_valid_point()).select("fid", "lon", "lat", *columns)


def nearest_first_order() -> list[Column]:
    """Return the sort order for a place's neighbours: distance rounded to the millimetre, then entity id."""
    return [F.round("distance_km", 6), length("entity"), col("entity")]


def nearby_pairs(
    places: DataFrame,
    points: DataFrame,
    radius_km: float = NEARBY_KM,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per place and nearby entity, aggregated over the entity's points within the radius.

    `n_points` counts those points, `distance_km` is their mean distance and `nearest_km` the minimum. The place
    columns in `carried` are passed through.
    """
    return (
        radius_join(places_with_valid_coordinates(places, *carried), points, radius_km)
        .groupBy("fid", *carried, "entity")
        .agg(
            expr("INT(count(*)) AS n_points"),
            expr("avg(distance_km) AS distance_km"),
            expr("min(distance_km) AS nearest_km"),
        )
    )


def with_place_and_profile(
    pairs: DataFrame, places: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join place attributes and entity profiles to narrow pairs.

    Joining places last keeps each place's pairs co-located, so a later top-k drops most rows before its shuffle.
    """
    return skew_join(
        skew_join(pairs, profiles, "entity"),
        places.withColumn("ext_id", ext_id()),
        "fid",
    )


def join_nearby_profiles(
    places: DataFrame,
    points: DataFrame,
    profiles: DataFrame,
    lookups: Sequence[ListLookup] = (),
    distances: bool = True,
) -> DataFrame:
    """Join each place to the profiles of entities within NEARBY_KM, and add the lookup results.

    With `distances`, also add `distance_km` and `nearest_km`. These have a runtime cost even if never read.

    Both sides are enriched before the join, so the pairs are not shuffled. Entities with many points or lookup items
    are the exception, as they are expensive to replicate: their pairs are built narrow and enriched by later joins,
    which involve only the places near those entities.
    """
    places = materialize(
        with_lookup_keys(
            places.filter("fid IS NOT NULL").withColumn("ext_id", ext_id()), lookups
        )
    )
    points, lookups = materialize(points), [
        lookup._replace(items=materialize(lookup.items)) for lookup in lookups
    ]
    entity_dfs = (
        df.select("entity") for df in (points, *(lookup.items for lookup in lookups))
    )
    large_entities = materialize(frequent_entities(reduce(DataFrame.union, entity_dfs)))
    has_large = not large_entities.isEmpty()
    keep_small = (
        make_id_joiner(large_entities, "entity", "left_anti")
        if has_large
        else lambda df: df
    )

    enriched = with_lookup_lists(
        profiles,
        [lookup._replace(items=keep_small(lookup.items)) for lookup in lookups],
    )
    # These joins reuse the profiles' partitioning. Large entities keep their profile in a row with null coordinates.
    profile_points = materialize(
        enriched.join(
            with_sibling_points(keep_small(points)).hint("merge"), "entity", "left"
        )
    )
    small_pairs = owner_join(
        places.filter(is_valid_point()),
        profile_points.filter("lon IS NOT NULL"),
        NEARBY_KM,
        distances=distances,
    )
    pairs = with_lookup_results(small_pairs, lookups)
    if not has_large:
        return pairs
    keep_large = make_id_joiner(large_entities, "entity", "left_semi")
    large_points = materialize(keep_large(points))
    prefiltered_places = materialize(
        prefilter_by_radius(
            large_points, places_with_valid_coordinates(places), NEARBY_KM
        )
    )
    nearby_places = make_id_joiner(prefiltered_places, "fid", "left_semi")(places)
    narrow_pairs = nearby_pairs(
        nearby_places, large_points, carried=LOOKUP_COLUMNS if lookups else ()
    )
    large_pairs = with_lookups(
        narrow_pairs,
        [lookup._replace(items=keep_large(lookup.items)) for lookup in lookups],
    )
    large_profiles = keep_large(profile_points.select(*profiles.columns))
    return pairs.union(
        with_place_and_profile(large_pairs, nearby_places, large_profiles).select(
            *pairs.columns
        )
    )


def build_nearby_pairs(
    places: DataFrame,
    graph: Graph,
    fields: Sequence[str],
    lookups: Sequence[ListLookup] = (),
    normalizer: TextNormalizer = fold,
    distances: bool = True,
) -> DataFrame:
    """Build entity profiles with the given fields, normalize text on both sides and run `join_nearby_profiles`."""
    entities = materialize(graph.located_entities())
    profiles = with_spellings(
        profile_entities(graph, entities, fields, screened=True), normalizer
    )
    return join_nearby_profiles(
        with_spellings(places, normalizer), graph.points(), profiles, lookups, distances
    )
