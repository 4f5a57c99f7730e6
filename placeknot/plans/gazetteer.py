"""Jobs that use only the gazetteer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, expr, when

from placeknot.functions.geo import is_valid_point
from placeknot.functions.ids import ext_id, link_number, place_key, compute_shard_id
from placeknot.matching.nearby import places_with_valid_coordinates
from placeknot.operators.parallel import run_concurrently
from placeknot.operators.radius import radius_join
from placeknot.sources.inputs import read_places
from placeknot.sources.outputs import Outputs
from placeknot.sources.selection import PlaceSelection

DUPLICATE_KM = 20

STANDARD_SELECTIONS = {
    "everything": PlaceSelection(),
    "country": PlaceSelection(country_a3="XAA"),
    "country_unlinked": PlaceSelection(
        country_a3="XAA", country_a2="XA", only_unlinked=True
    ),
    "shard_linked": PlaceSelection(shard=3, only_linked=True),
    "nothing": PlaceSelection(only_linked=True, only_unlinked=True),
}


def load_places(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add keys, validate and write `places` by shard; rows with invalid coordinates go to `quarantined_places`."""
    places = read_places(spark, input_dir).withColumns(
        {
            "place_key": place_key(),
            "ext_id": ext_id(),
            "link_number": link_number(),
            "shard": compute_shard_id(),
        }
    )
    warning_code = expr("""
        CASE WHEN coalesce(place_name, '') = '' THEN 'no_name'
             WHEN link <> '' AND link_number IS NULL THEN 'bad_link'
             ELSE ''
        END""")
    validated = places.withColumn(
        "problem", when(is_valid_point(), warning_code).otherwise("bad_point")
    )
    outputs = Outputs.at(spark, output_dir)
    searchable, quarantined = run_concurrently(
        spark,
        partial(
            outputs.table,
            "places",
            validated.filter("problem <> 'bad_point'"),
            ["shard"],
        ),
        partial(
            outputs.table,
            "quarantined_places",
            validated.filter("problem = 'bad_point'"),
        ),
    )
    return searchable.unionByName(quarantined).select(
        "fid", "place_key", "ext_id", "shard", "link_number", "problem"
    )


def select_places(
    spark: SparkSession,
    input_dir: str,
    selections: Mapping[str, PlaceSelection] = STANDARD_SELECTIONS,
) -> DataFrame:
    """List the places that match each named selection, in a single scan."""
    matched_names = array_compact(
        array(*(when(spec.condition(), name) for name, spec in selections.items()))
    )
    return read_places(spark, input_dir).select(
        explode(matched_names).alias("selection"), "fid", "place_name", "link"
    )


def duplicate_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate places: pairs within 20 km with the same name, ignoring case and surrounding spaces."""
    places = places_with_valid_coordinates(
        read_places(spark, input_dir),
        "link",
        expr("lower(trim(place_name)) AS name_key"),
    )
    places = places.filter("name_key <> ''")
    left, right = (
        places.withColumnsRenamed({"fid": f"fid_{side}", "link": f"link_{side}"})
        for side in "ab"
    )
    pairs = radius_join(
        left, right, DUPLICATE_KM, ["name_key"], cell_km=5 * DUPLICATE_KM
    ).filter("fid_a < fid_b")
    return pairs.selectExpr(
        "fid_a",
        "fid_b",
        "distance_km",
        "(link_a <> '' AND link_a = link_b) IS TRUE AS same_link",
    )
