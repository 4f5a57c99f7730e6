"""Build a sparse proximity graph without enumerating all point pairs in dense regions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from placeknot.functions.boxes import bounding_box, min_box_distance
from placeknot.functions.geo import AXES, EARTH_RADIUS_KM, km_to_chord, unit_vector
from placeknot.operators.cell_tree import SplitThresholds
from placeknot.operators.components import connected_components
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.neighbours import min_distance
from placeknot.operators.radius import radius_join

_EDGE_COLUMNS = ("src", "dst")


def proximity_edges(
    points: DataFrame,
    owner: str,
    radius_km: float,
    by: Sequence[str],
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect owners with points within `radius_km` of each other in the same group.

    The result has the same connected components as the full proximity graph. Points are bucketed into cubes small
    enough that all points in a cube are within the radius of each other (Gan and Tao, 2015). Each cube forms a star
    around one of its points, the hub. Neighbouring cubes get one edge if their closest points are within the radius.
    The edge count is therefore linear in the number of points.
    """
    side_length = km_to_chord(radius_km) / math.sqrt(3)
    cube_key = ", ".join(
        [*by, *(f"floor({axis} / {side_length}D) AS {axis}" for axis in AXES)]
    )
    vectors = points.withColumns(unit_vector())
    members = materialize(
        vectors.selectExpr(
            f"{owner} AS owner", "lon", "lat", *AXES, f"struct({cube_key}) AS cube"
        )
    )
    hubs = materialize(
        members.groupBy("cube")
        .agg(
            expr("min(struct(owner, lon, lat)) AS hub"),
            bounding_box().alias("box"),
            expr("count(*) AS size"),
        )
        .select("cube", "box", "size", "hub.*", *(f"cube.{column}" for column in by))
    )
    star_edges = skew_join(
        members, hubs.selectExpr("cube", "owner AS dst"), "cube"
    ).selectExpr("owner AS src", "dst")

    def alias_hubs(end: str) -> DataFrame:
        return hubs.withColumnsRenamed(
            {
                "owner": end,
                **{name: f"{end}_{name}" for name in ("cube", "box", "size")},
            }
        )

    neighbours = materialize(
        radius_join(*map(alias_hubs, _EDGE_COLUMNS), 3 * radius_km, by)
        .filter(
            expr("src < dst")
            & (min_box_distance("src_box", "dst_box") <= radius_km / EARTH_RADIUS_KM)
        )
        .selectExpr(
            *_EDGE_COLUMNS,
            "src_cube",
            "dst_cube",
            "distance_km",
            "DOUBLE(src_size) * dst_size AS work",
        )
    )
    is_in_radius = col("distance_km") <= radius_km
    hub_edges = neighbours.filter(is_in_radius).select(*_EDGE_COLUMNS)
    candidates = neighbours.filter(~is_in_radius)
    (pair_count,) = candidates.selectExpr("coalesce(sum(work), 0)").first()
    if pair_count > thresholds.pass_pairs:
        candidates = materialize(_drop_redundant_edges(candidates, hub_edges))
    if not pair_count or candidates.isEmpty():
        return star_edges.union(hub_edges)

    cube_pairs = candidates.select(*_EDGE_COLUMNS, "src_cube", "dst_cube")

    def get_cube_points(end: str) -> DataFrame:
        return skew_join(
            members.selectExpr(f"cube AS {end}_cube", "lon", "lat").distinct(),
            cube_pairs,
            f"{end}_cube",
        )

    min_distances = min_distance(
        *map(get_cube_points, _EDGE_COLUMNS), cube_pairs.columns, radius_km, thresholds
    )
    return star_edges.union(hub_edges).union(
        min_distances.filter(is_in_radius).select(*_EDGE_COLUMNS)
    )


def _drop_redundant_edges(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop candidates whose endpoints are already connected by `edges`. In dense regions this removes nearly all."""
    components = materialize(connected_components(edges))
    for end in _EDGE_COLUMNS:
        candidates = skew_join(
            candidates, components.toDF(end, f"{end}_component"), end, "left"
        )
    return candidates.filter("(src_component = dst_component) IS NOT TRUE")
