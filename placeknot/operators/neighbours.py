"""Exact nearest and farthest neighbour search without comparing all pairs. Points have `lon` and `lat` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from placeknot.functions.geo import km_to_chord
from placeknot.operators.cell_tree import (
    EPSILON,
    CellTree,
    SplitThresholds,
    dual_tree_search,
    level_for,
)
from placeknot.operators.joins import skew_join


def nearest_candidates(
    centres: DataFrame,
    points: DataFrame,
    owner_col: str,
    k: int,
    thresholds: SplitThresholds = SplitThresholds(),
    by: Sequence[str] = (),
    within_km: float = math.inf,
) -> DataFrame:
    """Return candidate (centre, point) pairs, with `distance_km`, that include each centre's `k` nearest owners.

    An owner, identified by `owner_col`, may have many distinct points. Only one of them counts towards `k`, so `k`
    counted points represent `k` owners. Only points `within_km` of the centre that match it on `by` are considered.
    """
    anchors = points.groupBy(*by, owner_col).agg(
        expr("min(struct(lon, lat)) AS anchor")
    )
    with_anchors = skew_join(points, anchors, [*by, owner_col])
    flagged = with_anchors.selectExpr(
        *points.columns, "struct(lon, lat) = anchor AS is_anchor"
    )
    distance_window = Window.partitionBy(*by, "a_cell").orderBy("at_most")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_chord = lit(km_to_chord(within_km) + EPSILON)

    def prune(pairs: DataFrame) -> DataFrame:
        return (
            pairs.withColumn(
                "enough",
                when(
                    F.sum("b_owners").over(distance_window) >= k,
                    col("at_most") + EPSILON,
                ),
            )
            .withColumn(
                "horizon",
                least("horizon", F.min("enough").over(full_window), max_chord),
            )
            .filter("at_least <= horizon")
        )

    leaves = dual_tree_search(
        CellTree(centres, by),
        CellTree(flagged, by, owners="count_if(is_anchor)"),
        prune,
        1,
        thresholds,
    )
    return leaves.point_pairs().filter(col("distance_km") <= within_km)


def min_distance(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    extent_km: float,
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Return the minimum `distance_km` between a left and a right point in each group.

    `extent_km` bounds the distance between points on the same side of a group, so larger cells can be skipped.
    """

    def prune(pairs: DataFrame) -> DataFrame:
        upper_bounds = pairs.groupBy(*by).agg(expr("min(at_most) AS reached"))
        return skew_join(pairs, upper_bounds, by).filter(
            f"at_least <= reached + {EPSILON}"
        )

    leaves = dual_tree_search(
        CellTree(left, by), CellTree(right, by), prune, level_for(extent_km), thresholds
    )
    return (
        leaves.point_pairs().groupBy(*by).agg(expr("min(distance_km) AS distance_km"))
    )


def max_distance(
    points: DataFrame,
    by: Sequence[str],
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Return the maximum `distance_km` between any two points in each group."""

    def prune(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("a_cell <= b_cell")
        lower_bounds = pairs.groupBy(*by).agg(expr("max(at_least) AS reached"))
        return skew_join(pairs, lower_bounds, by).filter(
            f"at_most >= reached - {EPSILON}"
        )

    tree = CellTree(points, by)
    leaves = dual_tree_search(tree, tree, prune, 0, thresholds)
    return (
        leaves.point_pairs().groupBy(*by).agg(expr("max(distance_km) AS distance_km"))
    )
