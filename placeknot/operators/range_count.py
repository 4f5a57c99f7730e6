"""Exact counts of point owners within given radii of each centre, without enumerating all pairs in dense regions.

Counts are aggregated at the coarsest granularity that does not cross a radius boundary: cubes of owners first, then
individual owners, and individual points only for owners that straddle a boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, sqrt, when

from placeknot.functions.boxes import bounding_box, max_box_distance
from placeknot.functions.geo import (
    AXES,
    km_to_chord,
    distance_km,
    squared_chord,
    unit_vector,
)
from placeknot.operators.cell_tree import (
    EPSILON,
    CellTree,
    SplitThresholds,
    LeafPairs,
    dual_tree_search,
)
from placeknot.operators.joins import salted_join, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import run_concurrently

# Point pairs are counted without being shuffled, so the cube split thresholds are raised by this factor.
_COUNTING_ADVANTAGE = 16
_COMPACT_RADIUS_RATIO = 0.2


@dataclass(frozen=True)
class _RadiusPredicates:
    """Radius checks and pruning rules for rows whose chord distance from the centre has the upper bound `at_most`."""

    radii_km: Sequence[int]

    def run_through(self, min_chord: str) -> Column:
        checks = (
            f"{km_to_chord(km)}D BETWEEN {min_chord} - {EPSILON} AND at_most + {EPSILON}"
            for km in self.radii_km
        )
        return expr(" OR ".join(checks))

    def smallest_around(self) -> Column:
        """Return the smallest radius that covers `at_most` as `distance_km`, or null if there is none."""
        cases = " ".join(
            f"WHEN at_most <= {km_to_chord(km)}D THEN {km}D"
            for km in sorted(self.radii_km)
        )
        return expr(f"CASE {cases} END AS distance_km")

    def prune_compact(self, cube_pairs: DataFrame) -> DataFrame:
        cutoff = col("b_reach") + self._outermost
        cost = when(self.run_through("at_least - b_reach"), col("work")).otherwise(0)
        return cube_pairs.withColumns({"horizon": cutoff, "work": cost}).filter(
            "at_least <= horizon"
        )

    def prune_scattered(self, cube_pairs: DataFrame) -> DataFrame:
        """Prune an owner's cubes together by their minimum bounds, so each centre-owner pair resolves at one level."""
        in_range = cube_pairs.withColumn("horizon", lit(self._outermost)).filter(
            "at_least <= horizon"
        )
        min_bounds = in_range.groupBy("owner", "a_cell").agg(
            expr("min(at_least) AS at_least"),
            expr("min(at_most) AS at_most"),
            expr("sum(work) AS work"),
        )
        cubes = in_range.drop("at_most", "work").withColumnRenamed(
            "at_least", "own_gap"
        )
        candidates = skew_join(cubes, min_bounds, ["owner", "a_cell"]).filter(
            f"own_gap <= at_most + {EPSILON}"
        )
        return candidates.withColumn(
            "work", when(self.run_through("at_least"), col("work")).otherwise(0)
        )

    @property
    def _outermost(self) -> float:
        return km_to_chord(max(self.radii_km)) + EPSILON


def count_within(
    centres: DataFrame,
    key: str,
    points: DataFrame,
    owner: str,
    radii_km: Sequence[int],
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Count the owners with a point within each radius R of each centre, as `n_R`. `key` identifies the centre.

    Compact owners share one tree, each represented by a single point with a `reach` that covers its other points.
    Scattered owners would loosen the distance bounds of their cubes, so each gets a separate tree.
    """
    centres = centres.selectExpr(f"{key} AS centre", "lon", "lat")
    points = points.selectExpr(f"{owner} AS owner", "lon", "lat")
    owners = materialize(
        points.withColumns(unit_vector())
        .groupBy("owner")
        .agg(expr("min(struct(lon, lat)) AS anchor"), bounding_box().alias("box"))
        .select("owner", "anchor.*", max_box_distance("box", "box").alias("reach"))
    )
    is_compact = col("reach") <= _COMPACT_RADIUS_RATIO * km_to_chord(min(radii_km))
    scattered_points = skew_join(
        points, owners.filter(~is_compact).hint("merge"), "owner", "left_semi"
    )
    centre_tree = CellTree(centres)
    predicates = _RadiusPredicates(radii_km)
    compact, scattered = run_concurrently(
        centres.sparkSession,
        lambda: _count_compact(
            centre_tree, owners.filter(is_compact), points, predicates, thresholds
        ),
        lambda: _count_scattered(centre_tree, scattered_points, predicates, thresholds),
    )
    counts = (
        centres.selectExpr(f"centre AS {key}", "0D AS distance_km", "0L AS n")
        .union(compact)
        .union(scattered)
    )
    return counts.groupBy(key).agg(
        *(expr(f"sum(IF(distance_km <= {km}, n, 0)) AS n_{km}") for km in radii_km)
    )


def _count_compact(
    centres: CellTree,
    owners: DataFrame,
    points: DataFrame,
    predicates: _RadiusPredicates,
    thresholds: SplitThresholds,
) -> DataFrame:
    """Return partial counts of compact owners: `centre`, `distance_km` and the number `n` assigned that distance."""
    thresholds = SplitThresholds(
        _COUNTING_ADVANTAGE * thresholds.leaf_pairs,
        _COUNTING_ADVANTAGE * thresholds.pass_pairs,
    )
    leaves = dual_tree_search(
        centres,
        CellTree(owners, reach="max(reach)"),
        predicates.prune_compact,
        1,
        thresholds,
    )
    cube_counts = _expand_resolved_counts(
        leaves, leaves.cube_pairs.withColumnRenamed("b_size", "n"), predicates
    )
    owner_counts, boundary_owners = _split_boundary_owners(leaves, predicates)
    pairs = salted_join(
        boundary_owners, points.withColumns(unit_vector(prefix="b_")), ["owner"]
    )
    return cube_counts.union(owner_counts).union(
        _count_by_nearest_point(
            pairs.withColumn("distance_km", distance_km("a_", "b_"))
        )
    )


def _count_scattered(
    centres: CellTree,
    points: DataFrame,
    predicates: _RadiusPredicates,
    thresholds: SplitThresholds,
) -> DataFrame:
    """Return partial counts of scattered owners, with the same schema as `_count_compact`."""
    leaves = dual_tree_search(
        centres, CellTree(points, ["owner"]), predicates.prune_scattered, 1, thresholds
    )
    owners = leaves.cube_pairs.selectExpr(
        "a_cell", "owner", "at_most", "work", "1 AS n"
    ).distinct()
    return _expand_resolved_counts(leaves, owners, predicates).union(
        _count_by_nearest_point(leaves.point_pairs())
    )


def _expand_resolved_counts(
    leaves: LeafPairs, pair_counts: DataFrame, predicates: _RadiusPredicates
) -> DataFrame:
    """Join the counts `n` of resolved cube pairs to every centre in their `a_cell`."""
    per_cube = (
        pair_counts.filter("work = 0")
        .groupBy("a_cell", predicates.smallest_around())
        .agg(expr("sum(n) AS n"))
    )
    return skew_join(leaves.a.members(leaves.levels, "a"), per_cube, "a_cell").select(
        "centre", "distance_km", "n"
    )


def _count_by_nearest_point(point_pairs: DataFrame) -> DataFrame:
    nearest = point_pairs.groupBy("centre", "owner").agg(
        expr("min(distance_km) AS distance_km")
    )
    return nearest.selectExpr("centre", "distance_km", "1 AS n")


def _split_boundary_owners(
    leaves: LeafPairs, predicates: _RadiusPredicates
) -> tuple[DataFrame, DataFrame]:
    """Return counts of non-boundary owners per `centre` and radius, and the centre-owner pairs on a boundary."""
    pairs = leaves.point_pairs().withColumn("at_most", sqrt(squared_chord("a_", "b_")))
    centre_columns = ["centre", *(f"a_{axis}" for axis in AXES)]
    boundary_owner = when(
        predicates.run_through("at_most - reach"), col("owner")
    ).alias("owner")
    counts = materialize(
        pairs.groupBy(
            *centre_columns, boundary_owner, predicates.smallest_around()
        ).count()
    )
    return (
        counts.filter("owner IS NULL").select("centre", "distance_km", "count"),
        counts.filter("owner IS NOT NULL").select(*centre_columns, "owner"),
    )
