"""A dual-tree search (Gray and Moore, 2000) over two sets of points, implemented with joins.

Both sets are partitioned into nested cubic cells. Each pass splits the cell pairs that are still too large, bounds the
distances between their points using bounding boxes, and prunes the pairs that cannot affect the result. Points are
compared only in the small cell pairs that remain. Bounds are chord lengths on the unit sphere, which sort in the same
order as great-circle distances.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeknot.functions.boxes import bounding_box, min_box_distance, max_box_distance
from placeknot.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    squared_chord,
    unit_vector,
)
from placeknot.operators.joins import salted_join, skew_join
from placeknot.operators.lineage import materialize, materialize_pass

# Level 0 is one cell enclosing the globe. Each level splits the cells in four along every axis, down to 12 m wide.
_MAX_LEVEL = 10
_LEVEL_BITS = 6
# A chord of about 6 mm. It covers floating-point error, and keeps distances that tie once rounded to the millimetre.
EPSILON = 1e-9


@dataclass(frozen=True)
class SplitThresholds:
    """Thresholds below which comparing points is cheaper than splitting cells. They affect performance only.

    A cell pair with at most `leaf_pairs` point pairs is not split, and the search stops once all other cell pairs
    contain at most `pass_pairs` point pairs in total.
    """

    leaf_pairs: int = 128
    pass_pairs: int = 2_000_000


def level_for(extent_km: float) -> int:
    """Return the deepest level whose cells are at least `extent_km` wide."""
    return min(max(int(math.log(2 * EARTH_RADIUS_KM / extent_km, 4)), 0), _MAX_LEVEL)


class CellTree:
    """A spatial index of `lon`/`lat` points in nested cubic cells, with one tree per value of the `by` columns.

    `measures` maps names to SQL aggregates, computed for every cell in addition to its `box` and `size`.

    The results of `cubes` and `members` grow with the number of points, but Spark estimates their size from the
    compressed input and ignores explode(). Both carry a merge hint so that no join collects them on the driver for a
    broadcast.
    """

    def __init__(self, points: DataFrame, by: Sequence[str] = (), **measures: str):
        grid_size = 4**_MAX_LEVEL
        positions = {
            f"_{axis}": expr(
                f"least(floor(({axis} + 1) / 2 * {grid_size}), {grid_size - 1})"
            )
            for axis in AXES
        }
        digits = [
            f"shiftleft(shiftright(_{axis}, {2 * height}) & 3L, {_LEVEL_BITS * height + 2 * axis_no})"
            for height in range(_MAX_LEVEL)
            for axis_no, axis in enumerate(AXES)
        ]
        # A point's path is a leading 1 bit followed by its cell's position at each level. Its prefixes are cell ids.
        path = expr(" | ".join([f"{1 << _LEVEL_BITS * _MAX_LEVEL}L", *digits]))
        indexed = (
            points.withColumns(unit_vector())
            .withColumns(positions)
            .withColumn("_path", path)
        )
        self.by = list(by)
        self._points = materialize(indexed.drop("lon", "lat", *positions))
        self._measures = {"size": "count(*)", **measures}

    def cubes(self, level: int, side: str) -> DataFrame:
        """Return the non-empty cells at `level`, prefixing `cell`, `parent`, `box` and the measures with `side`."""
        measures = (
            expr(f"{aggregate} AS {side}_{name}")
            for name, aggregate in self._measures.items()
        )
        grouped = self._points.groupBy(
            *self.by, expr(f"{self._cell(level)} AS {side}_cell")
        )
        cells = grouped.agg(bounding_box().alias(f"{side}_box"), *measures)
        return cells.selectExpr(
            "*", f"shiftright({side}_cell, {_LEVEL_BITS}) AS {side}_parent"
        ).hint("merge")

    def members(self, levels: Iterable[int], side: str) -> DataFrame:
        """Return one row per point and level, prefixing its `cell` and unit vector columns with `side`."""
        other_columns = [
            column for column in self._points.columns if column not in (*AXES, "_path")
        ]
        cells = f"explode(array({', '.join(map(self._cell, levels))})) AS {side}_cell"
        return self._points.selectExpr(
            *other_columns, *(f"{axis} AS {side}_{axis}" for axis in AXES), cells
        ).hint("merge")

    @staticmethod
    def _cell(level: int) -> str:
        return f"shiftright(_path, {_LEVEL_BITS * (_MAX_LEVEL - level)})"


@dataclass(frozen=True)
class LeafPairs:
    """The cell pairs (`a_cell`, `b_cell`) at which a dual-tree search stopped, and their levels."""

    a: CellTree
    b: CellTree
    cube_pairs: DataFrame
    levels: Sequence[int]

    def point_pairs(self) -> DataFrame:
        """Expand the unresolved cell pairs into point pairs within the `horizon` distance, with `distance_km`."""
        unresolved = self.cube_pairs.filter("work > 0").select(
            *self.b.by, "a_cell", "b_cell", "horizon"
        )
        probes = skew_join(
            self.a.members(self.levels, "a"), unresolved, [*self.a.by, "a_cell"]
        )
        pairs = salted_join(
            probes, self.b.members(self.levels, "b"), [*self.b.by, "b_cell"]
        )
        in_range = pairs.filter(squared_chord("a_", "b_") <= expr("horizon * horizon"))
        return in_range.withColumn("distance_km", distance_km("a_", "b_"))


def dual_tree_search(
    a: CellTree,
    b: CellTree,
    prune: Callable[[DataFrame], DataFrame],
    first_level: int,
    thresholds: SplitThresholds,
) -> LeafPairs:
    """Search two trees from `first_level`, where each group must have few cells because they are cross-joined.

    Groups are joined on `a.by`. If `b.by` has extra columns, each subgroup is paired with the whole group of `a`.
    `prune` filters cell pairs, given the bounds `at_least` and `at_most` on the distance between their points. It may
    also lower a pair's `horizon` (the maximum distance of interest), or mark it resolved by setting its `work` to 0.
    """
    needs_split = f"work > {thresholds.leaf_pairs}"
    pairs = _initial_cell_pairs(a, b, first_level)
    leaves = {}
    for pass_no, level in enumerate(range(first_level, _MAX_LEVEL + 1), start=1):
        with_bounds = pairs.withColumns(
            {
                "at_least": min_box_distance("a_box", "b_box"),
                "at_most": max_box_distance("a_box", "b_box"),
                "work": expr("DOUBLE(a_size) * b_size"),
            }
        )
        candidates = materialize_pass(
            prune(with_bounds.drop("a_box", "b_box").filter("at_least <= horizon")),
            pass_no,
        )
        remaining_work, has_leaves = candidates.selectExpr(
            f"sum(IF({needs_split}, work, 0))", f"any(NOT {needs_split})"
        ).first()
        if level == _MAX_LEVEL or (remaining_work or 0) <= thresholds.pass_pairs:
            leaves[level] = candidates
            break
        if has_leaves:
            leaves[level] = candidates.filter(f"NOT {needs_split}")
        pairs = _split_cell_pairs(candidates.filter(needs_split), a, b, level + 1)
    return LeafPairs(a, b, reduce(DataFrame.unionByName, leaves.values()), list(leaves))


def _initial_cell_pairs(a: CellTree, b: CellTree, level: int) -> DataFrame:
    def cells_with_root(tree: CellTree, side: str) -> DataFrame:
        return tree.cubes(level, side).selectExpr(
            "*", f"shiftright({side}_cell, {_LEVEL_BITS * level}) AS root"
        )

    return skew_join(
        cells_with_root(b, "b"), cells_with_root(a, "a"), [*a.by, "root"]
    ).selectExpr("* EXCEPT (root)", "3D AS horizon")


def _split_cell_pairs(
    pairs: DataFrame, a: CellTree, b: CellTree, level: int
) -> DataFrame:
    parents = pairs.selectExpr(
        *b.by, "a_cell AS a_parent", "b_cell AS b_parent", "horizon"
    )
    # Splitting multiplies the row count by hundreds, so the partition count must not be based on the input size.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a_expanded = skew_join(
        parents, a.cubes(level, "a"), [*a.by, "a_parent"]
    ).repartition(num_partitions, *b.by, "a_cell")
    return skew_join(a_expanded, b.cubes(level, "b"), [*b.by, "b_parent"])
