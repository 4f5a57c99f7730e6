"""Bounding boxes of unit vectors, and bounds on the chord distance between two sets of points."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from placeknot.functions.geo import AXES


def bounding_box() -> Column:
    """Aggregate the unit vectors `x`, `y`, `z` of a group into a bounding box."""
    bounds = ", ".join(
        f"{agg}({axis}) AS {agg}_{axis}" for axis in AXES for agg in ("min", "max")
    )
    return expr(f"struct({bounds})")


def min_box_distance(a: str, b: str) -> Column:
    """Return a lower bound on the chord distance between points in the two boxes."""
    gaps = (
        f"greatest({a}.min_{axis} - {b}.max_{axis}, {b}.min_{axis} - {a}.max_{axis}, 0)"
        for axis in AXES
    )
    return expr(f"sqrt({_sum_of_squares(*gaps)})")


def max_box_distance(a: str, b: str) -> Column:
    """Return an upper bound on the chord distance between points in the two boxes."""
    spans = (
        f"greatest({a}.max_{axis} - {b}.min_{axis}, {b}.max_{axis} - {a}.min_{axis})"
        for axis in AXES
    )
    # For unit vectors |a - b|^2 = 4 - |a + b|^2, which gives a tighter bound for near-antipodal points.
    sums = (
        f"greatest({a}.min_{axis} + {b}.min_{axis}, -{a}.max_{axis} - {b}.max_{axis}, 0)"
        for axis in AXES
    )
    return expr(
        f"sqrt(least({_sum_of_squares(*spans)}, greatest(4 - ({_sum_of_squares(*sums)}), 1)))"
    )


def _sum_of_squares(*terms: str) -> str:
    return " + ".join(f"{term} * {term}" for term in terms)
