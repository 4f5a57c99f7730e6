"""Spatial joins between centres and the points within a given radius."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from placeknot.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    distance_km_sql,
    squared_chord,
    unit_vector,
)
from placeknot.operators.joins import make_id_joiner, salted_join
from placeknot.operators.lineage import materialize

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_CELL_RADII = 1.5
_TOLERANCE_KM = 0.001
_TEMP_COLUMNS = {
    "_band",
    "_column",
    "_radius",
    *(f"_{side}_{axis}" for side in ("centre", "point") for axis in AXES),
}


def radius_join(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float | str,
    on: Sequence[str] = (),
    cell_km: float | str | None = None,
) -> DataFrame:
    """Return all centre-point pairs within `radius_km` (inclusive) that match on the join keys `on`.

    Both sides must have valid `lon` and `lat`. The result contains their remaining columns and `distance_km`.

    The globe is divided into latitude bands and each band into roughly square cells. Each point is assigned to one
    cell and each centre to the few its circle overlaps, making the search an equi-join. Skewed cells are salted.
    `radius_km` may be an expression over the centres, in which case `cell_km` is required, either as a number or as
    an expression over `on`.
    """
    return _pairs_within(centres, points, radius_km, on, cell_km).drop(*_TEMP_COLUMNS)


def with_sibling_points(points: DataFrame) -> DataFrame:
    """Prepare distinct points for `owner_join` by adding the owner's preceding and following points in sort order.

    All columns except `lon` and `lat` form the owner key. Each owner should have only a few points.
    """
    owner_columns = points.drop("lon", "lat").columns
    sorted_points = expr(
        f"sort_array(collect_list(struct(lon, lat, {', '.join(AXES)}))) AS _points"
    )
    owners = (
        points.withColumns(unit_vector()).groupBy(*owner_columns).agg(sorted_points)
    )
    return owners.selectExpr("*", "posexplode(_points) AS (_at, _point)").selectExpr(
        *owner_columns,
        "_point.lon",
        "_point.lat",
        "slice(_points, 1, _at) AS _earlier",
        "slice(_points, _at + 2, size(_points)) AS _later",
    )


def owner_join(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float | str,
    on: Sequence[str] = (),
    cell_km: float | str | None = None,
    within_km: str | None = None,
    min_tasks: int = 0,
    distances: bool = True,
) -> DataFrame:
    """Run a `radius_join` that returns one row per centre and owner. `points` must come from `with_sibling_points`.

    `distance_km` and `nearest_km` are the mean and minimum distance of the owner's points within the radius. Neither is
    computed if `distances` is false. `within_km`, an expression over both sides, can narrow the radius per pair.

    Only an owner's first matching point emits a row, so no groupBy is needed. In dense data the pairs far outnumber
    the input rows; include all columns needed downstream in the inputs to avoid shuffling the pairs.
    """
    limit = within_km or "_radius"
    distance = distance_km_sql("_centre_", "other.")
    pairs = _pairs_within(centres, points, radius_km, on, cell_km, min_tasks)
    if within_km:
        pairs = pairs.filter(f"distance_km <= {limit}")
    has_earlier_match = f"exists(_earlier, other -> {distance} <= {limit})"
    output_columns = pairs.drop(
        *_TEMP_COLUMNS, "_earlier", "_later", "distance_km"
    ).columns
    if not distances:
        return pairs.filter(f"NOT {has_earlier_match}").select(*output_columns)
    match_distances = f"array_prepend(filter(transform(_later, other -> {distance}), km -> km <= {limit}), distance_km)"
    stats = "struct(aggregate(kms, 0D, (total, km) -> total + km) / size(kms), array_min(kms))"
    owner_stats = f"IF({has_earlier_match}, NULL, transform(array({match_distances}), kms -> {stats}))"
    return pairs.selectExpr(
        *output_columns, f"inline({owner_stats}) AS (distance_km, nearest_km)"
    )


def _pairs_within(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float | str,
    on: Sequence[str],
    cell_km: float | str | None,
    min_tasks: int = 0,
) -> DataFrame:
    if cell_km is None:
        cell_km = max(_CELL_RADII * radius_km, _TOLERANCE_KM)
    grid = _Grid(cell_km)
    centres = centres.withColumns(
        {**unit_vector(prefix="_centre_"), "_radius": expr(f"DOUBLE({radius_km})")}
    )
    search_km = f"(_radius + {_TOLERANCE_KM}D)"
    pairs = salted_join(
        grid.cells_around(centres, search_km),
        grid.own_cell(points.withColumns(unit_vector(prefix="_point_"))),
        ["_band", "_column", *on],
        min_tasks=min_tasks,
    )
    # Chord length is a lower bound on arc length, so most pairs are rejected without trigonometry.
    is_candidate = squared_chord("_centre_", "_point_") <= expr(
        f"{search_km} * {search_km} / {EARTH_RADIUS_KM**2}D"
    )
    distance = distance_km("_centre_", "_point_")
    return pairs.filter(is_candidate & (distance <= col("_radius"))).withColumn(
        "distance_km", distance
    )


def prefilter_by_radius(
    centres: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return a superset of the points within `radius_km` of any centre, without `lon` and `lat`.

    Uses a semi-join on grid cells, so no pairs are generated.
    """
    search_km = radius_km + _TOLERANCE_KM
    grid = _Grid(search_km)
    cells = materialize(
        grid.cells_around(centres.select("lon", "lat"), f"{search_km}D").distinct()
    )
    return make_id_joiner(cells, cells.columns, "left_semi")(
        grid.own_cell(points)
    ).drop(*cells.columns)


class _Grid:
    """A spatial grid of latitude bands `cell_km` high, with fewer columns towards the poles."""

    def __init__(self, cell_km: float | str):
        self._height = f"(DOUBLE({cell_km}) / {_KM_PER_DEGREE}D)"

    def own_cell(self, points: DataFrame) -> DataFrame:
        """Replace each point's `lon` and `lat` with the `_band` and `_column` of its cell."""
        band = self._band("lat")
        column = f"pmod({self._column('lon', band)}, {self._column_count(band)})"
        return points.selectExpr(
            "* EXCEPT (lon, lat)", f"{band} AS _band", f"{column} AS _column"
        )

    def cells_around(self, centres: DataFrame, radius_km: str) -> DataFrame:
        """Explode each centre into one row per cell that intersects its circle's bounding box."""
        lat_delta = f"({radius_km} / {_KM_PER_DEGREE}D)"
        lon_delta = (
            f"degrees(asin(least(1D, sin(radians({lat_delta})) / cos(radians(lat)))))"
        )
        south = self._band(f"greatest(lat - {lat_delta}, -90)")
        north = self._band(f"least(lat + {lat_delta}, 90)")
        bands = centres.selectExpr(
            "* EXCEPT (lat)",
            f"IF(abs(lat) + {lat_delta} >= 90, 180D, {lon_delta}) AS _lon_reach",
            f"explode(sequence({south}, {north})) AS _band",
        )
        west = self._column("lon - _lon_reach", "_band")
        east = self._column("lon + _lon_reach", "_band")
        count = self._column_count("_band")
        cells = bands.selectExpr(
            "* EXCEPT (lon, _lon_reach)",
            f"explode(sequence({west}, least({east}, {west} + {count} - 1))) AS _column",
        )
        return cells.withColumn("_column", expr(f"pmod(_column, {count})"))

    def _band(self, lat: str) -> str:
        return f"floor(({lat}) / {self._height})"

    def _column_count(self, band: str) -> str:
        return f"greatest(1, floor(360 * cos(radians(({band} + 0.5D) * {self._height})) / {self._height}))"

    def _column(self, lon: str, band: str) -> str:
        """Return SQL for the column index relative to the prime meridian, before wraparound."""
        return f"floor(({lon}) / 360 * {self._column_count(band)})"
