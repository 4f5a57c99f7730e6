"""Spatial index for finding entities near a place by search key, such as a name or an external id."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placeknot.functions.ids import id_sort_key
from placeknot.graph.model import Graph
from placeknot.operators.joins import make_id_joiner, salted_join, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.neighbours import nearest_candidates
from placeknot.operators.radius import radius_join
from placeknot.operators.ranking import first_row

FREQUENT_ENTITY_THRESHOLD = 32
_SCATTERED_CELL_KM = 300


@dataclass(frozen=True)
class SearchIndex:
    """A reusable index with one row per combination of an entity's points and search keys.

    That cross product would explode for entities with both many keys and many points. These are stored separately in
    `sprawling_keys` and `sprawling_points`, and searched in two joins: key to entity, then entity to points.
    `many_points` lists all entities with more than FREQUENT_ENTITY_THRESHOLD points, or is None if there are none.
    """

    filed: DataFrame
    sprawling_keys: DataFrame | None = None
    sprawling_points: DataFrame | None = None
    many_points: DataFrame | None = None

    @classmethod
    def build(cls, graph: Graph, targets: DataFrame) -> "SearchIndex":
        """Build the index from distinct rows of `entity`, `search_key` and any extra columns. Key '' means no key."""
        points = graph.points()
        many_points = frequent_entities(graph.rows("coords"))
        if many_points.isEmpty():
            return cls(materialize(skew_join(targets, points, "entity")))
        targets = materialize(targets)
        many_points = materialize(many_points)
        high_fanout = materialize(many_points.intersect(frequent_entities(targets)))
        keyed = targets.filter("search_key <> ''")
        keyless = targets.filter("search_key = ''")
        regular_targets = skew_join(
            keyed, high_fanout, "entity", "left_anti"
        ).unionByName(keyless)
        return cls(
            materialize(skew_join(regular_targets, points, "entity")),
            materialize(skew_join(keyed, high_fanout, "entity", "left_semi")),
            materialize(skew_join(points, high_fanout, "entity", "left_semi")),
            many_points,
        )

    @property
    def target_columns(self) -> list[str]:
        return [column for column in self.filed.columns if column not in ("lon", "lat")]

    def around(
        self,
        centres: DataFrame,
        radius_km: float | str,
        on: Sequence[str] = ("search_key",),
        cell_km: float | str | None = None,
    ) -> DataFrame:
        """Join the centres to the indexed points, returning one row per centre and point within the radius."""
        hits = radius_join(centres, self.filed, radius_km, on, cell_km)
        if self.sprawling_keys is None:
            return hits
        key_matches = salted_join(centres, self.sprawling_keys, on)
        high_fanout_hits = radius_join(
            key_matches,
            self.sprawling_points,
            radius_km,
            ["entity"],
            _SCATTERED_CELL_KM,
        )
        return hits.unionByName(high_fanout_hits)

    def nearest(self, centres: DataFrame, radius_km: float) -> DataFrame:
        """Return a few (`entity`, `distance_km`) rows per centre, including its nearest entity with the same key."""

        def find_candidates(
            queries: DataFrame, points: DataFrame, join_key: str, owner_column: str
        ) -> DataFrame:
            hits = nearest_candidates(
                queries, points, owner_column, 1, by=[join_key], within_km=radius_km
            )
            return hits.select(
                *centres.drop("lon", "lat").columns, "entity", "distance_km"
            )

        filter_by_key = make_id_joiner(
            materialize(centres.select("search_key").distinct()),
            "search_key",
            "left_semi",
        )
        # Entities with the same key and coordinates tie for every centre, so deduplicate to the first in id order.
        points = materialize(
            first_row(
                filter_by_key(self.filed), ["search_key", "lon", "lat"], [id_sort_key()]
            )
        )
        hits = find_candidates(centres, points, "search_key", "entity")
        if self.sprawling_keys is None or self.sprawling_keys.isEmpty():
            return hits
        key_matches = salted_join(centres, self.sprawling_keys, ["search_key"])
        high_fanout_points = self.sprawling_points.selectExpr("*", "entity AS owner")
        return hits.unionByName(
            find_candidates(key_matches, high_fanout_points, "entity", "owner")
        )


def frequent_entities(df: DataFrame) -> DataFrame:
    """Return the entities with more than FREQUENT_ENTITY_THRESHOLD rows in `df`."""
    return (
        df.groupBy("entity")
        .count()
        .filter(f"count > {FREQUENT_ENTITY_THRESHOLD}")
        .select("entity")
    )
