import itertools
import math
import random

import pytest

from placeknot.operators.cell_tree import CellTree, SplitThresholds
from placeknot.operators.neighbours import (
    min_distance,
    max_distance,
    nearest_candidates,
)
from placeknot.operators.proximity import proximity_edges
from placeknot.operators.radius import radius_join
from placeknot.operators.range_count import count_within
from placeknot.plans.searching import nearest_settlements
from placeknot.sources.literals import literal_table
from tests.brute_force import components, haversine_km
from tests.plans import get_executed_plan
from tests.tables import write_input_tables

ALWAYS_SPLIT = SplitThresholds(leaf_pairs=16, pass_pairs=0)
BOUNDARY_POINTS = [
    (0.0, 90.0),
    (77.0, 90.0),
    (0.0, -90.0),
    (180.0, 10.0),
    (-180.0, 10.0),
    (0.0, 0.0),
    (180.0, 0.0),
]


def generate_point_cluster(rng, centre, stddev_degrees, count):
    points = (
        (
            centre[0] + rng.gauss(0, stddev_degrees),
            centre[1] + rng.gauss(0, stddev_degrees),
        )
        for _ in range(count)
    )
    return [
        ((lon + 180) % 360 - 180, max(-90.0, min(90.0, lat))) for lon, lat in points
    ]


def generate_edge_case_points(seed):
    """Generate points across the globe, with dense clusters at a pole, on the antimeridian and in one town."""
    rng = random.Random(seed)
    uniform_points = [
        (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
        for _ in range(100)
    ]
    polar_points = [(rng.uniform(-180, 180), rng.uniform(88, 90)) for _ in range(60)]
    return (
        BOUNDARY_POINTS
        + uniform_points
        + polar_points
        + generate_point_cluster(rng, (180, 10), 0.6, 60)
        + generate_point_cluster(rng, (8, 47), 0.05, 60)
    )


def create_points_df(spark, id_col, owner_ids, points):
    rows = [(owner_id, *point) for owner_id, point in zip(owner_ids, points)]
    return literal_table(spark, rows, f"{id_col} INT, lon DOUBLE, lat DOUBLE")


@pytest.mark.parametrize("radius_km", [0.5, 50, 1200, 15_000, 30_000])
def test_radius_join_matches_brute_force(spark, radius_km):
    centres = generate_edge_case_points(1)
    points = generate_edge_case_points(2)
    input_dfs = create_points_df(
        spark, "a", itertools.count(), centres
    ), create_points_df(spark, "b", itertools.count(), points)
    actual = radius_join(*input_dfs, radius_km).collect()
    distances = {
        (a, b): haversine_km(centre, point)
        for a, centre in enumerate(centres)
        for b, point in enumerate(points)
    }
    expected = {pair: km for pair, km in distances.items() if km <= radius_km}
    assert len(actual) == len(expected)
    assert {(row.a, row.b): row.distance_km for row in actual} == pytest.approx(
        expected, abs=1e-6
    )


def test_nearest_candidates_include_nearest_owners_and_prune_most_pairs(spark):
    centres = generate_edge_case_points(3)
    points = generate_edge_case_points(4) + generate_point_cluster(
        random.Random(5), (-60, -20), 3, 700
    )
    owner_ids = [0 if i % 3 == 0 else i // 2 for i in range(len(points))]
    input_dfs = create_points_df(
        spark, "centre", itertools.count(), centres
    ), create_points_df(spark, "owner", owner_ids, points)
    candidates = nearest_candidates(*input_dfs, "owner", 3, ALWAYS_SPLIT).collect()

    def get_three_nearest_owners(owner_distances):
        return list(
            dict.fromkeys(
                owner_id
                for _, owner_id in sorted(
                    (round(km, 6), owner_id) for km, owner_id in owner_distances
                )
            )
        )[:3]

    for i, centre in enumerate(centres):
        actual = get_three_nearest_owners(
            (row.distance_km, row.owner) for row in candidates if row.centre == i
        )
        assert actual == get_three_nearest_owners(
            (haversine_km(centre, point), owner_id)
            for owner_id, point in zip(owner_ids, points)
        )
    assert len(candidates) < len(centres) * len(points) / 20


def test_colocated_settlements_are_ranked_in_id_order(spark, tmp_path):
    entities = [f"Q{i}" for i in range(8, 5_000)]
    input_dir = write_input_tables(
        tmp_path,
        places=[{"fid": fid, "lon": 1.0, "lat": 1.0} for fid in range(5_000)],
        claims=[(entity, "instance_of", "Q10", "normal") for entity in entities],
        coords=[(entity, 0.0, 0.0) for entity in entities] + [("Q4000", 1.0, 1.1)],
    )
    rank_counts_df = (
        nearest_settlements(spark, input_dir).groupBy("nearness", "entity").count()
    )
    assert sorted(rank_counts_df.collect()) == [
        (1, "Q4000", 5_000),
        (2, "Q8", 5_000),
        (3, "Q9", 5_000),
    ]


def test_count_within_counts_each_owner_once_by_its_nearest_point(spark):
    rng = random.Random(10)
    centres = generate_edge_case_points(11)
    radii = (20, 50, 150)
    anchors = generate_edge_case_points(12) + generate_point_cluster(
        rng, (8, 47), 0.3, 400
    )
    points_by_owner = [
        [
            anchor,
            *generate_point_cluster(
                rng, anchor, rng.choice([0.01, 0.01, 1]), rng.randrange(3)
            ),
        ]
        for anchor in anchors
    ]
    owner_ids = [
        owner_id for owner_id, points in enumerate(points_by_owner) for _ in points
    ]
    points_df = create_points_df(
        spark, "owner", owner_ids, itertools.chain(*points_by_owner)
    )
    centres_df = create_points_df(spark, "id", itertools.count(), centres)
    counts_df = count_within(centres_df, "id", points_df, "owner", radii, ALWAYS_SPLIT)
    min_distances = [
        [
            min(haversine_km(centre, point) for point in points)
            for points in points_by_owner
        ]
        for centre in centres
    ]
    expected = [
        (centre_id, *(sum(km <= radius for km in distances) for radius in radii))
        for centre_id, distances in enumerate(min_distances)
    ]
    assert sorted(counts_df.collect()) == expected


def test_max_distance_matches_brute_force(spark):
    groups = [
        generate_edge_case_points(6)[7:],
        generate_point_cluster(random.Random(7), (179, -40), 2, 200),
        [(1.0, 2.0)],
        BOUNDARY_POINTS,
    ]
    owner_ids = [owner_id for owner_id, group in enumerate(groups) for _ in group]
    distances_df = max_distance(
        create_points_df(spark, "owner", owner_ids, itertools.chain(*groups)),
        ["owner"],
        ALWAYS_SPLIT,
    )
    expected = {
        owner_id: max(haversine_km(a, b) for a in group for b in group)
        for owner_id, group in enumerate(groups)
    }
    assert dict(distances_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_min_distance_matches_brute_force(spark):
    rng = random.Random(8)
    left = generate_point_cluster(rng, (179.9, 0), 0.01, 200)
    right = generate_point_cluster(rng, (-179.9, 0), 0.01, 200)
    input_dfs = (
        create_points_df(spark, "pair", itertools.repeat(1), points)
        for points in (left, right)
    )
    actual = min_distance(*input_dfs, ["pair"], 10, ALWAYS_SPLIT).first().distance_km
    assert actual == pytest.approx(min(haversine_km(a, b) for a in left for b in right))


@pytest.mark.parametrize("effort", [SplitThresholds(), ALWAYS_SPLIT])
def test_proximity_edges_yield_same_connected_components_as_brute_force(spark, effort):
    rng = random.Random(9)
    points = (
        generate_point_cluster(rng, (8, 47), 0.01, 300)
        + generate_point_cluster(rng, (180, 0), 0.25, 500)
        + [(20.0, 20.0)] * 50
    )
    rows = [(i, *point, "ab"[i % 7 == 0]) for i, point in enumerate(points)]
    points_df = literal_table(
        spark, rows, "owner INT, lon DOUBLE, lat DOUBLE, label STRING"
    )
    edges = proximity_edges(points_df, "owner", 5, ["label"], effort).collect()
    same_label_pairs = (
        (a, b) for a, b in itertools.combinations(rows, 2) if a[3] == b[3]
    )
    nearby_pairs = [
        (a[0], b[0]) for a, b in same_label_pairs if haversine_km(a[1:3], b[1:3]) <= 5
    ]
    assert components(edges) == components(nearby_pairs)
    assert len(edges) < len(nearby_pairs) / 10


def test_cell_tree_cubes_and_members_are_never_broadcast(spark):
    tree = CellTree(
        spark.range(500).selectExpr("id", "id / 10 AS lon", "id / 20 AS lat")
    )
    cells_df = spark.range(64, 128).toDF("a_cell")
    for df in (tree.cubes(1, "a"), tree.members([1, 2], "a")):
        assert "Broadcast" not in get_executed_plan(df.join(cells_df, "a_cell"))
