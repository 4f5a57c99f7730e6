"""Test row positions and neighbours across range partitions against sorted Python lists."""

import random
from bisect import bisect_left

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from placeknot.operators.ordering import with_group_position, sorted_neighbours
from placeknot.sources.literals import literal_table
from tests.plans import get_executed_plan, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_skewed_group_is_numbered_in_order_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["", "cold"]), value)
        for value in rng.sample(range(10**6), 3000)
    ]
    result_df = with_group_position(
        literal_table(spark, rows, "name STRING, value INT"), ["name"], [desc("value")]
    )
    groups = {
        name: sorted(
            (value for group_key, value in rows if group_key == name), reverse=True
        )
        for name in ("hot", "", "cold")
    }
    assert sorted(
        result_df.select("name", "position", "total", "value").collect()
    ) == sorted(
        (name, position, len(values), value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    )
    assert (
        max(
            row["count"]
            for row in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(rows) / 4
    )


def test_group_position_is_unique_for_duplicates_and_handles_empty_input(spark):
    df = literal_table(spark, [("a", None)] * 3, "name STRING, value INT")
    assert sorted(
        row.position for row in with_group_position(df, ["name"], ["value"]).collect()
    ) == [0, 1, 2]
    assert with_group_position(df.limit(0), ["name"], ["value"]).isEmpty()


def test_finds_neighbours_across_partitions_without_targets(spark):
    rng = random.Random(2)
    keys = {
        "sparse": [5, 6, 7, 990],
        "dense": sorted(rng.sample(range(1000), 300)),
        "void": [],
    }
    targets = [
        (name, key, key) for name, target_keys in keys.items() for key in target_keys
    ]
    probes = [
        (rng.choice(["sparse"] * 6 + list(keys)), rng.randrange(1000), probe_id)
        for probe_id in range(1500)
    ]
    neighbours_df = sorted_neighbours(
        literal_table(spark, probes, "name STRING, key INT, probe INT"),
        literal_table(spark, targets, "name STRING, key INT, target INT"),
        ["name"],
        "key",
        2,
    )
    insertion_points = (
        (probe_id, keys[name], bisect_left(keys[name], key))
        for name, key, probe_id in probes
    )
    expected = [
        (probe_id, target)
        for probe_id, target_keys, index in insertion_points
        for target in target_keys[max(index - 2, 0) : index + 2]
    ]
    assert sorted(neighbours_df.select("probe", "target").collect()) == expected


def test_sorted_neighbours_avoids_extra_window_sort(spark):
    probes_df = spark.range(0, 200, 2).selectExpr(
        "0 AS part", "id AS key", "id AS probe"
    )
    targets_df = spark.range(1, 200, 2).selectExpr(
        "0 AS part", "id AS key", "id AS target"
    )
    neighbours_df = sorted_neighbours(probes_df, targets_df, ["part"], "key", 3).select(
        "probe", "target"
    )
    assert "Window" not in get_executed_plan(neighbours_df)
    assert sorted(neighbours_df.collect()) == [
        (a, b) for a in range(0, 200, 2) for b in range(1, 200, 2) if abs(a - b) <= 5
    ]
