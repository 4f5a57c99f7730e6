from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from placeknot.operators import joins
from placeknot.operators.radius import radius_join
from placeknot.operators.ranking import DuplicateKeyError, require_unique, top_k
from tests.plans import get_executed_plan, settings


def create_skewed_df(spark, value_col, num_rows):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def test_salted_join_returns_each_pair_exactly_once(spark):
    left = create_skewed_df(spark, "a", 900)
    right = create_skewed_df(spark, "b", 600)
    salted_df = joins.salted_join(left, right, ["key"], block_rows=40)
    assert "_left_salt" in get_executed_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(left.join(right, "key").collect())


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_salted_join_distributes_hot_key_despite_partition_coalescing(spark):
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    partition_sizes = count_rows_per_partition(
        joins.salted_join(
            create_skewed_df(spark, "a", 24_000),
            create_skewed_df(spark, "b", 24_000),
            ["key"],
        )
    )
    assert sum(partition_sizes) == 8000 * 8000 + 16_000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_radius_join_distributes_dense_cluster_across_partitions(spark):
    def create_cluster_df(id_col):
        return spark.range(6000).selectExpr(
            f"id AS {id_col}", "10.3D + id / 1e6 AS lon", "48.2D AS lat"
        )

    partition_sizes = count_rows_per_partition(
        radius_join(create_cluster_df("a"), create_cluster_df("b"), 50)
    )
    assert sum(partition_sizes) == 6000 * 6000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skew_join_enables_aqe_skew_handling_against_aggregate(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        df = create_skewed_df(spark, "a", 30_000).withColumn(
            "text", expr("sha2(STRING(a), 256)")
        )
        counts_df = create_skewed_df(spark, "b", 300).groupBy("key").count()
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(joins.skew_join(df, counts_df, "key"))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        joins.skew_join(
            create_skewed_df(spark, "a", 3),
            spark.range(3).selectExpr("INT(id) AS key"),
            "key",
        )


@pytest.mark.parametrize(
    ("limit", "operator"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_id_join_broadcasts_only_up_to_row_limit(spark, monkeypatch, limit, operator):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.make_id_joiner(spark.range(10), "id")(spark.range(5, 50))
        assert operator in get_executed_plan(joined_df)
        assert sorted(row.id for row in joined_df.collect()) == [5, 6, 7, 8, 9]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [0, joins.MAX_FILTER_WORDS])
def test_id_join_above_broadcast_limit_matches_plain_join(
    spark, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    df = create_skewed_df(spark, "a", 3_000).selectExpr(
        "a", "nullif(key, 7) AS key", "STRING(a % 2) AS kind"
    )
    ids_df = spark.range(0, 3_000, 7).selectExpr("nullif(id, 7) AS key", "'1' AS kind")
    join_keys = ["key", "kind"]
    assert Counter(
        joins.make_id_joiner(ids_df, join_keys, how)(df).collect()
    ) == Counter(df.join(ids_df, join_keys, how).collect())


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 20)
    filtered_df = joins.bloom_prefilter(df, keys_df, "id", 5_000)
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 10_000
    assert joins.bloom_prefilter(df, keys_df, "id", 10**12) is df


def test_top_k_limits_each_group_before_the_shuffle(spark):
    top_df = top_k(create_skewed_df(spark, "a", 30), ["key"], [desc("a")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert top_df.filter("key = 0").orderBy("rank").collect() == [
        (0, 27, 1),
        (0, 24, 2),
    ]


def test_require_unique_reports_table_and_duplicate_key(spark):
    require_unique({"sound": create_skewed_df(spark, "a", 3)}, "key")
    with pytest.raises(DuplicateKeyError, match="faulty holds key 0 2 times"):
        require_unique(
            {
                "sound": create_skewed_df(spark, "a", 3),
                "faulty": create_skewed_df(spark, "a", 4),
            },
            "key",
        )


def test_salted_join_shuffles_once_when_key_nullability_differs(spark):
    left = create_skewed_df(spark, "a", 900)
    right = create_skewed_df(spark, "b", 600).withColumn("key", expr("nullif(key, 1)"))
    salted_df = joins.salted_join(left, right, ["key"], block_rows=40, min_tasks=11)
    assert (
        "ENSURE_REQUIREMENTS" not in get_executed_plan(salted_df)
        and salted_df.rdd.getNumPartitions() == 11
    )
    assert Counter(salted_df.collect()) == Counter(left.join(right, "key").collect())
