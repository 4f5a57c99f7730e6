"""Row positions and sorted-neighbourhood joins for groups of any size.

A window function would process each group in a single task. These operators range-partition the rows instead, number
them within each partition, and add offsets computed from per-partition, per-group subtotals. The grouping columns `by`
must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.ranking import Order

_POSITIONS_PER_RANGE = 16


def with_group_position(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based `position` in its group and the group size `total`. Evaluates the input twice."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    index_columns = {
        "_slice": spark_partition_id(),
        "_count": monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(index_columns))
    stats = partitioned.groupBy("_slice", *by).agg(
        expr("count(*) AS size"), expr("min(_count) AS first")
    )
    return _add_slice_offsets(partitioned, by, stats)


def sorted_neighbours(
    probes: DataFrame, targets: DataFrame, by: Sequence[str], key: str, k: int
) -> DataFrame:
    """Pair each probe with the `k` preceding and `k` following targets in its group, sorted by `key`.

    Applies the sorted-neighbourhood method (Hernández and Stolfo, 1995) to two tables that share only `by` and `key`.
    Only targets count towards the window size, so probes do not affect each other's results. Targets with the same key
    as a probe sort after it.
    """
    combined = probes.withColumn("_is_target", lit(False))
    combined = combined.unionByName(
        targets.withColumn("_is_target", lit(True)), allowMissingColumns=True
    )
    order = [key, "_is_target", *combined.drop(*by, key, "_is_target").columns]
    sorted_df = combined.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    row_index = monotonically_increasing_id() % (1 << 33)
    partitioned = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )

    # Preceding targets = preceding rows - preceding probes, which avoids a second sort.
    indexed = partitioned.filter("_is_target").withColumn("_count", row_index)
    indexed = indexed.union(
        partitioned.filter("NOT _is_target").withColumn(
            "_count", col("_row") - row_index
        )
    )
    stats = indexed.groupBy("_slice", *by).agg(
        expr("count_if(_is_target) AS size"), expr("min(_count) AS first")
    )
    ranked = _add_slice_offsets(indexed, by, stats)

    # Binned range join: explode each probe to the bins its window overlaps (usually one) instead of to every position.
    first = f"greatest(position - {k}, 0)"
    last = f"least(position + {k}, total) - 1"
    probe_bins = f"explode(sequence({first} DIV {_POSITIONS_PER_RANGE}, ({last}) DIV {_POSITIONS_PER_RANGE}))"
    window_exprs = f"{first} AS _first", f"{last} AS _last", f"{probe_bins} AS _stretch"
    probe_df = ranked.filter("NOT _is_target AND total > 0").selectExpr(
        *probes.columns, *window_exprs
    )
    target_bin = f"position DIV {_POSITIONS_PER_RANGE} AS _stretch"
    target_df = ranked.filter("_is_target").selectExpr(
        *targets.drop(key).columns, "position", target_bin
    )
    pairs = skew_join(probe_df, target_df.hint("merge"), [*by, "_stretch"]).filter(
        "position BETWEEN _first AND _last"
    )
    return pairs.drop("position", "_first", "_last", "_stretch")


def _add_slice_offsets(df: DataFrame, by: Sequence[str], stats: DataFrame) -> DataFrame:
    """Convert the partition-local `_count` to a group-wide `position`.

    `stats` holds the `size` and `first` index of each group in each partition.
    """
    window = Window.partitionBy(*by)
    offsets = stats.select(
        "_slice",
        *by,
        (
            F.sum("size").over(window.orderBy("_slice")) - col("size") - col("first")
        ).alias("_shift"),
        F.sum("size").over(window).alias("total"),
    )
    with_offsets = make_id_joiner(materialize(offsets), ["_slice", *by])(df)
    return with_offsets.withColumn("position", expr("_count + _shift")).drop(
        "_slice", "_count", "_shift"
    )
