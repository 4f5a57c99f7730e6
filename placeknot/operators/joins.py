"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct

from placeknot.operators.lineage import materialize

BROADCAST_ROWS = 500_000
BLOCK_ROWS = 1_000
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_FILTER_WORD = 8
_SAMPLING_INTERVAL = 32
_BLOCK_PAIRS_PER_TASK = 64
_MAX_TASKS = 200_000


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"Join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    return expr(f"xxhash64({', '.join(keys)})")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A side that was just aggregated by the key breaks the first
    condition. Adding the key's hash to the join keys restores both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(rows, lookup, keys)
    rows = rows.withColumn("_key", key_hash)
    lookup = lookup.withColumn("_key", key_hash)
    return rows.join(lookup, ["_key", *keys], how).drop("_key")


def make_id_joiner(
    ids: DataFrame, on: str | list[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins rows to a materialized table of short ids.

    The table is counted once. It is broadcast if it has at most BROADCAST_ROWS rows, and shuffled otherwise. In that
    case, inner, semi and anti joins shuffle only the rows that pass a Bloom filter of the ids, provided the filter
    fits in MAX_FILTER_WORDS. With the filter, an anti join reads the rows twice.
    """
    num_ids = ids.count()
    if num_ids <= BROADCAST_ROWS:
        return lambda rows: rows.join(broadcast(ids), on, how)
    if (
        how not in ("inner", "left_semi", "left_anti")
        or _bloom_word_count(num_ids) > MAX_FILTER_WORDS
    ):
        return lambda rows: skew_join(rows, ids, on, how)
    bloom, might_contain = _bloom_filter(
        ids, on if isinstance(on, str) else ", ".join(on), _bloom_word_count(num_ids)
    )

    def join_with_prefilter(rows: DataFrame) -> DataFrame:
        joined = skew_join(rows.join(bloom, might_contain, "left_semi"), ids, on, how)
        return (
            joined.unionByName(rows.join(bloom, might_contain, "left_anti"))
            if how == "left_anti"
            else joined
        )

    return join_with_prefilter


def with_membership(
    rows: DataFrame, value: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col`: whether the expression `value` occurs in the single-column `values`."""
    lookup = values.toDF("_value").distinct().withColumn(flag_col, lit(True))
    joined = skew_join(rows.withColumn("_value", expr(value)), lookup, "_value", "left")
    return joined.fillna(False, flag_col).drop("_value")


def bloom_prefilter(
    rows: DataFrame, others: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Drop nearly all rows whose `key` does not occur in `others`, without shuffling them. Matches are always kept.

    The keys of `others`, about `expected_keys` in number, are broadcast as a Bloom filter of at most MAX_FILTER_WORDS
    longs. If the filter would be larger, all rows are kept.
    """
    words = _bloom_word_count(expected_keys)
    return (
        rows
        if words > MAX_FILTER_WORDS
        else rows.join(*_bloom_filter(others, key, words), "left_semi")
    )


def _bloom_word_count(keys: int) -> int:
    return keys // _KEYS_PER_FILTER_WORD + 1


def _bloom_filter(members: DataFrame, key: str, words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a broadcast table, and the join condition that tests a row's key against it."""
    word_index = f"pmod(shiftright(xxhash64({key}), 24), {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom = members.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return broadcast(bloom), expr(
        f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    min_tasks: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join, salting each hot key into blocks of about `block_rows` rows per side.

    AQE detects skew by input size, so it misses a key whose few megabytes expand into billions of comparisons. A
    preliminary job finds these keys. Each of their rows is assigned to one block on its own side and replicated for
    every block on the other, so each pair of rows is still joined exactly once. Salts are derived from row content,
    which makes them safe to recompute but cannot spread exact duplicates.
    If the result is known to be large, set `min_tasks` to use at least that many tasks.
    """
    key_hash = _key_hash(left, right, on)
    left, right = left.withColumn("_hash", key_hash), right.withColumn(
        "_hash", key_hash
    )
    hot_keys = materialize(_hot_key_block_counts(left, right, block_rows))
    block_pairs = (
        hot_keys.selectExpr("sum(_left_blocks * _right_blocks)").first()[0] or 0
    )
    # The merge hints prevent a broadcast: size estimates ignore explode(), which usually feeds this join.
    if not block_pairs and min_tasks <= 1:
        return left.join(right.hint("merge"), ["_hash", *on]).drop("_hash")

    # Only an explicit partition count stops AQE from coalescing the blocks. The join keys are packed into a struct,
    # because Spark would remove a constant key from the join and then reshuffle. It would also reshuffle to cast a
    # key that is nullable on only one side, so both sides are cast to the same type.
    packed_key = struct(*on).cast(left.select(*on).schema.simpleString())
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions,
        min(max(block_pairs // _BLOCK_PAIRS_PER_TASK, min_tasks), _MAX_TASKS),
    )
    keys = ["_hash", "_left_salt", "_right_salt", "_on"]
    join_block_counts = make_id_joiner(hot_keys, "_hash", "left")
    left, right = (
        _add_salt(df, join_block_counts, side, other_side)
        .withColumn("_on", packed_key)
        .drop(*on)
        .repartition(num_partitions, *keys)
        for df, side, other_side in ((left, "left", "right"), (right, "right", "left"))
    )
    return left.join(right.hint("merge"), keys).select("_on.*", "*").drop(*keys)


def _hot_key_block_counts(
    left: DataFrame, right: DataFrame, block_rows: int
) -> DataFrame:
    """Return the number of blocks on each side for every key that needs more than one.

    Row counts are estimated from a deterministic sample. They affect only load balancing.
    """

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        in_sample = f"pmod(xxhash64({', '.join(df.columns)}), {_SAMPLING_INTERVAL}) = 0"
        return df.filter(in_sample).selectExpr("_hash", f"{is_left} AS is_left")

    def block_count_expr(condition: str) -> str:
        return f"greatest(ceil(count_if({condition}) * {_SAMPLING_INTERVAL} / {block_rows}), 1)"

    return (
        sample_keys(left, True)
        .union(sample_keys(right, False))
        .groupBy("_hash")
        .agg(
            expr(f"{block_count_expr('is_left')} AS _left_blocks"),
            expr(f"{block_count_expr('NOT is_left')} AS _right_blocks"),
        )
        .filter("_left_blocks * _right_blocks > 1")
    )


def _add_salt(
    df: DataFrame,
    join_block_counts: Callable[[DataFrame], DataFrame],
    side: str,
    other_side: str,
) -> DataFrame:
    return join_block_counts(df).selectExpr(
        *df.columns,
        f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_{side}_blocks, 1)) AS _{side}_salt",
        f"explode(sequence(0, coalesce(_{other_side}_blocks, 1) - 1)) AS _{other_side}_salt",
    )
