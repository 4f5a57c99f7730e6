"""Greedy one-to-one assignment between two sets."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lag, lit, spark_partition_id, struct

from placeknot.operators.components import connected_components
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize, materialize_pass
from placeknot.operators.ranking import Order, first_row, top_k

SWEEP_ROWS = 100_000
_STALL_RATIO = 0.9
# A state has one bit per node crossing a slice boundary, set if that node is already matched. A set of states is a
# bitmask with one bit per state. The masks below cover all states, and the states where each boundary node is matched.
_MAX_BOUNDARY_NODES = 8
_NUM_STATES = 1 << _MAX_BOUNDARY_NODES
_ALL_STATES_MASK = (1 << _NUM_STATES) - 1
_TAKEN_STATE_MASKS = [
    sum(1 << state for state in range(_NUM_STATES) if state >> bit & 1)
    for bit in range(_MAX_BOUNDARY_NODES)
]
_STATE_KEY = ["_group", "_slice", "_state"]


def greedy_assignment(
    pairs: DataFrame, left: str, right: str, order: Order, sweep_rows: int = SWEEP_ROWS
) -> DataFrame:
    """Return the greedy matching: scan `pairs` in `order` and select each pair whose endpoints are both unmatched.

    A pair ranked first at both endpoints is always selected, so each pass selects all such pairs and removes those
    that conflict with them (Blelloch, Fineman and Shun, 2012). A dependency chain would need one pass per link, so
    when progress stalls, simple chains are resolved by pointer jumping. If that also stalls, the pairs are swept in
    slices of up to `sweep_rows`. A sweep resolves a whole component if few nodes cross each of its slice boundaries,
    and otherwise at least its next slice.

    `order` must be a total order. `pairs` is read several times and should be materialized.
    """
    remaining = pairs
    matches_by_pass = [pairs.limit(0)]
    previous_size = math.inf
    use_pointer_jumping = False
    while size := remaining.count():
        pass_no = len(matches_by_pass)
        stalled = (
            size > _STALL_RATIO * previous_size and previous_size - size < sweep_rows
        )
        use_pointer_jumping = stalled and not use_pointer_jumping
        if use_pointer_jumping:
            matches = _resolve_chains(remaining, left, right, order)
        elif stalled:
            slices = math.ceil(size / sweep_rows)
            if "_group" not in remaining.columns:
                # First sweep only: the components left after it are wide and progress fastest in full-size slices.
                slices = max(slices, pairs.sparkSession.sparkContext.defaultParallelism)
                remaining = _with_component_ids(remaining, left, right)
            matches = _sweep(remaining, left, right, order, slices)
        else:
            best_per_right = first_row(remaining, [right], order).select(left, right)
            matches = first_row(remaining, [left], order).join(
                best_per_right, [left, right], "left_semi"
            )
        matches = materialize(matches.select(*pairs.columns))
        matches_by_pass.append(matches)
        for endpoint in (left, right):
            remaining = skew_join(
                remaining, matches.select(endpoint), endpoint, "left_anti"
            )
        remaining = materialize_pass(remaining, pass_no)
        previous_size = size
    return reduce(DataFrame.unionByName, matches_by_pass)


def _resolve_chains(pairs: DataFrame, left: str, right: str, order: Order) -> DataFrame:
    """Select the pairs with no earlier conflict, and every second pair in the chains that depend on them.

    A pair with exactly one earlier conflicting pair is selected if and only if that pair is not. Each such pair
    stores a pointer (`ahead`) and the parity of its distance to the target (`even`). Pointers double in length until
    they pass a pair known to be selected and become null. Those reaching a pair with several earlier conflicts are
    dropped.
    """
    pairs = materialize(
        first_row(pairs, [left, right], order).withColumn("_pair", struct(left, right))
    )

    def top_two_with_predecessor(endpoint: str) -> DataFrame:
        predecessor = lag("_pair").over(Window.partitionBy(endpoint).orderBy("_rank"))
        return top_k(pairs, [endpoint], order, 2, "_rank").select(
            "_pair", predecessor.alias("ahead")
        )

    links = materialize(
        top_two_with_predecessor(left)
        .union(top_two_with_predecessor(right))
        .groupBy("_pair")
        .agg(
            expr("max(ahead) AS ahead"),
            expr("count(*) = 2 AND count(ahead) < 2 AS plain"),
        )
        .filter("plain")
        .selectExpr("_pair", "ahead", "ahead IS NULL AS even")
    )
    pass_no = 0
    while not (unresolved := links.filter("ahead IS NOT NULL")).isEmpty():
        pass_no += 1
        joined = unresolved.join(
            links.toDF("ahead", "further", "even_further"), "ahead"
        )
        doubled = joined.selectExpr(
            "_pair", "further AS ahead", "even = even_further AS even"
        )
        links = materialize_pass(
            links.filter("ahead IS NULL").union(doubled).hint("rebalance"), pass_no
        )
    return pairs.join(links.filter("even").select("_pair"), "_pair", "left_semi")


def _with_component_ids(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add the connected component id as `_group`. A hash collision merges components without changing the matching."""
    hashed = pairs.selectExpr(
        "*", f"xxhash64(0, {left}) AS _left", f"xxhash64(1, {right}) AS _right"
    )
    components = connected_components(
        hashed.selectExpr("_left AS src", "_right AS dst")
    ).toDF("_left", "_group")
    return materialize(skew_join(hashed, components, "_left").drop("_left", "_right"))


def _sweep(
    pairs: DataFrame, left: str, right: str, order: Order, slices: int
) -> DataFrame:
    """Range-partition the pairs into equal slices by component and `order`, and match all slices in parallel.

    A slice's result for a component depends only on which of its boundary nodes are already matched. If there are few
    of them, the slice speculatively evaluates all such states at once. Each state transitions to a state at the next
    boundary, and following the transitions from the component's first slice gives the actual state of each slice.
    """
    partitioned = pairs.repartitionByRange(slices, "_group", *order)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    boundary_nodes = materialize(_slice_boundary_nodes(sliced, left, right))
    first_slices = materialize(
        sliced.groupBy("_group").agg(expr("min(_slice) AS _slice"))
    )
    boundaries = boundary_nodes.select("_group", "_slice").distinct()

    eligible = skew_join(
        sliced, first_slices.union(boundaries), ["_group", "_slice"], "left_semi"
    )
    for side, endpoint in enumerate((left, right)):
        markers = boundary_nodes.filter(f"_end.side = {side}").selectExpr(
            f"_end.{endpoint}", f"struct(_slice, bit) AS _cross{side}"
        )
        eligible = skew_join(eligible, markers, endpoint, "left")
    sorted_pairs = eligible.repartitionById(slices, "_slice").sortWithinPartitions(
        "_slice", *order
    )
    evaluated = materialize(_with_wins(sorted_pairs, left, right))

    is_selected = "bit_get(_wins[INT(_state DIV 32)], _state % 32) = 1"
    states = f"explode(sequence(0, {_NUM_STATES - 1})) AS _state"
    outgoing = evaluated.selectExpr(
        "*", "explode(array(_cross0, _cross1)) AS mark"
    ).filter("mark._slice > _slice")
    taken_bits = (
        outgoing.selectExpr("*", states)
        .filter(is_selected)
        .selectExpr(*_STATE_KEY, "shiftleft(1, mark.bit)")
    )
    transitions = boundaries.selectExpr(
        "_group", "_slice - 1 AS _slice", states, "0 AS bits"
    ).union(taken_bits)
    transitions = transitions.groupBy(*_STATE_KEY).agg(
        expr("struct(_slice + 1 AS _slice, bit_or(bits) AS _state) AS next")
    )
    actual_states = _reachable_states(
        first_slices.withColumn("_state", lit(0)), transitions
    )
    return skew_join(evaluated, actual_states, ["_group", "_slice"]).filter(is_selected)


def _slice_boundary_nodes(sliced: DataFrame, left: str, right: str) -> DataFrame:
    """Return each node (`_end`) that crosses into a `_slice` of its component, with its state `bit`.

    A boundary is included only if at most _MAX_BOUNDARY_NODES nodes cross it and none extends into a later slice.
    """
    endpoints = f"struct(0 AS side, {left}, NULL AS {right}), struct(1 AS side, NULL AS {left}, {right})"
    by_node = sliced.selectExpr(
        "_group", "_slice", f"explode(array({endpoints})) AS _end"
    ).groupBy("_group", "_end")
    boundary_nodes = by_node.agg(
        expr("min(_slice) + 1 AS _slice"), expr("max(_slice) AS last")
    ).filter("_slice <= last")
    ranked = top_k(
        boundary_nodes,
        ["_group", "_slice"],
        [desc("last"), "_end"],
        _MAX_BOUNDARY_NODES + 1,
    )
    is_narrow = expr(
        f"every(rank <= {_MAX_BOUNDARY_NODES} AND last = _slice) OVER (PARTITION BY _group, _slice)"
    )
    return (
        ranked.withColumn("is_narrow", is_narrow)
        .filter("is_narrow")
        .withColumn("bit", col("rank") - 1)
    )


def _with_wins(in_turn: DataFrame, left: str, right: str) -> DataFrame:
    """Add `_wins`, a bitmask of the slice's input states in which the pair is selected, packed 32 bits per element."""

    def evaluate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken_masks = {}
        for batch in batches:
            packed_masks = []
            for row in batch.select(
                [left, right, "_slice", "_cross0", "_cross1"]
            ).to_pylist():
                endpoints, selected_mask = (
                    (0, row[left]),
                    (1, row[right]),
                ), _ALL_STATES_MASK
                for endpoint, marker in zip(
                    endpoints, (row["_cross0"], row["_cross1"])
                ):
                    is_incoming = marker and marker["_slice"] == row["_slice"]
                    selected_mask &= ~taken_masks.setdefault(
                        endpoint,
                        _TAKEN_STATE_MASKS[marker["bit"]] if is_incoming else 0,
                    )
                for endpoint in endpoints:
                    taken_masks[endpoint] |= selected_mask
                packed_masks.append(
                    [
                        selected_mask >> shift & 0xFFFFFFFF
                        for shift in range(0, _NUM_STATES, 32)
                    ]
                )
            yield batch.append_column(
                "_wins", pa.array(packed_masks, pa.list_(pa.int64()))
            )

    return in_turn.mapInArrow(
        evaluate_states,
        in_turn.withColumn("_wins", lit(None).cast("array<bigint>")).schema,
    )


def _reachable_states(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the initial `states` and all states reachable from them, doubling the transition length on each pass."""
    for pass_no in count(1):
        transitions = materialize_pass(transitions, pass_no)
        if transitions.isEmpty():
            return states
        states = materialize(
            states.union(
                transitions.join(states, _STATE_KEY).select("_group", "next.*")
            ).hint("rebalance")
        )
        next_hops = transitions.selectExpr(
            "_group", "struct(_slice, _state) AS next", "next AS further"
        )
        transitions = transitions.join(next_hops, ["_group", "next"]).selectExpr(
            *_STATE_KEY, "further AS next"
        )
