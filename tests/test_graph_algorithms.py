import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from placeknot.operators import assignment, joins
from placeknot.operators.assignment import greedy_assignment
from placeknot.operators.components import connected_components
from placeknot.operators.reachability import (
    strongly_connected_components,
    reachable,
    transitive_closure,
)
from placeknot.sources.literals import literal_table
from tests import brute_force


def create_edges_df(spark, edges):
    return literal_table(spark, edges, "src INT, dst INT")


def chain(start, length):
    return [(node, node + 1) for node in range(start, start + length)]


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def collect_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.component].append(row.node)
    assert len({row.node for row in rows}) == len(rows)
    return set(map(frozenset, groups.values()))


def test_transitive_closure_returns_shortest_path_lengths(spark):
    edges = (
        generate_random_edges(1, 60, 80)
        + chain(100, 130)
        + [(5, 5), (100, 101), (110, 150)]
    )
    nodes = {node for edge in edges for node in edge}
    expected = [
        (src, dst, hops)
        for src in nodes
        for dst, hops in brute_force.hops_from(src, edges).items()
    ]
    assert sorted(
        transitive_closure(create_edges_df(spark, edges)).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("depth", "broadcast_rows"), [(1500, joins.BROADCAST_ROWS), (20, 0)]
)
def test_reachable_has_no_depth_limit(spark, monkeypatch, depth, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    edges = generate_random_edges(2, 60, 70) + chain(100, depth) + [(100 + depth, 105)]
    roots = [0, 1, 100, 9999]
    actual_df = reachable(
        literal_table(spark, [(root,) for root in roots], "root INT"),
        create_edges_df(spark, edges),
    )
    expected = [
        (root, node) for root in roots for node in brute_force.hops_from(root, edges)
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_strongly_connected_components_match_brute_force(spark):
    chained_cycles = [
        edge
        for start in range(200, 240, 4)
        for edge in (*chain(start, 4), (start + 2, start))
    ]
    edges = (
        generate_random_edges(3, 80, 100)
        + chain(100, 60)
        + [(160, 100), (300, 300), (300, 100)]
        + chained_cycles
    )
    reachable_from = {
        node: brute_force.hops_from(node, edges) for edge in edges for node in edge
    }
    cycle_nodes = {src for src, dst in edges if src in reachable_from[dst]}
    expected = {
        frozenset(
            other for other in reachable_from[node] if node in reachable_from[other]
        )
        for node in cycle_nodes
    }
    assert (
        collect_groups(
            strongly_connected_components(create_edges_df(spark, edges)).collect()
        )
        == expected
    )


def test_connected_components_handle_long_chain_and_star(spark):
    edges = (
        generate_random_edges(4, 300, 200)
        + chain(1000, 3000)
        + [(5000, leaf) for leaf in range(5001, 7000)]
        + [(9000, 9000)]
    )
    assert collect_groups(
        connected_components(create_edges_df(spark, edges)).collect()
    ) == brute_force.components(edges)


@pytest.mark.parametrize("sweep_rows", [150, 100_000])
def test_greedy_assignment_matches_sequential_algorithm(spark, sweep_rows):
    conflict_chain = [(100 + (rank + 1) // 2, 100 + rank // 2) for rank in range(400)]
    pairs = list(dict.fromkeys(generate_random_edges(5, 40, 300))) + conflict_chain
    pairs_df = literal_table(
        spark,
        [(rank, *pair) for rank, pair in enumerate(pairs)],
        "turn INT, a INT, b INT",
    )
    assigned_pairs = (
        greedy_assignment(pairs_df, "a", "b", ["turn"], sweep_rows)
        .select("a", "b")
        .collect()
    )
    assert sorted(assigned_pairs) == sorted(brute_force.greedy_assignment(pairs))


def assert_matches_greedy_assignment(spark, pairs, sweep_rows):
    pairs_df = literal_table(
        spark,
        [(rank, *pair) for rank, pair in enumerate(pairs)],
        "turn INT, a INT, b INT",
    )
    assigned_pairs = (
        greedy_assignment(pairs_df, "a", "b", ["turn"], sweep_rows)
        .select("a", "b")
        .collect()
    )
    assert sorted(assigned_pairs) == sorted(brute_force.greedy_assignment(pairs))


def test_simple_conflict_chain_is_resolved_with_joins_only(spark, monkeypatch):
    monkeypatch.setattr(
        assignment, "_sweep", lambda *_: pytest.fail("The chain went through one task.")
    )
    pairs = [((rank + 1) // 2, rank // 2) for rank in range(1_000)]
    assert_matches_greedy_assignment(
        spark, [*pairs[:601], *reversed(pairs[601:]), pairs[300]], 50
    )


def test_pairs_with_multiple_higher_priority_conflicts_are_swept_in_slices(
    spark, monkeypatch
):
    original_sweep = assignment._sweep
    slice_counts = []
    monkeypatch.setattr(
        assignment,
        "_sweep",
        lambda *args: slice_counts.append(args[-1]) or original_sweep(*args),
    )
    assert_matches_greedy_assignment(
        spark,
        [
            (a, a + offset)
            for a in range(100)
            for offset in (-1, 0, 1)
            if a + offset >= 0
        ],
        150,
    )
    assert max(slice_counts) > 1


def test_chain_with_three_candidates_per_key_is_resolved_in_one_parallel_sweep(
    spark, monkeypatch
):
    original_with_wins = assignment._with_wins
    input_dfs = []
    monkeypatch.setattr(
        assignment,
        "_with_wins",
        lambda *args: input_dfs.append(args[0]) or original_with_wins(*args),
    )
    rng = random.Random(6)
    pairs = [
        (a, a + offset) for a in range(3000) for offset in (-1, 0, 1) if a + offset >= 0
    ]
    dense_pairs = rng.sample(
        [(a, b) for a in range(5000, 5040) for b in range(5000, 5040)], 1500
    )
    assert_matches_greedy_assignment(spark, pairs + sorted(dense_pairs), 1000)
    partition_sizes = [
        row["count"]
        for row in input_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(pairs) / 4 and all(
        df.filter("a < 5000").isEmpty() for df in input_dfs[1:]
    )
