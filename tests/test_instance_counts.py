import random
from collections import Counter, defaultdict

import pytest

from placeknot.graph.instances import count_instances
from placeknot.graph.model import Graph
from placeknot.operators import intervals
from placeknot.operators.intervals import ReachIndex
from placeknot.operators.lineage import materialize
from placeknot.sources.literals import literal_table
from tests import brute_force
from tests.tables import write_input_tables

GRAPH_DEPTH = 6000
# Deep hierarchies of GRAPH_DEPTH classes, each defined by a function returning the parents of class n.
# Their transitive closures have millions of pairs.
GRAPH_SHAPES = {
    "grandparents": lambda n: [n + 1, n + 2],
    "diamonds": lambda n: [n + 1, n + 2] if n % 3 == 0 else [n + 3 - n % 3],
    "ladder": lambda n: [n + 2 - n % 2, n + 3 - n % 2],
    "chain with leaves": lambda n: [n + 1 + n % 2],
    "chain with dead ends": lambda n: [] if n % 2 else [n + 1, n + 2],
}


def build_reach_index(spark, nodes, edges):
    edges = materialize(literal_table(spark, sorted(set(edges)), "src INT, dst INT"))
    return ReachIndex.build(
        literal_table(spark, [(node,) for node in nodes], "node INT"), edges
    )


def compute_totals(spark, index, weights):
    rows = index.totals(
        literal_table(spark, weights, "owner INT, node INT, weight LONG")
    ).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the number of rows materialized by each pass of the reachability index."""
    original_materialize_pass = intervals.materialize_pass
    row_counts = []

    def spy_materialize_pass(df, pass_no):
        materialized_df = original_materialize_pass(df, pass_no)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(intervals, "materialize_pass", spy_materialize_pass)
    return row_counts


def test_totals_match_brute_force_traversal(spark, monkeypatch):
    monkeypatch.setattr(intervals, "POSITIONS_PER_BLOCK", 5)
    rng = random.Random(0)
    node_ids = rng.sample(range(1000), 220)
    edges = [
        tuple(node_ids[n] for n in sorted(rng.sample(range(200), 2)))
        for _ in range(400)
    ]
    weights = [(None, node, rng.randint(1, 9)) for node in rng.choices(node_ids, k=60)]
    weights += [
        (owner, node, owner + 1)
        for owner in range(30)
        for node in rng.choices(node_ids, k=4)
    ]
    reachable_nodes = defaultdict(set)
    expected = Counter()
    for row_id, (owner, node, weight) in enumerate(weights):
        reachable_nodes[~row_id if owner is None else owner, weight] |= set(
            brute_force.hops_from(node, edges)
        )
    for (_, weight), nodes in reachable_nodes.items():
        expected.update(dict.fromkeys(nodes, weight))
    assert (
        compute_totals(spark, build_reach_index(spark, node_ids, edges), weights)
        == expected
    )


def test_materialized_rows_scale_linearly_for_deep_branching_hierarchies(
    spark, pass_sizes
):
    nodes = range(len(GRAPH_SHAPES) * GRAPH_DEPTH + 1)
    edges = []
    for start, get_parents in zip(nodes[::GRAPH_DEPTH], GRAPH_SHAPES.values()):
        edges += [
            (start + n, start + parent)
            for n in range(GRAPH_DEPTH)
            for parent in get_parents(n)
            if parent < GRAPH_DEPTH
        ]
        edges += [(start + GRAPH_DEPTH - offset, nodes[-1]) for offset in (2, 1)]
    descendant_masks = [1 << node for node in nodes]
    for child, parent in sorted(edges):
        descendant_masks[parent] |= descendant_masks[child]
    totals = compute_totals(
        spark, build_reach_index(spark, [], edges), [(None, node, 1) for node in nodes]
    )
    assert totals == {node: descendant_masks[node].bit_count() for node in nodes}
    assert max(pass_sizes) < 4 * len(nodes) and len(pass_sizes) < 60


def test_count_instances_avoids_transitive_closure_on_long_chain(
    spark, tmp_path, pass_sizes
):
    claims = [
        (f"C{n}", "subclass_of", f"C{n + 1}", "best") for n in range(GRAPH_DEPTH - 1)
    ]
    claims += [(f"E{n}", "instance_of", f"C{n}", "normal") for n in range(GRAPH_DEPTH)]
    claims += [("E0", "instance_of", "C7", "best"), ("C3", "subclass_of", "C5", "best")]
    counts = count_instances(
        Graph.read(spark, write_input_tables(tmp_path, claims=claims))
    ).collect()
    assert sorted(counts) == sorted(
        (f"C{n}", 1 + (n == 7), n + 1) for n in range(GRAPH_DEPTH)
    )
    assert max(pass_sizes) < 4 * GRAPH_DEPTH


def test_totals_handle_edgeless_and_empty_graphs(spark):
    assert compute_totals(
        spark,
        build_reach_index(spark, [1, 2], []),
        [(None, 1, 5), (7, 1, 1), (7, 1, 1)],
    ) == {1: 6}
    assert compute_totals(spark, build_reach_index(spark, [], []), []) == {}
