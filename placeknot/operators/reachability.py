"""Reachability in a directed, possibly cyclic graph of any depth. Edges have the columns `src` and `dst`."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from placeknot.operators.joins import make_id_joiner, salted_join, skew_join
from placeknot.operators.lineage import materialize, materialize_pass

_HOPS_PER_PASS = 4
_PASSES_BEFORE_SHORTCUTS = 4
# Caps shortcut lengths, which would otherwise double indefinitely on a cycle.
_INFINITE_HOPS = 1 << 40


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all reachable (`src`, `dst`) pairs, including self-pairs, with the minimum `hops` between them.

    Each pass doubles the maximum path length. Any longer shortest path has a prefix that is a shortest path of
    exactly the current maximum length, so only those paths are extended.
    """
    seeds = "struct(src, src AS dst, 0 AS hops), struct(dst AS src, dst, 0 AS hops), struct(src, dst, 1 AS hops)"
    paths = edges.selectExpr(f"inline(array({seeds}))")
    for pass_no in itertools.count(1):
        paths = materialize_pass(
            paths.groupBy("src", "dst").agg(F.min("hops").alias("hops")), pass_no
        )
        max_hops = 2 ** (pass_no - 1)
        frontier = paths.filter(f"hops = {max_hops}").selectExpr("src", "dst AS via")
        if frontier.isEmpty():
            return paths
        extensions = paths.filter("hops > 0").selectExpr(
            "src AS via", "dst", f"hops + {max_hops} AS hops"
        )
        paths = paths.unionByName(
            salted_join(frontier, extensions, ["via"]).drop("via")
        )


def reachable(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from each `root`, including the root itself."""
    labels = roots.selectExpr("root", "root AS node", "0L AS mark")
    return _propagate_min_label(labels, materialize(edges.distinct()), ["root"]).select(
        "root", "node"
    )


def hops_from(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `root` to every reachable `node`, including the root itself."""
    labels = roots.selectExpr("root", "root AS node", "0L AS mark")
    return _propagate_min_label(
        labels, materialize(edges.distinct()), ["root"], hop=1
    ).selectExpr("root", "node", "mark AS hops")


def subtree_sums(weights: DataFrame, parents: DataFrame) -> DataFrame:
    """Sum `weight` over each `node` of a forest and its descendants. `parents` must be materialized.

    Uses pointer jumping: each pass adds a node's partial sum to its current ancestor and doubles the pointer distance.
    """
    node_weights = weights.groupBy("node").agg(F.sum("weight").alias("weight"))
    nodes = node_weights.join(parents.toDF("node", "up"), "node", "full")
    for pass_no in itertools.count(1):
        nodes = materialize_pass(nodes, pass_no)
        active = nodes.filter("up IS NOT NULL")
        if active.filter("weight IS NOT NULL").isEmpty():
            return nodes.filter("weight IS NOT NULL").drop("up")
        jumps = skew_join(
            active, active.selectExpr("node AS up", "up AS further"), "up"
        )
        messages = active.selectExpr("up", "weight", "NULL").union(
            jumps.selectExpr("node", "NULL", "further")
        )
        grouped = (
            nodes.selectExpr("node", "weight", "NULL AS up")
            .union(messages)
            .groupBy("node")
        )
        nodes = grouped.agg(F.sum("weight").alias("weight"), F.max("up").alias("up"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with the id of its strongly connected `component`.

    Pseudo-random labels are propagated in both directions, giving each node the minimum among its descendants and
    among its ancestors. If the two are equal, that label identifies a complete component. Edges whose endpoints have
    different labels cannot be on a cycle and are dropped. The search repeats on the remaining edges, storing at most
    two labels per node.
    """
    edges = _prune_dead_end_chains(materialize(edges.distinct()))
    inner_nodes = edges.selectExpr("src AS node").intersect(edges.select("dst"))
    node_ids = materialize(
        inner_nodes.withColumn("number", monotonically_increasing_id())
    )
    edges = materialize(
        _join_endpoint_values(edges, node_ids).selectExpr(
            "at_src AS src", "at_dst AS dst"
        )
    )
    components = []
    for pass_no in itertools.count(1):
        # Search both directions at once by encoding node n as ~n in the reversed graph.
        combined_edges = edges.selectExpr(
            "stack(2, src, dst, ~dst, ~src) AS (src, dst)"
        )
        # Hashing a single long is a bijection, so labels cannot collide.
        labels = combined_edges.selectExpr(
            "explode(array(src, dst)) AS node"
        ).selectExpr(
            "node",
            f"xxhash64(greatest(node, ~node) + shiftleft({pass_no}L, 56)) AS mark",
        )
        min_labels = (
            _propagate_min_label(labels.distinct(), combined_edges, [])
            .groupBy(expr("greatest(node, ~node)"))
            .agg(
                expr(
                    "struct(min_by(mark, node) AS ahead, max_by(mark, node) AS behind)"
                )
            )
        )
        candidates = (
            _join_endpoint_values(edges, min_labels)
            .filter("at_src = at_dst")
            .select("src", "dst", "at_src.*")
        )
        candidates = materialize_pass(candidates, pass_no)
        components.append(
            candidates.filter("ahead = behind").selectExpr(
                "src AS number", "ahead AS component"
            )
        )
        edges = materialize(
            _prune_dead_ends(candidates.filter("ahead <> behind").select("src", "dst"))
        )
        if edges.isEmpty():
            return node_ids.join(
                reduce(DataFrame.union, components).distinct(), "number"
            ).drop("number")


def _prune_dead_end_chains(edges: DataFrame) -> DataFrame:
    """Drop nodes whose only path leads to a sink, using pointer jumping. Branching nodes point to themselves."""
    pointers = edges.groupBy("src").agg(expr("IF(count(*) = 1, min(dst), src) AS dst"))
    count = None
    for pass_no in itertools.count(1):
        pointers = materialize_pass(pointers, pass_no)
        previous_count, count = count, pointers.count()
        if count == previous_count:
            return materialize(
                skew_join(edges, pointers.select("src"), "src", "left_semi")
            )
        for _ in range(2):
            pointers = skew_join(
                pointers, pointers.toDF("dst", "next"), "dst"
            ).selectExpr("src", "next AS dst")


def _join_endpoint_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join both endpoints of each edge to a (node, value) lookup table, adding `at_src` and `at_dst`."""
    return skew_join(
        skew_join(edges, values.toDF("src", "at_src"), "src"),
        values.toDF("dst", "at_dst"),
        "dst",
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    with_incoming = edges.selectExpr("dst AS src").distinct()
    with_outgoing = edges.selectExpr("src AS dst").distinct()
    return skew_join(
        skew_join(edges, with_incoming, "src", "left_semi"),
        with_outgoing,
        "dst",
        "left_semi",
    )


def _propagate_min_label(
    labels: DataFrame, edges: DataFrame, by: Sequence[str], hop: int = 0
) -> DataFrame:
    """Propagate the minimum label (`mark`) to each reachable `node`, per `by` group. `edges` must be materialized.

    A label increases by `hop` along each edge. If the first passes do not converge, one shortcut edge is added per
    node and doubles in length on each later pass. A chain therefore converges in a logarithmic number of passes with
    linear memory.
    """
    edges = edges.selectExpr("src AS node", "dst", f"{hop}L AS length").filter(
        "node <> dst"
    )
    join_edges = make_id_joiner(edges, "node", "left")
    shortcuts = edges.groupBy("dst", "length").agg(
        expr("min_by(node, xxhash64(node, dst)) AS node")
    )
    for pass_no in itertools.count(1):
        for _ in range(_HOPS_PER_PASS):
            labels = (
                join_edges(labels)
                .selectExpr(
                    *by,
                    "stack(2, node, mark, mark, dst, mark + length, NULL) AS (node, mark, former)",
                )
                .filter("node IS NOT NULL")
                .groupBy(*by, "node")
                .agg(expr("min(mark) AS mark"), expr("min(former) AS former"))
            )
        labels = materialize_pass(labels, pass_no)
        if labels.filter("NOT mark <=> former").isEmpty():
            return labels.drop("former")
        if pass_no >= _PASSES_BEFORE_SHORTCUTS:
            extensions = shortcuts.selectExpr("node AS via", "dst", "length AS rest")
            doubled = skew_join(
                extensions, shortcuts.withColumnRenamed("dst", "via"), "via"
            )
            length = f"least(length + rest, {_INFINITE_HOPS}) AS length"
            shortcuts = materialize_pass(
                doubled.selectExpr("node", "dst", length), pass_no
            )
            join_edges = make_id_joiner(edges.unionByName(shortcuts), "node", "left")
