"""DAG reachability stored as a few intervals per node instead of a list (Agrawal, Borgida, Jagadish, 1989).

An Euler tour of a spanning forest gives every node a *span*: its `tree`, and the positions `first` and `last` at which
the tour enters and exits it. A node reaches everything within its span, so only edges leaving a span add further
spans. Trees need a logarithmic number of spans per node; chains, ladders and diamond chains need one to three at any
depth. Any two spans are either disjoint or nested.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize, materialize_pass
from placeknot.operators.reachability import subtree_sums

SPAN_COLUMNS = ("tree", "first", "last")
POSITIONS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class ReachIndex:
    """The span of each `node` (`own`), and disjoint spans covering it and all nodes reachable from it (`reached`)."""

    own: DataFrame
    reached: DataFrame

    @classmethod
    def build(cls, nodes: DataFrame, edges: DataFrame) -> "ReachIndex":
        """Index a column of nodes and all edge endpoints. `edges` (`src`, `dst`) must be distinct and materialized."""
        nodes = materialize(
            nodes.toDF("node")
            .union(edges.selectExpr("explode(array(src, dst))"))
            .distinct()
        )
        forest = _spanning_forest(nodes, edges)
        node_spans = _euler_tour(nodes, forest)
        return cls(node_spans, _propagate_spans(node_spans, edges, forest))

    def totals(self, weights: DataFrame) -> DataFrame:
        """Return each reachable `node` with the `total` weight of the nodes that reach it.

        `weights` has the columns `node`, `weight` (positive) and `owner`. Rows with the same owner have the same
        weight, which is counted once however many of them reach a node. Rows with a null owner count individually.
        """
        unowned = skew_join(weights.filter("owner IS NULL"), self.reached, "node")
        owned = (
            skew_join(weights.filter("owner IS NOT NULL"), self.reached, "node")
            .drop("node")
            .distinct()
        )
        spans = unowned.select(*SPAN_COLUMNS, "weight").union(
            _outermost(owned, "owner").select(*SPAN_COLUMNS, "weight")
        )
        return _range_sums(spans, self.own)


def _spanning_forest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `dst`, keep the edge from the `src` with the most upstream nodes, so most paths stay in one tree."""
    min_successors = materialize(edges.groupBy("src").agg(F.min("dst")))
    upstream_counts = subtree_sums(
        nodes.selectExpr("node", "1L AS weight"), min_successors
    ).toDF("src", "weight")
    heaviest_src = expr("max(struct(weight, src)).src AS src")
    return materialize(
        skew_join(edges, upstream_counts, "src").groupBy("dst").agg(heaviest_src)
    )


def _euler_tour(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Compute the span of each `node`. Each tour step links to its predecessor and is ranked by pointer jumping."""

    def step_expr(node: str, is_exit: bool) -> str:
        return f"IF({node} IS NULL, NULL, named_struct('node', {node}, 'leaves', {is_exit}))"

    siblings = forest.selectExpr(
        "dst AS node", "src", "lag(dst) OVER (PARTITION BY src ORDER BY dst) AS elder"
    )
    last_children = forest.groupBy(expr("src AS node")).agg(
        expr("max(dst) AS youngest")
    )
    entry_step = step_expr("node", False)
    exit_step = step_expr("node", True)
    entry_link = f"{entry_step}, coalesce({step_expr('elder', True)}, {step_expr('src', False)}, {entry_step})"
    exit_link = f"{exit_step}, coalesce({step_expr('youngest', True)}, {entry_step})"
    steps = materialize(
        nodes.join(siblings, "node", "left")
        .join(last_children, "node", "left")
        .selectExpr(f"stack(2, {entry_link}, {exit_link}) AS (step, back)")
        .selectExpr("step", "back", "BIGINT(step <> back) AS position")
    )
    for pass_no in itertools.count(1):
        predecessors = steps.selectExpr(
            "step AS back", "back AS further", "position AS rest"
        )
        for _ in range(3):
            joined = skew_join(steps.drop("rest"), predecessors, "back")
            steps = joined.selectExpr(
                "step", "further AS back", "position + rest AS position", "rest"
            )
        steps = materialize_pass(steps, 2 * pass_no)
        if steps.filter("rest > 0").isEmpty():
            visits = steps.groupBy(expr("step.node AS node"), expr("back.node AS tree"))
            return materialize(
                visits.agg(
                    expr("min(position) AS first"), expr("max(position) AS last")
                )
            )


def _propagate_spans(
    node_spans: DataFrame, edges: DataFrame, forest: DataFrame
) -> DataFrame:
    """Propagate spans from `dst` to `src` until no new spans appear.

    Each node also has a jump pointer along the heavy path of its tree. Jumps double in length on each pass and reset
    once all are exhausted, so a span crosses a path of any length in a logarithmic number of passes.
    """
    widths = node_spans.selectExpr("node AS dst", "last - first AS width")
    heavy_child = expr("max(struct(width, dst)).dst AS dst")
    jumps = initial_jumps = materialize(
        forest.join(widths, "dst").groupBy("src").agg(heavy_child)
    )
    spans = node_spans
    for pass_no in itertools.count(1):
        dst_spans = spans.selectExpr("node AS dst", *SPAN_COLUMNS)
        propagated = skew_join(edges.unionByName(jumps), dst_spans, "dst").selectExpr(
            "src", *SPAN_COLUMNS, "true"
        )
        combined = spans.selectExpr("node", *SPAN_COLUMNS, "false AS is_new").union(
            propagated
        )
        spans = materialize_pass(_outermost(combined, "node", "is_new"), pass_no)
        if spans.filter("is_new").isEmpty():
            return spans.drop("is_new")
        doubled = (
            jumps.toDF("src", "via").join(jumps.toDF("via", "dst"), "via").drop("via")
        )
        jumps = materialize_pass(doubled, pass_no)
        jumps = initial_jumps if jumps.isEmpty() else jumps


def _outermost(spans: DataFrame, group_col: str, *tie_breakers: str) -> DataFrame:
    """Drop spans nested in another with the same `group_col`. Among duplicates, keep the first by `tie_breakers`."""
    window = Window.partitionBy(group_col, "tree").orderBy("first", *tie_breakers)
    covered_to = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("covered_to", covered_to)
        .filter("last > coalesce(covered_to, -1)")
        .drop("covered_to")
    )


def _range_sums(spans: DataFrame, node_spans: DataFrame) -> DataFrame:
    """Add each `weight` to all nodes in its span, using a prefix sum partitioned into blocks of positions."""
    deltas = spans.selectExpr(
        "tree",
        "stack(2, first, weight, last, -weight) AS (position, change)",
        "NULL AS node",
    )
    by_position = deltas.union(
        node_spans.selectExpr("tree", "first", "0L", "node")
    ).groupBy("tree", "position")
    summed = by_position.agg(expr("sum(change) AS change"), expr("max(node) AS node"))
    summed = materialize(
        summed.withColumn("block", expr(f"position DIV {POSITIONS_PER_BLOCK}"))
    )
    block_sums = summed.groupBy("tree", "block").agg(expr("sum(change) AS change"))
    offsets = block_sums.withColumn(
        "carry", expr("sum(change) OVER (PARTITION BY tree ORDER BY block) - change")
    )
    prefix_sums = summed.withColumn(
        "inside", expr("sum(change) OVER (PARTITION BY tree, block ORDER BY position)")
    )
    totals = prefix_sums.join(offsets, ["tree", "block"]).selectExpr(
        "node", "carry + inside AS total"
    )
    return totals.filter("node IS NOT NULL AND total > 0")
