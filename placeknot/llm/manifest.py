"""Merkle manifest with a root hash for the whole dataset and an inclusion proof for each row.

Hashes are SHA-256 over concatenated inputs, encoded as lowercase hex. The leaves of each group, sorted by `doc_id`,
form a binary tree: adjacent nodes are hashed in pairs, and an unpaired last node alone, up to the group's subroot. The
subroots, sorted by group, form a second tree in the same way, which yields the dataset root.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.ordering import with_group_position

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Tree levels built per shuffle. A node is replicated once per bucket of 2 ** _BUCKET_LEVELS descendant leaves.
_LEVELS_PER_PASS = 10
_BUCKET_LEVELS = 7
# A proof step is encoded as one byte for the sibling's side (0 left, 1 right, 2 none) and 32 bytes for its digest.
_PROOF_STEP_BYTES = 33


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of the columns, each encoded as `-` if null and as `<UTF-8 byte count>:<value>` otherwise."""
    values = (col(column).cast("string") for column in columns)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    documents: DataFrame, group_by: str = "lang", columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Build one manifest entry per row: `doc_id`, `leaf`, `subroot`, `root`, `group_no`, `leaf_no` and `proof`.

    `group_no` and `leaf_no` give the leaf's position. A proof has one step per level from the leaf to the root, with
    the 32-byte `sibling` digest (null if there is none) and an `on_left` flag. Only digests are shuffled, so shuffle
    size is independent of text length.

    Groups are sorted bytewise, nulls first. Null ids also sort first, rows with the same id are sorted by leaf digest,
    and each duplicate row gets its own leaf. A single leaf is its own subroot, and a single subroot is the root. Null
    and empty values hash differently. Empty input gives an empty manifest. Other columns are ignored.
    """
    tree_key = coalesce(concat(lit("="), col(group_by).cast("string")), lit("-")).alias(
        "tree"
    )
    leaves = documents.select(
        tree_key, col("doc_id").alias("member"), leaf_digest(columns).alias("digest")
    )
    leaf_proofs, subroots = _build_merkle_proofs(materialize(leaves))
    subroot_proofs, _ = _build_merkle_proofs(
        subroots.selectExpr("'' AS tree", "struct(tree, total) AS member", "digest")
    )
    replicated_proofs = subroot_proofs.selectExpr(
        "member.tree",
        f"explode({_bucket_range_sql('0', 'member.total')}) AS lot",
        "position AS group_no",
        "segment AS onward",
        "top AS root",
    )
    return leaf_proofs.join(
        replicated_proofs.hint("shuffle_hash"), ["tree", "lot"]
    ).selectExpr(
        "member AS doc_id",
        "digest AS leaf",
        "top AS subroot",
        "root",
        "group_no",
        "position AS leaf_no",
        f"concat({_proof_steps_sql('segment')}, {_proof_steps_sql('onward')}) AS proof",
    )


def verify_documents(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return each row's `doc_id`, manifest entry, `folded_root` recomputed from its content, and `verified` flag.

    Any subset of a dataset can be verified. If several entries share a row's id, the one with a matching leaf is used,
    falling back to the first. Ids are matched null-safely. A row whose id has no entry gets nulls and is not verified.
    """
    digests = documents.select(
        "doc_id", struct("doc_id").alias("id"), leaf_digest(columns).alias("found")
    )
    entries = manifest.groupBy(struct("doc_id").alias("id"), col("leaf").alias("found"))
    first_by_leaf = entries.agg(expr("min(struct(group_no, leaf_no)) AS own"))
    first_by_id = first_by_leaf.groupBy("id").agg(expr("min(own) AS first"))
    matched = skew_join(
        skew_join(digests, first_by_leaf, ["id", "found"], "left"),
        first_by_id,
        "id",
        "left",
    )
    proofs = manifest.drop("doc_id").withColumn("place", struct("group_no", "leaf_no"))
    return (
        skew_join(
            matched.selectExpr("doc_id", "found", "coalesce(own, first) AS place"),
            proofs,
            "place",
            "left",
        )
        .select(*manifest.columns, folded_root("found").alias("folded_root"))
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
    )


def folded_root(leaf: str = "leaf", proof: str = "proof") -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""
    sibling_sql = "lower(hex(step.sibling))"
    pair_sql = f"IF(step.on_left, concat_ws('', {sibling_sql}, node), concat_ws('', node, {sibling_sql}))"
    return expr(f"aggregate({proof}, {leaf}, (node, step) -> sha2({pair_sql}, 256))")


def _build_merkle_proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a forest's leaves, each with its encoded proof (`segment`) and root digest (`top`), and its root nodes.

    Uses pointer jumping. Every node starts with its own sibling and a pointer to its parent. Each pass appends the
    segment of the referenced ancestor and adopts that ancestor's pointer, doubling the distance. Nodes that are no
    longer referenced are dropped, which keeps the work proportional to the size of the proofs.
    """
    nodes, height = _build_tree_nodes(
        with_group_position(leaves, ["tree"], ["member", "digest"])
    )
    step_sql = "unhex(coalesce(concat(IF(position % 2 = 1, '00', '01'), sibling), rpad('02', 66, '0')))"
    state = nodes.selectExpr(
        "tree",
        "total",
        "level",
        "position",
        "member",
        "IF(level = 0, digest, NULL) AS digest",
        f"shiftright(shiftleft(position, level), {_BUCKET_LEVELS}) AS lot",
        "IF(level < height, struct(level + 1 AS level, position DIV 2 AS position), NULL) AS ancestor",
        f"IF(level < height, {step_sql}, X'') AS segment",
        "IF(level < height, NULL, digest) AS top",
    )
    for distance in (1 << pass_no for pass_no in range(height.bit_length())):
        buckets_sql = _bucket_range_sql(
            "shiftleft(position, level)", "least(shiftleft(position + 1, level), total)"
        )
        ancestors = state.filter(f"level & {distance} > 0").selectExpr(
            "tree",
            f"explode({buckets_sql}) AS lot",
            "struct(level, position) AS ancestor",
            "struct(ancestor, segment, top) AS onward",
        )
        next_state = (
            state.filter(f"level & {distance} = 0")
            .join(ancestors.hint("merge"), ["tree", "lot", "ancestor"], "left")
            .withColumns(
                {
                    "ancestor": col("onward.ancestor"),
                    "segment": expr("concat(segment, coalesce(onward.segment, X''))"),
                    "top": coalesce("top", "onward.top"),
                }
            )
        )
        state = materialize(next_state.drop("onward"))
    return state, nodes.filter("level = height")


def _build_tree_nodes(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Build trees from numbered leaves. Return all nodes with `level`, `position` and `sibling`, and the max height."""
    base_nodes = leaves.withColumn(
        "height", expr("IF(total = 1, 0, length(bin(total - 1)))")
    )
    pairs_sql = "sequence(0, size(levels[below]) - 1, 2)"
    parents_sql = f"transform({pairs_sql}, at -> sha2(concat_ws('', levels[below][at], get(levels[below], at + 1)), 256))"
    subtree_sql = f"""aggregate(
        sequence(0, {_LEVELS_PER_PASS - 1}), array(block.digest), (levels, below) -> array_append(levels, {parents_sql}))"""
    node_dfs, height = [], None
    for base_level in itertools.count(0, _LEVELS_PER_PASS):
        blocks = materialize(
            base_nodes.groupBy(
                "tree",
                "total",
                "height",
                expr(f"shiftright(position, {_LEVELS_PER_PASS}) AS block_no"),
            )
            .agg(
                expr(
                    "sort_array(collect_list(struct(position, digest, member))) AS block"
                )
            )
            .selectExpr(
                "* EXCEPT (block)",
                "block.member AS members",
                f"{subtree_sql} AS levels",
            )
        )
        node_sql = f"""struct(
            shiftleft(block_no, {base_level + _LEVELS_PER_PASS} - level) + at AS position, digest AS digest,
            get(digests, at ^ 1) AS sibling, IF(level = 0, members[at], NULL) AS member)"""
        node_dfs.append(
            blocks.selectExpr(
                "*",
                f"posexplode(slice(levels, 1, least({_LEVELS_PER_PASS}, height - {base_level} + 1)))",
            )
            .selectExpr("*", f"{base_level} + pos AS level", "col AS digests")
            .selectExpr(
                "tree",
                "total",
                "height",
                "level",
                f"inline(transform(digests, (digest, at) -> {node_sql}))",
            )
        )
        height = height or blocks.selectExpr("coalesce(max(height), 0)").first()[0]
        if height < base_level + _LEVELS_PER_PASS:
            return reduce(DataFrame.union, node_dfs), height
        base_nodes = blocks.filter(
            f"height >= {base_level + _LEVELS_PER_PASS}"
        ).selectExpr(
            "*",
            "block_no AS position",
            f"levels[{_LEVELS_PER_PASS}][0] AS digest",
            "members[0] AS member",
        )


def _bucket_range_sql(first_leaf: str, end_leaf: str) -> str:
    return f"sequence(shiftright(BIGINT({first_leaf}), {_BUCKET_LEVELS}), shiftright({end_leaf} - 1, {_BUCKET_LEVELS}))"


def _proof_steps_sql(segment: str) -> str:
    side_sql, digest_sql = (
        f"substring({segment}, at * {_PROOF_STEP_BYTES} + {span})"
        for span in ("1, 1", "2, 32")
    )
    step_sql = f"struct(IF({side_sql} = X'02', NULL, {digest_sql}) AS sibling, {side_sql} = X'00' AS on_left)"
    return f"transform(array_repeat(0, INT(length({segment}) DIV {_PROOF_STEP_BYTES})), (zero, at) -> {step_sql})"
