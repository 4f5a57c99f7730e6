"""Tests for the Merkle manifest against pure-Python reference trees built level by level. All rows are synthetic."""

import hashlib
from itertools import batched, groupby

import pandas as pd
from pyspark.sql.functions import spark_partition_id

from placeknot.llm import jobs
from placeknot.llm.manifest import build_manifest, verify_documents
from placeknot.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.plans import settings

COLLIDING_COLUMNS = (
    "tree member digest leaf root proof position total level id found place lot".split()
)


def table(spark, rows):
    df = literal_table(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root and each leaf's inclusion proof as (left, right) sibling digests per level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_no, proof in enumerate(proofs):
            index = leaf_no >> level
            proof.append(
                (nodes[index - 1], "")
                if index % 2
                else ("", "".join(nodes[index + 1 : index + 2]))
            )
        nodes, level = [digest(*pair) for pair in batched(nodes, 2)], level + 1
    return nodes[0], proofs


def reference_manifest(rows):
    """Return (doc_id, leaf, subroot, root, proof) for each row, in leaf order."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [reference_merkle_tree(list(map(plain_leaf, group))) for group in groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row[0], plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def entries(manifest_df):
    def to_sibling_pair(step):
        sibling = (step.sibling or b"").hex()
        return (sibling, "") if step.on_left else ("", sibling)

    rows = sorted(manifest_df.collect(), key=lambda row: (row.group_no, row.leaf_no))
    return [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            list(map(to_sibling_pair, row.proof)),
        )
        for row in rows
    ]


def test_manifest_matches_reference_and_spreads_skewed_group_across_partitions(spark):
    group_sizes = {
        None: 3,
        "": 1,
        "-": 2,
        "de": 1024,
        "en": 4099,
        "fr": 1025,
        "ｚ": 16,
        "𠀀": 17,
        "é": 7,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 10_007 - 50, "web", lang, i, f"text {i}")
        for i, lang in enumerate(langs)
    ]
    rows += [(None, None, "odd", None, text) for text in EDGE_CASE_TEXTS] + [
        (5, "", "odd", 0, "x" * 2_000_000)
    ] * 3
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = build_manifest(table(spark, rows))
        assert entries(manifest_df) == reference_manifest(rows)
        assert (
            max(
                row["count"]
                for row in manifest_df.groupBy(spark_partition_id()).count().collect()
            )
            < len(rows) / 3
        )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (12, None, "é", 0, "")
    leaf = digest("2:12-2:é1:00:")
    assert entries(build_manifest(table(spark, [row]))) == [(12, leaf, leaf, leaf, [])]
    assert verify_documents(
        table(spark, []), build_manifest(table(spark, []))
    ).isEmpty()


def test_stored_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [
        (doc_id, "web", "en" if doc_id % 3 else "de", 4, "text") for doc_id in range(9)
    ]
    rows += [
        (None, "web", None, 1, "a"),
        (8, "web", "en", 5, "other"),
        (8, "web", "en", 5, "other"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/sealed/documents.parquet")
    jobs.dataset_manifest(spark, f"{tmp_path}/sealed").write.parquet(
        f"{tmp_path}/later/manifest.parquet"
    )

    modified_rows = [
        (0, "web", "de", 4, "texT"),
        (1, None, "en", 4, "text"),
        (2, "web", "de", 4, "text"),
    ]
    modified_df = table(
        spark, [*modified_rows, *rows[4:], (99, "web", "en", 4, "text")]
    )
    modified_df.write.parquet(f"{tmp_path}/later/documents.parquet")
    result_df = jobs.verified_documents(spark, f"{tmp_path}/later").toPandas()
    assert len(result_df) == len(rows) and sorted(
        result_df.doc_id[~result_df.verified]
    ) == [0, 1, 2, 99]

    recomputed_roots = result_df.set_index("doc_id").folded_root
    assert recomputed_roots[0] == reference_manifest([modified_rows[0], *rows[1:]])[0][
        3
    ] and pd.isna(recomputed_roots[99])
