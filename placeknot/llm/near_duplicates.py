"""Near-duplicate clustering: DartMinHash LSH bands generate candidates, which are verified by exact similarity.

Document pairs are never materialized as rows. Candidates are compared in tiles of bounded size, and each tile emits
only the edges needed to connect its similar documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
    struct,
)

from placeknot.llm.blocks import (
    mix_hash,
    apply_text_udf,
    to_struct_array,
    iter_text_blocks,
)
from placeknot.llm.components import find_connected_components
from placeknot.llm.darts import Shingles, shingle_weight
from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.lineage import coalesce_checkpoint, materialize

_EPSILON = 1e-9
_SKETCHES_PER_TASK = 30_000
_TEXTS_PER_TASK = 10_000
_SKETCH_SCHEMA = "struct<fingerprint: binary, weight: double, bands: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts are linked if the weighted Jaccard index of their word shingles is >= `threshold`.

    With the default bands, the candidate search misses 1 in 17,000 pairs at similarity 0.8 and 1 in 3.7 million at
    0.85. A tile consists of one or two blocks, each limited to roughly `block_bytes` bytes or `block_texts` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 1 << 20
    block_texts: int = 256


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the minimum id in its connected component) and a `kept` flag.

    Texts are compared in full. Texts shorter than a shingle are linked only if they are equal ignoring case and
    whitespace, so null and empty texts form one cluster. Rows with the same id are treated as one document, rows with a
    null id are dropped, and other columns are ignored.
    """
    documents = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketch = apply_text_udf(
        lambda texts: _compute_sketches(texts, config), _SKETCH_SCHEMA
    )
    cost = greatest(
        octet_length("text") / config.block_bytes, lit(1 / config.block_texts)
    )
    sketched = documents.select("doc_id", cost.alias("cost"), sketch.alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "cost", "sketch.*"))

    # Deduplicate exact copies by fingerprint, so only the one with the lowest id enters the candidate search.
    sketch_aggs = (first(column).alias(column) for column in ("weight", "bands"))
    deduplicated = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.max("cost").alias("cost"), *sketch_aggs
    )
    distinct_sketches = coalesce_checkpoint(
        materialize(deduplicated), _SKETCHES_PER_TASK
    )
    clusters = _cluster_distinct_documents(distinct_sketches, documents, config)

    fingerprint_clusters = make_id_joiner(clusters, "doc_id", "left")(
        distinct_sketches
    ).selectExpr("fingerprint", "doc_id AS first", "class_id")
    members = skew_join(
        sketches.select("doc_id", "fingerprint"), fingerprint_clusters, "fingerprint"
    )
    assignments = members.groupBy("doc_id").agg(
        expr("min(coalesce(class_id, first)) AS class_id")
    )
    return assignments.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    earlier_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, with all its columns. Rows with a null id are kept.

    `earlier_texts` optionally provides previous versions of edited documents by `doc_id`. These are also matched.
    """
    texts = documents.select("doc_id", "text")
    texts = (
        texts.unionByName(earlier_texts.select("doc_id", "text"))
        if earlier_texts
        else texts
    )
    duplicate_ids = materialize(
        cluster_near_duplicates(texts, config).filter("NOT kept").select("doc_id")
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return make_id_joiner(duplicate_ids, "doc_id", "left_anti")(rows).select("row.*")


def _compute_sketches(texts: list[bytes], config: SimilarityConfig) -> pa.Array:
    shingles = Shingles.of_block(texts, config.shingle_words)
    signature_size = config.bands * config.band_size
    signature_hashes = mix_hash(
        shingles.signatures(signature_size)
        ^ mix_hash(np.arange(signature_size, dtype=np.uint64))
    )
    bands = (
        signature_hashes.reshape(len(texts), config.bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
    content = np.column_stack([shingles.hashes, shingles.occurrences.view(np.uint64)])
    bounds = np.searchsorted(shingles.owners, np.arange(len(texts) + 1))
    fingerprints = [
        xxhash.xxh3_128_digest(content[start:end].tobytes())
        for start, end in pairwise(bounds)
    ]
    return to_struct_array(
        fingerprint=fingerprints, weight=shingles.totals(), bands=list(bands)
    )


def _materialize_and_compact(rows: DataFrame) -> DataFrame:
    return coalesce_checkpoint(materialize(rows))


def _cluster_distinct_documents(
    sketches: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster within blocks, which resolves small groups and nearly all of a large one, then across blocks if needed."""
    members = _materialize_and_compact(_build_candidate_groups(sketches))
    texts = coalesce_checkpoint(
        materialize(
            make_id_joiner(members, "doc_id", "left_semi")(documents).distinct()
        ),
        _TEXTS_PER_TASK,
    )
    large_groups = _materialize_and_compact(
        members.groupBy("group")
        .agg(ceil(F.sum("cost")).alias("blocks"))
        .filter("blocks > 1")
    )
    sized_members = make_id_joiner(large_groups, "group", "left")(members).fillna(
        1, "blocks"
    )

    # Replicate the document whose id is the group key to every block of the group, so it connects the blocks.
    tile_sql = "explode(IF(doc_id = group, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id, group), blocks)))) AS tile"
    clusters = find_connected_components(
        _link_within_tiles(
            sized_members.selectExpr("group", "doc_id", tile_sql), texts, config
        )
    )
    if large_groups.isEmpty():
        return clusters
    unresolved = _materialize_and_compact(
        _find_unresolved_members(sized_members.filter("blocks > 1"), clusters)
    )
    tile_assignments = _tiles_across_blocks(
        materialize(_prune_unlinkable_members(unresolved, texts, config))
    )
    cross_block_edges = _materialize_and_compact(
        _link_within_tiles(tile_assignments, texts, config)
    )
    return (
        clusters
        if cross_block_edges.isEmpty()
        else find_connected_components(clusters.unionByName(cross_block_edges))
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each `doc_id` with a band collision, once per `group` (the union of buckets with the same minimum id)."""
    doc_buckets = sketches.select("doc_id", explode("bands").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("group"), F.max("doc_id").alias("last")
    )
    collisions = skew_join(doc_buckets, buckets.filter("group < last"), "bucket")
    doc_groups = collisions.groupBy("doc_id").agg(collect_set("group").alias("groups"))
    costs = sketches.groupBy("doc_id").agg(F.sum("cost").alias("cost"))
    return doc_groups.join(costs, "doc_id").select(
        explode("groups").alias("group"), "doc_id", "cost"
    )


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster groups, regrouped by the largest cluster and flagged `inside` if they are in it."""
    members = make_id_joiner(clusters, "doc_id", "left")(members).withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    largest_clusters = (
        members.groupBy("group", "class_id")
        .count()
        .groupBy("group")
        .agg(
            expr("min_by(class_id, (-count, class_id)) AS leading"),
            expr("count(*) > 1 AS mixed"),
        )
        .filter("mixed")
    )
    regrouped = make_id_joiner(_materialize_and_compact(largest_clusters), "group")(
        members
    )
    return regrouped.selectExpr(
        "leading AS group", "doc_id", "cost", "class_id = leading AS inside"
    ).distinct()


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that provably match no other member, such as pages that only share a long passage.

    A match requires an overlap of at least threshold / (1 + threshold) times the sum of both weights, and shingles that
    are unique to one member of the group cannot contribute to it.
    """
    # The row with a null shingle holds the document's total weight.
    weights = (
        _count_shingle_documents(
            make_id_joiner(members.select("group", "doc_id"), "doc_id")(texts),
            config.shingle_words,
        )
        .groupBy("group", "shingle", expr("IF(shingle IS NULL, doc_id, NULL)"))
        .agg(
            F.sum("users").alias("users"),
            F.min("doc_id").alias("doc_id"),
            F.min("weight").alias("weight"),
        )
        .filter("users <= 1")
        .groupBy("group", "doc_id")
        .agg(
            expr("sum(weight * (1 - users)) AS weight"),
            expr("sum(weight * users) AS private"),
        )
    )
    max_match_weight = expr("weight - private") * (
        1 + 1 / config.threshold + _EPSILON
    ) - col("weight")
    candidates = _materialize_and_compact(
        weights.withColumn("reach", max_match_weight).filter(
            f"reach >= {config.threshold}D * weight"
        )
    )
    min_weights = _materialize_and_compact(
        candidates.groupBy("group").agg(F.min("weight").alias("lightest"))
    )
    linkable = (
        make_id_joiner(min_weights, "group")(candidates)
        .filter("reach >= lightest")
        .select("group", "doc_id")
    )
    return make_id_joiner(linkable, ["group", "doc_id"])(members)


def _count_shingle_documents(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `shingle` with its document frequency (`users`) and first `doc_id`, per block of a group's texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.flatnonzero(np.diff(batch["group"])) + 1
            for start, end in pairwise([0, *group_starts, len(batch)]):
                for block in iter_text_blocks(batch["text"][start:end]):
                    shingles = Shingles.of_block(block, shingle_words)
                    zeros = np.zeros(len(block), np.int64)
                    hashes, first_indices, doc_counts = np.unique(
                        shingles.hashes, return_index=True, return_counts=True
                    )
                    doc_counts = np.append(doc_counts, zeros)
                    doc_indices = np.append(
                        shingles.owners[first_indices], range(len(block))
                    )
                    hashes = pa.array(
                        np.append(hashes.view(np.int64), zeros), mask=doc_counts == 0
                    )
                    weights = np.append(
                        shingle_weight(shingles.occurrences[first_indices]),
                        shingles.totals(),
                    )
                    keys = batch.select(["group", "doc_id"]).take(start + doc_indices)
                    yield pa.record_batch(
                        [*keys.columns, hashes, doc_counts, weights], list(column_types)
                    )
                    start += len(block)

    column_types = {
        "group": "long",
        "doc_id": "long",
        "shingle": "long",
        "users": "long",
        "weight": "double",
    }
    return members.sortWithinPartitions("group").mapInArrow(
        count_partition, ", ".join(map(" ".join, column_types.items()))
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each non-`inside` block with every block of its group. `inside` blocks are already linked."""
    block_counts = members.groupBy("group").agg(
        expr("ceil(sum(IF(inside, 0, cost))) AS outer_blocks"),
        expr("ceil(sum(IF(inside, cost, 0))) AS inner_blocks"),
    )
    hash_sql = "xxhash64(doc_id, group)"
    block_pairs = make_id_joiner(
        _materialize_and_compact(block_counts.filter("outer_blocks > 0")), "group"
    )(members).selectExpr(
        "*",
        f"IF(inside, outer_blocks + pmod({hash_sql}, inner_blocks), pmod({hash_sql}, outer_blocks)) AS own",
        "explode(sequence(0, outer_blocks + IF(inside, 0, inner_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "group",
        "doc_id",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
    )


def _link_within_tiles(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each document to the minimum id of its connected component within each `tile` it is assigned to."""

    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_similar = (
            Shingles.of(tile["text"], config.shingle_words).similarities()
            >= config.threshold - _EPSILON
        )
        labels = ids
        while (
            (next_labels := np.where(is_similar, labels, labels.max()).min(axis=1))
            < labels
        ).any():
            labels = next_labels
        return pa.table({"doc_id": ids[labels < ids], "class_id": labels[labels < ids]})

    tiles = make_id_joiner(tile_assignments, "doc_id")(texts).groupBy("group", "tile")
    return tiles.applyInArrow(link_tile, "doc_id long, class_id long")
