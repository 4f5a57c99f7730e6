"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a partition-based similarity join (Li, Deng, Wang and Feng, 2011). By the pigeonhole
principle, k edits cannot affect all k + 1 segments, so one segment of the shorter line appears unchanged in the longer
line at nearly the same offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    ceil,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    posexplode,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from placeknot.llm.edit_distance import find_near_duplicate_positions
from placeknot.llm.workers import configure_worker_path
from placeknot.operators.joins import make_id_joiner, bloom_prefilter, skew_join
from placeknot.operators.lineage import materialize

_REFINEMENT_PASSES = 2
_MIN_BLOCKS_TO_REFINE = 6
_WHITESPACE = " \t\v\f\r"
_FINGERPRINT_SQL = "unhex(md5(line)) AS fingerprint"
# Identifies and orders documents, even when ids are null or duplicated.
_DOCUMENT_KEY_SQL = (
    "struct(CAST(doc_id AS LONG) AS doc_id, xxhash64(text) AS version) AS document"
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Edit distance thresholds and block size limits for line deduplication.

    Two lines are duplicates if, after trimming whitespace, they differ by at most one edit per `chars_per_edit`
    characters of the shorter line, capped at `max_edits`. Very short lines must therefore match exactly. Lines that
    share a segment are compared in blocks limited to roughly `block_lines` lines or `block_bytes` bytes.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    block_lines: int = 500
    block_bytes: int = 4 << 20


def dedup_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and `n_removed` for each input row.

    A line is removed if it duplicates any earlier line, ordered by id and then line number, even if that line is itself
    removed. The first occurrence is therefore kept, and no two remaining lines are duplicates. Lines containing only
    ASCII whitespace are always kept.

    A null text stays null and has zero lines. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result. Lines are compared in full regardless of length, and other columns are ignored.
    Empty input returns an empty result.
    """
    return _rewrite_documents(documents.select("doc_id", "text"), rules).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, preserving all columns and dropping documents that become blank."""
    rewritten = _rewrite_documents(documents, rules).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return rewritten.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def get_original_texts(deduplicated: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` from `originals` for each deduplicated document that had lines removed.

    An original matches if it has the same id and a different text, and contains the deduplicated document's
    lexicographically greatest line.
    """
    signatures = deduplicated.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        "xxhash64(text) AS version",
        r"xxhash64(array_max(split(text, '\n'))) AS kept_line",
    )
    joined = make_id_joiner(materialize(signatures.distinct()), "doc_id")(
        originals.selectExpr("BIGINT(doc_id)", "text")
    )
    has_line_sql = r"exists(split(text, '\n'), line -> xxhash64(line) = kept_line)"
    return joined.filter(f"xxhash64(text) <> version AND {has_line_sql}").select(
        "doc_id", "text"
    )


def _rewrite_documents(documents: DataFrame, rules: LineDedupConfig) -> DataFrame:
    duplicates = _find_duplicate_lines(_explode_lines(documents), rules)
    removals = materialize(
        duplicates.groupBy("document").agg(collect_set("line_no").alias("removed"))
    )
    rows = documents.selectExpr(_DOCUMENT_KEY_SQL, "struct(*) AS row")
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return (
        skew_join(rows, removals, "document", "left")
        .withColumn("lines", split("row.text", "\n"))
        .selectExpr(
            "row",
            rf"IF(removed IS NULL, row.text, array_join({retained_lines_sql}, '\n')) AS text",
            "coalesce(array_size(lines), 0) AS n_lines",
            "coalesce(array_size(removed), 0) AS n_removed",
        )
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank `line`, with its position in the corpus as `place`."""
    texts = documents.selectExpr(_DOCUMENT_KEY_SQL, "text")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_WHITESPACE)).alias("line")
    return lines.select(struct("document", "line_no").alias("place"), trimmed).filter(
        "line <> ''"
    )


def _find_duplicate_lines(lines: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return `document` and `line_no` of the lines to remove. Text is shuffled only for lines that share a segment."""
    fingerprinted = lines.selectExpr(
        "place", _FINGERPRINT_SQL, "line AS rest", "length(line) AS chars", "0L AS key"
    )
    probe_keys = when(
        col("chars") >= rules.chars_per_edit, _build_probes(rules.max_edits)["key"]
    )
    index = materialize(
        fingerprinted.select("place", "fingerprint", probe_keys.alias("keys"))
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidates(index, lines, rules), rules
    )

    # A null `first` marks a near duplicate, for which every occurrence is removed.
    duplicate_groups = (
        index.select("fingerprint", "place")
        .unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            expr("IF(count(place) = count(*), min(place), NULL) AS first"),
            expr("count(*) > 1 AS repeated"),
        )
        .filter("repeated")
    )
    occurrences = skew_join(
        index.select("fingerprint", "place"), duplicate_groups, "fingerprint"
    )
    return occurrences.filter("place IS DISTINCT FROM first").select("place.*")


def _build_probes(max_edits: int) -> Column:
    """Build an array of (`key`, `start`, `size`) for the substrings of `rest` to probe.

    The first max_edits + 1 entries are the text's own segments. Segment boundaries depend on the length bucket (eight
    buckets per power of two), and a text also probes the buckets of texts up to `max_edits` characters shorter. The
    last segment is aligned with the end of the text. Segment i only needs probing within i characters of its offset,
    because some unchanged segment is preceded by no more edits than segments.
    """

    def length_bucket(shorter_by: int) -> Column:
        length_sql = f"greatest(chars - {shorter_by}, 0)"
        low_bits_sql = f"greatest(length(bin({length_sql})) - 4, 0)"
        return expr(
            f"shiftleft(shiftright({length_sql}, {low_bits_sql}), {low_bits_sql})"
        )

    def build_probe(length: Column, segment: int, shift: int) -> Column:
        start, end = (
            (length.cast("long") * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        size = end - start
        start = (
            col("chars") - size
            if segment == max_edits
            else greatest(start + shift, lit(0))
        )
        key = xxhash64("key", length, lit(segment), substring("rest", start + 1, size))
        return struct(key.alias("key"), start.alias("start"), size.alias("size"))

    probe_specs = [(segment, 0) for segment in range(max_edits + 1)]
    probe_specs += [
        (i, shift)
        for i in range(max_edits)
        for shift in range(max(-i, i - max_edits), i + 1)
        if shift
    ]
    buckets = array_distinct(array(*map(length_bucket, range(max_edits + 1))))
    return flatten(
        transform(
            buckets,
            lambda length: array(*(build_probe(length, *spec) for spec in probe_specs)),
        )
    )


def _find_candidates(
    index: DataFrame, lines: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Return one row per distinct line and `key` shared with a different line, with the matched segment in `cuts`."""
    probes = index.select("fingerprint", posexplode("keys").alias("probe", "key"))
    is_shared_sql = f"min(xxhash64(fingerprint)) < max(xxhash64(fingerprint)) AND min(probe) <= {rules.max_edits} AS met"
    shared_keys = materialize(
        probes.groupBy("key").agg(expr(is_shared_sql)).filter("met").select("key")
    )
    hits = skew_join(
        bloom_prefilter(probes, shared_keys, "key", shared_keys.count()),
        shared_keys,
        "key",
        "left_semi",
    )
    hits_by_line = materialize(
        hits.groupBy("fingerprint").agg(collect_set("probe").alias("hits"))
    )

    prefiltered = bloom_prefilter(
        lines.selectExpr("*", _FINGERPRINT_SQL),
        hits_by_line,
        "fingerprint",
        hits_by_line.count(),
    )
    distinct_lines = (
        prefiltered.groupBy("fingerprint", "line")
        .agg(F.min("place").alias("place"))
        .join(hits_by_line, "fingerprint")
    )
    empty_cuts = array().cast("array<struct<key: long, start: int, size: int>>")
    candidates = distinct_lines.withColumns(
        {"key": lit(0).cast("long"), "indexed": lit(True), "cuts": empty_cuts}
    )
    return _explode_probes(candidates, rules, array_contains("hits", col("probe")))


def _explode_probes(
    members: DataFrame, rules: LineDedupConfig, probe_filter: Column
) -> DataFrame:
    """Remove the segments in `cuts` from each line and emit a row per probe of the remainder that passes `probe_filter`."""
    remainder = expr(
        "aggregate(cuts, line, (rest, cut) -> overlay(rest, '', cut.start + 1, cut.size))"
    )
    with_remainder = members.withColumn("rest", remainder).withColumn(
        "chars", F.length("rest")
    )
    probes = with_remainder.select(
        "*", posexplode(_build_probes(rules.max_edits)).alias("probe", "cut")
    ).filter(probe_filter)
    indexed_sql = f"indexed AND probe <= {rules.max_edits} AS indexed"
    return probes.selectExpr(
        "fingerprint",
        "line",
        "place",
        "cut.key",
        indexed_sql,
        "array_append(cuts, cut) AS cuts",
    )


def _in_tiles(members: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Assign candidates to bounded-size tiles so that each shares a `tile` with every indexed line of its key.

    Near duplicates that share a segment must also be similar in their remaining text, so hot keys are split by
    recursively segmenting that remainder. Keys that are still large are hash-partitioned into blocks, with the indexed
    lines in the leading blocks. Each leading block is paired with every block to form a tile.
    """
    cost = greatest(
        octet_length("line") / rules.block_bytes, lit(1 / rules.block_lines)
    )
    indexed_cost = cost * col("indexed").cast("int")
    block_counts = ceil(F.sum(cost)).alias("blocks"), ceil(F.sum(indexed_cost)).alias(
        "first_blocks"
    )
    is_hot_key_sql = f"first_blocks > {_MIN_BLOCKS_TO_REFINE}"
    finalized_dfs = []
    for depth in range(_REFINEMENT_PASSES + 1):
        members = materialize(members)
        large_keys = materialize(
            members.groupBy("key").agg(*block_counts).filter("blocks > 1")
        )
        members = (
            make_id_joiner(large_keys, "key", "left")(members)
            .fillna(1, ["blocks", "first_blocks"])
            .filter("first_blocks > 0")
        )
        if depth == _REFINEMENT_PASSES or large_keys.filter(is_hot_key_sql).isEmpty():
            break
        finalized_dfs.append(members.filter(f"NOT {is_hot_key_sql}"))
        members = _explode_probes(members.filter(is_hot_key_sql), rules, lit(True))
    block_assignments = reduce(
        DataFrame.unionByName, finalized_dfs, members
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), IF(indexed, first_blocks, blocks)) AS own",
        "explode(sequence(0, IF(indexed, blocks, first_blocks) - 1)) AS other",
    )
    return block_assignments.withColumn(
        "tile", expr("xxhash64(key, least(own, other), greatest(own, other))")
    )


def _find_near_duplicate_lines(members: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return the `fingerprint` of each near duplicate of a different, earlier line, without materializing pairs."""

    def iter_duplicate_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[bytes]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, tile in groupby(rows, itemgetter(0)):
            _, fingerprints, indexed, lines = zip(*tile)
            texts = [line.decode(errors="replace") for line in lines]
            for position in find_near_duplicate_positions(
                texts, indexed, rules.max_edits, rules.chars_per_edit
            ):
                yield fingerprints[position]

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"fingerprint": fingerprints})
            for fingerprints in batched(iter_duplicate_fingerprints(batches), 10_000)
        )

    configure_worker_path()
    sorted_tiles = (
        _in_tiles(members, rules)
        .repartition("tile")
        .sortWithinPartitions("tile", "place")
    )
    return sorted_tiles.selectExpr(
        "tile", "fingerprint", "indexed", "BINARY(line)"
    ).mapInArrow(verify_candidates, "fingerprint binary")
