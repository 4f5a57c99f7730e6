"""Detect benchmark contamination in documents, including copies with altered numbers, units and names."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    expr,
    struct,
    transform,
    xxhash64,
)

from placeknot.functions.evaluation import evaluate_once
from placeknot.llm.blocks import (
    MAX_BLOCK_BYTES,
    to_list_array,
    positions_within_groups,
    hash_ranges,
    to_struct_array,
    iter_text_blocks,
)
from placeknot.llm.templates import LITERAL, NAME, Reading, WordRanges, Templates
from placeknot.llm.workers import configure_worker_path
from placeknot.operators.joins import make_id_joiner, salted_join, skew_join
from placeknot.operators.lineage import coalesce_checkpoint, materialize
from placeknot.operators.ranking import top_k

_MAX_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_SHIFTS = (0, 6, 12, 18)
# A window has `size` tokens and spans the word range [`first`, `end`) of its text.
_WINDOWS_SCHEMA = """owner long, window long, position long, slots array<struct<at: long, kind: byte, value: long>>,
              n_words long, first long, end long, size long, n_literals long"""

WindowPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching documents against benchmark items.

    A document matches an item if consistent windows cover `min_overlap` of the item's words, or all of a shorter item.

    A window has `window` tokens (words or placeholders) and is extended until it contains `min_literals` literal words.
    An item with too few tokens or literals forms a single window, provided it has at least one literal. A match is
    *weak* if none of its windows contains `min_literals` literals, since it may then be coincidental. Windows with the
    same item-to-document alignment are consistent if at most `max_conflict_share` of their slots conflict. A conflict
    is one item value mapping to two replacements, or two item names mapping to the same name.
    """

    window: int = 8
    min_literals: int = 4
    min_overlap: int = 13
    max_conflict_share: float = 0.15


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of matched items, `n_items`, for each row of `documents`.

    For the best-matching benchmark item (`item_id`, `text`), the result also includes `item_id`, the word `coverage`,
    the number of `changed_slots` (0 for a verbatim copy) and whether the match is `weak`. Matches are ranked by
    coverage with weak matches last, and ties are broken by the smallest id.

    Texts are not truncated; long documents are processed in overlapping chunks. Null and empty texts never match, on
    either side, and an empty benchmark flags no documents. Duplicate items count once. Duplicate documents and null ids
    are treated like any other row, and other columns are ignored. Empty input returns an empty result.
    """
    matches = _find_contaminated_pairs(documents, benchmark, rules)
    best_match = expr(
        "min_by(struct(item_id, coverage, changed_slots, weak), (weak, -coverage, item_id, changed_slots))"
    )
    summaries = matches.groupBy("owner").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    joined = skew_join(
        documents.select("doc_id", _row_key("doc_id")), summaries, "owner", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) n_items",
        "best.*",
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    drop_weak: bool = False,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Weak matches are ignored unless `drop_weak` is set."""
    matches = _find_contaminated_pairs(documents, benchmark, rules).filter(
        ~col("weak") | drop_weak
    )
    contaminated_keys = materialize(matches.select("owner").distinct())
    rows = documents.select(_row_key("doc_id"), struct("*").alias("row"))
    return make_id_joiner(contaminated_keys, "owner", "left_anti")(rows).select("row.*")


def _row_key(id_column: str) -> Column:
    return xxhash64(id_column, "text").alias("owner")


def _find_contaminated_pairs(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return one row for each matching pair of document (`owner`) and benchmark item."""
    window_params = rules.window, rules.min_literals

    def get_item_ranges(reading: Reading) -> Iterable[WordRanges]:
        return reading.windows(
            *window_params, ample=rules.min_overlap
        ), reading.texts_without_windows(*window_params)

    def get_document_ranges(reading: Reading) -> Iterable[WordRanges]:
        yield reading.windows(*window_params)
        yield from (
            reading.runs(size) for size, is_whole_item in window_sizes if is_whole_item
        )

    items = benchmark.select(_row_key("item_id"), "item_id", "text").distinct()
    item_windows = materialize(_extract_windows(items, get_item_ranges))
    window_types = item_windows.selectExpr(
        "size", f"size < {rules.window} OR n_literals < {rules.min_literals}"
    )
    window_sizes = [tuple(row) for row in window_types.distinct().collect()]
    bloom_filter = _build_bloom_filter(item_windows, [size for size, _ in window_sizes])
    context = 1 + max(
        *window_params, *(size for size, is_whole_item in window_sizes if is_whole_item)
    )
    doc_windows = _extract_windows(
        documents.select(_row_key("doc_id"), "text"),
        get_document_ranges,
        bloom_filter,
        context,
    )
    doc_windows = coalesce_checkpoint(
        materialize(
            doc_windows.selectExpr(
                "owner", "window", "position AS found_at", "slots.value AS values"
            )
        )
    )

    def collect_distinct_sql(array_sql: str) -> str:
        return f"array_distinct(flatten(collect_set({array_sql})))"

    paired_slots_sql = "zip_with(slots, values, (slot, value) -> struct(slot.at, slot.kind, slot.value expected, value found))"
    # A name at the edge of a match may have merged with an adjacent name. Treat it as unchanged if a verbatim window covers it.
    is_unchanged_sql = "slot.found = slot.expected OR exists(verbatim, part -> part.first <= slot.at AND slot.at < part.end)"
    resolved_slot_sql = f"struct(slot.at, slot.kind, slot.expected, IF({is_unchanged_sql}, slot.expected, slot.found) AS found)"
    alignments = (
        _meetings(doc_windows, item_windows.withColumnRenamed("owner", "item"), rules)
        .groupBy("owner", "item", "n_words", expr("found_at - position"))
        .agg(
            expr("collect_set(struct(first, end)) AS parts"),
            expr(
                "collect_set(struct(first, end)) FILTER (WHERE size(slots) = 0) AS verbatim"
            ),
            expr(f"{collect_distinct_sql(paired_slots_sql)} AS slots"),
            expr(f"max(n_literals) < {rules.min_literals} AS weak"),
        )
        .withColumn(
            "slots",
            evaluate_once(
                expr(f"array_distinct(transform(slots, slot -> {resolved_slot_sql}))")
            ),
        )
    )
    covered_words_sql = "array_distinct(flatten(transform(parts, part -> sequence(part.first, part.end - 1))))"
    matches = (
        alignments.filter(
            _count_slot_conflicts(col("slots"))
            <= rules.max_conflict_share * F.size("slots")
        )
        .groupBy("owner", "item", "n_words")
        .agg(
            expr(f"size({collect_distinct_sql(covered_words_sql)}) AS n"),
            expr(
                f"size({collect_distinct_sql('filter(slots, slot -> slot.found <> slot.expected).at')}) AS changed_slots"
            ),
            expr("every(weak) AS weak"),
        )
        .filter(f"n >= least(n_words, {rules.min_overlap})")
    )
    with_item_ids = skew_join(
        matches, items.selectExpr("owner AS item", "item_id"), "item"
    )
    return with_item_ids.selectExpr(
        "owner", "item_id", "n / n_words AS coverage", "changed_slots", "weak"
    )


def _meetings(
    found: DataFrame, templates: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Join document windows (`found`) to equal item windows (`templates`) for each candidate document-item pair.

    Uses prefix filtering: an item's most frequent windows, such as a preamble shared by many items, cannot produce a
    match on their own while they cover fewer words than required. Candidate pairs are therefore generated from the
    rarer windows only, and the frequent windows are then joined for those pairs.
    """
    window_frequencies = templates.groupBy("window").agg(
        expr("count(DISTINCT item) AS spread")
    )
    templates = skew_join(templates, window_frequencies, "window")
    covered_words = templates.selectExpr(
        "item", "spread", "explode(sequence(first, end - 1)) AS word"
    )
    word_frequencies = covered_words.groupBy("item", "word").agg(
        expr("max(spread) AS spread")
    )
    thresholds = (
        top_k(word_frequencies, ["item"], [desc("spread")], rules.min_overlap)
        .groupBy("item")
        .agg(F.min("spread"))
    )
    with_thresholds = coalesce_checkpoint(
        materialize(skew_join(templates, thresholds.toDF("item", "widest"), "item"))
    )

    rare_matches = salted_join(
        found, with_thresholds.filter("spread <= widest"), ["window"]
    )
    frequent_windows = skew_join(
        rare_matches.select("owner", "item").distinct(),
        with_thresholds.filter("spread > widest"),
        "item",
    )
    return rare_matches.unionByName(frequent_windows.join(found, ["owner", "window"]))


def _count_slot_conflicts(slots: Column) -> Column:
    def count_distinct(slot_array: Column, *fields: str) -> Column:
        return F.size(
            array_distinct(
                transform(
                    slot_array, lambda slot: xxhash64(*(slot[name] for name in fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    value_conflicts = count_distinct(slots, "expected", "found") - count_distinct(
        slots, "expected"
    )
    return (
        value_conflicts
        + count_distinct(name_slots, "expected", "found")
        - count_distinct(name_slots, "found")
    )


def _extract_windows(
    texts: DataFrame,
    get_ranges: Callable[[Reading], Iterable[WordRanges]],
    predicate: WindowPredicate | None = None,
    context: int | None = None,
) -> DataFrame:
    """Extract the windows that `get_ranges` selects from each `Reading` of each `text`.

    An optional `predicate` filters the windows by size and hash.

    If `context` is set, long texts are processed in chunks; it must exceed the number of literal words in any window.
    A window's `position` is still relative to the start of its text, but its word indices are relative to the chunk.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, templates in (
            pair for batch in batches for pair in _iter_keyed_templates(batch, context)
        ):
            for reading in templates.readings():
                for starts, ends in get_ranges(reading):
                    mask = templates.own[reading.bounds[starts]]
                    if predicate:
                        mask &= predicate(ends - starts, reading.hashes(starts, ends))
                    if mask.any():
                        yield _build_window_batch(
                            templates, reading, keys, starts[mask], ends[mask]
                        )

    configure_worker_path()
    return texts.select("owner", "text").mapInArrow(extract_partition, _WINDOWS_SCHEMA)


def _iter_keyed_templates(
    batch: pa.RecordBatch, context: int | None
) -> Iterator[tuple[np.ndarray, Templates]]:
    """Yield (row keys, templates) for each block or chunk of the batch. Only a block's last text can be oversized."""
    keys = batch["owner"].to_numpy()
    for block in iter_text_blocks(batch["text"]):
        block_keys, keys = keys[: len(block)], keys[len(block) :]
        if context and len(block[-1]) > MAX_BLOCK_BYTES:
            yield from (
                (block_keys[-1:], chunk)
                for chunk in Templates.in_parts(block.pop(), context)
            )
        if block:
            yield block_keys, Templates.of(block)


def _build_window_batch(
    templates: Templates,
    reading: Reading,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    sizes = ends - starts
    bounds = reading.bounds
    text_indices = reading.owners[starts]
    window_indices, token_indices = np.repeat(np.arange(len(starts)), sizes), np.repeat(
        starts, sizes
    ) + positions_within_groups(sizes)
    window_indices, token_indices = (
        indices[reading.slots[token_indices] != LITERAL]
        for indices in (window_indices, token_indices)
    )
    value_hashes = hash_ranges(
        templates.words.hashes, bounds[token_indices], bounds[token_indices + 1]
    ).view(np.int64)
    slots = to_struct_array(
        at=templates.word_numbers(bounds[token_indices]),
        kind=reading.slots[token_indices],
        value=value_hashes,
    )
    first_words = templates.word_numbers(bounds[starts])
    return pa.record_batch(
        {
            "owner": keys[text_indices],
            "window": reading.hashes(starts, ends).view(np.int64),
            "position": templates.positions(bounds[starts]),
            "slots": to_list_array(slots, window_indices, len(starts)),
            "n_words": templates.lengths[text_indices],
            "first": first_words,
            "end": first_words + bounds[ends] - bounds[starts],
            "size": sizes,
            "n_literals": reading.literal_counts(starts, ends),
        }
    )


def _build_bloom_filter(
    templates: DataFrame, known_sizes: list[int]
) -> WindowPredicate:
    """Build a Bloom filter over the benchmark windows to avoid shuffling the whole corpus.

    The filter is capped at 16 MB. A larger benchmark only increases the false positives that reach the join.
    """
    filter_size = min(1 << (4 * templates.count()).bit_length(), _MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, INT(shiftright(window, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    by_word = templates.groupBy(
        expr(f"shiftright(window, 24) & {filter_size - 1} AS word")
    )
    nonzero_words = by_word.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    bitset = np.zeros(filter_size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = templates.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def might_contain(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        filter_words = broadcast_bitset.value[
            (hashes >> np.uint64(24)).view(np.int64) & filter_size - 1
        ]
        all_bits_set = np.uint64(1)
        for shift in _BLOOM_FILTER_SHIFTS:
            all_bits_set = all_bits_set & filter_words >> (
                hashes >> np.uint64(shift) & np.uint64(63)
            )
        mask = all_bits_set > 0
        mask[mask] = np.isin(sizes[mask], known_sizes)
        return mask

    return might_contain
