"""Detect secrets by pattern and entropy, using only native Spark expressions and no shuffle."""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Patterns that are always reported, as (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
ENTROPY_KIND = "entropy"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_SUM_BLOCK_SIZE = 256
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class EntropyConfig:
    """Settings for detecting high-entropy strings.

    `classes` lists character classes, narrowest first, each with an entropy threshold in bits per character. A
    candidate is flagged if any `window` consecutive characters reach the threshold of its class, unless it contains a
    match for a pattern in `allow_list`.
    """

    window: int = 20
    classes: tuple[tuple[str, float], ...] = (
        ("0-9a-f", 3.0),
        ("0-9A-F", 3.0),
        ("0-9a-z", 3.5),
        ("0-9A-Z", 3.5),
        ("0-9A-Za-z+/_-", 3.7),
    )
    allow_list: tuple[str, ...] = (
        # Words, numbers, paths and identifiers built from them.
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[+/_-][a-zA-Z]?(?![A-Za-z])|[+/_-])++$",
        # UUIDs, integrity digests, alphabets and placeholders.
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(?:1|256|384|512)-",
        r"(?i)abcdefgh|12345678",
        r"(?i)example|placeholder|changeme|xxxxxx",
    )


def scan_secrets(
    documents: DataFrame, config: EntropyConfig = EntropyConfig()
) -> DataFrame:
    """Return `doc_id` and `spans` (the `kind`, `start` and `end` of each secret in the full text) for each input row.

    Offsets are zero-based code points, and the end is exclusive. Each kind is matched independently from left to right,
    so spans of different kinds may overlap. Spans are sorted by start, then in SECRET_PATTERNS order with `entropy`
    last. The allow list suppresses only `entropy` spans. Null text has no spans. Duplicate rows and null ids are
    scanned like any other row, and other columns are ignored.
    """
    text = coalesce("text", lit(""))
    detectors = [
        (kind, pattern, _has_min_length(pattern, *length_args))
        for kind, (pattern, *length_args) in SECRET_PATTERNS.items()
    ]
    detectors.append(
        (
            ENTROPY_KIND,
            f"[A-Za-z0-9+/_-]{{{config.window},}}",
            lambda match: _is_high_entropy(match, config),
        )
    )
    spans = sort_array(
        concat(
            *(
                _find_match_spans(text, rank, *detector)
                for rank, detector in enumerate(detectors)
            )
        )
    )
    fields = ("kind", "start", "end")
    output_spans = transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    return documents.select("doc_id", output_spans.alias("spans"))


def max_window_entropy(
    candidate: Column, window: int, stop_threshold: Column | float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of `window` characters.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step changes two counts,
    so the sum is updated incrementally rather than recomputed. The search stops at the first window that reaches
    `stop_threshold` bits and returns that window's entropy.
    """
    increments = lit(
        [
            0.0,
            *(
                (c + 1) * math.log2(c + 1) - c * math.log2(c)
                for c in range(1, window + 1)
            ),
        ]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def get_max_entropy(state: Column) -> Column:
        return math.log2(window) - state["least"] / window

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        decrement = when(outgoing >= 0, increments[counts[outgoing] - 1]).otherwise(0.0)
        total = state["total"] + when(
            incoming != outgoing, increments[counts[incoming]] - decrement
        ).otherwise(0.0)
        counts = transform(
            counts,
            lambda n, char_id: n
            + (char_id == incoming).cast("int")
            - (char_id == outgoing).cast("int"),
        )
        next_state = make_state(
            counts,
            total,
            when(outgoing >= 0, least(state["least"], total)).otherwise(total),
        )
        return when(
            (outgoing >= 0) & (get_max_entropy(state) >= stop_threshold), state
        ).otherwise(next_state)

    def build_steps(char_ids: Column) -> Column:
        def build_step(char_id: Column, position: Column) -> Column:
            outgoing = coalesce(get(char_ids, position - window), lit(-1))
            return struct(char_id.alias("enters"), outgoing.alias("leaves"))

        return transform(char_ids, build_step)

    char_ids = transform(
        split(candidate, ""),
        lambda character: F.position(character, lit(_ALPHABET)) - 1,
    )
    initial_state = make_state(array_repeat(lit(0), len(_ALPHABET)), lit(0.0), lit(0.0))
    return get_max_entropy(
        aggregate(_bind_once(char_ids, build_steps), initial_state, slide_window)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda in `func` references it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _has_min_length(
    pattern: str, group: int, min_length: int
) -> Callable[[Column], Column]:
    return lambda match: length(regexp_extract(match, pattern, group)) >= min_length


def _is_high_entropy(candidate: Column, config: EntropyConfig) -> Column:
    is_allowed = candidate.rlike(
        "|".join(f"(?:{pattern})" for pattern in config.allow_list) or "(?!)"
    )
    threshold = coalesce(
        *(
            when(~candidate.rlike(f"[^{char_class}]"), bits)
            for char_class, bits in config.classes
        )
    )
    return ~is_allowed & _bind_once(
        threshold - 1e-9,
        lambda bits: max_window_entropy(candidate, config.window, bits) >= bits,
    )


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of regex matches that satisfy `predicate`. Offsets are derived from match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(predicate(match), struct(*fields, lit(kind).alias("kind")))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return _bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array. Long arrays are summed in blocks because each append copies."""

    def compute_prefix_sums(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(compute_prefix_sums(lit(0), totals), 1, size(blocks))
        sums = zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(
                compute_prefix_sums(offset, block), 2, _SUM_BLOCK_SIZE
            ),
        )
        return flatten(sums)

    return _bind_once(_bind_once(numbers, split_into_blocks), accumulate_blocks)
