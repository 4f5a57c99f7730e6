"""Fuzzy string joins. Both generate a bounded number of blocking keys per string and equi-join on them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr, length, levenshtein

from placeknot.functions.evaluation import evaluate_once
from placeknot.functions.similarity import trigram_band_keys, trigram_bits, trigrams
from placeknot.operators.joins import bloom_prefilter, salted_join
from placeknot.operators.lineage import materialize

_SEGMENTS = 6
_EPSILON = 1e-9


def edit_distance_join(
    texts: DataFrame, dictionary: DataFrame, segments: int = _SEGMENTS
) -> DataFrame:
    """Return exactly the (text, dictionary entry) pairs with a Levenshtein `edit_distance` of at most 2.

    Each side is a single column of distinct strings. An entry is split into `segments` segments, and two edits can
    affect at most two of them. The entry is indexed by what remains after deleting each pair of segments, and a text
    probes every such key it could match. The number of keys does not depend on the string length.
    """
    (text_col,), (entry_col,) = texts.columns, dictionary.columns
    segment_pairs = [
        (first, second) for second in range(segments) for first in range(second)
    ]
    index_cuts = [(first, second, 0, 0) for first, second in segment_pairs]
    probe_cuts = [
        (first, second, length_diff, shift)
        for first, second in segment_pairs
        for length_diff in range(-2, 3)
        for shift in (
            [0]
            if second == first + 1
            else range(max(-1, length_diff - 1), min(1, length_diff + 1) + 1)
        )
    ]
    pairs = salted_join(
        _deletion_keys(texts, probe_cuts, segments),
        _deletion_keys(dictionary, index_cuts, segments),
        ["key"],
    )
    scored = pairs.select(
        text_col, entry_col, levenshtein(text_col, entry_col, 2).alias("edit_distance")
    )
    return scored.filter("edit_distance >= 0").distinct()


def _deletion_keys(
    texts: DataFrame, cuts: list[tuple[int, int, int, int]], segments: int
) -> DataFrame:
    """Generate one blocking `key` per text and cut.

    A cut specifies the two deleted segments, the text's length minus the entry's (`growth`), and the resulting offset
    of the substring between the two segments (`shift`).
    """
    (text_col,) = texts.columns
    cut_structs = ", ".join(f"struct{cut}" for cut in cuts)

    def start_offset(segment: str) -> str:
        return f"INT(({segment}) * size DIV {segments})"

    prefix = f"left({text_col}, {start_offset('one')})"
    middle = f"substring({text_col}, {start_offset('one + 1')} + shift + 1, {start_offset('other')} - {start_offset('one + 1')})"
    suffix = f"right({text_col}, size - {start_offset('other + 1')})"
    return (
        texts.selectExpr(
            text_col, f"inline(array({cut_structs})) AS (one, other, growth, shift)"
        )
        .selectExpr("*", f"length({text_col}) - growth AS size")
        .filter("size >= 0")
        .selectExpr(
            text_col, f"xxhash64(size, one, other, {prefix}, {middle}, {suffix}) AS key"
        )
    )


def trigram_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    band_size: int,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Return pairs of strings whose trigram sets have a `jaccard` similarity of at least `threshold`.

    Each side is a single column of distinct strings; `left` should be the smaller side and materialized. MinHash LSH
    generates candidate pairs, and the exact similarity is computed for each. A pair at the threshold is missed with
    probability `miss_rate`, more similar pairs less often, and identical strings never. Whether a pair is found is
    independent of other rows. A larger `band_size` needs more bands but gives fewer false positives, which is
    worthwhile for many millions of strings.

    False positives grow with the product of the input sizes. A bound computed from a one-word bitmap per string drops
    nearly all of them inside the join, before they are shuffled or scored, and never rejects a true match.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    band_miss_rate = 1 - threshold**band_size
    num_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1

    def with_band_keys(texts: DataFrame, column: str) -> DataFrame:
        sketch = {
            f"{column}_bits": trigram_bits(column),
            f"{column}_size": length(column) - 2,
        }
        keys = {"keys": trigram_band_keys(column, num_bands, band_size)}
        sketched = texts.filter(f"length({column}) >= 3").withColumns(sketch | keys)
        return sketched.select(column, *sketch, explode_outer("keys").alias("key"))

    left_keys = materialize(with_band_keys(left, left_col))
    right_keys = materialize(
        bloom_prefilter(
            with_band_keys(right, right_col), left_keys, "key", left.count() * num_bands
        )
    )
    max_hamming = f"({left_col}_size + {right_col}_size) * {(1 - threshold) / (1 + threshold) + _EPSILON}D"
    collisions = salted_join(left_keys, right_keys, ["key"])
    candidates = (
        collisions.filter(
            f"bit_count({left_col}_bits ^ {right_col}_bits) <= {max_hamming}"
        )
        .select(left_col, right_col)
        .distinct()
    )
    with_trigrams = candidates.withColumns(
        {"ones": trigrams(left_col), "others": trigrams(right_col)}
    )
    jaccard = expr(
        "size(array_intersect(ones, others)) / size(array_union(ones, others))"
    )
    return with_trigrams.select(
        left_col, right_col, evaluate_once(jaccard).alias("jaccard")
    ).filter(col("jaccard") >= threshold)
