"""String similarity measures for names. All are case-sensitive, operate on code points and treat null as ''."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from placeknot.functions import kernels

_SPARK_TYPES = {np.float64: DoubleType(), np.int32: IntegerType()}


def _apply_pair_measure(
    measure: kernels.PairMeasure, dtype: type, first: str, second: str, repetitive=False
) -> Column:
    apply_measure = (
        kernels.measure_distinct_pairs if repetitive else kernels.measure_pairs
    )

    def measure_batch(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return apply_measure(measure, first_batch, second_batch, dtype)

    measure_batch.__name__ = measure.__name__
    return arrow_udf(measure_batch, _SPARK_TYPES[dtype])(expr(first), expr(second))


def _apply_max_measure(
    measure: kernels.PairMeasure, candidates: Sequence[str], second: str
) -> Column:
    def measure_batch(*texts: pa.Array) -> pa.Array:
        return kernels.compute_max_similarity(measure, texts[:-1], texts[-1])

    measure_batch.__name__ = measure.__name__
    return arrow_udf(measure_batch, DoubleType())(*map(expr, (*candidates, second)))


def jaro(first: str, second: str) -> Column:
    """Return the Jaro similarity, from 0 to 1."""
    return _apply_pair_measure(kernels.jaro, np.float64, first, second)


def jaro_winkler(
    first: str | Sequence[str], second: str, repetitive: bool = False
) -> Column:
    """Return the Jaro-Winkler similarity, from 0 to 1; 0 if either string is empty.

    If `first` is a list of expressions, the maximum similarity is returned, which is cheaper than scoring each
    separately. For a single expression, `repetitive` deduplicates the pairs in each batch before scoring.
    """
    if not isinstance(first, str):
        return _apply_max_measure(kernels.jaro_winkler, first, second)
    return _apply_pair_measure(
        kernels.jaro_winkler, np.float64, first, second, repetitive
    )


def subsequence_ratio(first: str, second: str) -> Column:
    """Return the fraction of both strings covered by their longest common subsequence."""
    return _apply_pair_measure(kernels.subsequence_ratio, np.float64, first, second)


def damerau(first: str, second: str) -> Column:
    """Return the Damerau-Levenshtein distance: the fewest insertions, deletions, substitutions and transpositions."""
    return _apply_pair_measure(kernels.damerau, np.int32, first, second)


def hamming(first: str, second: str) -> Column:
    """Return the Hamming distance plus the difference in length."""
    return _apply_pair_measure(kernels.hamming, np.int32, first, second)


def count_unmatched_letters(first: str, second: str) -> Column:
    """Count the longer string's letters that remain after removing positional matches from the left, then the right."""
    return _apply_pair_measure(kernels.unmatched_letters, np.int32, first, second)


def trigrams(text: str) -> Column:
    """Return the distinct character trigrams of a string, which must have at least three code points."""
    return expr(
        f"array_distinct(transform(sequence(1, length({text}) - 2), at -> substring({text}, at, 3)))"
    )


def trigram_bits(text: str) -> Column:
    """Return a 64-bit signature in which each trigram sets one bit.

    The Hamming distance between two signatures is a lower bound on the number of trigrams in which the strings differ.
    """

    def bits(texts: pa.Array) -> pa.Array:
        return kernels.trigram_bits(texts)

    return arrow_udf(bits, LongType())(expr(text))


def trigram_band_keys(text: str, bands: int, band_size: int) -> Column:
    """Return MinHash LSH band keys. Two strings share each key with probability (trigram Jaccard index) ** band_size."""

    def band_keys(texts: pa.Array) -> pa.Array:
        return kernels.trigram_band_keys(texts, bands, band_size)

    return arrow_udf(band_keys, ArrayType(LongType()))(expr(text))
