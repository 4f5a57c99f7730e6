"""Vectorised numpy kernels for string measures that Spark lacks, applied to whole Arrow batches.

Strings are compared by code point, without truncation. The pairwise measures are symmetric, so each loops over the
positions of the shorter string and is vectorised across all pairs in the batch and all positions of the longer string.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_SLICE = 1 << 20
_PAIRS_PER_SLICE = 8192


class PaddedTexts(NamedTuple):
    """A code point matrix with one string per row, padded with a sentinel that never matches the other operand."""

    points: np.ndarray
    lengths: np.ndarray


PairMeasure = Callable[[PaddedTexts, PaddedTexts], np.ndarray]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the length of each string."""
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    return (
        np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.int32),
        pc.utf8_length(texts).to_numpy(),
    )


def _pad_texts(texts: pa.Array, width: int, padding: int) -> PaddedTexts:
    code_points, lengths = _to_code_points(texts)
    matrix = np.full((len(texts), width), padding, np.int32)
    matrix[np.arange(width, dtype=lengths.dtype) < lengths[:, None]] = code_points
    return PaddedTexts(matrix, lengths)


def measure_pairs(
    measure: PairMeasure, first: pa.Array, second: pa.Array, dtype: type
) -> pa.Array:
    """Apply `measure` to the shorter and the longer string of each pair. Null is treated as ''.

    Pairs are bucketed by length, so that one very long name does not inflate the padding of the whole batch, and each
    bucket is processed in slices of bounded size.
    """
    texts = pa.concat_arrays([first, second]).fill_null("")
    lengths = pc.utf8_length(texts).to_numpy()
    left, right = np.arange(len(texts)).reshape(2, len(first))
    shorter, longer = np.where(
        lengths[left] <= lengths[right], [left, right], [right, left]
    )
    widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 16))).astype(int)
    buckets = 2 * widths[longer] + (widths[shorter] > 32)
    result = np.zeros(len(first), dtype)
    for bucket in np.unique(buckets):
        bucket_indices = np.flatnonzero(buckets == bucket)
        width = bucket // 2
        slice_size = max(_CELLS_PER_SLICE // width, 1)
        for indices in np.split(
            bucket_indices, range(slice_size, len(bucket_indices), slice_size)
        ):
            result[indices] = measure(
                _pad_texts(texts.take(shorter[indices]), width, -1),
                _pad_texts(texts.take(longer[indices]), width, -2),
            )
    return pa.array(result)


def measure_distinct_pairs(
    measure: PairMeasure, first: pa.Array, second: pa.Array, dtype: type
) -> pa.Array:
    """Run `measure_pairs` once per distinct pair. Suited to low-cardinality batches, such as country names."""
    left_ids, right_ids = (
        texts.fill_null("").dictionary_encode().indices.to_numpy()
        for texts in (first, second)
    )
    _, indices, inverse = np.unique(
        left_ids.astype(np.int64) << 32 | right_ids,
        return_index=True,
        return_inverse=True,
    )
    return measure_pairs(
        measure, first.take(indices), second.take(indices), dtype
    ).take(inverse)


def compute_max_similarity(
    measure: PairMeasure, candidates: Sequence[pa.Array], second: pa.Array
) -> pa.Array:
    """Return the row-wise maximum similarity of `second` to any of the `candidates`. `measure` must be 0 for ''.

    A kernel's iteration count is the maximum length of the shorter strings, regardless of the number of pairs. Pairs
    from all columns are therefore pooled and sliced by length, which amortises that cost over the rare long pairs.
    """
    first = pa.concat_arrays(candidates)
    row_indices = np.tile(np.arange(len(second)), len(candidates))
    left_lens, right_lens = (
        pc.utf8_length(texts).fill_null(0).to_numpy() for texts in (first, second)
    )
    shorter = np.minimum(left_lens, right_lens[row_indices])
    longer = np.maximum(left_lens, right_lens[row_indices])
    non_empty = np.flatnonzero(shorter)
    by_length = non_empty[
        np.lexsort([shorter[non_empty], np.ceil(np.log2(longer[non_empty]))])
    ]
    result = np.zeros(len(first))
    for start in range(0, len(by_length), _PAIRS_PER_SLICE):
        indices = by_length[start : start + _PAIRS_PER_SLICE]
        result[indices] = measure_pairs(
            measure, first.take(indices), second.take(row_indices[indices]), np.float64
        )
    return pa.array(result.reshape(len(candidates), len(second)).max(axis=0))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into a bitmask: a machine word if it fits, otherwise a Python integer."""
    packed = np.packbits(flags.ravel(), bitorder="little").reshape(len(flags), -1)
    if packed.shape[1] <= 8:
        return packed.view(f"<u{packed.shape[1]}").ravel()
    return np.array([int.from_bytes(row, "little") for row in packed], object)


def _unpack_bits(bits: np.ndarray, width: int) -> np.ndarray:
    packed = (
        b"".join(row.to_bytes(width // 8, "little") for row in bits)
        if bits.dtype == object
        else bits.tobytes()
    )
    return (
        np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        .reshape(-1, width)
        .view(bool)
    )


def _iter_match_masks(short: PaddedTexts, long: PaddedTexts) -> Iterator[np.ndarray]:
    """For each position in the shorter strings, yield bitmasks of where that character occurs in the longer ones."""
    for position in range(short.lengths.max()):
        yield _pack_bits(long.points == short.points[:, position, None])


def jaro(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Compute the Jaro similarity, which is 0 if no characters match."""
    num_pairs, width = long.points.shape
    window_radius = np.maximum(long.lengths // 2 - 1, 0)
    window = _pack_bits(
        np.arange(width, dtype=window_radius.dtype) <= window_radius[:, None]
    )
    long_matched = np.zeros_like(window)
    short_matched = np.zeros((width, num_pairs), bool)
    for position, match_mask in enumerate(_iter_match_masks(short, long)):
        candidates = match_mask & window & ~long_matched
        long_matched |= candidates & -candidates
        short_matched[position] = candidates != 0
        window = window << 1 | (position < window_radius)
    matches = short_matched.sum(axis=0)
    out_of_order = (
        short.points[short_matched.T] != long.points[_unpack_bits(long_matched, width)]
    )
    transpositions = (
        np.bincount(
            np.repeat(np.arange(num_pairs), matches)[out_of_order], minlength=num_pairs
        )
        // 2
    )
    match_ratio_sum = matches / np.maximum(short.lengths, 1) + matches / np.maximum(
        long.lengths, 1
    )
    return (match_ratio_sum + (matches - transpositions) / np.maximum(matches, 1)) / 3


def jaro_winkler(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Compute the Jaro-Winkler similarity: Jaro scores above 0.7 are boosted for up to four common prefix characters."""
    similarity = jaro(short, long)
    prefix_length = sum(
        accumulate(
            (short.points[:, i] == long.points[:, i] for i in range(4)), np.logical_and
        )
    )
    return np.where(
        similarity.round(9) > 0.7,
        similarity + 0.1 * prefix_length * (1 - similarity),
        similarity,
    )


def subsequence_ratio(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Compute 2 * longest common subsequence length / total length (Hyyrö, 2004); 1 if both strings are empty."""
    unmatched = length_mask = _pack_bits(long.points >= 0)
    for match_mask in _iter_match_masks(short, long):
        unmatched = (
            (unmatched + (unmatched & match_mask)) | (unmatched & ~match_mask)
        ) & length_mask
    lcs_length = long.lengths - np.bitwise_count(unmatched).astype(int)
    total_length = short.lengths + long.lengths
    return np.where(total_length > 0, 2 * lcs_length / np.maximum(total_length, 1), 1.0)


def hamming(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Compute the Hamming distance, counting the extra positions of the longer string as mismatches."""
    return long.lengths - np.bitwise_count(
        _pack_bits(short.points == long.points)
    ).astype(int)


def unmatched_letters(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Count the longer string's letters that remain after removing positional matches from the left, then the right."""
    width = max(long.lengths.max(), 1)
    mismatches = short.points[:, :width] != long.points[:, :width]

    def reverse_unmatched(texts: PaddedTexts, padding: int) -> np.ndarray:
        code_points = texts.points[:, :width]
        unmatched = mismatches & (code_points >= 0)
        remainders = np.full(code_points.shape, padding, np.int32)
        remainders[np.arange(width) < unmatched.sum(axis=1)[:, None]] = code_points[
            :, ::-1
        ][unmatched[:, ::-1]]
        return remainders

    short_remainders = reverse_unmatched(short, -1)
    long_remainders = reverse_unmatched(long, -2)
    return ((long_remainders >= 0) & (short_remainders != long_remainders)).sum(axis=1)


def damerau(short: PaddedTexts, long: PaddedTexts) -> np.ndarray:
    """Compute the unrestricted Damerau-Levenshtein distance in linear space (Zhao and Sahni, 2019).

    A transposition can only lower the cost if its two characters are adjacent in at least one of the strings, which
    leaves two cases.
    """
    columns = np.ascontiguousarray(long.points.T)
    inf = np.int32(1 << 29)
    offset = np.arange(len(columns) + 1, dtype=np.int32)[:, None]
    prev_row = np.repeat(offset, columns.shape[1], axis=1)
    prev2_row = np.full_like(prev_row, inf)
    transposition_base = np.full_like(prev_row[2:], inf)
    prev_equal = np.zeros(columns.shape, bool)
    distance = long.lengths.copy()
    for i in range(1, short.lengths.max() + 1):
        equal = columns == short.points[:, i - 1].copy()
        row = prev_row + 1
        row[1:] = np.minimum(row[1:], prev_row[:-1] + ~equal)
        penalty = inf * ~equal[:-1]
        adjacent_in_long = transposition_base + i + penalty
        adjacent_in_short = (
            _cumulative_min(prev2_row[:-2] - offset[1:-1] + penalty)
            + offset[2:]
            + inf * ~prev_equal[1:]
        )
        row[2:] = np.minimum(row[2:], np.minimum(adjacent_in_long, adjacent_in_short))
        row = _cumulative_min(row - offset) + offset
        np.copyto(transposition_base, prev_row[:-2] - i, where=equal[1:])
        prev2_row = prev_row
        prev_row = row
        prev_equal = equal
        finished = short.lengths == i
        distance[finished] = row[long.lengths[finished], finished]
    return distance


def _cumulative_min(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative minimum along axis 0, in place.

    Uses a doubling prefix scan, which stays vectorised, unlike `np.minimum.accumulate`.
    """
    for power in range(len(values).bit_length()):
        values[1 << power :] = np.minimum(values[1 << power :], values[: -(1 << power)])
    return values


def _encode_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigrams of all strings as a flat array, and each string's start offset in it."""
    code_points, lengths = _to_code_points(texts)
    code_points = code_points.astype(np.uint64)
    counts = lengths - 2
    offsets = np.cumsum(counts) - counts
    positions = np.arange(counts.sum()) + np.repeat(2 * np.arange(len(texts)), counts)
    return (
        code_points[positions] << 42
        | code_points[positions + 1] << 21
        | code_points[positions + 2],
        offsets,
    )


def trigram_bits(texts: pa.Array) -> pa.Array:
    """Compute 64-bit signatures in which each trigram sets one bit. Strings must have at least three characters."""
    trigrams, offsets = _encode_trigrams(texts)
    for multiplier in np.random.PCG64(1).random_raw(2) | 1:
        trigrams = (trigrams ^ trigrams >> 31) * multiplier
    return pa.array(
        np.bitwise_or.reduceat(np.uint64(1) << (trigrams >> 58), offsets).view(np.int64)
    )


def trigram_band_keys(texts: pa.Array, bands: int, band_size: int) -> pa.Array:
    """Compute MinHash LSH band keys over character trigrams. Strings must have at least three characters."""
    trigrams, offsets = _encode_trigrams(texts)
    multipliers = np.random.PCG64(0).random_raw((bands + 1, band_size)) | 1
    for multiplier in multipliers[-1]:
        trigrams = (trigrams ^ trigrams >> 31) * multiplier
    keys = np.zeros((bands, len(texts)), np.uint64)
    for band in range(bands):
        for multiplier in multipliers[band]:
            keys[band] += np.minimum.reduceat(trigrams * multiplier, offsets)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * bands, keys.T.ravel().view(np.int64)
    )
