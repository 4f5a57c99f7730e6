"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact weighted Jaccard similarity."""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placeknot.llm.blocks import (
    SYMBOL,
    hash_to_buckets,
    mix_hash,
    positions_within_groups,
    iter_slices,
    iter_text_blocks,
    compute_word_columns,
    hash_word_ngrams,
)

_NO_DART = np.iinfo(np.uint64).max
_OWNER_SHIFT = np.uint64(56)
_HASH_MASK = (np.uint64(1) << _OWNER_SHIFT) - 1
_RANK_BITS, _HEIGHT_BITS = 44, 20
_COLUMNS_PER_PRODUCT = 2_048
# The Poisson(1) CDF scaled to 64 bits: a hash below the n-th threshold maps to at most n darts.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2.0**64
).astype(np.uint64)


def shingle_weight(occurrences: np.ndarray) -> np.ndarray:
    """Return the sublinear weight 1 + ln(n) for n occurrences, so repetition counts without dominating a text."""
    return (occurrences > 0) + np.log(occurrences.clip(1))


def _compute_shingle_keys(texts: list[bytes], shingle_size: int) -> np.ndarray:
    """Encode each shingle occurrence as a 64-bit key: text index in the high bits, shingle hash in the low bits."""

    def pack_keys(owners: np.ndarray, shingle_hashes: np.ndarray) -> np.ndarray:
        return owners.astype(np.uint64) << _OWNER_SHIFT | shingle_hashes & _HASH_MASK

    def hash_shingles(
        selection: slice | np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, shingle_hashes = hash_word_ngrams(
            owners[selection], hashes[selection], size
        )
        return owners[selection][starts], shingle_hashes

    owners, hashes = compute_word_columns(texts, lambda words: [words.hashes], SYMBOL)
    word_counts = np.bincount(owners, minlength=len(texts))
    text_hashes = np.zeros(len(texts), np.uint64)
    short_indices = np.flatnonzero(word_counts < shingle_size)
    for word_count in set(word_counts[short_indices]) - {0}:
        text_hashes.put(*hash_shingles((word_counts == word_count)[owners], word_count))
    ngram_keys = [
        pack_keys(*hash_shingles(chunk, shingle_size))
        for chunk in iter_slices(len(hashes), overlap=shingle_size - 1)
    ]
    return np.concatenate(
        [*ngram_keys, pack_keys(short_indices, text_hashes[short_indices])]
    )


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by text index (`owners`) and hash. `texts` is the number of texts."""

    texts: int
    owners: np.ndarray
    hashes: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of_block(cls, texts: list[bytes], shingle_size: int) -> "Shingles":
        """Build case-insensitive shingles of `shingle_size` whitespace-separated words. Shorter texts yield one."""
        keys, occurrences = np.unique(
            _compute_shingle_keys(texts, shingle_size), return_counts=True
        )
        return cls(
            len(texts),
            (keys >> _OWNER_SHIFT).view(np.int64),
            keys & _HASH_MASK,
            occurrences,
        )

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "Shingles":
        """Build shingles for any number of texts by applying `of_block` to each block."""
        parts, num_texts = [], 0
        for block in iter_text_blocks(texts):
            part = cls.of_block(block, shingle_size)
            parts.append((part.owners + num_texts, part.hashes, part.occurrences))
            num_texts += part.texts
        return cls(num_texts, *map(np.concatenate, zip(*parts)))

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return sum(
            np.bincount(part.owners, shingle_weight(part.occurrences), self.texts)
            for part in self._parts()
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a DartMinHash signature of length `size` for each text.

        Two texts agree at each coordinate with probability equal to their weighted Jaccard index. Each shingle defines
        a height-by-rank plane of pseudorandom darts, averaging one per unit cell. A dart hits a text if its height is
        below the text's weight for that shingle. Each dart maps to one coordinate, which keeps the lowest-ranked hit.
        Only the lowest ranks need scanning, so the cost is the number of shingles plus size * log(size), not their
        product. Weights are at least 1, so unit cells suffice without the doubling regions that tiny weights require.
        """
        ranks_per_iteration = np.ceil(
            size * (math.log(size) + 2) / self.totals()
        ).astype(np.int64)
        min_ranks = np.full((self.texts, size), _NO_DART)
        for iteration in count():
            rank_counts = ranks_per_iteration * (min_ranks == _NO_DART).any(axis=1)
            if not rank_counts.any():
                return min_ranks
            for part in self._parts():
                owners, darts, dart_ranks = part._darts(iteration, rank_counts)
                np.minimum.at(
                    min_ranks.reshape(-1),
                    owners * size + hash_to_buckets(mix_hash(darts), size),
                    dart_ranks,
                )

    def _parts(self) -> Iterator["Shingles"]:
        for chunk in iter_slices(len(self.hashes)):
            yield Shingles(
                self.texts,
                self.owners[chunk],
                self.hashes[chunk],
                self.occurrences[chunk],
            )

    def _darts(
        self, iteration: int, ranks_per_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and rank of each dart in this iteration's rank range. Misses get `_NO_DART`."""
        weights = shingle_weight(self.occurrences)
        layer_counts = np.ceil(weights).astype(np.int64) * (
            ranks_per_text[self.owners] > 0
        )
        layer_indices = positions_within_groups(layer_counts)
        owners = np.repeat(self.owners, layer_counts)
        heights = np.repeat(weights, layer_counts) - layer_indices
        seeds = mix_hash(
            np.repeat(self.hashes, layer_counts)
            | layer_indices.view(np.uint64) << _OWNER_SHIFT
        )

        rank_counts = ranks_per_text[owners]
        row_indices = np.repeat(np.arange(len(rank_counts)), rank_counts)
        cell_ranks = (
            positions_within_groups(rank_counts) + iteration * rank_counts[row_indices]
        ).view(np.uint64)
        cell_hashes = mix_hash(seeds[row_indices] + cell_ranks)
        dart_counts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)
        darts = mix_hash(
            np.repeat(cell_hashes, dart_counts)
            + positions_within_groups(dart_counts).view(np.uint64)
        )
        row_indices = np.repeat(row_indices, dart_counts)
        dart_ranks = np.repeat(cell_ranks, dart_counts) << np.uint64(
            _RANK_BITS
        ) | darts >> np.uint64(_HEIGHT_BITS)
        dart_ranks[
            (darts & np.uint64(2**_HEIGHT_BITS - 1))
            >= heights[row_indices] * 2**_HEIGHT_BITS
        ] = _NO_DART
        return owners[row_indices], darts, dart_ranks

    def similarities(self) -> np.ndarray:
        """Compute the exact weighted Jaccard index of every pair of texts.

        The n-th occurrence of a shingle is treated as a separate element, weighted by its increment to the shingle's
        weight. The sum of minimum weights then becomes a dot product over only the elements shared by multiple texts.
        """
        occurrence_index = positions_within_groups(self.occurrences)
        elements = mix_hash(
            np.repeat(self.hashes, self.occurrences)
        ) + occurrence_index.view(np.uint64)
        _, element_ids, doc_freqs = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freqs[element_ids] > 1)
        shared = shared[np.argsort(element_ids[shared])]
        batch_ids, columns = np.divmod(
            (np.cumsum(doc_freqs > 1) - 1)[element_ids[shared]], _COLUMNS_PER_PRODUCT
        )
        rows = np.repeat(self.owners, self.occurrences)[shared]
        sqrt_weights = np.sqrt(
            shingle_weight(occurrence_index[shared] + 1)
            - shingle_weight(occurrence_index[shared])
        )

        intersections = np.zeros((self.texts, self.texts))
        for entries in np.split(
            np.arange(len(shared)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            matrix = np.zeros((self.texts, _COLUMNS_PER_PRODUCT))
            matrix[rows[entries], columns[entries]] = sqrt_weights[entries]
            intersections += matrix @ matrix.T
        totals = self.totals()
        np.fill_diagonal(intersections, totals)
        return intersections / (totals + totals[:, None] - intersections)
