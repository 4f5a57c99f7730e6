"""Split texts into tiles and find fragments of periodic runs within each tile.

An *octave* is the range of periods from one power of two up to the next. For each octave, boundaries are spaced closely
enough that every run with a period in that range contains a boundary whose *anchor* (the few words after it) recurs one
period later. A *tile* is the window of words around a boundary; adjacent tiles overlap. The Z-function computed from
the boundary gives how far each period extends in either direction (Main and Lorentz, 1984).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeknot.llm.blocks import Vocabulary

WORD_TYPE = np.dtype("<i4")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Thresholds for a periodic run: at least `min_words` words and at least `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice.")

    def reach(self, octave: int) -> int:
        """Return the minimum number of words in a run that recur one period later, for periods of at least `octave`."""
        return max(
            self.min_words - self.min_words // self.min_repeats,
            (self.min_repeats - 1) * octave,
        )

    @property
    def anchor(self) -> int:
        return (self.reach(1) + 1) // 2

    def stride(self, octave: int) -> int:
        """Return the maximum boundary spacing at which any `reach` consecutive words contain a full anchor."""
        return self.reach(octave) - self.anchor + 1


class Tiling:
    """Tiles for a batch of UTF-8 texts. Word ids are exact; hashes only prune tiles that cannot contain a run."""

    def __init__(self, texts: Sequence[bytes], config: PeriodicRunConfig):
        tokens = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self._words = (
            tokens.values.dictionary_encode()
            .indices.to_numpy()
            .astype(WORD_TYPE)[is_word]
        )
        self._starts = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
        self._rule = config

    def boundaries(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each octave with the text indices and word positions of its candidate boundaries.

        A boundary is a candidate if its anchor recurs at a distance within the octave and it lies in a span of
        recurring anchors long enough to contain a run.
        """
        config, (offsets, anchor_ids) = self._rule, self._recurring_anchors()
        text_indices = np.searchsorted(self._starts, offsets, "right") - 1
        is_span_start = (np.diff(offsets, prepend=0) > config.anchor) | (
            np.diff(text_indices, prepend=-1) > 0
        )
        span_lengths = (
            offsets[np.roll(is_span_start, -1)] + config.anchor - offsets[is_span_start]
        )[np.cumsum(is_span_start) - 1]
        positions = offsets - self._starts[text_indices]
        keys = anchor_ids << 32 | offsets
        sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        octave = 1
        while (
            is_long_enough := span_lengths
            >= max(config.min_words, config.min_repeats * octave)
        ).any():
            aligned = np.flatnonzero(
                is_long_enough & (positions % config.stride(octave) == 0)
            )
            candidates = aligned[
                sorted_keys[np.searchsorted(sorted_keys, keys[aligned] + octave)]
                < keys[aligned] + 2 * octave
            ]
            if len(candidates):
                yield octave, text_indices[candidates], positions[candidates]
            octave *= 2

    def tile(self, octave: int, text_index: int, boundary: int) -> bytes:
        """Return the word ids around a boundary, serialized for `find_periodic_fragments`."""
        word_ids = self._words[self._starts[text_index] : self._starts[text_index + 1]]
        reach = self._rule.reach(octave)
        return word_ids[
            max(boundary - reach, 0) : boundary + 2 * octave + reach
        ].tobytes()

    def _recurring_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and ids of anchors that repeat within their text. Equal anchors share an id."""
        text_indices = np.repeat(
            np.arange(len(self._starts) - 1), np.diff(self._starts)
        )
        word_keys = (text_indices << 32 | self._words).view(np.uint64)
        hashes = np.zeros(max(len(word_keys) - self._rule.anchor + 1, 0), np.uint64)
        for step in range(self._rule.anchor):
            hashes += word_keys[step : step + len(hashes)]
            hashes *= _HASH_BASE
        sorted_hashes = np.sort(hashes)
        anchor_ids = Vocabulary(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        ).numbers(hashes)
        offsets = np.flatnonzero(anchor_ids)
        return offsets, anchor_ids[offsets]


def find_periodic_fragments(
    tile: bytes, octave: int, boundary: int, config: PeriodicRunConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield each period in the octave that matches at the boundary, with the range of words recurring one period later.

    The range ends at the first mismatch or at the edge of the tile. Multiples of a shorter period are skipped.
    """
    word_ids = np.frombuffer(tile, WORD_TYPE)
    prefix_length = min(boundary, config.reach(octave))
    forward_z = z_function(word_ids[prefix_length:], 2 * octave)
    periods = np.flatnonzero(forward_z[octave:] >= config.anchor) + octave
    min_periods = np.searchsorted(
        np.maximum.accumulate(np.arange(len(forward_z)) + forward_z), periods
    )
    periods = periods[(min_periods == periods) | (periods % min_periods > 0)].tolist()
    if periods:
        max_period = periods[-1]
        reversed_ids = np.concatenate(
            [word_ids[: prefix_length + max_period], [-1], word_ids[:prefix_length]],
            dtype=WORD_TYPE,
        )[::-1]
        backward_z = z_function(
            reversed_ids, prefix_length + 2 + max_period - periods[0]
        )
        for period in periods:
            yield period, boundary - int(
                backward_z[prefix_length + 1 + max_period - period]
            ), boundary + int(forward_z[period])


def z_function(word_ids: np.ndarray, n_shifts: int) -> np.ndarray:
    """Return the longest common prefix length of `word_ids` and each of its first `n_shifts` suffixes (0 at shift 0)."""
    lengths = np.zeros(min(n_shifts, len(word_ids)), np.int64)
    ids_view = memoryview(word_ids)
    lengths_view = memoryview(lengths)
    size = len(word_ids)
    left = 0
    right = 0
    for shift in memoryview(np.flatnonzero(word_ids[1:n_shifts] == word_ids[0]) + 1):
        length = min(lengths_view[shift - left], right - shift) if shift < right else 0
        while shift + length < size and ids_view[length] == ids_view[shift + length]:
            length += 1
        lengths_view[shift] = length
        if shift + length > right:
            left, right = shift, shift + length
    return lengths
