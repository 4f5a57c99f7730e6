"""Bounded Levenshtein distance checks for near-duplicate line detection."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from placeknot.llm.blocks import mix_hash

_MIN_LINES_FOR_SKETCH = 8


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`.

    Uses Hyyrö's banded variant (2003) of Myers' bit-parallel algorithm. The vertical deltas of each column of the
    distance matrix are stored in two bit vectors, which cover only the 2 * max_edits + 1 relevant diagonals and shift
    down one row per column.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    for _ in range(2):
        prefix_length = bisect_left(
            range(min(len(first), len(second))),
            True,
            key=lambda i: first[: i + 1] != second[: i + 1],
        )
        first, second = first[prefix_length:][::-1], second[prefix_length:][::-1]
    shorter, longer = sorted((first, second), key=len)

    distance = len(longer) - len(shorter)
    band_mask = (2 << 2 * max_edits) - 1
    high_bit = 1 << 2 * max_edits
    target_bit = 1 << max_edits + distance
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to its match bitmask within the band and the column at which that mask was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = match_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            match_masks[longer[column + max_edits]] = (
                get_match_mask(longer[column + max_edits], column) | high_bit,
                column,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(shorter[column], column)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & target_bit
        if distance > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def find_near_duplicate_positions(
    lines: Sequence[str], indexed: Sequence[bool], max_edits: int, chars_per_edit: int
) -> Iterator[int]:
    """Yield the positions of lines that are near duplicates, but not exact duplicates, of an earlier line.

    A pair is compared only if at least one of its lines is indexed. The threshold is one edit per `chars_per_edit`
    characters of the shorter line, capped at `max_edits`.
    """
    sketches = (
        np.array([_compute_bigram_sketch(line) for line in lines])
        if len(lines) > _MIN_LINES_FOR_SKETCH
        else None
    )
    for position, line in enumerate(lines):
        earlier_positions, threshold = range(position), min(
            len(line) // chars_per_edit, max_edits
        )
        if sketches is not None:
            hamming_distances = np.bitwise_count(
                sketches[:position] ^ sketches[position]
            )
            earlier_positions = np.flatnonzero(hamming_distances <= 4 * threshold)
            earlier_positions = earlier_positions[
                np.argsort(hamming_distances[earlier_positions])
            ]
        candidates = (
            lines[i] for i in earlier_positions if indexed[i] or indexed[position]
        )
        if any(
            other != line
            and is_within_edit_distance(
                other, line, min(len(other) // chars_per_edit, threshold)
            )
            for other in candidates
        ):
            yield position


def _compute_bigram_sketch(line: str) -> np.uint64:
    """Hash the line's character bigrams into 64 buckets and return the parity bits. One edit flips at most four bits."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    buckets = mix_hash(
        code_points[:-1] << np.uint64(32) | code_points[1:]
    ) >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << buckets)
