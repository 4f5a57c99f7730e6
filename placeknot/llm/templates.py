"""Build word windows with numbers, units and names replaced by typed placeholders."""

import math
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

from placeknot.llm.blocks import (
    DIGIT,
    UPPER,
    TextBlock,
    Vocabulary,
    WordSpans,
    mix_hash,
    pieces,
    hash_ranges,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# English numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, money and proportion.
UNIT_WORDS = """
    millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters metre
    metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    milligram milligrams gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds
    milliliter milliliters millilitre millilitres liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees
    percent degree degrees
"""
# Unit abbreviations, recognized only immediately after a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mph kph mg g kg oz lb lbs ml l gal ms s sec min h hr hrs usd eur gbp"

_PLACEHOLDER_HASHES = mix_hash(np.arange(NAME + 1, dtype=np.uint64))

WordRanges = tuple[np.ndarray, np.ndarray]


@cache
def _build_vocabulary(listed: str) -> Vocabulary:
    return Vocabulary(WordSpans(TextBlock([listed])).hashes)


def _normalize_text(text: bytes) -> str:
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).replace(
        "ß", "ss"
    )


class Templates:
    """The case-folded, punctuation-free `words` of a block of texts, with the slot type of each word in `slots`.

    A name is any capitalized word that is not all uppercase. This includes sentence-initial words, which are
    indistinguishable from names. Consecutive names or spelled-out numbers separated by a single space or hyphen share
    one slot; `continues` flags all but the first.

    When a long text is chunked, each chunk is responsible for the spans that start at words in its `own` mask, and
    `skipped` is the chunk's position offset within the full text.
    """

    def __init__(self, normalized_texts: list[str], position_offset: int = 0):
        block = TextBlock(normalized_texts)
        is_word_char = block.kinds >= DIGIT
        is_digit = block.kinds == DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        is_word_char[between_digits] |= np.isin(
            block.folded[between_digits], [ord(separator) for separator in ".,:/"]
        )
        self.words = words = WordSpans(block, is_word_char)
        self.lengths = np.bincount(words.owners, minlength=block.count)

        def is_in_vocabulary(vocabulary: str) -> np.ndarray:
            return _build_vocabulary(vocabulary).numbers(words.hashes) > 0

        is_number = is_digit[words.starts] | is_in_vocabulary(NUMBER_WORDS)
        follows_number = np.roll(is_number, 1) & (
            np.diff(words.owners, prepend=-1) == 0
        )
        is_unit = is_in_vocabulary(UNIT_WORDS) | follows_number & is_in_vocabulary(
            UNIT_SYMBOLS
        )
        second_char_offsets = words.starts + 1
        is_name = (
            (block.kinds[words.starts] == UPPER)
            & (second_char_offsets < words.ends)
            & (block.kinds[second_char_offsets] != UPPER)
        )
        self.slots = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL
        ).astype(np.int8)
        is_adjacent = (words.starts == np.roll(words.ends, 1) + 1) & np.isin(
            block.folded[words.starts - 1], [*b" -"]
        )
        is_mergeable = (self.slots == NAME) | (self.slots == NUMBER) & ~is_digit[
            words.starts
        ]
        self.continues = (
            is_adjacent & is_mergeable & (self.slots == np.roll(self.slots, 1))
        )
        self.own = np.ones(len(self.slots), bool)
        self.skipped = position_offset

    @classmethod
    def of(cls, texts: list[bytes]) -> "Templates":
        return cls([_normalize_text(text) for text in texts])

    @classmethod
    def in_parts(cls, text: bytes, context_size: int) -> Iterator["Templates"]:
        """Split one text into overlapping chunks.

        Each chunk's `own` words have `context_size` literal words, or the edge of the text, on both sides.
        """
        buffer = ""
        first_owned = 0
        position_offset = 0
        flush_threshold = 0
        for piece in pieces(text):
            if len(buffer) > flush_threshold:
                chunk = cls([buffer], position_offset)
                literal_indices = np.flatnonzero(chunk.slots == LITERAL)
                if len(literal_indices) > 2 * context_size:
                    overlap_start = literal_indices[-2 * context_size]
                    owned_end = literal_indices[-context_size]
                    chunk.own[:first_owned] = chunk.own[owned_end:] = False
                    yield chunk
                    buffer = buffer[chunk.words.starts[overlap_start] - 1 :]
                    first_owned = owned_end - overlap_start
                    position_offset = chunk.positions(overlap_start)
                flush_threshold = 2 * len(buffer)
            buffer += _normalize_text(piece)
        chunk = cls([buffer], position_offset)
        chunk.own[:first_owned] = False
        yield chunk

    def word_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert block-level word indices to indices within each word's text."""
        return (
            word_indices
            - (np.cumsum(self.lengths) - self.lengths)[self.words.owners[word_indices]]
        )

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Like `word_numbers`, but count each slot as one word so that a copy stays aligned with its original."""
        cumulative_counts = np.cumsum(~self.continues)
        return (
            self.skipped
            + cumulative_counts[word_indices]
            - cumulative_counts[word_indices - self.word_numbers(word_indices)]
        )

    def readings(self) -> Iterator["Reading"]:
        """Yield tokenizations with nothing masked, with quantities masked, and with both quantities and names masked.

        A reading is skipped if it is identical to the previous one. The first two still match copies whose case has
        changed, where names can no longer be detected.
        """
        kind_groups = (LITERAL,), (NUMBER, UNIT), (NAME,)
        return (
            Reading(self, kinds)
            for kinds in kind_groups
            if np.isin(self.slots, kinds).any()
        )


class Reading:
    """A tokenized block in which slots of the given `kinds` or lower become placeholders and other words stay literal.

    Token n covers words `bounds[n]` (inclusive) to `bounds[n + 1]` (exclusive). Token spans are represented as arrays of
    start and end indices. Spans with no token of the given `kinds` are omitted because earlier readings cover them.
    """

    def __init__(self, templates: Templates, kinds: tuple[int, ...]):
        slots = templates.slots * (templates.slots <= kinds[-1])
        self.bounds = np.flatnonzero(
            np.append((slots == LITERAL) | ~templates.continues, True)
        )
        self.slots, self.owners = (
            slots[self.bounds[:-1]],
            templates.words.owners[self.bounds[:-1]],
        )
        self._keys = np.where(
            self.slots == LITERAL,
            templates.words.hashes[self.bounds[:-1]],
            _PLACEHOLDER_HASHES[self.slots],
        )
        self._literals_before = np.append(0, np.cumsum(self.slots == LITERAL))
        self._new_before = np.append(0, np.cumsum(self.slots >= kinds[0]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_ranges(self._keys, starts, ends)

    def literal_counts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._literals_before[ends] - self._literals_before[starts]

    def runs(self, size: int) -> WordRanges:
        """Return all spans of `size` tokens."""
        starts = self._starts(size)
        return self._own(starts, starts + size)

    def windows(
        self, width: int, min_literals: int, ample: float = math.inf
    ) -> WordRanges:
        """Return all spans of `width` tokens, each expanded until it contains `min_literals` literal words."""
        return self._own(
            *self._widened(self._starts(width), width, min_literals, ample)
        )

    def texts_without_windows(self, width: int, min_literals: int) -> WordRanges:
        """Return full-text spans for texts that contain a literal but have too few tokens or literals for `windows`."""
        starts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        ends = np.append(starts[1:], len(self.owners))
        n_literals = self.literal_counts(starts, ends)
        needs_fallback = ((ends - starts < width) | (n_literals < min_literals)) & (
            n_literals > 0
        )
        return self._own(starts[needs_fallback], ends[needs_fallback])

    def _starts(self, size: int) -> np.ndarray:
        last_token_owners = self.owners[size - 1 :]
        return np.flatnonzero(
            self.owners[: len(last_token_owners)] == last_token_owners
        )

    def _own(self, starts: np.ndarray, ends: np.ndarray) -> WordRanges:
        has_new_token = self._new_before[ends] > self._new_before[starts]
        return starts[has_new_token], ends[has_new_token]

    def _widened(
        self, window_starts: np.ndarray, width: int, min_literals: int, ample: float
    ) -> WordRanges:
        """Expand each window with too few literals to the right and, separately, to the left, where its text allows.

        A long run of slots would produce a long window for each of its tokens. Those longer than `ample` tokens are
        dropped, since the window from the edge of the run already contains them.
        """
        literal_indices = np.flatnonzero(self.slots == LITERAL)
        owners = np.append(self.owners, -1)
        prefix_counts = self._literals_before
        n_literals = self.literal_counts(window_starts, window_starts + width)
        needs_expansion = n_literals < min_literals
        valid_starts = window_starts[~needs_expansion]
        pending_starts = window_starts[needs_expansion]
        n_literals = n_literals[needs_expansion]
        starts = [valid_starts]
        ends = [valid_starts + width]
        right_expansion = (
            prefix_counts[pending_starts] + min_literals - 1,
            pending_starts - 1,
        )
        left_expansion = (
            prefix_counts[pending_starts + width] - min_literals,
            pending_starts + width,
        )
        for literal_rank, opposite_neighbor in (right_expansion, left_expansion):
            in_bounds = (literal_rank >= 0) & (literal_rank < len(literal_indices))
            at_edge = (
                (n_literals > 0) | (owners[opposite_neighbor] != owners[pending_starts])
            )[in_bounds]
            original_start = pending_starts[in_bounds]
            target_literal = literal_indices[literal_rank[in_bounds]]
            start = np.minimum(original_start, target_literal)
            end = np.maximum(original_start + width, target_literal + 1)
            is_valid = (owners[target_literal] == owners[original_start]) & (
                at_edge | (end - start <= ample)
            )
            starts.append(start[is_valid])
            ends.append(end[is_valid])
        return np.concatenate(starts), np.concatenate(ends)
