"""Vectorised text processing on flat NumPy arrays, one block of texts at a time.

Long texts are processed in chunks, so only a few numbers per word are held in memory for the text as a whole.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from placeknot.llm.workers import release_memory, configure_worker_path

MAX_BLOCK_BYTES = 1 << 17
MAX_BLOCK_TEXTS = 128
# Chunk size: the number of bytes, characters or words of one text that are processed at a time.
PIECE_SIZE = 1 << 17
WHITESPACE_PATTERN = re.compile(rb"\s")
# Whitespace or the UTF-8 bytes of a common Han character. Splitting before either never cuts a word.
_WORD_BREAK = re.compile(rb"\s|[\xe5-\xe9][\x80-\xbf]{2}")

# Character classes. Values >= DIGIT are word characters; values >= LOWER are letters.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(7)
_KIND_PATTERNS = {
    SPACE: r"\s+",
    DIGIT: r"\p{N}+",
    MARK: r"\p{M}+",
    LOWER: r"\p{L}+",
    UPPER: r"[\p{Lu}\p{Lt}]+",
    IDEOGRAPH: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 2 * MAX_BLOCK_BYTES
_MEMORY_RELEASE_THRESHOLD_BYTES = 1 << 20


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values + np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_to_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map hashes uniformly to buckets 0 .. count - 1."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(
        np.int64
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges 0 .. n - 1 for each n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.Array:
    """Group `values` into `count` Arrow lists. `owners` holds the list index of each value and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from the given columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = MAX_BLOCK_BYTES,
    max_texts: int = MAX_BLOCK_TEXTS,
) -> Iterator[list[bytes]]:
    """Yield the UTF-8 texts in order, in blocks of bounded size. Nulls become empty texts; no text is split."""
    if texts.nbytes > _MEMORY_RELEASE_THRESHOLD_BYTES:
        release_memory()
    block, block_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        block.append(value.as_py() or b"")
        block_bytes += len(block[-1])
        if block_bytes >= max_bytes or len(block) == max_texts:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def pieces(text: bytes, boundary_pattern: re.Pattern = _WORD_BREAK) -> Iterator[bytes]:
    """Split the text into chunks, each ending before the first `boundary_pattern` match after PIECE_SIZE bytes."""
    start = 0
    while boundary := boundary_pattern.search(text, start + PIECE_SIZE):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_slices(count: int, overlap: int = 0) -> Iterator[slice]:
    """Yield one or more PIECE_SIZE slices covering `count` items, each extended by `overlap` items into the next."""
    return (
        slice(start, start + PIECE_SIZE + overlap)
        for start in range(0, max(count - overlap, 1), PIECE_SIZE)
    )


def apply_text_udf(
    block_fn: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `block_fn` to a text column as an Arrow UDF. It takes a block of texts and returns one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([block_fn(block) for block in iter_text_blocks(texts)])

    configure_worker_path()
    return arrow_udf(process_batch, result_type)(text)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and case-folded form of every code point."""
    folded = np.arange(0x110000, dtype="<u4")
    all_chars = folded.tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(folded), SYMBOL, np.uint8)
    for kind, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    for letter in regex.findall(r"\p{Changes_When_Casefolded}", all_chars):
        folded[ord(letter)] = ord(
            letter.casefold() if len(letter.casefold()) == 1 else letter.lower()[0]
        )
    return kinds, folded


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute successive powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


_cached_hash_powers = cache(_compute_hash_powers)


class TextBlock:
    """Multiple texts concatenated into one array of code points, with a newline before and after each.

    The first text may continue from earlier blocks; `skipped` is the number of its characters already processed.
    """

    def __init__(self, texts: Sequence[bytes | str], start_offset: int = 0):
        texts = [
            text.decode(errors="replace") if isinstance(text, bytes) else text
            for text in texts
        ]
        self.count = len(texts)
        self.skipped = start_offset
        self.starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.kinds, self.folded = (
            table.take(code_points) for table in _build_character_tables()
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be sorted."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.starts))
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent hash of each span."""
        prefix_sums, inverses = self._rolling_sums
        return mix_hash(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverses[starts]
        )

    @cached_property
    def _rolling_sums(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.folded)
        powers, inverses = (
            _cached_hash_powers(_POWER_CACHE_SIZE)
            if size <= _POWER_CACHE_SIZE
            else _compute_hash_powers(size)
        )
        terms = self.folded * powers[:size]
        return np.cumsum(terms, out=terms), inverses


class WordSpans:
    """The words in a block: runs of letters and digits, or of characters in `word_mask`. Each ideograph is one word."""

    def __init__(self, block: TextBlock, word_mask: np.ndarray | None = None):
        word_mask = block.kinds >= DIGIT if word_mask is None else word_mask
        is_joinable = word_mask & (block.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.block = block
        self.starts = np.flatnonzero(word_mask[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(word_mask[:-1] & is_boundary) + 1
        self.owners = block.owners(self.starts)
        self.hashes = block.span_hashes(self.starts, self.ends)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word relative to its full text."""
        text_starts = self.block.starts[self.owners] - self.block.skipped * (
            self.owners == 0
        )
        return (self.starts - text_starts).astype(np.int32), (
            self.ends - text_starts
        ).astype(np.int32)


def compute_word_columns(
    texts: list[bytes],
    extract_columns: Callable[[WordSpans], Sequence[np.ndarray]],
    min_kind: int = DIGIT,
) -> list[np.ndarray]:
    """Return the text index of each word followed by the columns from `extract_columns`, computed chunk by chunk.

    Characters whose class is at least `min_kind` count as word characters.
    """
    parts = []
    for first_index, block in _iter_chunked_blocks(texts):
        words = WordSpans(block, block.kinds >= min_kind)
        parts.append(
            [(words.owners + first_index).astype(np.int32), *extract_columns(words)]
        )
    return [
        np.concatenate([part.pop(0) for part in parts]) for _ in range(len(parts[0]))
    ]


def _iter_chunked_blocks(texts: list[bytes]) -> Iterator[tuple[int, TextBlock]]:
    """Yield (index of the first text, block) pairs, starting a new block wherever a text is split into chunks."""
    first_index, start_offset, buffer = 0, 0, []
    for text_index, text in enumerate(texts):
        for chunk_index, chunk in enumerate(pieces(text)):
            if chunk_index:
                block = TextBlock(buffer, start_offset)
                yield first_index, block
                start_offset = (
                    start_offset * (first_index == text_index)
                    + int(block.starts[-1] - block.starts[-2])
                    - 1
                )
                first_index, buffer = text_index, []
            buffer.append(chunk)
    yield first_index, TextBlock(buffer, start_offset)


def hash_word_ngrams(
    owners: np.ndarray, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that lies within a single text."""
    sums = rolling_hash_sums(hashes, ngram_size)
    starts = np.flatnonzero(owners[: len(sums)] == owners[ngram_size - 1 :])
    return starts, mix_hash(sums[starts])


def rolling_hash_sums(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    sums = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        sums *= np.uint64(_HASH_BASE)
        sums += hashes[offset : offset + num_windows]
    return sums


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent hash of each range `values[start:end]`."""
    size = len(values)
    powers, inverses = (
        _cached_hash_powers(_POWER_CACHE_SIZE)
        if size <= _POWER_CACHE_SIZE
        else _compute_hash_powers(size)
    )
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:size], out=prefix_sums[1:])
    return mix_hash((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


class Vocabulary:
    """Map a set of hashes to 1-based ids. A small bitmap rejects most unknown hashes before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._sorted = np.unique(hashes.view(np.uint64))
        self._occupied = np.zeros(16 * len(self._sorted) + 1, bool)
        self._occupied[hash_to_buckets(self._sorted, len(self._occupied))] = True

    def __len__(self) -> int:
        return len(self._sorted)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or 0 if it is out of vocabulary."""
        candidates = np.flatnonzero(
            self._occupied[hash_to_buckets(hashes, len(self._occupied))]
        )
        positions = np.searchsorted(self._sorted, hashes[candidates], "right")
        ids = np.zeros(len(hashes), np.int64)
        ids[candidates] = positions * (
            self._sorted[positions - 1] == hashes[candidates]
        )
        return ids
