"""Tokenization with a `tokenizers` file, using a per-worker cache of token ids for previously seen words."""

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from placeknot.llm.blocks import iter_text_blocks
from placeknot.llm.workers import release_memory, configure_worker_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
_BLOCK_BYTES, _BLOCK_TEXTS = 5 << 19, 100_000
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 330_000, 32
# Lowercase Latin letters, which any accent-preserving normalizer leaves unchanged.
_PLAIN_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
_PUNCTUATION_AFTER_WORD = f"([0-9{_PLAIN_LETTERS}])([[:punct:]])"
# UTF-8 lead bytes of the combining accents.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")
_CAPITAL_BEFORE_NON_ASCII = re.compile(rb"[A-Z][\x80-\xff]")
# Tokenizer pipeline under which a word's token ids are independent of its case and of the surrounding words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Tokenizer:
    """A tokenizer for use in Spark tasks. Its file is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the tokenizer from `path`, which defaults to DEFAULT_TOKENIZER in the $TOKENIZER_DIR directory."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(definition).hexdigest()[:8]}"
        self._definition = spark.sparkContext.broadcast(definition)
        configure_worker_path()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as little-endian uint32, adding no special tokens. Null is treated as empty."""
        return _get_cached_encoder(self._definition.value).encode(texts)

    def largest_id(self) -> int:
        return _get_cached_encoder(self._definition.value).largest_id


class _Encoder:
    """Encodes each distinct word once if the tokenizer ignores case and whitespace; otherwise encodes whole texts."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordIdCache(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        self.encode = (
            self._by_words
            if _supports_word_level_encoding(self._tokenizer)
            else self._whole
        )

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def _whole(self, texts: pa.Array) -> Iterator[bytes]:
        for block in iter_text_blocks(texts):
            for text in block:
                encoding = self._tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                )
                yield np.array(encoding.ids, ID_TYPE).tobytes()

    def _by_words(self, texts: pa.Array) -> Iterator[bytes]:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            return _encode_by_word(
                pc.replace_substring_regex(words, _PUNCTUATION_AFTER_WORD, r"\1 \2"),
                self._look_up,
            )

        for block in iter_text_blocks(texts, _BLOCK_BYTES, _BLOCK_TEXTS):
            lowercased = pc.ascii_lower(pa.array(block, pa.binary()).view(pa.string()))
            for text, ids in zip(
                block,
                _encode_by_word(lowercased, split_punctuation_and_encode).to_pylist(),
            ):
                yield from (
                    self._whole(pa.array([text])) if self._case_matters(text) else [ids]
                )
            release_memory()

    def _case_matters(self, text: bytes) -> bool:
        """Check if lowercasing is unsafe: added tokens are case-sensitive, and some accents only compose in lowercase."""
        accented_capital = any(
            map(text.__contains__, _ACCENT_LEAD_BYTES)
        ) and _CAPITAL_BEFORE_NON_ASCII.search(text)
        return bool(accented_capital) or any(
            map(text.lower().__contains__, self._added_tokens)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        ids = list(
            map(
                self._known.__getitem__,
                words.view(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        return pa.array(ids, pa.binary())


class _WordIdCache(dict):
    """A bounded cache of token ids per word. Frequent words appear early, so a full cache skips new words."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenizer = tokenizer.pre_tokenizer
        self._spellings = {
            ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] if pre_tokenizer else c
            for c in _PLAIN_LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.strip(_PLAIN_LETTERS):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            # Fast path: plain lowercase words can skip normalization and pre-tokenization, which take 75% of the time.
            ids = [token.id for token in self._merge(text.translate(self._spellings))]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_BYTES:
            self[word] = packed
        return packed


def _supports_word_level_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer has exactly the pipeline known to be safe per word, and no BPE dropout."""

    def get_steps(stage: object, key: str) -> list[dict] | None:
        return None if stage is None else json.loads(stage.__getstate__()).get(key)

    pipeline = get_steps(tokenizer.normalizer, "normalizers"), get_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    )
    return pipeline == (_WORD_NORMALIZERS, _WORD_SPLITTERS) and not getattr(
        tokenizer.model, "dropout", None
    )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split the texts on whitespace, encode each distinct word once, and concatenate the token ids per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


_get_cached_encoder = lru_cache(maxsize=2)(_Encoder)
