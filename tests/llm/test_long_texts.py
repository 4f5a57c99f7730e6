"""Tests that chunked text processing preserves results and bounds memory use. All text is synthetic."""

import random
import tracemalloc

import numpy as np
import pytest

from placeknot.llm import blocks, language, quality_classifier, quality_rules, toxicity
from placeknot.llm.blocks import Vocabulary
from placeknot.llm.crf import LinearChainCRF
from placeknot.llm.darts import Shingles
from placeknot.llm.decontamination import detect_contamination
from placeknot.llm.templates import Templates
from placeknot.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, prose

FRAGMENTS = [
    "kari",
    "lo",
    "the",
    "Mary",
    "Ann",
    "twenty",
    "one",
    "3.5",
    "km",
    "山",
    "水の",
    "ß́",
    "ﬁ",
    "!",
    "😀",
]
SEPARATORS = [" ", " ", " ", "\n", "", "-", "\xa0", " ́"]
BYTES_PER_TEXT_BYTE = 10


def random_text(seed, n_fragments):
    rng = random.Random(seed)
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(n_fragments)
    )


def gram_counts(texts):
    return [values.tolist() for values in language._count_ngrams(texts)]


def term_weights(texts):
    return quality_classifier._compute_term_weights(texts).tolist()


def word_statistics(texts):
    return [quality_rules._compute_word_statistics(text) for text in texts]


def signatures(texts):
    shingles = Shingles.of_block(texts, 5)
    return (
        shingles.signatures(64).tolist(),
        shingles.totals().round(6).tolist(),
        shingles.hashes.sum(),
    )


def toxic_spans(texts):
    vocab_tokens = toxicity.Tokens.of([b"kari mary"])
    crf = LinearChainCRF(
        np.array([0, 0, 0, 0, 2, 1, 0.5, -0.5, 1, 1, 0.3, 0.2]), -4.0, 3.0
    )
    tagger = toxicity.ToxicityTagger(
        Vocabulary(vocab_tokens.hashes),
        Vocabulary(vocab_tokens.stems),
        crf,
        (-1.0, 1.0, 0.5, -0.5),
    )
    tagged = toxicity._tag_texts(texts, tagger)
    return tagged.field("score").to_numpy().round(7).tolist(), tagged.field("spans")


def iter_windows(chunk):
    for tokenization in chunk.readings():
        for starts, ends in (tokenization.windows(8, 4), tokenization.runs(5)):
            in_chunk = chunk.own[tokenization.bounds[starts]]
            yield chunk.positions(
                tokenization.bounds[starts[in_chunk]]
            ), tokenization.hashes(starts[in_chunk], ends[in_chunk])


def window_checksums(texts):
    def compute_checksum(text):
        batches = (
            batch
            for chunk in Templates.in_parts(text, 9)
            for batch in iter_windows(chunk)
        )
        return (
            sum(
                int(blocks.mix_hash(hashes + positions.astype(np.uint64)).sum())
                for positions, hashes in batches
            )
            % 2**64
        )

    return [compute_checksum(text) for text in texts]


TEXT_PROCESSORS = [
    gram_counts,
    term_weights,
    word_statistics,
    signatures,
    toxic_spans,
    window_checksums,
]


@pytest.mark.parametrize("read", TEXT_PROCESSORS)
@pytest.mark.parametrize("piece_size", [7, 300])
def test_chunked_results_match_unchunked(monkeypatch, read, piece_size):
    raw_texts = [
        random_text(0, 900),
        *EDGE_CASE_TEXTS[:-1],
        "x" * 700,
        "12 Ann " * 200 + random_text(1, 400),
        prose(2) * 4,
        "山水" * 300,
    ]
    texts = [(text or "").encode() for text in raw_texts] + [
        b"cut \xe5\xb1 off \xff" * 40
    ]
    expected = read(texts)
    monkeypatch.setattr(blocks, "PIECE_SIZE", piece_size)
    assert read(texts) == expected


@pytest.fixture(scope="module", params=[8, pytest.param(50, marks=pytest.mark.slow)])
def long_text(request):
    words = prose(0, 5_000).encode().split(b" ")
    n_bytes = request.param << 20
    return b" ".join(random.Random(0).choices(words, k=n_bytes // 6))[:n_bytes]


@pytest.mark.parametrize("read", TEXT_PROCESSORS)
def test_peak_memory_is_bounded_relative_to_text_size(long_text, read, record_property):
    read([b"Fills the tables that a worker keeps."])
    tracemalloc.start()
    try:
        read([long_text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    record_property("peak_mb", peak_bytes >> 20)
    assert peak_bytes < BYTES_PER_TEXT_BYTE * len(long_text)


def test_detects_contamination_across_chunk_boundaries(spark):
    template = (
        "when {} walks {} miles to the market and rests there for {} hours before walking home by the same road, how "
        "long does the whole trip take if the pace never changes on the way there or on the way back"
    )
    variant = template.format("Mary Ann", "twenty one", 4)
    filler = prose(1, 24_000).lower()
    offsets = range(blocks.PIECE_SIZE - 360, blocks.PIECE_SIZE + 40, 40)
    texts = [
        text
        for offset in offsets
        for text in ("short", f"{filler[:offset]} {variant} {filler[offset:]}")
    ]
    benchmark_df = literal_table(
        spark, [(7, template.format("Bob", 5, 2))], "item_id long, text string"
    )
    results = rows_by_doc_id(
        detect_contamination(documents(spark, [*texts, filler]), benchmark_df)
    )
    leaks = {
        n: (row.item_id, row.coverage, row.changed_slots)
        for n, row in results.items()
        if row.contaminated
    }
    assert leaks == dict.fromkeys(range(1, len(texts), 2), (7, 1.0, 3))
