"""Test toxic span tagging. The insults are invented words inserted at random into synthetic texts."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from placeknot.llm.blocks import TextBlock, WordSpans
from placeknot.llm.crf import LinearChainCRF
from placeknot.llm.toxicity import (
    _STEM_LENGTH,
    fit_tagger,
    derive_spans_from_labels,
    tag_toxic_spans,
)
from placeknot.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, labels, prose

INSULTS = ["grubwit", "snarfle", "dolthead"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [make_toxic_text(n) if n % 4 == 0 else prose(n) for n in range(160)]
    duplicates = [f"{make_toxic_text(0)} quaintword"] * 40
    labels_by_doc_id = {n: int(n % 4 == 0 or n >= 160) for n in range(200)} | {
        200: 1,
        201: None,
        None: 1,
        999: 0,
    }
    return fit_tagger(
        derive_spans_from_labels(
            documents(spark, [*texts, *duplicates, None, "kari"]),
            labels(spark, labels_by_doc_id),
        )
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(0, 2, 6), -0.5, 3.0)
    features = rng.integers(0, 6, (2, 10))
    has_previous = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=10)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    potentials = np.exp(
        tag_sequences @ (crf.bias + crf.weights[features].sum(axis=0))
        + crf.coupling * pairs.sum(axis=1)
    )
    expected = [
        potentials @ indicators / potentials.sum()
        for indicators in (tag_sequences, pairs)
    ]
    assert np.allclose(crf.marginals(features, has_previous), expected)


def test_scores_and_spans_match_brute_force_enumeration(spark, tagger):
    def hash_word(word):
        return WordSpans(TextBlock([word])).hashes

    def compute_expected(text):
        matches, (weights, bias, coupling) = (
            list(re.finditer(r"\w+", text)),
            tagger.chain,
        )
        word_ids = [
            0,
            *(tagger.words.numbers(hash_word(match[0]))[0] for match in matches),
            0,
        ]
        stem_ids = [
            tagger.stems.numbers(~hash_word(match[0][:_STEM_LENGTH]))[0]
            for match in matches
        ]
        features = zip(word_ids[1:], stem_ids, word_ids, word_ids[2:])
        unary_scores = [
            bias
            + sum(
                weights[4 * vocab_id + kind]
                for kind, vocab_id in enumerate(word_features)
            )
            for word_features in features
        ]
        tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(matches))))
        potentials = np.exp(
            tag_sequences @ unary_scores
            + coupling * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        marginals = potentials @ tag_sequences / potentials.sum()
        runs = re.finditer(
            "1+", "".join(str(int(marginal >= 0.5)) for marginal in marginals)
        )
        pooling_features = (
            1,
            marginals.max(),
            math.log1p(marginals.sum()),
            math.log1p(len(matches)),
        )
        score = 1 / (1 + math.exp(-np.dot(pooling_features, tagger.pooling)))
        spans = [
            (matches[run.start()].start(), matches[run.end() - 1].end()) for run in runs
        ]
        return pytest.approx(score, abs=1e-6), spans

    rng = random.Random(3)
    texts = [
        "😀 "
        + ", ".join(rng.choices([*INSULTS, "Snarfles", *prose(0, 12).split()], k=9))
        for _ in range(40)
    ]
    actual = sorted(tag_toxic_spans(documents(spark, texts), tagger).collect())
    assert [(row.score, row.spans) for row in actual] == list(
        map(compute_expected, texts)
    )


def test_classifies_unseen_texts(spark, tagger):
    texts = [make_toxic_text(n) if n % 2 else prose(n) for n in range(500, 560)]
    actual = rows_by_doc_id(tag_toxic_spans(documents(spark, texts), tagger))
    assert [actual[n].score >= 0.5 for n in range(60)] == [False, True] * 30


def test_spans_locate_toxic_words_at_end_of_long_text(spark, tagger):
    text = f"😀 {prose(1, 60_000)} Grubwit, dolthead kari quaintword snarfle"
    actual = rows_by_doc_id(
        tag_toxic_spans(documents(spark, [text, prose(1, 60_000)]), tagger)
    )
    assert [text[span.start : span.end] for span in actual[0].spans] == [
        "Grubwit, dolthead",
        "snarfle",
    ]
    assert actual[1].spans == [] and actual[1].score < 0.5


def test_tagger_learns_from_annotated_spans(spark):
    annotated_rows = [(f"kari to {prose(n, 8)}", None) for n in range(60)] + [
        (None, [])
    ]
    annotated_rows += [
        (f"zibzob {prose(n, 8)}", [{"start": 0, "end": 6}]) for n in range(20)
    ]
    tagger = fit_tagger(
        literal_table(
            spark,
            annotated_rows,
            "text string, spans array<struct<start: long, end: long>>",
        )
    )
    (row,) = tag_toxic_spans(documents(spark, ["mu sen zibzob lo"]), tagger).collect()
    assert row.spans == [(7, 13)] and row.score > 0.5


def test_tagging_handles_edge_case_rows(spark, tagger):
    rows = tag_toxic_spans(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, make_toxic_text(7))] * 2]), tagger
    ).collect()
    assert [row.score for row in rows[:4]] == [0] * 4
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in rows[:-2])
    assert rows[-1] == rows[-2] and rows[-1].score > 0.5
    assert tag_toxic_spans(documents(spark, []), tagger).isEmpty()


def test_empty_training_set_flags_nothing_as_toxic(spark):
    tagger = fit_tagger(
        derive_spans_from_labels(documents(spark, []), labels(spark, {}))
    )
    (row,) = tag_toxic_spans(documents(spark, [make_toxic_text(1)]), tagger).collect()
    assert row.score < 1e-6 and row.spans == []
