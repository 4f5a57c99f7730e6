import base64
import random
import re
import string
from collections import Counter

import numpy as np
import zstandard

from placeknot.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_compression_bands,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, prose


def reference_word_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    repeated_indices = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line))
            for i, line in enumerate(lines)
        ),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def test_word_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x85",
        " ",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    actual = rows_by_doc_id(apply_quality_rules(documents(spark, texts)))
    assert [tuple(actual[n])[1:7] for n in range(len(texts))] == [
        reference_word_statistics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_compression_bands_keep_prose_and_reject_repetition_and_noise(spark):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(1)
    noise = " ".join(base64.b85encode(rng.randbytes(40)).decode() for _ in range(120))
    repetitive_text = " ".join(f"{n}{'_' * 60}" for n in range(100))
    clean_texts = [
        prose(n, num_words) for n, num_words in enumerate((50, 200, 2_000, 100_000))
    ]
    actual = rows_by_doc_id(
        apply_quality_rules(
            documents(
                spark,
                [
                    *clean_texts,
                    repetitive_text,
                    noise,
                    prose(5, 1_000) + repetitive_text,
                    prose(6, 49),
                ],
            )
        )
    )
    reasons = [None] * 4 + ["repetitive", "incompressible", "odd_chunks", "too_short"]
    assert [(actual[n].reason, actual[n].kept) for n in range(8)] == [
        (reason, reason is None) for reason in reasons
    ]


def test_bands_fitted_to_corpus_reject_random_words_and_keep_prose(spark):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(2)
    random_letters = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(1_500)
    )
    random_hex = " ".join(rng.randbytes(rng.randint(2, 5)).hex() for _ in range(1_250))
    clean_texts = [prose(n, int(60 * 1.01**n)) for n in range(400)]
    clean_texts += [prose(0, 50), prose(1, 100_000), prose(2, 1_000, "east")]
    actual = rows_by_doc_id(
        apply_quality_rules(
            documents(spark, clean_texts + [random_letters, random_hex] * 100)
        )
    )
    assert [actual[n].reason for n in range(len(actual))] == [None] * len(
        clean_texts
    ) + ["incompressible"] * 200


def test_filtering_is_stable_across_corpus_sizes_and_fitted_bands_apply_to_new_batches(
    spark,
):
    # Synthetic text, deliberately corrupted for this test.
    rng = random.Random(3)
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(1_250)
    )
    clean_texts = [prose(n, 1_250) for n in range(20)]
    for count in (18, 19, 20):
        assert list(
            rows_by_doc_id(
                apply_quality_rules(
                    documents(spark, [noise, *clean_texts[:count]])
                ).filter("NOT kept")
            )
        ) == [0]
    single_doc_df = apply_quality_rules(
        documents(spark, [noise]),
        fitted=fit_compression_bands(documents(spark, clean_texts)),
    )
    assert single_doc_df.first().reason == "incompressible"


def test_compression_ratios_and_filter_results_match_reference(spark):
    def interpolate_limits(size, bands):
        lengths, *bounds = zip(*bands)
        return [np.interp(np.log(size), np.log(lengths), bound) for bound in bounds]

    def check_compression_ratio(data):
        ratio = len(zstandard.compress(data, 3)) / len(data)
        return ratio, all(
            low <= ratio <= high
            for low, high in (
                interpolate_limits(len(data), bands)
                for bands in (default_bands, fitted_bands)
            )
        )

    def compute_expected(text):
        data = text.encode()
        chunks = (
            [data[: offset + 1024][-1024:] for offset in range(0, len(data), 1024)]
            if len(data) > 1024
            else []
        )
        outlier_fraction = sum(
            not check_compression_ratio(chunk)[1] for chunk in chunks
        ) / max(len(chunks), 1)
        ratio, within_bands = check_compression_ratio(data)
        return ratio, outlier_fraction, within_bands and outlier_fraction <= 0.3

    rng = random.Random(4)
    default_bands = QualityRules().bands
    fitted_bands = ((300, 0.3, 0.55), (5_000, 0.25, 0.4))
    suffixes = [
        rng.choice(["_" * size, rng.randbytes(size).hex()])
        for size in range(0, 1200, 20)
    ]
    texts = [
        prose(n, rng.randint(50, 900)) + suffix for n, suffix in enumerate(suffixes)
    ]
    actual = sorted(
        apply_quality_rules(documents(spark, texts), fitted={1: fitted_bands}).collect()
    )
    assert [(row.ratio, row.odd_chunk_share, row.kept) for row in actual] == list(
        map(compute_expected, texts)
    )
    assert 5 < sum(row.kept for row in actual) < 55


def test_compression_limits_depend_on_text_length(spark):
    rules = QualityRules(bands=((1_000, 0.0, 1.0), (10_000, 0.9, 1.0)))
    result_df = apply_quality_rules(
        documents(spark, [prose(1, 100), prose(1, 5_000)]), rules
    )
    assert [row.reason for row in result_df.collect()] == [None, "repetitive"]


def test_handles_null_texts_duplicate_rows_and_empty_input(spark):
    result_df = apply_quality_rules(documents(spark, [(None, None)] * 2))
    assert (
        result_df.collect()
        == [(None, 0, 0, 0, 0, 0, True, False, "too_short", None, 0.0)] * 2
    )
    assert apply_quality_rules(documents(spark, [])).isEmpty()
