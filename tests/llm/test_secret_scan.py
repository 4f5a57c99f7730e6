"""Test secret scanning. All keys and passwords are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from placeknot.llm.secret_scan import EntropyConfig, max_window_entropy, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents
from tests.plans import get_executed_plan

FRAGMENTS = [
    "password",
    "API_KEY",
    "apikey",
    "Token",
    "secret",
    "ſecret",
    " = ",
    ":",
    "=",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "Z7Q2",
    "ABCDEFGH23",
    "deadbeef",
    "0123456789abcdef",
    "short",
    "x.y-z_1+/",
]


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_known_secret_patterns_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS + FRAGMENTS[-4:-2] * 4, k=150))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "😀 token=abcdefgh " * 5_000,
        "a" * 32,
        "AKIA" + "A" * 11,
        "token=token=abcd",
    ]
    actual = rows_by_doc_id(scan_secrets(documents(spark, texts)))
    expected = [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in actual[n].spans if span.kind != "entropy"]
        for n in range(len(texts))
    ] == expected


@pytest.mark.parametrize("enough", [math.inf, 3.1, 0.1])
def test_sliding_window_entropy_matches_reference_and_stops_at_threshold(spark, enough):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices((string.ascii_letters + "+/_-09")[-k:], k=rng.randint(20, 90))
        )
        for k in range(1, 58)
    ]
    actual = (
        documents(spark, texts)
        .select(max_window_entropy(col("text"), 20, enough))
        .collect()
    )
    window_entropies = [
        [entropy(text[i : i + 20]) for i in range(len(text) - 19)] for text in texts
    ]
    expected = [
        next((bits for bits in entropies if bits >= enough), max(entropies))
        for entropies in window_entropies
    ]
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_entropy_scan_flags_random_keys_and_ignores_benign_strings(spark):
    keys = ["q8Zr2LxV0bN5mK7wT3yH9cJd", "9f3b7c1e5a0d8246e1b7", "K7Q2M9X4B6T1Z8W3R5N0"]
    keys.append("0" * 99 + keys[0])
    benign_strings = [
        "123e4567-e89b-42d3-a456-9f6614174c0b",
        "getQuickBrownFoxJumpsOverLazyDog2",
        "docs/v2/quick-start/2024/index",
        "sha256-q8Zr2LxV0bN5mK7wT3yH9cJd",
        "q8Zr2LxV0bN5mK7wT3yHEXAMPLE",
        "a1" * 12,
        "31415926535897932384626",
    ]
    actual = rows_by_doc_id(
        scan_secrets(documents(spark, [f"é {text}." for text in keys + benign_strings]))
    )
    entropy_spans = [
        [span for span in actual[n].spans if span.kind == "entropy"]
        for n in range(len(actual))
    ]
    assert entropy_spans == [[("entropy", 2, 2 + len(key))] for key in keys] + [
        []
    ] * len(benign_strings)
    assert (
        scan_secrets(
            documents(spark, benign_strings[3:4]), EntropyConfig(allow_list=())
        )
        .first()
        .spans
    )


def test_scan_preserves_duplicate_rows_without_python_udfs_or_shuffle(spark):
    scanned_df = scan_secrets(
        documents(spark, [(None, "passwd: hunter2222")] * 2).checkpoint()
    )
    assert scanned_df.collect() == [(None, [("assign", 0, 18)])] * 2
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    assert scan_secrets(documents(spark, [])).isEmpty()
