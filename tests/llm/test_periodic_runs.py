"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeknot.llm.periodic_runs import collapse_runs, strongest_run
from placeknot.llm.run_tiles import PeriodicRunConfig, Tiling, z_function
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, prose


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, config=PeriodicRunConfig()):
    """Return all runs as (start, period, length). Periods are tried in ascending order, so each run keeps its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        for start, end in edges.reshape(-1, 2).tolist():
            if end + period - start >= max(
                config.min_words, config.min_repeats * period
            ):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def remove_repeated_words(words, runs):
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def make_repetitive_text(rng):
    """Generate text with nested repetitions, a small vocabulary and irregular whitespace."""

    def make_segment(depth):
        if depth == 0:
            return rng.choices(
                ["a", "b", "A", "é", "a\N{NO-BREAK SPACE}b"][: rng.randint(2, 5)],
                k=rng.randint(1, 9),
            )
        unit = [
            word
            for _ in range(rng.randint(1, 3))
            for word in make_segment(rng.randrange(depth))
        ]
        return (unit * 30)[: rng.randint(1, min(len(unit) * 5 + 25, 700))]

    return "".join(
        rng.choice(["  ", "\n", "\t\r\n", "\v", *" " * 9]) + word
        for _ in range(3)
        for word in make_segment(3)
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 50))
def test_z_function_returns_common_prefix_lengths(words, num_shifts):
    def common_prefix_length(shift):
        is_match, run = next(
            groupby(left == right for left, right in zip(words, words[shift:]))
        )
        return len(list(run)) if is_match and shift else 0

    assert (
        z_function(np.array(words, np.int32), num_shifts).tolist()
        == [*map(common_prefix_length, range(len(words)))][:num_shifts]
    )


@pytest.mark.parametrize(
    "rule",
    [
        PeriodicRunConfig(),
        PeriodicRunConfig(min_words=2, min_repeats=2),
        PeriodicRunConfig(min_words=41, min_repeats=5),
    ],
)
def test_runs_and_collapsed_text_match_reference(spark, rule):
    rng = random.Random(rule.min_words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(fibonacci[-1]),
        *(make_repetitive_text(rng) for _ in range(150)),
        *map(prose, range(20)),
    ]
    actual = rows_by_doc_id(
        collapse_runs(documents(spark, texts), rule).withColumn("best", strongest_run())
    )
    assert sum(len(row.runs) for row in actual.values()) > 100
    for doc_id, words in enumerate(map(words_of, texts)):
        runs = reference_runs(words, rule)
        assert actual[doc_id].runs == runs
        assert words_of(actual[doc_id].text) == remove_repeated_words(words, runs)
        assert actual[doc_id].best == max(
            runs, key=lambda run: Fraction(run[2], run[1]), default=None
        )


def test_detects_minimum_length_runs_across_periods_and_offsets(spark):
    cases = list(product(range(0, 130, 7), (*range(1, 19), 31, 32, 63, 64), (0, 1)))

    def make_text(start, period, missing_words):
        run = (f"w{i % period}" for i in range(max(24, 3 * period) - missing_words))
        return " ".join(
            [*(f"x{i}" for i in range(start)), *run, *["end"] * (start % 2)]
        )

    actual = rows_by_doc_id(
        collapse_runs(documents(spark, [make_text(*case) for case in cases]))
    )
    for doc_id, (start, period, missing_words) in enumerate(cases):
        assert actual[doc_id].runs == (
            [] if missing_words else [(start, period, max(24, 3 * period))]
        )


def test_collapse_runs_removes_only_repetitions(spark):
    (row,) = collapse_runs(
        documents(spark, ["  Dear all,\n" + "la\tlí " * 20 + "\n\nBye. "])
    ).collect()
    assert (row.runs, row.text) == ([(2, 2, 40)], "  Dear all,\nla\tlí \n\nBye. ")


def test_tiling_skips_prose_and_splits_long_runs_into_small_tiles():
    assert not list(
        Tiling(
            [prose(seed, 3000).encode() for seed in range(5)], PeriodicRunConfig()
        ).boundaries()
    )
    tiling = Tiling([b"to be or not " * 5000], PeriodicRunConfig())
    octave, _, boundaries = next(tiling.boundaries())
    assert (
        octave == 4
        and len(boundaries) > 2000
        and len(tiling.tile(octave, 0, boundaries[9])) == 4 * 40
    )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    unit = " ".join(map(str, range(70_001))) + " "
    repetitive_rows = [
        *[(None, "no " * 24)] * 2,
        (50, "so " * 24),
        (50, "no " * 30),
        (60, unit * 3 + "ha " * 50_000),
    ]
    rows = collapse_runs(
        documents(spark, [*EDGE_CASE_TEXTS, *repetitive_rows])
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows if not row.runs) == list(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert sorted(
        (row.doc_id or 0, row.runs, row.text) for row in rows if row.runs
    ) == [
        (0, [(0, 1, 24)], "no "),
        (0, [(0, 1, 24)], "no "),
        (50, [(0, 1, 24)], "so "),
        (50, [(0, 1, 30)], "no "),
        (60, [(0, 70_001, 210_003), (210_003, 1, 50_000)], unit + "ha "),
    ]
    assert collapse_runs(documents(spark, [])).isEmpty()
