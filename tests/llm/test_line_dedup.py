import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeknot.llm import line_dedup
from placeknot.llm.edit_distance import is_within_edit_distance
from placeknot.llm.line_dedup import LineDedupConfig, dedup_lines, drop_duplicate_lines
from tests import brute_force
from tests.llm.corpus import rows_by_doc_id, documents, prose

ALPHABET = "abé𠀀"


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@settings(max_examples=1500, deadline=None)
@given(
    st.text(ALPHABET, max_size=25),
    st.integers(0, 7),
    st.integers(0, 5),
    st.randoms(use_true_random=True),
)
def test_banded_edit_distance_matches_brute_force(text, n_edits, limit, rng):
    variant = add_typos(rng, text, n_edits)
    assert is_within_edit_distance(text, variant, limit) == (
        brute_force.edit_distance(text, variant) <= limit
    )


@pytest.mark.parametrize(
    "rules",
    [LineDedupConfig(), LineDedupConfig(max_edits=3, chars_per_edit=2, block_lines=6)],
)
def test_dedup_matches_brute_force_reference(spark, rules):
    rng = random.Random(0)
    lengths = (3, 6, 10, 13, 19, 21, 31, 32, 33, 48, 63, 64, 65, 128)
    originals = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths]
    texts = [
        [add_typos(rng, rng.choice(originals), rng.randrange(6)) for _ in range(8)]
        for _ in range(60)
    ]

    def is_duplicate(line, other):
        return is_within_edit_distance(
            line,
            other,
            min(min(len(line), len(other)) // rules.chars_per_edit, rules.max_edits),
        )

    seen_lines, expected = [], []
    for lines in texts:
        expected.append([])
        for line in lines:
            if not (line and any(is_duplicate(line, other) for other in seen_lines)):
                expected[-1].append(line)
            seen_lines.append(line)
    results = rows_by_doc_id(
        dedup_lines(documents(spark, map("\n".join, texts)).repartition(3), rules)
    )
    assert [tuple(results[n])[1:] for n in range(60)] == [
        ("\n".join(deduped), 8, 8 - len(deduped)) for deduped in expected
    ]


def test_removes_exact_duplicate_short_lines_and_keeps_blank_lines(spark):
    texts = ["Share\n\n\r\n\t\nPage 1\n山", " Share \n\n\r\n\t\nPage 2\n山", "Share"]
    results = sorted(dedup_lines(documents(spark, texts)).collect())
    assert results == [
        (0, texts[0], 6, 0),
        (1, "\n\r\n\t\nPage 2", 6, 2),
        (2, "", 1, 1),
    ]


def test_edit_threshold_scales_with_length_and_ignores_surrounding_whitespace(spark):
    texts = [
        "All rights reserved.\nShare\nRead more now",
        "All rights reserved\n\tShare\r\nRead less now",
    ]
    assert (
        rows_by_doc_id(dedup_lines(documents(spark, texts)))[1].text == "Read less now"
    )


def test_lines_with_hot_prefix_are_distinguished_by_suffix(spark, monkeypatch):
    original_fn = line_dedup._in_tiles
    captured_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_in_tiles",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    rng = random.Random(1)
    texts = [
        f"Posted to this forum by member {rng.randbytes(25).hex()}" for _ in range(1200)
    ]
    variants = [f"{text[:40]}x{text[40:-3]}x{text[-2:]}" for text in texts[:50]]
    result_df = dedup_lines(
        documents(spark, texts + variants), LineDedupConfig(block_lines=20)
    )
    assert sorted(rows_by_doc_id(result_df.filter("n_removed > 0"))) == list(
        range(1200, 1250)
    )
    assert captured_dfs[0].count() < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    notice = "All rights are reserved 2024."
    long_line = prose(1, 40_000, line_words=40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"Hi.\n\n{' ' * 30}\nHi.\n{' ' * 30}\n"),
        (None, notice),
        (4, f"Mine\n  {notice[:-2]}5.\r\nMine"),
        (5, f"{notice}\n"),
        *[(6, "Only this document says so.\nOnly this document says so.")] * 2,
        (7, long_line),
        (8, f"x{long_line}x"),
        (9, f"x{long_line}xx"[::-1]),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_duplicate_lines(input_df)
    assert (
        deduped_df.columns == input_df.columns
        and deduped_df.filter("row <> 'extra' OR removed <> 'extra'").isEmpty()
    )
    deduped_rows = [
        (3, f"Hi.\n\n{' ' * 30}\n{' ' * 30}\n"),
        (4, "Mine"),
        *[(6, "Only this document says so.")] * 2,
    ]
    expected = [*rows[:2], rows[3], *deduped_rows, rows[-3], rows[-1]]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
