"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from placeknot.llm import decontamination
from placeknot.llm.decontamination import (
    drop_contaminated_documents,
    detect_contamination,
)
from placeknot.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, prose

TEMPLATE = "{0} walks {4} {6} to the market and meets {1} there, and {2} asks how many {6} are left if {3} ran {5}?"
QUESTION = TEMPLATE.format("Alice", "Bob", "Alice", "Bob", 12, 5, "miles")
PASSAGE = "Die Straße " + prose(1, 40, line_words=7)
SHORT = "which river flows through the capital"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, SHORT),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (7, SHORT),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS owner", "2 AS window"
    )


def within_prose(text):
    return f"{prose(5, 50)} {text} {prose(6, 50)}"


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 21], ids=["saturated filter", "roomy filter"]
)
def test_detects_copies_and_variants_but_not_near_misses(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    words = PASSAGE.split()
    cases = {
        QUESTION: (1, 1, 0),
        TEMPLATE.format("Omar", "Mei", "Omar", "Mei", "1,250.5", "nine", "metres"): (
            1,
            1,
            8,
        ),
        QUESTION.replace("12", "40").lower(): (1, 1, 1),
        TEMPLATE.format("Omar", "Mei", "Ravi", "Lena", 7, 8, "metres"): None,
        TEMPLATE.format("Omar", "Omar", "Omar", "Omar", 7, 8, "metres").replace(
            "many metres", "many hours"
        ): None,
        PASSAGE.upper().replace(" ", "!! "): (2, 1, 0),
        " ".join(words[10:24]): (2, 1, 0),
        " ".join([*words[:20], "inserted", *words[20:]]): (2, 1, 0),
        " ".join(words[10:20]): None,
        SHORT.capitalize(): (3, 2, 0),
        "yes or no": (4, 1, 0),
        prose(9): None,
    }
    results = rows_by_doc_id(
        detect_contamination(
            documents(spark, map(within_prose, cases)), benchmark(spark)
        )
    )
    rows = [results[n] for n in range(len(cases))]
    actual = [
        (row.item_id, row.n_items, row.changed_slots) if row.contaminated else None
        for row in rows
    ]
    assert actual == list(cases.values())
    assert (results[1].coverage, results[6].coverage, results[7].coverage) == (
        1,
        pytest.approx(14 / 42),
        1,
    )


def test_detects_slot_heavy_questions_with_substituted_names_and_numbers(spark):
    money_template = "{0} has {4} dollars and {1} has {5} dollars. How many dollars do {2} and {3} have?"

    def make_series_text(start):
        numbers = " ".join(map(str, range(start, start + 3_000)))
        return f"{numbers} is sorted {numbers} but not {numbers}"

    items = [
        (1, money_template.format("Tom", "Mary", "Tom", "Mary", 5, 7)),
        (2, make_series_text(0)),
    ]
    cases = {
        money_template.format("Omar", "Mei", "Omar", "Mei", 12, 30): (1, 1.0),
        money_template.format("Omar", "Mei", "Ravi", "Lena", 12, 30): (None, None),
        money_template.format("Omar", "Mei", "Omar", "Mei", 12, 30).replace(
            "has", "owes"
        ): (None, None),
        f"1 2 {make_series_text(5_000)} 3": (2, 1.0),
        make_series_text(5_000).replace("sorted", "odd"): (None, None),
    }
    results = rows_by_doc_id(
        detect_contamination(
            documents(spark, map(within_prose, cases)), benchmark(spark, items)
        )
    )
    assert [
        (results[n].item_id, results[n].coverage) for n in range(len(cases))
    ] == list(cases.values())


def test_short_items_require_full_match_and_weak_matches_are_flagged(spark):
    benchmark_df = benchmark(
        spark,
        [
            (1, "Who painted Guernica originally?"),
            (2, "What is 17 times 23?"),
            (3, "Paris 1900"),
        ],
    )
    cases = {
        "Who painted Guernica originally?": (1, 0, False),
        "What is 19 times 31?": (2, 2, True),
        "What is nineteen times thirty-one?": (2, 2, True),
        "Paris 1900": (3, 0, True),
        "Oslo 1952": (None, None, None),
        "What is 19 plus 31?": (None, None, None),
    }
    input_df = documents(spark, map(within_prose, cases))
    results = sorted(detect_contamination(input_df, benchmark_df).collect())
    assert [(row.item_id, row.changed_slots, row.weak) for row in results] == list(
        cases.values()
    )
    assert sorted(
        rows_by_doc_id(drop_contaminated_documents(input_df, benchmark_df))
    ) == [1, 2, 3, 4, 5]


def reference_windows(text):
    """Yield (key, position, covered word indices, slots) for each token window at each masking level."""
    patterns = {
        "number": r"\d+(?: hundred)?|twenty five",
        "unit": "miles|hours",
        "name": r"[A-Z]\w+(?: [A-Z]\w+)*",
    }
    matches = list(
        re.finditer(
            "|".join(
                [*(f"(?P<{kind}>{regex})" for kind, regex in patterns.items()), r"\w+"]
            ),
            text,
        )
    )
    for masked_kinds in ((), ("number", "unit"), ("number", "unit", "name")):
        tokens, offset = [], 0
        for position, match in enumerate(matches):
            for value in (
                [match[0]] if match.lastgroup in masked_kinds else match[0].split()
            ):
                key = (
                    match.lastgroup.upper()
                    if match.lastgroup in masked_kinds
                    else value.lower()
                )
                tokens.append(
                    (
                        key,
                        position,
                        range(offset, offset := offset + len(value.split())),
                        value,
                    )
                )
        for window in zip(*(tokens[start:] for start in range(8))):
            slots = [
                (word_indices[0], key, value)
                for key, _, word_indices, value in window
                if key.isupper()
            ]
            yield [key for key, *_ in window], window[0][1], {
                i for token in window for i in token[2]
            }, slots


def reference_leak(document_windows, item):
    """Return the item's word coverage and changed slot count if the document leaks it, otherwise None."""
    words_by_shift = defaultdict(set)
    slots_by_shift = defaultdict(set)
    for item_key, item_pos, covered, item_slots in reference_windows(item):
        for doc_key, doc_pos, _, doc_slots in document_windows:
            if item_key == doc_key:
                words_by_shift[doc_pos - item_pos] |= covered
                slots_by_shift[doc_pos - item_pos] |= {
                    (*slot, doc_slot[2])
                    for slot, doc_slot in zip(item_slots, doc_slots)
                }

    def is_consistent(shift):
        substitutions = {slot[1:] for slot in slots_by_shift[shift]}
        names = [actual for kind, _, actual in substitutions if kind == "NAME"]
        n_conflicts = len(substitutions) - len(
            {expected for _, expected, _ in substitutions}
        )
        return n_conflicts + len(names) - len(set(names)) <= 0.15 * len(
            slots_by_shift[shift]
        )

    shifts = list(filter(is_consistent, words_by_shift))
    covered = {i for shift in shifts for i in words_by_shift[shift]}
    changed = {
        i
        for shift in shifts
        for i, _, expected, actual in slots_by_shift[shift]
        if expected != actual
    }
    return (
        (len(covered) / len(item.split()), len(changed)) if len(covered) >= 13 else None
    )


def test_matches_brute_force_reference(spark):
    rng = random.Random(7)
    names = ["Bob", "Mei", "Mary Ann", "Omar", "Jean Paul Roux"]
    slot_values = [
        names,
        names,
        ["7", "250", "twenty five", "3 hundred"],
        ["miles", "hours"],
    ]

    def make_template(seed):
        words = prose(seed, rng.randint(14, 40)).lower().replace(".", "").split()
        body = (
            f"{{{rng.randrange(4)}}}" if i % 3 == 1 else word
            for i, word in enumerate(words)
        )
        return " ".join(
            ["read the question below and then give your answer"] * (seed % 2) + [*body]
        )

    def fill_slots(template):
        return template.format(*map(rng.choice, slot_values))

    def make_variant(template):
        words = template.split()[rng.choice([0, 0, 3, 12]) :]
        split_at = rng.choice([len(words), rng.randrange(len(words))])
        return rng.choice([" ", " um "]).join(
            fill_slots(" ".join(part)) for part in (words[:split_at], words[split_at:])
        )

    templates = [make_template(seed) for seed in range(8)]
    items = [fill_slots(template) for template in templates * 2]
    texts = [
        f"so it goes: {make_variant(rng.choice(templates))}, they say"
        for _ in range(120)
    ]
    results = rows_by_doc_id(
        detect_contamination(
            documents(spark, texts), benchmark(spark, list(enumerate(items)))
        )
    )
    assert 40 < sum(row.contaminated for row in results.values()) < 115
    for doc_id, text in enumerate(texts):
        windows = list(reference_windows(text))
        leaks = [
            (item_id, *leak)
            for item_id, item in enumerate(items)
            if (leak := reference_leak(windows, item))
        ]
        best_match = min(leaks, key=lambda leak: -leak[1], default=[None] * 3)
        assert tuple(results[doc_id])[2:6] == (len(leaks), *best_match)


def test_prefix_shared_by_all_items_generates_no_candidate_pairs(spark, monkeypatch):
    original_fn = decontamination._meetings
    captured_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_meetings",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    prefix = "read the question below and then give your answer"
    items = [
        (n, " ".join([prefix, *(f"w{n}x{i}" for i in range(15))])) for n in range(1000)
    ]
    texts = [
        *(f"{prefix} {prose(n, 20)}" for n in range(1000)),
        f"{prefix} w77x0 w77x1 w77x2 w77x3",
    ]
    result_df = detect_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).filter("contaminated")
    assert (
        result_df.select("doc_id", "item_id", "n_items").collect() == [(1000, 77, 1)]
        and captured_dfs[0].count() == 6
    )


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (50, f"{prose(2, 80_000)} {QUESTION}"),
        (51, QUESTION),
        (51, QUESTION),
        (None, PASSAGE * 200),
    ]
    input_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, (None, prose(3)), (None, prose(3)), *contaminated_rows],
    )
    clean_df = drop_contaminated_documents(input_df, benchmark(spark))
    assert (
        clean_df.columns == input_df.columns
        and clean_df.collect() == input_df.collect()[: -len(contaminated_rows)]
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert detect_contamination(
        documents(spark, [QUESTION]), benchmark(spark, [])
    ).collect() == [(0, False, 0, *[None] * 4)]
    assert detect_contamination(documents(spark, []), benchmark(spark)).isEmpty()
