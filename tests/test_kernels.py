import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeknot.functions import kernels
from tests import brute_force

ALPHABET = "abcé𠀀\0"
# Lengths around 16, 32 and 64 cross machine word boundaries.
TEXT_STRATEGY = st.one_of(
    *(
        st.text(ALPHABET, min_size=max(size - 3, 0), max_size=size + 3)
        for size in (3, 16, 32, 64, 90)
    )
)


def run_kernel(name, pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    return kernels.measure_pairs(
        getattr(kernels, name), left, right, np.float64
    ).to_pylist()


@pytest.mark.parametrize(
    "name", ["jaro", "jaro_winkler", "subsequence_ratio", "hamming", "damerau"]
)
@given(pairs=st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=8))
@settings(deadline=None, max_examples=60, database=None)
def test_kernel_matches_reference_implementation(name, pairs):
    expected = [getattr(brute_force, name)(*pair) for pair in pairs]
    assert run_kernel(name, pairs) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("name", "pair", "value"),
    [
        ("jaro", ("MARTHA", "MARHTA"), 0.944444),
        ("jaro", ("DIXON", "DICKSONX"), 0.766667),
        ("jaro_winkler", ("DWAYNE", "DUANE"), 0.84),
        ("jaro_winkler", ("abcd", "abxy"), 0.666667),
        ("jaro_winkler", (None, ""), 0),
        ("subsequence_ratio", ("", None), 1),
        ("damerau", ("ca", "abc"), 2),
        ("hamming", ("abc", "xbcde"), 3),
    ],
)
def test_known_values(name, pair, value):
    assert run_kernel(name, [pair]) == pytest.approx([value], abs=1e-6)


def test_detects_difference_at_end_of_long_string():
    assert run_kernel("damerau", [("x" * 2000 + "ab", "x" * 2000 + "ba")]) == [1]
    assert run_kernel("jaro", [("x" * 2000 + "a", "x" * 2000 + "b")])[0] < 1


def test_band_key_collision_rate_tracks_trigram_jaccard_similarity():
    left = "port almeda heights"
    right = "port almeda height"
    trigram_sets = brute_force.trigrams(left), brute_force.trigrams(right + " bay")
    keys = np.array(
        kernels.trigram_band_keys(
            pa.array([left, "abc", right + " bay", left]), 4000, 3
        ).to_pylist()
    )
    jaccard = len(trigram_sets[0] & trigram_sets[1]) / len(
        trigram_sets[0] | trigram_sets[1]
    )
    assert (keys[0] == keys[1:]).mean(axis=1) == pytest.approx(
        [0, jaccard**3, 1], abs=0.03
    )


def test_full_batch_of_long_labels_stays_within_memory_limit():
    pairs = [("abc", "abd" * 3000)] * 10_000
    tracemalloc.start()
    similarities = run_kernel("jaro_winkler", pairs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        set(similarities) == set(run_kernel("jaro_winkler", pairs[:1]))
        and peak_bytes < 64 << 20
    )


@given(rows=st.lists(st.tuples(*[st.none() | TEXT_STRATEGY] * 4), max_size=8))
@settings(deadline=None, max_examples=60, database=None)
def test_max_similarity_equals_highest_pairwise_similarity(rows):
    *left_arrays, right_array = (
        pa.array([row[col_index] for row in rows], pa.string())
        for col_index in range(4)
    )
    expected = [
        max(run_kernel("jaro_winkler", [(text, target) for text in texts]))
        for *texts, target in rows
    ]
    assert (
        kernels.compute_max_similarity(
            kernels.jaro_winkler, left_arrays, right_array
        ).to_pylist()
        == expected
    )


def test_max_similarity_preserves_row_alignment_across_slices_and_skips_empty_strings():
    names, labels = (
        pa.array(f"town {i**power}" for i in range(10_000)) for power in (3, 9)
    )
    processed_lengths = []

    def spy_kernel(short, long):
        processed_lengths.extend(short.lengths)
        return kernels.jaro_winkler(short, long)

    max_similarities = kernels.compute_max_similarity(
        spy_kernel,
        [pa.nulls(10_000, pa.string()), names, pa.array([""] * 10_000)],
        labels,
    )
    assert max_similarities == kernels.measure_pairs(
        kernels.jaro_winkler, names, labels, np.float64
    )
    assert len(processed_lengths) == 10_000
