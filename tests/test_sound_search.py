"""Test phonetic search against brute-force match ratings of all pairs."""

import random
from collections import defaultdict
from itertools import product, zip_longest

from placeknot.functions import phonetic
from placeknot.graph.model import Graph
from placeknot.matching.by_sound import encode_entity_labels, encode_place_names
from placeknot.operators.sound_index import alignments, most_similar_codes, passes
from placeknot.plans.searching import phonetic_block
from placeknot.sources.inputs import read_places
from placeknot.sources.literals import literal_table
from tests.plans import get_executed_plan
from tests.tables import write_input_tables


def rating(left, right):
    """Return the Match Rating Approach score of two phonetic codes, or 0 if they do not qualify as a match."""
    mismatches = [
        pair for pair in zip_longest(left, right, fillvalue="") if pair[0] != pair[1]
    ]
    remainders = ("".join(letters)[::-1] for letters in zip(*mismatches))
    score = 6 - sum(a != b for a, b in zip_longest(*remainders))
    total_length = len(left) + len(right)
    min_score = (
        5
        if total_length <= 4
        else 4 if total_length <= 7 else 3 if total_length <= 11 else 2
    )
    return (
        score
        if left and right and abs(len(left) - len(right)) < 3 and score >= min_score
        else 0
    )


def get_top_three_scores(ratings):
    return sorted(filter(None, ratings), reverse=True)[:3]


def compute_recall(actual, expected):
    num_correct = sum(
        a == b
        for key, ratings in expected.items()
        for a, b in zip(get_top_three_scores(actual[key]), ratings)
    )
    return num_correct / sum(map(len, expected.values()))


def test_every_qualifying_alignment_is_a_prefix_of_a_pass():
    prefixes = {
        (sizes, frozenset(order[:end]))
        for sizes, _, order in passes()
        for end in range(len(order) + 1)
    }
    for sizes, min_matches in {
        (sizes, min_matches) for sizes, min_matches, _ in passes()
    }:
        assert all(
            (sizes, frozenset(alignment)) in prefixes
            for alignment in alignments(*sizes)
            if len(alignment) >= min_matches
        )
    assert (
        max(sum(sizes[0] == size for sizes, _, _ in passes()) for size in range(1, 7))
        < 200
    )


def test_finds_most_similar_codes_for_all_code_lengths(spark):
    rng = random.Random(3)
    query_codes, indexed_codes = (
        sorted(
            {
                "".join(
                    rng.choices("BCDFGHKLMN", k=rng.choice([1, 2, 3, 4, 5, 5, 6, 6, 6]))
                )
                for _ in range(count)
            }
        )
        for count in (500, 400)
    )
    actual = defaultdict(list)
    code_dfs = (
        literal_table(spark, list(zip(codes)), "code STRING")
        for codes in (query_codes, indexed_codes)
    )
    for code, indexed_code, score in most_similar_codes(*code_dfs, 3).collect():
        assert score == rating(code, indexed_code)
        actual[code].append(score)
    assert (
        compute_recall(
            actual,
            {
                code: get_top_three_scores(
                    rating(code, candidate) for candidate in indexed_codes
                )
                for code in query_codes
            },
        )
        > 0.995
    )
    assert all(6 in actual[code] for code in set(query_codes) & set(indexed_codes))


def test_phonetic_block_includes_places_without_coordinates_and_caps_candidates_at_three(
    spark, tmp_path
):
    names = {1: "Smith", 2: "Býrne", 3: "Qx", 4: None, 5: "北京"}
    labels = {
        **{f"Q{i}": "Smith" for i in range(8, 3000)},
        "Q1": "Smith",
        "Q2": "Boern",
        "Q3": "北京",
    }
    input_dir = write_input_tables(
        tmp_path,
        places=[
            {"fid": fid, "place_name": name, "lon": 0.0, "lat": {1: 0.0}.get(fid)}
            for fid, name in names.items()
        ],
        entity_names=[
            (entity, "en", "label", label) for entity, label in labels.items()
        ]
        * 2,
        coords=[(entity, 170.0, 95.0 if entity == "Q1" else 5.0) for entity in labels],
    )
    assert sorted(phonetic_block(spark, input_dir).collect()) == [
        *((1, entity, "SMTH", "SMTH", 6, True) for entity in ("Q10", "Q8", "Q9")),
        (2, "Q2", "BYRN", "BRN", 5, False),
    ]


def test_recall_on_sample_with_and_without_coordinates(spark, sample_dir):
    entity_codes = [
        row.entity_code
        for row in encode_entity_labels(Graph.read(spark, sample_dir)).collect()
    ]
    places = (
        encode_place_names(read_places(spark, sample_dir))
        .filter("place_code <> ''")
        .collect()
    )
    expected = {
        place.fid: get_top_three_scores(
            rating(place.place_code, code) for code in entity_codes
        )
        for place in places
    }
    actual = defaultdict(list)
    unlocated_fids = {place.fid for place in places if not abs(place.lat or 99) <= 90}
    for row in phonetic_block(spark, sample_dir).collect():
        assert row.rating == rating(row.place_code, row.entity_code)
        actual[row.fid].append(row.rating)
    assert max(map(len, actual.values())) == 3
    assert (
        compute_recall(actual, expected) > 0.99
        and compute_recall(actual, {fid: expected[fid] for fid in unlocated_fids})
        > 0.99
    )


def test_match_rating_is_vectorized_and_matches_reference_implementation(spark):
    codes = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("AB", repeat=size)
    ]
    pairs_df = literal_table(spark, [*zip(codes)], "a STRING").crossJoin(
        literal_table(spark, [*zip(codes)], "b STRING")
    )
    rated_df = pairs_df.select(
        "a", "b", phonetic.match_rating("a", "b"), phonetic.minimum_rating("a", "b")
    )
    assert "lambdafunction" not in get_executed_plan(rated_df)
    for left, right, score, min_score in rated_df.collect():
        assert (score if min_score and score >= min_score else 0) == rating(left, right)
