import random

import pytest
from pyspark.sql.functions import udf

from placeknot.operators import fuzzy
from placeknot.operators.fuzzy import trigram_similarity_join, edit_distance_join
from placeknot.plans.comparing import (
    similar_name_pairs,
    sound_alike_labels,
    transliterated_matches,
)
from placeknot.sources.literals import literal_table
from tests import brute_force
from tests.compare import connect
from tests.tables import write_input_tables

ALPHABET = "abé𠀀"


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("segments", [2, 6])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, segments):
    rng = random.Random(1)
    entries = sorted(
        {
            "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 2, 3, 5, 7, 13, 25])))
            for _ in range(120)
        }
    )
    texts = sorted({add_typos(rng, entry) for entry in entries * 3})
    input_dfs = literal_table(spark, list(zip(texts)), "a STRING"), literal_table(
        spark, list(zip(entries)), "b STRING"
    )
    candidate_pairs = (
        (text, entry)
        for text in texts
        for entry in entries
        if abs(len(text) - len(entry)) <= 2
    )
    expected = [
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := brute_force.edit_distance(*pair)) <= 2
    ]
    assert sorted(edit_distance_join(*input_dfs, segments).collect()) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_similar_name_pairs_have_no_false_positives_and_high_recall(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)

    def load_trigram_sets(query):
        texts = connect(input_dir).sql(query).fetchall()
        return {
            text: brute_force.trigrams(text)
            for (text,) in texts
            if text and len(text) > 2
        }

    names = load_trigram_sets("SELECT lower(place_name) FROM places")
    terms = load_trigram_sets(
        "SELECT lower(term) FROM entity_names WHERE kind <> 'description'"
    )
    candidate_pairs = (
        (name, term)
        for name in names
        for term in terms
        if not names[name].isdisjoint(terms[term])
    )
    jaccard_scores = {
        (a, b): len(names[a] & terms[b]) / len(names[a] | terms[b])
        for a, b in candidate_pairs
    }
    expected = {
        pair: jaccard for pair, jaccard in jaccard_scores.items() if jaccard >= 0.7
    }

    rows = similar_name_pairs(spark, input_dir).collect()
    actual = {(name, term): jaccard for name, term, jaccard in rows}
    false_negatives = expected.keys() - actual.keys()
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert all(name != term for name, term in false_negatives)
    assert len(false_negatives) <= 0.02 * sum(name != term for name, term in expected)


def test_transliterated_matches_support_non_latin_scripts(spark, tmp_path):
    labels = {
        "Chelyabinsk": "Челябинск",
        "Zhukovsky": "Жуковский",
        "Beijing": "北京",
        "Thessaloníki": "Θεσσαλονίκη",
        "Seoul": "서울",
        "Tbilisi": "თბილისი",
        "Unrelated": "Новгород",
        "Omsk": "Омск",
        "Tomsk": "Томск",
    }
    places = [
        {"fid": fid, "place_name": name, "lon": 10.0 * fid, "lat": 0.0}
        for fid, name in enumerate(labels)
    ]
    names = [(name, "xx", "label", label) for name, label in labels.items()] * 2 + [
        ("Omsk", "de", "label", "Omsk")
    ]
    coords = [
        (
            place["place_name"],
            place["lon"],
            5.0 if place["place_name"] == "Tomsk" else 0.1,
        )
        for place in places
    ]
    unnamed_place = {"fid": 99, "lon": 0.0, "lat": 0.0}
    input_dir = write_input_tables(
        tmp_path, places=[*places, unnamed_place], entity_names=names, coords=coords
    )
    actual = (
        transliterated_matches(spark, input_dir)
        .orderBy("fid")
        .select("place_name", "entity")
        .collect()
    )
    assert actual == [(name, name) for name in list(labels)[:6]]


def test_sound_alike_labels_tolerate_inserted_vowels_and_merged_letters(
    spark, tmp_path
):
    spellings = {
        "ベ": "be",
        "ル": "ru",
        "リ": "ri",
        "ン": "n",
        **dict(zip("Φίλο", ["Ph", "i", "l", "o"])),
    }
    terms = [
        ("Q1", "ベルリン"),
        ("Q1", "ベルリン"),
        ("Q1", "ベル"),
        ("Q1", None),
        ("Q2", "Φίλο"),
        ("Q2", "山"),
    ]
    input_dir = write_input_tables(
        tmp_path,
        places=[
            {"fid": fid, "place_name": name, "lon": 0.0, "lat": 0.0}
            for fid, name in enumerate(["Berlin", "FILO", "Bern Mills", "?", None])
        ],
        script_labels=[
            (entity, "xx", term) for entity, term in [*terms, ("Q3", "ベルリン")]
        ],
        coords=[("Q1", 0.0, 0.1), ("Q2", 0.0, 0.4), ("Q3", 0.0, 0.5)],
        spellings=[(glyph, latin, "any") for glyph, latin in spellings.items()],
    )
    actual_df = (
        sound_alike_labels(spark, input_dir)
        .orderBy("fid")
        .select("fid", "entity", "term_latin", "similarity")
    )
    assert actual_df.collect() == [
        (0, "Q1", "berurin", pytest.approx((10 / 12 + 6 / 7) / 2)),
        (1, "Q2", "Philo", 1),
    ]


def test_sound_alike_labels_accept_linked_entities_and_reject_name_mismatches(
    spark, large_sample_dir
):
    """An entity other than the linked one may share the place's name, so use graph labels to identify mismatches."""
    conn = connect(large_sample_dir)
    conn.register(
        "pairs", sound_alike_labels(spark, large_sample_dir, min_similarity=0).toArrow()
    )
    is_linked = "entity = (SELECT link FROM places WHERE fid = pairs.fid)"
    is_name_mismatch = """0.7 > (
        SELECT max(jaro_winkler_similarity(lower(labels.term), lower(place_name))) FROM entity_names labels
        WHERE labels.entity = pairs.entity AND kind = 'label' AND labels.lang = 'en')"""

    def get_acceptance_rate(condition):
        return conn.sql(
            f"SELECT avg((similarity >= 0.8)::INT) FROM pairs WHERE {condition}"
        ).fetchall()[0][0]

    assert (
        get_acceptance_rate(is_linked) > 0.7
        and get_acceptance_rate(is_name_mismatch) < 0.1
    )


def test_pairs_sharing_only_a_frequent_word_are_pruned_before_scoring(
    spark, monkeypatch
):
    rng = random.Random(3)
    udf_calls = spark.sparkContext.accumulator(0)
    names = sorted(
        {
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) + " heights"
            for _ in range(200)
        }
    )
    terms = [name[i % 5 :] for i, name in enumerate(names)]

    def spy_trigrams(text):
        udf_calls.add(1)
        return list({text[pos : pos + 3] for pos in range(len(text) - 2)})

    monkeypatch.setattr(fuzzy, "trigrams", udf(spy_trigrams, "array<string>"))
    left_df = literal_table(spark, [*zip(names)], "one STRING")
    right_df = literal_table(spark, [*zip({*terms})], "b STRING")
    actual = {
        (name, term)
        for name, term, _ in trigram_similarity_join(
            left_df, right_df, 0.7, 4
        ).collect()
    }
    trigrams = {text: brute_force.trigrams(text) for text in names + terms}
    assert actual == {
        (a, b)
        for a in names
        for b in terms
        if len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]) >= 0.7
    }
    assert udf_calls.value < 10 * len(actual)
