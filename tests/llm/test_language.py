import re
from dataclasses import replace

import numpy as np
import pytest

from placeknot.llm.language import DIMENSIONS, fit_language_model, identify_languages
from placeknot.llm.sampling import bounded_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, prose

LANGUAGES = ["north", "south"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n, 20 + 9 * n, LANGUAGES[n % 2]) for n in range(40)]
    unusable_rows = [
        (40, None),
        (41, "123"),
        (None, prose(0, language="east")),
        (99, prose(1, language="east")),
    ]
    train_df = documents(
        spark,
        texts + unusable_rows,
        lambda n: None if n in (None, 99) else LANGUAGES[n % 2],
    )
    return fit_language_model(train_df)


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(list(model.languages).count(language) > 1 for language in LANGUAGES)
    assert set(model.languages) == set(LANGUAGES) and np.allclose(
        np.linalg.norm(model.centroids, axis=1), 1
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    texts = [prose(100 + n, 5 + 10 * n, LANGUAGES[n % 2]) for n in range(30)]
    mostly_south_text = prose(1, 3_000) + prose(2, 60_000, "south")
    results = rows_by_doc_id(
        identify_languages(
            documents(spark, [*texts, prose(7, language="east"), mostly_south_text]),
            model,
        )
    )
    assert [(results[n].lang_pred, results[n].rejected) for n in range(30)] == [
        ("north", False),
        ("south", False),
    ] * 15
    assert results[30].rejected and results[30].lang_pred in LANGUAGES
    assert results[31].lang_pred == "south"


def reference_gram_counts(text):
    """Return hashed n-gram counts for each letter alone, with its predecessor, and with both neighbours."""
    counts = np.zeros(DIMENSIONS)
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        for prev_char, char, next_char in zip(
            code_points, code_points[1:], code_points[2:]
        ):
            ngram_hash = 0
            for code_point in (char, prev_char, next_char):
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
                counts[ngram_hash * DIMENSIONS >> 32] += 1
    return counts


def test_scores_match_reference_cosine_similarity(spark):
    languages = ["north", "south", "east"]
    examples = [prose(n, 60, languages[n % 3]) for n in range(6)]
    texts = [
        f"{prose(n, 1 + n, languages[n % 3])} {prose(n, 9, languages[n % 2])}"
        for n in range(30)
    ]
    idf = 1 + np.log(
        7 / (1 + sum(reference_gram_counts(text) > 0 for text in examples))
    )
    vectors = np.array(
        [np.sqrt(reference_gram_counts(text)) * idf for text in examples + texts]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors[6:] @ vectors[:6].T

    # With fewer examples than centroids, each example is a centroid.
    fitted_model = fit_language_model(
        documents(spark, examples, lambda n: languages[n % 3])
    )
    results = sorted(
        identify_languages(documents(spark, texts), fitted_model).collect()
    )
    assert [row.lang_pred for row in results] == [
        languages[nearest % 3] for nearest in similarities.argmax(axis=1)
    ]
    assert [row.score for row in results] == pytest.approx(
        similarities.max(axis=1), abs=1e-5
    )


def test_breaks_ties_by_language_name(spark, model):
    tied_model = replace(
        model,
        centroids=np.broadcast_to(model.centroids[-1], model.centroids.shape).copy(),
    )
    assert (
        identify_languages(documents(spark, [prose(1, language="south")]), tied_model)
        .first()
        .lang_pred
        == "north"
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "kari"), (None, "kari")]), model
    ).collect()
    assert [tuple(row)[1:] for row in rows[:6]] == [("und", 0.0, True)] * 6
    assert (
        all(row.lang_pred in LANGUAGES and 0 <= row.score <= 1 for row in rows[6:])
        and rows[-1] == rows[-2]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    result_df = identify_languages(
        documents(spark, ["kari"]), fit_language_model(documents(spark, []))
    )
    assert result_df.collect() == [(0, "und", 0.0, True)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 centroids"):
        fit_language_model(documents(spark, ["ka", "ri", "to"], str), max_centroids=2)


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 5, 'rare', 'hot') AS label"
    )
    sample_df = bounded_sample(input_df, 20, per="label")
    assert dict(sample_df.groupBy("label").count().collect()) == {"rare": 5, "hot": 20}
    duplicated_df = input_df.union(input_df).repartition(5)
    assert sorted(bounded_sample(duplicated_df, 20, per="label").collect()) == sorted(
        sample_df.collect()
    )
