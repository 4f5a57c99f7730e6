import numpy as np
import pytest

from placeknot.llm import quality_classifier
from placeknot.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, documents, labels, prose


def sample_text(n):
    """Prose, or for every third number a deliberately corrupted version of it."""
    words = prose(n, 40 + n % 200).split(" ")
    if n % 3:
        return " ".join(words)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[1:4] * 30)),
    ][n // 3 % 3]


@pytest.fixture(scope="module")
def model(spark):
    labels_by_doc_id = {n: int(n % 3 > 0) for n in range(150)} | {
        150: 1,
        151: None,
        None: 0,
        999: 1,
    }
    return fit_quality_model(
        documents(spark, [*map(sample_text, range(150)), None, "kari"]),
        labels(spark, labels_by_doc_id),
        120,
    )


def test_classifies_unseen_documents_and_preserves_schema(spark, model):
    unseen_df = documents(
        spark,
        [(n, sample_text(n)) for n in range(300, 390)] + [(391, prose(1, 80_000))],
    )
    filtered_df = keep_good_documents(unseen_df, model)
    assert len(model.labels) <= 120 and filtered_df.schema == unseen_df.schema
    assert sorted(rows_by_doc_id(filtered_df)) == [n for n in range(300, 392) if n % 3]


def test_scores_match_reference_weighted_knn_vote(spark, model):
    texts = [prose(n, 60) + " | ".join(prose(-n, n).split()) for n in range(5, 120, 4)]
    latent_vectors = (
        quality_classifier._compute_term_weights([text.encode() for text in texts])
        @ model.projection
    )
    expected = []
    for vector in latent_vectors:
        nearest = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels)
        )[-9:]
        expected.append(
            np.average(
                [label for _, label in nearest],
                weights=[c / (1.01 - c) for c, _ in nearest],
            )
        )
    assert any(0 < score < 1 for score in expected)
    scores = [
        row.score for row in score_quality(documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_vote_includes_all_tied_neighbours(spark):
    model = fit_quality_model(
        documents(spark, [prose(1)] * 4), labels(spark, {0: 1, 1: 0, 2: 0, 3: 0})
    )
    assert score_quality(
        documents(spark, [prose(1)]), model, neighbours=1
    ).first().score == pytest.approx(0.25)


def test_scoring_handles_edge_case_rows(spark, model):
    input_df = documents(spark, [*EDGE_CASE_TEXTS, *[(None, prose(1))] * 2])
    scores = [row.score for row in score_quality(input_df, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[-2:] == [1, 1]
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_empty_training_set_accepts_any_text_with_words(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, {}))
    assert score_quality(documents(spark, ["kari", None]), model).collect() == [
        (0, 1.0),
        (1, 0.0),
    ]
