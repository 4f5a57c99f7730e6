"""Document quality classification using k-nearest neighbours in a latent semantic analysis (LSA) space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from placeknot.llm.blocks import (
    SYMBOL,
    WordSpans,
    hash_to_buckets,
    mix_hash,
    apply_text_udf,
    iter_slices,
    rolling_hash_sums,
    compute_word_columns,
)
from placeknot.llm.sampling import filter_binary_labels, bounded_sample, with_texts

# Each word contributes three terms: the word, its shape, and the distance since the bigram it starts last occurred.
_WORD_TERMS = 640
_SHAPE_TERMS = 368
_ECHO_TERMS = 16
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _ECHO_TERMS
# Coordinates are multiples of 1 / _QUANTIZATION_SCALE, so cosines are summed without rounding error and ties are exact.
_QUANTIZATION_SCALE = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the labelled unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 6_000, rank: int = 48
) -> QualityModel:
    """Fit a model on at most `max_examples` documents that appear in `labels` (`doc_id`, `label`: 1 good, 0 bad).

    The latent space is spanned by the top `rank` singular vectors of their TF-IDF matrix. Each example is reduced to
    4 KB before being collected to the driver, and the model stores `max_examples` x `rank` values. Null labels, null
    ids and texts without words are ignored. A document with both labels counts as an example of each.
    """
    sample = with_texts(
        bounded_sample(filter_binary_labels(labels, documents), max_examples), documents
    )
    terms = apply_text_udf(
        lambda texts: pa.array(list(_compute_term_weights(texts))), "array<float>"
    )
    examples = sample.select("doc_id", "label", terms.alias("terms")).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    weights = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    has_words = weights.any(axis=1)
    weights = weights[has_words]
    example_labels = examples["label"].to_numpy()[has_words]

    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    covariance = np.zeros((NUM_TERMS, NUM_TERMS))
    for batch in np.array_split(weights, 8):
        tfidf = _l2_normalize(batch * idf)
        covariance += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    projection = idf[:, None] * eigenvectors[:, -rank:][:, eigenvalues[-rank:] > 1e-9]
    return QualityModel(
        projection, _embed(weights, projection), example_labels.astype(np.float64)
    )


def quality_score(
    documents: DataFrame, model: QualityModel, neighbours: int = 9
) -> Column:
    """Return the similarity-weighted fraction of good labels among the nearest examples to each row's `text`.

    Uses brute-force search over all examples, one block of texts at a time. Examples tied with the k-th neighbour are
    included. A text that is null or has no words scores 0. A text with no similar example gets the overall fraction of
    good examples, or 1 if the model has no examples.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(
            _compute_knn_scores(texts, broadcast_model.value, neighbours)
        ),
        "double",
        documents["text"],
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Return `doc_id` and `score` (see `quality_score`) for every row, including duplicates and null ids.

    Texts are read in full, long ones in chunks. Other columns are ignored. Empty input gives empty output.
    """
    return documents.select(
        "doc_id", quality_score(documents, model, neighbours).alias("score")
    )


def keep_good_documents(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows that score at least `threshold`, preserving all columns. Requires no shuffle."""
    return documents.filter(quality_score(documents, model) >= threshold)


def _compute_knn_scores(
    texts: list[bytes], model: QualityModel, neighbours: int
) -> np.ndarray:
    weights = _compute_term_weights(texts)
    has_words = weights.any(axis=1)
    if not len(model.labels):
        return has_words.astype(np.float64)
    cosines = _embed(weights, model.projection) @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    text_indices, neighbour_indices = np.nonzero(
        cosines >= np.partition(cosines, kth, axis=1)[:, kth, None].clip(1e-9)
    )
    # Weight by the odds of the cosine, so that a few close examples of a rare kind outweigh many distant ones.
    vote_weights = cosines[text_indices, neighbour_indices] / (
        1.01 - cosines[text_indices, neighbour_indices]
    )
    total_weight, good_weight = (
        np.bincount(text_indices, votes, len(texts))
        for votes in (vote_weights, vote_weights * model.labels[neighbour_indices])
    )
    return (
        np.divide(
            good_weight,
            total_weight,
            out=np.full(len(texts), model.labels.mean()),
            where=total_weight > 0,
        )
        * has_words
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)


def _embed(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalize(weights @ projection) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    )


def _compute_term_weights(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of the term counts, one row per text."""
    text_indices, hashes, *terms = compute_word_columns(
        texts, _extract_word_terms, SYMBOL
    )
    terms.append(
        _WORD_TERMS + _SHAPE_TERMS + _bigram_repeat_distances(text_indices, hashes)
    )
    flat_indices = (
        np.concatenate(
            [text_indices[chunk] * NUM_TERMS + term[chunk] for term in terms]
        )
        for chunk in iter_slices(len(text_indices))
    )
    counts = sum(
        np.bincount(indices, minlength=len(texts) * NUM_TERMS)
        for indices in flat_indices
    )
    return np.sqrt(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _extract_word_terms(words: WordSpans) -> tuple[np.ndarray, ...]:
    """Return each word's hash, word term index and shape term index."""
    terms = hash_to_buckets(words.hashes, _WORD_TERMS), _WORD_TERMS + hash_to_buckets(
        _hash_word_shapes(words), _SHAPE_TERMS
    )
    return words.hashes, *(term.astype(np.int16) for term in terms)


def _hash_word_shapes(words: WordSpans) -> np.ndarray:
    """Hash each word's shape: its approximate length, the classes of its first and middle characters, and its ending."""
    char_classes = words.block.kinds
    last_indices = words.ends - 1
    lengths = words.ends - words.starts
    ending = np.where(
        char_classes[last_indices] == SYMBOL,
        words.block.folded[last_indices] + 8,
        char_classes[last_indices],
    ).astype(np.int64)
    shape = (
        ending << 12
        | np.frexp(lengths)[1] << 6
        | char_classes[words.starts] << 3
        | char_classes[words.starts + lengths // 2]
    )
    return mix_hash(shape.view(np.uint64))


def _bigram_repeat_distances(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """For the bigram starting at each word, return the bit length of the distance since it last occurred, or 0 if new."""
    bigrams = rolling_hash_sums(hashes, 2)
    order = np.argsort(bigrams, kind="stable")
    log_distances = np.zeros(len(hashes), np.int16)
    for chunk in iter_slices(len(order), overlap=1):
        previous = order[chunk][:-1]
        current = order[chunk][1:]
        is_repeat = (bigrams[previous] == bigrams[current]) & (
            text_indices[previous] == text_indices[current + 1]
        )
        log_distances[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[
            1
        ].clip(max=_ECHO_TERMS - 1)
    return log_distances
