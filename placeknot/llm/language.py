"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from placeknot.llm.blocks import (
    LOWER,
    MARK,
    TextBlock,
    to_list_array,
    apply_text_udf,
    iter_slices,
    to_struct_array,
    iter_text_blocks,
)
from placeknot.llm.sampling import bounded_sample, with_texts
from placeknot.operators.lineage import materialize

UNDETERMINED = "und"
_DIMENSION_BITS = 14
DIMENSIONS = 1 << _DIMENSION_BITS
_CLUSTERING_PASSES = 10
# Log2 length buckets (1, 2, 4, ... letters) for which the median similarity to the nearest centroid is recorded.
_LOG_LENGTHS = np.arange(24)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, each with its language and that language's median similarity per length bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual_similarity: np.ndarray


def fit_language_model(
    examples: DataFrame,
    texts_per_language: int = 1_000,
    centroids_per_language: int = 4,
    max_centroids: int = 2_000,
) -> LanguageModel:
    """Fit a model on `doc_id`, `text` and `lang`, sampling up to `texts_per_language` untruncated texts per language.

    Rows with a null id, a null language or no letters are ignored. Each language is clustered in a separate task. The
    model takes 64 KB per centroid and is broadcast, so a ValueError is raised if it needs more than `max_centroids`.
    """
    labelled = examples.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    sampled_ids = bounded_sample(
        labelled.selectExpr("doc_id", "lang AS label"), texts_per_language, per="label"
    )
    sample = materialize(
        with_texts(sampled_ids, labelled).filter(col("text").rlike(r"\p{L}"))
    )
    idf = _compute_idf(sample)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        block_features = [
            _compute_tfidf_vectors(block, idf)
            for block in iter_text_blocks(texts.sort_by("doc_id")["text"])
        ]
        vectors, letter_counts = map(np.concatenate, zip(*block_features))
        centroids = _spherical_k_means(vectors, centroids_per_language)
        medians = _median_similarity_by_length(
            (vectors @ centroids.T).max(axis=1), letter_counts
        )
        n_rows = len(centroids)
        return pa.table(
            {
                "lang": [texts["label"][0].as_py()] * n_rows,
                "centroid": list(centroids),
                "usual": [medians] * n_rows,
            }
        )

    clustered = sample.groupBy("label").applyInArrow(
        fit_centroids, "lang string, centroid array<float>, usual array<double>"
    )
    centroid_table = (
        clustered.orderBy("lang", "centroid").limit(max_centroids + 1).toArrow()
    )
    if centroid_table.num_rows > max_centroids:
        raise ValueError(
            f"The values of lang need more than {max_centroids} centroids."
        )
    flat_centroids, flat_medians = (
        centroid_table[name].combine_chunks().flatten().to_numpy()
        for name in ("centroid", "usual")
    )
    languages = np.array(centroid_table["lang"].to_pylist(), object)
    return LanguageModel(
        idf,
        flat_centroids.reshape(-1, DIMENSIONS),
        languages,
        flat_medians.reshape(-1, len(_LOG_LENGTHS)),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for every row, including duplicates and null ids.

    `lang_pred` is the language of the nearest centroid (ties are broken alphabetically) and `score` is the cosine
    similarity to it. A text is `rejected` as an unknown language if its score is below `tolerance` times the median for
    texts of its length. Null texts, texts without letters and all texts under an empty model get `und` and score 0, and
    are rejected. Long texts are processed in chunks, not truncated. Other columns are ignored. Empty input returns an
    empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        lambda texts: _classify_texts(texts, broadcast_model.value, tolerance),
        _PREDICTION_SCHEMA,
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _classify_texts(
    texts: list[bytes], model: LanguageModel, tolerance: float
) -> pa.Array:
    if not len(model.centroids):
        return to_struct_array(
            lang_pred=[UNDETERMINED] * len(texts),
            score=[0.0] * len(texts),
            rejected=[True] * len(texts),
        )
    vectors, letter_counts = _compute_tfidf_vectors(texts, model.idf)
    # Multiply one vector at a time so that floating-point rounding does not depend on the other texts in the block.
    similarities = np.array(
        [model.centroids @ vector for vector in vectors], np.float64
    )
    nearest = similarities.argmax(axis=1)
    scores = similarities.max(axis=1).clip(0, 1)
    below_threshold = (
        scores
        < tolerance * model.usual_similarity[nearest, _length_bucket(letter_counts)]
    )
    languages = np.where(letter_counts > 0, model.languages[nearest], UNDETERMINED)
    return to_struct_array(
        lang_pred=pa.array(languages, pa.string()),
        score=scores,
        rejected=below_threshold | (scores == 0),
    )


def _count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed character 1- to 3-gram counts (within words, including boundaries) and letter count."""
    padded_texts = (f" {text.decode(errors='replace')} " for text in texts)
    chunk_iterators = [
        map(text.__getitem__, iter_slices(len(text), overlap=2))
        for text in padded_texts
    ]
    counts, letter_counts = _count_inner_ngrams(
        [next(chunks) for chunks in chunk_iterators]
    )
    for text_index, remaining_chunks in enumerate(chunk_iterators):
        for chunk in remaining_chunks:
            chunk_counts, chunk_letter_counts = _count_inner_ngrams([chunk])
            counts[text_index] += chunk_counts[0]
            letter_counts[text_index] += chunk_letter_counts[0]
    return counts, letter_counts


def _count_inner_ngrams(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams like `_count_ngrams`, using the first and last character of each chunk only as context."""
    block = TextBlock(chunks)
    codes = block.folded * (block.kinds >= MARK)
    letter_mask = block.kinds >= LOWER
    letter_mask[block.starts[:-1]] = letter_mask[block.starts[1:] - 2] = False
    positions = np.flatnonzero(letter_mask)
    chunk_indices = block.owners(positions)
    row_offsets = chunk_indices * DIMENSIONS
    ngram_hashes = np.zeros(len(positions), np.uint32)
    flat_indices = []
    for offset in (0, -1, 1):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> np.uint32(15) ^ codes[positions + offset]
        ) * np.uint32(0x9E3779B1)
        flat_indices.append(
            row_offsets + (ngram_hashes >> np.uint32(32 - _DIMENSION_BITS))
        )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=block.count * DIMENSIONS
    )
    return counts.reshape(block.count, DIMENSIONS), np.bincount(
        chunk_indices, minlength=block.count
    )


def _compute_tfidf_vectors(
    texts: list[bytes], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts, letter_counts = _count_ngrams(texts)
    vectors = np.sqrt(counts.astype(np.float32)) * idf
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9),
        letter_counts,
    )


def _compute_idf(sample: DataFrame) -> np.ndarray:
    def get_distinct_ngrams(texts: list[bytes]) -> pa.Array:
        text_indices, ngram_indices = _count_ngrams(texts)[0].nonzero()
        return to_list_array(pa.array(ngram_indices), text_indices, len(texts))

    doc_counts = (
        sample.select(
            explode(apply_text_udf(get_distinct_ngrams, "array<long>")).alias("gram")
        )
        .groupBy("gram")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(DIMENSIONS)
    doc_frequencies[doc_counts["gram"].to_numpy()] = doc_counts["count"].to_numpy()
    return (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)


def _spherical_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return up to `n_clusters` unit centroids, initialized from evenly spaced rows. Empty clusters are dropped."""
    centroids = vectors[
        np.unique(np.linspace(0, len(vectors) - 1, n_clusters).astype(int))
    ]
    for _ in range(_CLUSTERING_PASSES):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    return centroids


def _length_bucket(letter_counts: np.ndarray) -> np.ndarray:
    return np.log2(letter_counts.clip(1)).astype(int).clip(max=_LOG_LENGTHS[-1])


def _median_similarity_by_length(
    similarities: np.ndarray, letter_counts: np.ndarray
) -> np.ndarray:
    """Return the median similarity per length bucket, scaled by sqrt(length) below the shortest observed bucket."""
    buckets = _length_bucket(letter_counts)
    observed_buckets = np.unique(buckets)
    medians = np.interp(
        _LOG_LENGTHS,
        observed_buckets,
        [np.median(similarities[buckets == bucket]) for bucket in observed_buckets],
    )
    return medians * 2.0 ** (np.minimum(_LOG_LENGTHS - observed_buckets[0], 0) / 2)
