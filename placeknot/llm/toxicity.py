"""Toxic span tagging and document scoring with a word-level conditional random field (CRF)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    desc,
    expr,
    inline,
    log,
    size,
    when,
    xxhash64,
)

from placeknot.llm.blocks import (
    Vocabulary,
    WordSpans,
    to_list_array,
    mix_hash,
    apply_text_udf,
    iter_slices,
    to_struct_array,
    compute_word_columns,
    hash_word_ngrams,
)
from placeknot.llm.crf import LinearChainCRF, fit_crf
from placeknot.llm.sampling import filter_binary_labels, bounded_sample, with_texts
from placeknot.llm.workers import configure_worker_path
from placeknot.operators.lineage import materialize

_STEM_LENGTH = 5
_WINDOW_WORDS = 12
# Prior variances of the word, stem, previous-word and next-word weights. Larger means weaker regularization.
_PRIOR_VARIANCES = (100.0, 10.0, 0.1, 0.1)
# Minimum ratio of a word's or stem's frequency in toxic documents to that in clean ones for it to count as toxic.
_MIN_LIFT = 20
_NEWTON_STEPS = 30
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


class Tokens(NamedTuple):
    """The words of a batch of `texts` texts: each word's text index (`owners`), offsets, hash and stem hash."""

    texts: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Tokens":
        def extract_columns(words: WordSpans) -> tuple[np.ndarray, ...]:
            stem_ends = np.minimum(words.ends, words.starts + _STEM_LENGTH)
            return (
                *words.offsets(),
                words.hashes,
                ~words.block.span_hashes(words.starts, stem_ends),
            )

        return cls(len(texts), *compute_word_columns(texts, extract_columns))


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained model: word and stem vocabularies, the CRF, and the weights for `_compute_pooling_features`."""

    words: Vocabulary
    stems: Vocabulary
    chain: LinearChainCRF
    pooling: tuple[float, ...] = (-20.0, 0.0, 0.0, 0.0)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each word's probability of being toxic, computed in chunks padded with all context that affects it."""
        marginals = np.empty(len(tokens.owners))
        margin = self.chain.reach() + 2
        for chunk in iter_slices(len(marginals)):
            padded = slice(max(chunk.start - margin, 0), chunk.stop + margin)
            continuation_mask = _continuation_mask(tokens.owners[padded])
            vocab_ids = self.words.numbers(tokens.hashes[padded]), self.stems.numbers(
                tokens.stems[padded]
            )
            padded_marginals, _ = self.chain.marginals(
                _build_feature_indices(*vocab_ids, continuation_mask), continuation_mask
            )
            marginals[chunk] = padded_marginals[
                chunk.start - padded.start : chunk.stop - padded.start
            ]
        return marginals


def tag_toxic_spans(documents: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return `doc_id`, `score` and the toxic `spans` of each full text. One row per input row, with no shuffle.

    A span is a run of words whose marginal probability of being toxic is at least 0.5. Offsets are in code points, end
    exclusive. The score is a logistic function of the sum and maximum of the marginals and of the text length, so one
    borderline word in a long text has little effect. Null texts and texts without words score 0. Duplicate rows and
    null ids are tagged like any other row, and other columns are ignored. Long texts are processed in chunks. Empty
    input yields empty output.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    tagged = apply_text_udf(
        lambda texts: _tag_texts(texts, broadcast_tagger.value),
        f"struct<score: double, spans: {_SPANS_SCHEMA}>",
    )
    return documents.select("doc_id", tagged.alias("tagged")).select(
        "doc_id", "tagged.*"
    )


def fit_tagger(
    examples: DataFrame, max_windows: int = 15_000, max_texts: int = 6_000
) -> ToxicityTagger:
    """Train a tagger on short word windows of `text` and its toxic `spans` (`start`, `end`; null means no spans).

    At most `max_windows` are collected to the driver: up to a third contain a toxic word and the rest do not, with
    priority for hard negatives that share a stem with a toxic word. The document score is then fitted on at most
    `max_texts` texts to predict whether a text has a span. If no word is toxic, the tagger predicts no spans.
    """

    def sample_windows(windows: DataFrame, limit: int) -> pa.Table:
        return (
            windows.orderBy(desc("look_alike"), xxhash64("words", "tags"))
            .limit(limit)
            .toArrow()
        )

    empty_vocab = Vocabulary(np.empty(0, np.uint64))
    has_toxic_word = array_contains("tags", True)
    toxic_windows = sample_windows(
        _extract_training_windows(
            examples.filter(size("spans") > 0), empty_vocab
        ).filter(has_toxic_word),
        max_windows // 3,
    )
    if not toxic_windows.num_rows:
        return ToxicityTagger(
            empty_vocab,
            empty_vocab,
            LinearChainCRF(np.zeros(len(_PRIOR_VARIANCES)), -math.inf, 0.0),
        )
    stem_vocab = Vocabulary(
        _flatten_column(toxic_windows, "stems")[_flatten_column(toxic_windows, "tags")]
    )
    windows = pa.concat_tables(
        [
            toxic_windows,
            sample_windows(
                _extract_training_windows(examples, stem_vocab).filter(~has_toxic_word),
                2 * max_windows // 3,
            ),
        ]
    )

    word_hashes, stem_hashes = (
        _flatten_column(windows, name).view(np.uint64) for name in ("words", "stems")
    )
    tags = _flatten_column(windows, "tags")
    continuation_mask = _continuation_mask(
        windows["tags"].combine_chunks().value_parent_indices()
    )
    is_informative = (
        tags
        | np.roll(tags, 1)
        | np.roll(tags, -1)
        | (stem_vocab.numbers(stem_hashes) > 0)
    )
    word_vocab = Vocabulary(word_hashes[is_informative])
    features = _build_feature_indices(
        word_vocab.numbers(word_hashes),
        stem_vocab.numbers(stem_hashes),
        continuation_mask,
    )
    variances = np.tile(_PRIOR_VARIANCES, len(word_vocab) + 1)
    variances[: len(_PRIOR_VARIANCES)] = 1e-6
    tagger = ToxicityTagger(
        word_vocab, stem_vocab, fit_crf(features, continuation_mask, tags, variances)
    )
    return replace(tagger, pooling=_fit_pooling(tagger, examples, max_texts))


def derive_spans_from_labels(
    documents: DataFrame, labels: DataFrame, texts_per_label: int = 3_000
) -> DataFrame:
    """Derive training examples for `fit_tagger` from document-level labels (`doc_id`, `label`: 1 toxic, 0 clean).

    Samples at most `texts_per_label` documents per label. Toxic documents get a span on every word that, or whose stem,
    is significantly and almost exclusively associated with the toxic label. The sample size bounds how many such terms
    are collected to the driver. Null ids, labels and texts do not contribute to training.
    """
    sampled_labels = bounded_sample(
        filter_binary_labels(labels, documents), texts_per_label, per="label"
    )
    # Keep one text per near-duplicate cluster, or copies of a toxic text would make all its rare words look toxic.
    clustered = with_texts(sampled_labels, documents).withColumn(
        "family", apply_text_udf(_compute_minhash_keys, "long")
    )
    sample = materialize(
        clustered.groupBy("family", "label").agg(F.min("text").alias("text"))
    )
    toxic_terms = _select_toxic_terms(sample)

    def find_spans(texts: list[bytes]) -> pa.Array:
        tokens = Tokens.of(texts)
        return _extract_spans(
            tokens,
            toxic_terms.numbers(tokens.hashes) + toxic_terms.numbers(tokens.stems) > 0,
        )

    return materialize(
        sample.select(
            "text",
            when(col("label") == 1, apply_text_udf(find_spans, _SPANS_SCHEMA)).alias(
                "spans"
            ),
        )
    )


def _fit_pooling(
    tagger: ToxicityTagger, examples: DataFrame, limit: int
) -> tuple[float, ...]:
    """Fit the pooling weights by logistic regression with weak L2 regularization, using Newton's method."""

    def featurize(texts: list[bytes]) -> pa.Array:
        tokens = Tokens.of(texts)
        return pa.array(
            list(_compute_pooling_features(tokens, tagger.marginals(tokens)))
        )

    is_toxic = expr("(size(spans) > 0) IS TRUE AS toxic")
    sample_key = xxhash64("text").alias("lot")
    featurized = examples.select(
        apply_text_udf(featurize, "array<double>").alias("summary"),
        is_toxic,
        sample_key,
    )
    sample = featurized.orderBy("lot", "toxic").limit(limit).toArrow()
    features = _flatten_column(sample, "summary").reshape(sample.num_rows, -1)
    labels = sample["toxic"].to_numpy()
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge @ weights
        )
    return tuple(weights)


def _select_toxic_terms(sample: DataFrame) -> Vocabulary:
    """Return the word and stem hashes that pass a likelihood-ratio test, counting each once per distinct context."""

    def extract_occurrences(texts: list[bytes]) -> pa.Array:
        tokens = Tokens.of(texts)
        continuation_mask = _continuation_mask(tokens.owners)
        contexts = mix_hash(np.roll(tokens.hashes, 1) * continuation_mask) + np.roll(
            tokens.hashes * continuation_mask, -1
        )
        fields = {"word": tokens.hashes, "stem": tokens.stems, "context": contexts}
        return to_list_array(
            to_struct_array(**{k: v.view(np.int64) for k, v in fields.items()}),
            tokens.owners,
            len(texts),
        )

    occurrences = apply_text_udf(
        extract_occurrences, "array<struct<word: long, stem: long, context: long>>"
    )
    counts = materialize(
        sample.select("family", "label", inline(occurrences))
        .groupBy("word", "stem", "context", "label")
        .agg(expr("min(IF(label = 1, family, NULL)) AS family"))
        .selectExpr("label", "family", "explode(array(word, stem)) AS cue")
        .groupBy("cue")
        .agg(
            *map(
                expr,
                (
                    "sum(label) AS toxic",
                    "sum(1 - label) AS clean",
                    "min(family) < max(family) AS spread",
                ),
            )
        )
    )
    total_toxic, total_clean, num_candidates = counts.agg(
        F.sum("toxic"), F.sum("clean"), count_if("spread")
    ).first()
    if not (total_toxic and total_clean and num_candidates):
        return Vocabulary(np.empty(0, np.uint64))
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        n * log((n + 1e-9) / (toxic + clean) / p)
        for n, p in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    meets_min_lift = toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    toxic_terms = counts.filter(
        col("spread")
        & meets_min_lift
        & (log_likelihood_ratio >= math.log(num_candidates) + 2)
    )
    return Vocabulary(toxic_terms.select("cue").toArrow()["cue"].to_numpy())


def _compute_minhash_keys(texts: list[bytes]) -> pa.Array:
    """Return each text's MinHash over 5-word shingles, which near-duplicates usually share."""
    tokens = Tokens.of(texts)
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(text_hashes, tokens.owners, tokens.hashes)
    shingle_starts, shingles = hash_word_ngrams(tokens.owners, tokens.hashes, 5)
    minhashes = (text_hashes >> np.uint64(2)).view(np.int64) | 1 << 62
    np.minimum.at(
        minhashes,
        tokens.owners[shingle_starts],
        (shingles >> np.uint64(2)).view(np.int64),
    )
    return pa.array(minhashes)


def _extract_training_windows(
    examples: DataFrame, toxic_stems: Vocabulary
) -> DataFrame:
    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text, spans in (
            row for batch in batches for row in zip(batch["text"], batch["spans"])
        ):
            tokens = Tokens.of([(text.as_py() or "").encode()])
            if not len(tokens.hashes):
                continue
            span_mask = np.zeros(tokens.ends[-1], bool)
            for span in spans.as_py() or ():
                span_mask[span["start"] : span["end"]] = True
            stems = tokens.stems
            window_starts = np.arange(0, len(tokens.hashes), _WINDOW_WORDS)
            offsets = np.append(window_starts, len(stems)).astype(np.int32)
            columns = (
                tokens.hashes.view(np.int64),
                stems.view(np.int64),
                span_mask[tokens.starts],
            )
            has_toxic_stem = np.logical_or.reduceat(
                toxic_stems.numbers(stems) > 0, window_starts
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            yield pa.record_batch(
                [*list_arrays, has_toxic_stem], ["words", "stems", "tags", "look_alike"]
            )

    configure_worker_path()
    schema = (
        "words array<long>, stems array<long>, tags array<boolean>, look_alike boolean"
    )
    return examples.select("text", "spans").mapInArrow(split_into_windows, schema)


def _tag_texts(texts: list[bytes], tagger: ToxicityTagger) -> pa.Array:
    tokens = Tokens.of(texts)
    marginals = tagger.marginals(tokens)
    features = _compute_pooling_features(tokens, marginals)
    scores = _sigmoid((features * tagger.pooling).sum(axis=1)) * (features[:, -1] > 0)
    return to_struct_array(score=scores, spans=_extract_spans(tokens, marginals >= 0.5))


def _compute_pooling_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, log1p(expected toxic word count) and log1p(word count)."""
    num_texts = tokens.texts
    max_marginals = np.zeros(num_texts)
    np.maximum.at(max_marginals, tokens.owners, marginals)
    expected_toxic = np.bincount(tokens.owners, marginals, num_texts)
    lengths = np.bincount(tokens.owners, minlength=num_texts)
    return np.column_stack(
        [np.ones(num_texts), max_marginals, np.log1p(expected_toxic), np.log1p(lengths)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_feature_indices(
    word_ids: np.ndarray, stem_ids: np.ndarray, continuation_mask: np.ndarray
) -> np.ndarray:
    """Return the weight indices of each token's word, stem, previous word and next word, one row per feature type."""
    vocab_ids = np.stack(
        [
            word_ids,
            stem_ids,
            np.roll(word_ids, 1) * continuation_mask,
            np.roll(word_ids * continuation_mask, -1),
        ]
    )
    return vocab_ids * len(vocab_ids) + np.arange(len(vocab_ids))[:, None]


def _continuation_mask(sequence_ids: np.ndarray) -> np.ndarray:
    return np.diff(sequence_ids, prepend=-1) == 0


def _extract_spans(tokens: Tokens, is_toxic: np.ndarray) -> pa.Array:
    """Return the start and end offsets of each run of toxic words, grouped by text."""
    continues_span = is_toxic & np.roll(is_toxic, 1) & _continuation_mask(tokens.owners)
    first_indices = np.flatnonzero(is_toxic & ~continues_span)
    last_indices = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = to_struct_array(
        start=tokens.starts[first_indices].astype(np.int64),
        end=tokens.ends[last_indices].astype(np.int64),
    )
    return to_list_array(spans, tokens.owners[first_indices], tokens.texts)


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
