"""Quality rules based on word statistics and length-dependent compression ratio bands."""

import io
import itertools
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from placeknot.llm.blocks import WHITESPACE_PATTERN, apply_text_udf, pieces
from placeknot.operators.lineage import materialize

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", n_bytes long, ratio double, chunk_ratios array<double>"
)
_ZSTANDARD_LEVEL = 3
# UTF-8 uses 1 to 4 bytes per character depending on the script, which affects the compression ratio.
_CHAR_BYTES_SQL = (
    "INT(round(octet_length(text) / greatest(length(text), 1))) AS char_bytes"
)
_BUCKETS_PER_OCTAVE = 2
# Lower bounds on the interquartile range (IQR), so that near-duplicates cannot collapse a band. The second is divided
# by the square root of the length, since short texts vary more, and the third by the number of texts in the bucket.
_MIN_SPREAD = 0.01
_CHANCE_SPREAD = 0.6
_PRIOR_SPREAD = 0.2

CompressionBands = tuple[tuple[float, float, float], ...]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    `bands` lists the minimum and maximum compression ratio (compressed / original size) of prose, by ascending length
    in bytes. Bounds are interpolated on a log scale between lengths and held constant outside the listed range.

    These outer bounds suit any prose and are tightened by fitting to a corpus. Distinct texts that pass the base rules
    are bucketed by length and bytes per character, and each band extends `fence` interquartile ranges beyond the
    quartiles of its bucket's ratios. Bands tighten gradually as buckets grow. Fitting assumes most texts are prose.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    bands: CompressionBands = (
        (128, 0.45, 1.10),
        (256, 0.38, 0.92),
        (1_024, 0.26, 0.75),
        (4_096, 0.19, 0.68),
        (16_384, 0.14, 0.62),
        (65_536, 0.11, 0.58),
    )
    fence: float = 3.0


def fit_compression_bands(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> dict[int, CompressionBands]:
    """Fit bands to a corpus, keyed by bytes per character, for reuse on other batches with `apply_quality_rules`."""
    return _fit_bands_from_metrics(_compute_metrics(documents, rules), rules)


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    fitted: dict[int, CompressionBands] | None = None,
) -> DataFrame:
    """Compute quality metrics on each full text and flag whether to keep it. One row per input row; no text is shuffled.

    Words are split on ASCII whitespace. The result contains `doc_id`, `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in a repeated trigram),
    `base_failed` (too few words or too many repeated words), `kept`, the rejection `reason`, the zstandard `ratio` of
    the full text and `odd_chunk_share`, the fraction of fixed-size chunks outside their band. The chunk check detects
    blobs or repetition that the surrounding prose would mask. Bands are fitted to `documents` unless `fitted` is
    provided, in which case each result depends only on its own text.

    Null text is treated as empty: all counts are 0, the ratio is null and the row is rejected. Duplicate rows and null
    ids are processed like any other row, and other columns are ignored. Long texts are processed in chunks. Empty
    input returns an empty result.
    """
    metrics_df = _compute_metrics(documents, rules)
    fitted = _fit_bands_from_metrics(metrics_df, rules) if fitted is None else fitted
    too_short = col("too_short")
    too_repeated = col("too_repeated")
    lengths = {"band": col("n_bytes"), "chunk_band": lit(rules.chunk_bytes)}
    metrics_df = metrics_df.withColumns(
        {
            name: _intersect_ratio_bounds(length, fitted, rules)
            for name, length in lengths.items()
        }
    )
    min_ratio = col("band.lowest")
    max_ratio = col("band.highest")
    chunk_band = col("chunk_band")
    outlier_chunks = F.filter(
        "chunk_ratios",
        lambda ratio: ~ratio.between(chunk_band["lowest"], chunk_band["highest"]),
    )
    outlier_share = F.size(outlier_chunks) / greatest(F.size("chunk_ratios"), lit(1))
    reason = (
        when(too_short, "too_short")
        .when(too_repeated, "repeated_words")
        .when(col("ratio") < min_ratio, "repetitive")
        .when(col("ratio") > max_ratio, "incompressible")
        .when(outlier_share > rules.max_odd_chunk_share, "odd_chunks")
    )
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        (too_short | too_repeated).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "ratio",
        outlier_share.alias("odd_chunk_share"),
    )


def _compute_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    schema = StructType.fromDDL(_METRICS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def compute_batch_metrics(texts: list[bytes]) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=_ZSTANDARD_LEVEL)
        rows = [
            (
                *_compute_word_statistics(text),
                *_compute_compression_ratios(text, compressor, rules.chunk_bytes),
            )
            for text in texts
        ]
        return pa.array(rows, arrow_type)

    metadata_columns = (
        "doc_id",
        xxhash64("text").alias("version"),
        expr(_CHAR_BYTES_SQL),
    )
    metrics_df = documents.select(
        *metadata_columns,
        apply_text_udf(compute_batch_metrics, schema.simpleString()).alias("m"),
    )
    return materialize(
        metrics_df.select("doc_id", "version", "char_bytes", "m.*")
    ).withColumns(
        {
            "too_short": col("n_words") < rules.min_words,
            "too_repeated": 100 * col("n_repeat_words")
            > rules.max_repeat_percent * col("n_words"),
        }
    )


def _fit_bands_from_metrics(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[int, CompressionBands]:
    """Fit bands per `char_bytes` from the quartiles of distinct texts. Ratios are rounded to limit aggregation state."""
    length_bucket_sql = f"BIGINT(pow(2, round(log2(n_bytes) * {_BUCKETS_PER_OCTAVE}) / {_BUCKETS_PER_OCTAVE})) AS length"
    valid_df = metrics_df.where("n_bytes > 0 AND NOT too_short AND NOT too_repeated")
    ratios_df = valid_df.selectExpr(
        "version", "char_bytes", length_bucket_sql, "round(ratio, 3) AS ratio"
    )
    aggregations = expr("percentile(ratio, array(0.25, 0.75)) AS quartiles"), expr(
        "count(*) AS n"
    )
    bucket_stats_df = (
        ratios_df.distinct().groupBy("char_bytes", "length").agg(*aggregations)
    )
    bands_by_char_bytes = defaultdict(list)
    for char_bytes, n_bytes, (q1, q3), n in sorted(bucket_stats_df.collect()):
        margin = rules.fence * max(
            q3 - q1, _MIN_SPREAD, _CHANCE_SPREAD / math.sqrt(n_bytes), _PRIOR_SPREAD / n
        )
        bands_by_char_bytes[char_bytes].append((n_bytes, q1 - margin, q3 + margin))

    def extend_bands(bands: list[tuple[int, float, float]]) -> CompressionBands:
        """Relax the upper bound for shorter texts and the lower bound for longer ones, as ratios fall with length."""
        (min_length, low, _), (max_length, _, high) = bands[0], bands[-1]
        return (
            (min_length / 4, low, rules.bands[0][2]),
            *bands,
            (max_length * 16, rules.bands[-1][1], high),
        )

    return {
        char_bytes: extend_bands(bands)
        for char_bytes, bands in bands_by_char_bytes.items()
    }


def _intersect_ratio_bounds(
    n_bytes: Column, fitted: dict[int, CompressionBands], rules: QualityRules
) -> Column:
    """Intersect the configured and fitted ratio bounds at a given length, as a struct of `lowest` and `highest`."""
    min_ratio, max_ratio = _band(n_bytes, rules.bands)
    for char_bytes, bands in fitted.items():
        fitted_min, fitted_max = (
            when(col("char_bytes") == char_bytes, bound)
            for bound in _band(n_bytes, bands)
        )
        min_ratio = greatest(min_ratio, fitted_min)
        max_ratio = least(max_ratio, fitted_max)
    return struct(min_ratio.alias("lowest"), max_ratio.alias("highest"))


def _band(n_bytes: Column, bands: CompressionBands) -> tuple[Column, Column]:
    """Interpolate the minimum and maximum allowed ratio at a given length."""
    min_ratio, max_ratio = (
        when(n_bytes <= bands[0][0], bound) for bound in bands[0][1:]
    )
    for (start, low, high), (end, next_low, next_high) in zip(bands, bands[1:]):
        weight = log(end / start, n_bytes / start)
        min_ratio = min_ratio.when(n_bytes <= end, low + weight * (next_low - low))
        max_ratio = max_ratio.when(n_bytes <= end, high + weight * (next_high - high))
    return min_ratio.otherwise(bands[-1][1]), max_ratio.otherwise(bands[-1][2])


def _compute_word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    word_to_id = defaultdict(itertools.count().__next__)
    words = itertools.chain.from_iterable(
        map(bytes.split, pieces(text, WHITESPACE_PATTERN))
    )
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int32)
    word_to_id.clear()
    return (
        len(word_ids),
        len(text.translate(None, _IGNORED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        _count_duplicate_lines(text),
        _count_repeated_words(word_ids),
    )


def _count_duplicate_lines(text: bytes) -> int:
    line_counts = Counter(
        line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    return line_counts.total() - len(line_counts)


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words that belong to a trigram occurring more than once."""
    trigrams = word_ids[:-2], word_ids[1:-1], word_ids[2:]
    order = np.lexsort(trigrams)
    is_duplicate = np.logical_and.reduce(
        [
            sorted_ids[1:] == sorted_ids[:-1]
            for sorted_ids in (column[order] for column in trigrams)
        ]
    )
    is_repeat_start = np.zeros(len(word_ids) + 2, bool)
    is_repeat_start[2:][order[1:][is_duplicate]] = is_repeat_start[2:][
        order[:-1][is_duplicate]
    ] = True
    return np.count_nonzero(
        is_repeat_start[2:] | is_repeat_start[1:-1] | is_repeat_start[:-2]
    )


def _compute_compression_ratios(
    text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple[int, float | None, list[float]]:
    """Return the size, overall ratio and chunk ratios. The last chunk overlaps the previous one to keep sizes equal."""
    size = len(text)
    starts = (
        [min(start, size - chunk_bytes) for start in range(0, size, chunk_bytes)]
        if size > chunk_bytes
        else []
    )
    overall_ratio = len(compressor.compress(text)) / size if size else None
    return (
        size,
        overall_ratio,
        [
            len(compressor.compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ],
    )
