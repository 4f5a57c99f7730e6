"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the input directory. All but the last preserve the
document schema. Every stage processes texts without truncation, breaks ties by the smaller id, and returns an empty
result for empty input.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from placeknot.llm.decontamination import drop_contaminated_documents
from placeknot.llm.jobs import train_quality_model, read_corpus_table, with_checksums
from placeknot.llm.line_dedup import drop_duplicate_lines, get_original_texts
from placeknot.llm.near_duplicates import drop_near_duplicates
from placeknot.llm.packing import pack_documents
from placeknot.llm.quality_classifier import keep_good_documents
from placeknot.llm.tokenizing import Tokenizer
from placeknot.sources.inputs import input_version
from placeknot.sources.outputs import Outputs


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, and those classified as low quality by their labelled neighbours."""
    return keep_good_documents(docs, train_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that become blank, and update `n_chars`.

    Texts that are already null or blank pass through unchanged.
    """
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows that share an id are kept or dropped together. Line deduplication removes exactly the content that a duplicate
    shares with its original, so documents that lost lines are also compared on their raw input text.
    """
    return drop_near_duplicates(
        docs, earlier_texts=get_original_texts(docs, read_corpus_table(spark, sf_dir))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, ignoring weak matches. Null and empty texts never match."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences, one row per segment. Duplicate rows are packed once."""
    return with_checksums(pack_documents(docs, Tokenizer(spark)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents. Each stage's output is written under the stage name and read back.

    A rerun with the same output directory skips completed stages, unless an input file or the tokenizer has changed.
    Code changes are not detected, so use a new directory after modifying a stage.
    """
    outputs = Outputs.at(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    input_versions = (
        input_version(spark, sf_dir, ["documents", "labels", "benchmark"]),
        Tokenizer(spark).version,
    )
    digest = hashlib.sha256(repr(input_versions).encode()).hexdigest()
    for name, stage in STAGES:
        # The completion marker is stored inside the stage's table, so overwriting the table also removes the marker.
        completion_marker = f"{name}/_made_from_{digest}"
        if not outputs.is_complete(completion_marker):
            outputs.table(name, stage(spark, docs, sf_dir))
            spark.range(0).write.parquet(outputs.path(completion_marker))
        docs = spark.read.parquet(outputs.path(name))
    return docs
