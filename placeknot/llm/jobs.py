"""The corpus operators as jobs over an input folder with documents.parquet, labels.parquet and benchmark.parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from placeknot.llm.decontamination import detect_contamination
from placeknot.llm.language import fit_language_model, identify_languages
from placeknot.llm.line_dedup import dedup_lines
from placeknot.llm.manifest import build_manifest, verify_documents
from placeknot.llm.near_duplicates import cluster_near_duplicates
from placeknot.llm.packing import pack_documents
from placeknot.llm.periodic_runs import collapse_runs, strongest_run
from placeknot.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from placeknot.llm.quality_rules import apply_quality_rules
from placeknot.llm.sampling import in_fold
from placeknot.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from placeknot.llm.token_files import read_token_files, write_token_files
from placeknot.llm.token_ledger import TokenLedger
from placeknot.llm.tokenizing import Tokenizer
from placeknot.llm.toxicity import fit_tagger, derive_spans_from_labels, tag_toxic_spans
from placeknot.operators.lineage import new_checkpoint_path
from placeknot.operators.parallel import ensure_min_parallelism
from placeknot.sources.inputs import input_version

# (number of folds, test fold index) per model. The test fold is held out from training to measure accuracy.
LANGUAGE_TEST_FOLD = (5, 0)
TOXICITY_TEST_FOLD = (5, 0)
QUALITY_TEST_FOLD = (3, 1)


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory with all of its columns."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the `lang` labels of the training folds."""
    documents = read_corpus_table(spark, input_dir)
    is_held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        _repartition_documents(documents),
        fit_language_model(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity and tag its toxic spans with a model fitted on the training folds."""
    documents = read_corpus_table(spark, input_dir)
    examples = derive_spans_from_labels(
        documents, _read_training_labels(spark, input_dir, "toxic", TOXICITY_TEST_FOLD)
    )
    return _select_predictions(
        tag_toxic_spans(_repartition_documents(documents), fit_tagger(examples)),
        TOXICITY_TEST_FOLD,
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list them as kind:start:end, with a digest of the pattern-based spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(ENTROPY_KIND),
    )


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against quality rules based on word statistics and compression ratio."""
    return apply_quality_rules(
        _repartition_documents(read_corpus_table(spark, input_dir))
    )


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and select the one to keep from each cluster."""
    return cluster_near_duplicates(
        _repartition_documents(read_corpus_table(spark, input_dir))
    )


def deduplicated_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(_repartition_documents(read_corpus_table(spark, input_dir)))


def token_totals(
    spark: SparkSession,
    input_dir: str,
    ledger_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Aggregate token counts by source and language, incrementally if given the ledger of a previous run."""
    ledger = TokenLedger(spark, ledger_dir or new_checkpoint_path(spark, "ledger"))
    tokenizer = Tokenizer(spark, tokenizer_path)
    batch_id = f"{tokenizer.version} {input_version(spark, input_dir, ['documents'])}"
    ledger.reconcile(
        batch_id, ensure_min_parallelism(read_corpus_table(spark, input_dir)), tokenizer
    )
    return ledger.totals()


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with altered numbers, units and names."""
    return detect_contamination(
        _repartition_documents(read_corpus_table(spark, input_dir)),
        read_corpus_table(spark, input_dir, "benchmark"),
    )


def train_quality_model(documents: DataFrame, input_dir: str) -> QualityModel:
    """Fit a quality model on `documents` using the labels in the input directory, excluding the test fold."""
    return fit_quality_model(
        documents,
        _read_training_labels(
            documents.sparkSession, input_dir, "quality", QUALITY_TEST_FOLD
        ),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality by the labels of its nearest neighbours."""
    documents = read_corpus_table(spark, input_dir)
    return _select_predictions(
        score_quality(
            _repartition_documents(documents), train_quality_model(documents, input_dir)
        ),
        QUALITY_TEST_FOLD,
    )


def packing_manifest(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's location and token id checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, input_dir), Tokenizer(spark, tokenizer_path)
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed chunks so that a data loader can verify them."""
    leading_columns = ["doc_id", "start", "length"]
    return chunks.select(
        *leading_columns,
        crc32("ids").alias("ids_crc32"),
        *chunks.drop(*leading_columns).columns,
    )


def collapsed_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the periodic runs in each document and collapse the repetitions in its text."""
    return collapse_runs(
        _repartition_documents(read_corpus_table(spark, input_dir))
    ).withColumn("strongest_run", strongest_run())


def token_file_checksums(
    spark: SparkSession,
    input_dir: str,
    files_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow files of fixed-length sequences, then read them back and checksum each document."""
    output_dir = files_dir or new_checkpoint_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, input_dir),
        Tokenizer(spark, tokenizer_path),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def dataset_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Merkle root of the corpus and an inclusion proof for each document."""
    return build_manifest(read_corpus_table(spark, input_dir))


def verified_documents(
    spark: SparkSession, input_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against a stored manifest, by default manifest.parquet in the input directory."""
    manifest = spark.read.parquet(manifest_dir or f"{input_dir}/manifest.parquet")
    results = verify_documents(read_corpus_table(spark, input_dir), manifest)
    return results.select("doc_id", "root", "folded_root", "verified")


def _repartition_documents(documents: DataFrame) -> DataFrame:
    return ensure_min_parallelism(documents.select("doc_id", "text"))


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_column: str, test_fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, input_dir, "labels")
    return labels.filter(~in_fold(*test_fold)).select(
        "doc_id", col(label_column).alias("label")
    )


def _select_predictions(scores: DataFrame, test_fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        in_fold(*test_fold).alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )
