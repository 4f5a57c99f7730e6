"""Deterministic fold assignment and size-limited training samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, crc32, lit, pmod, xxhash64

from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import materialize

_HASH_BUCKETS = 1 << 53


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample up to `limit` rows of a narrow DataFrame by `doc_id` hash, stratified by the `per` column if given.

    Each stratum is downsampled to about twice the limit before shuffling, so no task receives more than that.
    Duplicate rows count once.
    """
    columns = df.columns
    oversample_size = 2 * limit + 32
    hash_fraction = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    approx_count = approx_count_distinct("doc_id").alias("size")
    if per is None:
        candidates_df = df.filter(
            hash_fraction * df.agg(approx_count).first()[0] <= oversample_size
        ).distinct()
        return materialize(candidates_df.orderBy(hash_fraction, *columns).limit(limit))
    with_counts_df = make_id_joiner(
        materialize(df.groupBy(per).agg(approx_count)), per
    )(df)
    candidates_df = with_counts_df.filter(
        hash_fraction * col("size") <= oversample_size
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(per).orderBy(hash_fraction, *columns)
    )
    return materialize(
        candidates_df.withColumn("draw", row_number)
        .filter(col("draw") <= limit)
        .select(*columns)
    )


def with_texts(sample_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join `text` onto a bounded sample of `doc_id` and `label`, taking the minimum if an id has several texts."""
    joined_df = make_id_joiner(sample_df, "doc_id")(documents.select("doc_id", "text"))
    return joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def filter_binary_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the rows of `labels` (`doc_id`, `label`) whose label is 0 or 1 and whose id exists in `documents`."""
    valid_df = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    return valid_df.join(documents.select("doc_id"), "doc_id", "left_semi")
