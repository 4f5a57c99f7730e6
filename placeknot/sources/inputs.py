"""Readers for the input directory, where each table is a file or directory named NAME.parquet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from placeknot.operators.parallel import run_concurrently
from placeknot.sources.files import CSV_OPTIONS, exists, fingerprint
from placeknot.sources.schemas import SCHEMAS


class InputError(ValueError):
    """Raised when an input is missing or does not match its schema."""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _require_path(spark, f"{input_dir}/{name}.parquet")
    )


def _require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise InputError(f"{path} is absent")
    return path


def input_version(spark: SparkSession, input_dir: str, names: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever any of the named tables changes."""
    paths = (
        f"{input_dir}/{name}.{extension}"
        for name in names
        for extension in ("parquet", "csv")
    )
    return fingerprint(spark, [path for path in paths if exists(spark, path)])


def read_validated(
    spark: SparkSession,
    name: str,
    paths: Sequence[str],
    extra_columns: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet inputs after validating that each path exists and matches the schema of the table `name`.

    Without validation, Spark would fill missing columns with nulls. If `extra_columns` is given, any undeclared
    column not listed in it is rejected.
    """
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[name])
    }

    def validate_schema(path: str) -> None:
        actual = set(
            spark.read.options(**options).parquet(_require_path(spark, path)).dtypes
        )
        unexpected = {
            field
            for field in actual - expected
            if extra_columns is not None and field[0] not in extra_columns
        }
        if mismatched := (expected - actual) | unexpected:
            columns = ", ".join(sorted({column for column, _ in mismatched}))
            raise InputError(f"{path} differs from the schema of {name} in: {columns}")

    run_concurrently(spark, *(partial(validate_schema, path) for path in paths))
    return spark.read.options(**options).schema(SCHEMAS[name]).parquet(*paths)


def read_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """The gazetteer, from places.parquet or else places.csv. Fails if a column is missing."""
    parquet_path = f"{input_dir}/places.parquet"
    csv_path = f"{input_dir}/places.csv"
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        return spark.read.schema(SCHEMAS["places"]).options(**CSV_OPTIONS).csv(csv_path)
    return read_validated(spark, "places", [parquet_path])


def flagged_countries(spark: SparkSession, input_dir: str, flag: str) -> DataFrame:
    """Return the `country` names that have the given flag in country_flags."""
    return (
        read_table(spark, input_dir, "country_flags")
        .filter(col("flag") == flag)
        .select("country")
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    _require_path(spark, f"{input_dir}/{name}.parquet")
    reader = _stream_session(spark).readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")


def _stream_session(spark: SparkSession) -> SparkSession:
    """In local mode, cap shuffle partitions at the core count in a session copy. Cluster sessions are returned as is.

    Each partition commits its own state stores on every micro-batch, and AQE cannot coalesce these partitions.
    """
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if (
        not sc.master.startswith("local")
        or int(spark.conf.get(partitions_key)) <= sc.defaultParallelism
    ):
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(partitions_key, sc.defaultParallelism)
    return session
