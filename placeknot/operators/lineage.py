"""Checkpointing of intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession

_PASSES_PER_TABLE = 4


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="placeknot-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    current_dir = context.getCheckpointDir()
    if not current_dir or urlparse(checkpoint_dir).path not in current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/placeknot/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which is far smaller for pairs because they repeat the values of both sides."""
    path = new_checkpoint_path(rows.sparkSession, "columns")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def coalesce_checkpoint(
    materialized: DataFrame, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Coalesce a checkpoint based on its row count, regardless of how many partitions it was written with."""
    parallelism = materialized.sparkSession.sparkContext.defaultParallelism
    return materialized.coalesce(
        max(parallelism, materialized.coalesce(parallelism).count() // rows_per_task)
    )


def materialize_partitioned(
    rows: DataFrame, partition_expr: Column
) -> Callable[[int], DataFrame]:
    """Write `rows` partitioned by `partition_expr`, and return a function that reads a single partition."""
    path = new_checkpoint_path(rows.sparkSession, "parts")
    partitioned = rows.withColumn("part_no", partition_expr)
    partitioned.write.parquet(path, partitionBy=["part_no"])
    stored = rows.sparkSession.read.schema(partitioned.schema).parquet(path)
    return lambda part_no: stored.filter(stored["part_no"] == part_no).drop("part_no")


def materialize_pass(rows: DataFrame, pass_no: int) -> DataFrame:
    """Materialize the state of an iterative algorithm. `pass_no` starts at 1.

    A checkpoint inherits the size estimate of its plan, and every join multiplies estimates, so in a long loop the
    estimate itself would exhaust memory. Periodically writing to Parquet resets it to the actual size.
    """
    if pass_no % _PASSES_PER_TABLE:
        return materialize(rows)
    path = new_checkpoint_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
