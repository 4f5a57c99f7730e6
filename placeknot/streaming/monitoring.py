"""Streaming jobs that monitor the workers of a running search using their request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from placeknot.sources.inputs import stream_table
from placeknot.sources.outputs import Outputs
from placeknot.streaming.runner import upsert_stream

REQUEST_TIMEOUT_S = 2000


def stream_shard_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the `shard_progress` table of request, failure, retry and latency metrics per worker and UTC hour."""
    hourly_metrics = (
        _read_request_stream(spark, input_dir, files_per_batch)
        .groupBy("shard", window("sent_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(NOT http_status <=> 200) AS n_failed"),
            expr("sum(retries) AS n_retries"),
            expr("sum(runtime_s) AS total_runtime_s"),
            expr("max(runtime_s) AS max_runtime_s"),
        )
    )
    return upsert_stream(
        Outputs.at(spark, output_dir),
        "shard_progress",
        hourly_metrics,
        ["shard", "hour_start"],
    )


def stream_worker_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each worker's requests; an inactivity gap longer than the request timeout ends a session.

    A session window would shuffle all of a worker's requests to one task. Instead, the stream maintains the
    `worker_activity` table, with one row per worker and tumbling window as long as the timeout. A session gap cannot
    fit inside one window, so sessions can be derived from these rows alone, about 43 per worker per day.
    """
    activity = (
        _read_request_stream(spark, input_dir, files_per_batch)
        .groupBy(
            "shard",
            window("sent_at", f"{REQUEST_TIMEOUT_S} seconds")["start"].alias("slot"),
        )
        .agg(
            expr("min(sent_at) AS first_at"),
            expr("max(sent_at) AS last_at"),
            expr("count(*) AS n"),
        )
    )
    stored_activity = upsert_stream(
        Outputs.at(spark, output_dir), "worker_activity", activity, ["shard", "slot"]
    )
    over_clause = "OVER (PARTITION BY shard ORDER BY slot)"
    return (
        stored_activity.selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros(lag(last_at) {over_clause}) AS silence_us",
        )
        .selectExpr(
            "*",
            f"count_if(silence_us > {REQUEST_TIMEOUT_S * 1_000_000}) {over_clause} AS session_no",
        )
        .groupBy("shard", "session_no")
        .agg(
            expr("min(first_at) AS started_at"),
            expr("max(last_at) AS ended_at"),
            expr("sum(n) AS n_requests"),
        )
        .drop("session_no")
    )


def _read_request_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    replies = stream_table(spark, input_dir, "service_replies", files_per_batch)
    return replies.drop("body").dropDuplicates(["request_id"])
