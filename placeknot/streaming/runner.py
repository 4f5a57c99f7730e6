"""Write streaming queries to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from placeknot.sources.keyed_table import KeyedTable
from placeknot.sources.outputs import Outputs


def run_until_drained(
    outputs: Outputs,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch's new or updated rows to `write_batch` until all available input is processed.

    On restart, Spark replays an uncommitted batch with the same ID, so `write_batch` must overwrite its earlier output.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", outputs.path(f"checkpoints/{name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    outputs: Outputs, name: str, stream: DataFrame, key: list[str]
) -> DataFrame:
    """Upsert all available rows of a stream into the keyed table `name` and return that table."""
    table = KeyedTable(outputs, name, stream.schema.toNullable().toDDL(), key)
    run_until_drained(outputs, name, stream, table.upsert)
    return table.read()
