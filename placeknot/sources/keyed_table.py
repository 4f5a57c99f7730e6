"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from placeknot.operators.joins import make_id_joiner
from placeknot.operators.ranking import first_row
from placeknot.sources.files import exists, list_subfolders
from placeknot.sources.outputs import Outputs

_MERGE_FACTOR = 4
_MAX_PUSHED_KEYS = 1_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as numbered batches of changed rows. Reads return the highest `version` per key.

    Compaction is tiered: every 4th batch merges the previous 3, every 16th the previous 15, and so on. This keeps
    both read and write amplification logarithmic in the number of batches. Rewriting a batch number overwrites that
    batch, so an interrupted job can safely retry it.
    """

    outputs: Outputs
    name: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ("batch_no",)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Write `df` as one batch, sorted by key to enable data skipping. Its keys must be unique."""
        if batches_to_compact := [
            n
            for n in self.live_batches(batch_no)
            if n > batch_no - _batch_span(batch_no)
        ]:
            df = self._newest(
                self._open(batches_to_compact).unionByName(
                    df.withColumn("batch_no", lit(batch_no))
                )
            )
        df.sortWithinPartitions(*self.key).write.mode("overwrite").parquet(
            self.outputs.path(self._batch(batch_no))
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered to `keys`.

        `keys` must be a materialized, single-column DataFrame of distinct values. Small key sets are pushed down to
        the scan as a filter.
        """
        df = self._open(self.live_batches())
        if keys is not None:
            (column,), values = keys.columns, [
                value for (value,) in keys.take(_MAX_PUSHED_KEYS + 1)
            ]
            can_push_down = len(values) <= _MAX_PUSHED_KEYS
            df = (
                df.filter(col(column).isin(values))
                if can_push_down
                else make_id_joiner(keys, column, "left_semi")(df)
            )
        return self._newest(df)

    def live_batches(self, before: float = float("inf")) -> list[int]:
        """Return the numbers of the committed batches that have not been compacted into a later batch."""
        spark = self.outputs.spark
        path = self.outputs.path(self.name)
        live_batch_nos = []
        batch_dirs = list_subfolders(spark, path) if exists(spark, path) else []
        for batch_no in sorted(
            (int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs),
            reverse=True,
        ):
            if batch_no < before and self.outputs.is_complete(self._batch(batch_no)):
                live_batch_nos.append(batch_no)
                before = batch_no + 1 - _batch_span(batch_no)
        return live_batch_nos

    def _batch(self, batch_no: int) -> str:
        return f"{self.name}/batch_no={batch_no}"

    def _open(self, batch_nos: Sequence[int]) -> DataFrame:
        reader = self.outputs.spark.read.schema(f"{self.schema}, batch_no BIGINT")
        paths = [self.outputs.path(self._batch(batch_no)) for batch_no in batch_nos]
        return (
            reader.option("basePath", self.outputs.path(self.name)).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_row(df, self.key, [desc(column) for column in self.version]).drop(
            "batch_no"
        )


def _batch_span(batch_no: int) -> int:
    """Return the number of batches compacted into `batch_no`, including itself."""
    span = 1
    while (batch_no + 1) % (span * _MERGE_FACTOR) == 0:
        span *= _MERGE_FACTOR
    return span
