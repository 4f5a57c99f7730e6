"""Writers for a job's output directory, which has one subdirectory per table, export or report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from placeknot.operators.lineage import new_checkpoint_path
from placeknot.sources.files import CSV_OPTIONS, exists

log = logging.getLogger(__name__)

# An explicit line separator keeps the reader from normalizing line breaks inside values.
_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Outputs:
    """Writer for named outputs. Writing to an existing name overwrites it."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Outputs":
        """Create a writer for `output_dir`, defaulting to a new directory on the cluster's shared storage."""
        base_dir = output_dir or new_checkpoint_path(spark, "output")
        log.info("Writing to %s", base_dir)
        return cls(spark, base_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the last write to `name` finished, based on its _SUCCESS marker."""
        return exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write `df` as a Parquet table and read it back. `options` are passed to the DataFrameWriter."""
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **options
        )
        writer.parquet(self.path(name), partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as UTF-8 CSV with a header and read it back."""
        df.write.mode("overwrite").options(**_EXPORT_OPTIONS).csv(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .options(**_EXPORT_OPTIONS)
            .csv(self.path(name))
        )

    def markdown(
        self,
        name: str,
        title: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
    ) -> None:
        """Write `df` as a Markdown table, sorted by `order_by` (all columns by default).

        The sort is distributed, so a large report spans several part files. Concatenate them in filename order.
        """
        header_lines = [
            f"# {title}",
            "",
            "|".join(df.columns) + "|",
            "---|" * len(df.columns),
        ]
        header = self.spark.range(1, numPartitions=1).select(
            posexplode(lit(header_lines)).alias("_section", "_line")
        )
        cells_sql = ", ".join(map(_markdown_cell, df.columns))
        body = df.selectExpr(
            "*",
            f"{len(header_lines)} AS _section",
            f"concat_ws('|', {cells_sql}, '') AS _line",
        )
        document = body.unionByName(header, allowMissingColumns=True).orderBy(
            "_section", *(order_by or df.columns)
        )
        document.select("_line").write.mode("overwrite").text(self.path(name))


def _markdown_cell(column: str) -> str:
    """Return a SQL expression that casts `column` to a string and escapes it for a Markdown table cell."""
    escaped = rf"regexp_replace(CAST(`{column}` AS STRING), r'[\\|]', r'\\$0')"
    return rf"coalesce(regexp_replace({escaped}, r'\R', '<br>'), 'NULL')"
