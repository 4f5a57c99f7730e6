"""Helpers for inspecting Spark query plans and temporarily overriding Spark configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan, including changes made by adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the query plan whose input includes the given column."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))
