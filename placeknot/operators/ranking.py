"""Top-k selection per group and key uniqueness validation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number

Order = Sequence[Column | str]


class DuplicateKeyError(ValueError):
    """Raised when a table contains duplicate values for a unique key."""


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_column`.

    For k up to 1000 Spark also applies the limit before the shuffle, so a skewed group shuffles only k rows per input
    partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"{rank_column} <= {k}")


def first_row(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1, "_rank").drop("_rank")


def require_unique(tables: Mapping[str, DataFrame], *key_columns: str) -> None:
    """Raise DuplicateKeyError if any table has multiple rows with the same values in `key_columns`."""
    keys = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("table"), *key_columns)
            for name, df in tables.items()
        ),
    )
    duplicate = keys.groupBy("table", *key_columns).count().filter("count > 1").first()
    if duplicate:
        values = " with ".join(
            f"{column} {duplicate[column]}" for column in key_columns
        )
        raise DuplicateKeyError(
            f"{duplicate['table']} holds {values} {duplicate['count']} times"
        )
