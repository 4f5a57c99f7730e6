"""Summary statistics for tuning thresholds, radii and rules. Each uses bounded state regardless of input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_union_agg,
)

from placeknot.functions.text import or_empty
from placeknot.graph.model import Graph
from placeknot.matching.audit import compute_link_distances
from placeknot.matching.deliveries import read_matches
from placeknot.sources.inputs import read_places, read_table

PERCENTILES = (50, 90, 99)

_QUANTILE_ACCURACY = 1_000
_SKETCH_SIZE_LOG2 = 14
_CLAIM_BUCKETS = 16_384


def score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the score distribution of each search step, for tuning the thresholds."""
    return _quantiles(read_matches(spark, input_dir), "step", "score")


def link_distance_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per-country quantiles of the distance from places to their linked entities, for tuning search radii."""
    distances = compute_link_distances(
        read_places(spark, input_dir), Graph.read(spark, input_dir).points(), "country"
    )
    return _quantiles(distances.fillna({"country": ""}), "country", "distance_km")


def _quantiles(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Return each group's row count and PERCENTILES, which are observed values with a rank error of at most 0.1%."""
    quantiles = percentile_approx(
        value_column,
        [percentile / 100 for percentile in PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    summary = df.groupBy(group_column).agg(
        expr("count(*) AS n"), quantiles.alias("quantiles")
    )
    return summary.selectExpr(
        group_column,
        "n",
        *(f"quantiles[{i}] AS p{pct}" for i, pct in enumerate(PERCENTILES)),
    )


def distinct_candidate_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct feature and entity counts in the workers' match shards, per country and overall.

    Theta sketches are exact up to 16,384 values and accurate to about 1% beyond that. The per-country sketches are
    merged to get the overall counts. Row order and duplicate rows do not affect the estimates.
    """
    columns_by_metric = {"n_features": "fid", "n_entities": "entity"}
    country_sketches = (
        read_table(spark, input_dir, "match_shards")
        .groupBy(or_empty("country"))
        .agg(
            expr("count(*) AS n_rows"),
            *(
                theta_sketch_agg(column, _SKETCH_SIZE_LOG2).alias(column)
                for column in columns_by_metric.values()
            ),
        )
    )
    overall_sketches = country_sketches.agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(
            theta_union_agg(column, _SKETCH_SIZE_LOG2).alias(column)
            for column in columns_by_metric.values()
        ),
    )
    estimates = [
        "n_rows",
        *(
            f"theta_sketch_estimate({column}) AS {name}"
            for name, column in columns_by_metric.items()
        ),
    ]
    per_country = country_sketches.selectExpr(
        "'country' AS scope", "country", *estimates
    )
    return per_country.union(overall_sketches.selectExpr("'all'", "''", *estimates))


def frequent_claims(
    spark: SparkSession, input_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters among the claim values, such as classes and countries, that make searches expensive.

    The first pass counts claims in a fixed number of hash buckets. A value can only reach the threshold if its bucket
    does, so the second pass only counts and shuffles the values in those few buckets. The counts are exact.
    """
    bucket = expr(f"pmod(xxhash64(prop, obj), {_CLAIM_BUCKETS})")
    claims = Graph.read(spark, input_dir).statements()
    bucket_sizes = dict(claims.groupBy(bucket).count().collect())
    # A tolerance of half a row keeps floating-point error from dropping a value that is exactly at the threshold.
    min_count = min_share * max(sum(bucket_sizes.values()) - 0.5, 0)
    candidates = claims.filter(
        bucket.isin(
            [bucket_id for bucket_id, size in bucket_sizes.items() if size >= min_count]
        )
    )
    return (
        candidates.groupBy("prop", "obj")
        .agg(expr("count(*) AS n_estimate"))
        .filter(col("n_estimate") >= min_count)
    )
