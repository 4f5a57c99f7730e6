"""Logistic regression, trained on existing links, that identifies a place's entity among nearby candidates."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

HOLDOUT_MODULUS = 5

FEATURES = (
    "best_similarity",
    "status_points / 100",
    "in_aliases",
    "entity_label = entity",
    "log1p(nearest_km)",
    "distance_km / 50",
    "ext_id_status = 'EQ'",
    "ext_id_status = 'NE'",
    "country_similarity",
    "page_en <> ''",
    "concat(page_es, page_ru, page_zh) <> ''",
    "page_ceb <> '' AND concat(page_en, page_es, page_ru, page_zh) = ''",
    "has_population",
    "has_sister_city",
)


def build_labelled_examples(comparison_pairs: DataFrame) -> DataFrame:
    """Return each pair with its `features`, the `is_link` label and the `in_training` split flag."""
    return comparison_pairs.selectExpr(
        "fid",
        "entity",
        "entity <=> known_link AS is_link",
        f"coalesce(known_link, '') <> '' AND fid % {HOLDOUT_MODULUS} <> 0 AS in_training",
        f"array({', '.join(f'DOUBLE({feature})' for feature in FEATURES)}) AS features",
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    train_df = examples.select(
        expr("DOUBLE(is_link) AS label"), array_to_vector("features").alias("features")
    )
    return LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train_df)


def with_probability(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted `probability` that the pair is the place's link."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the top-1 accuracy on the holdout set as a single row.

    `n_places` counts the holdout places whose link is among the nearby candidates. `share_right` is the fraction of
    them for which the link has a strictly higher probability than every other candidate.
    """
    holdout_places = (
        predictions.filter("NOT in_training")
        .groupBy("fid")
        .agg(
            expr("max(probability) FILTER (WHERE is_link) AS own"),
            expr("max(probability) FILTER (WHERE NOT is_link) AS best_other"),
        )
    )
    accuracy_expr = "avg(INT(best_other IS NULL OR own > best_other)) AS share_right"
    return holdout_places.filter("own IS NOT NULL").selectExpr(
        "count(*) AS n_places", accuracy_expr
    )
