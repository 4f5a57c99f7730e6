"""Use existing links to fit feature weights for the match score and to calibrate it as a probability."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from placeknot.operators.lineage import materialize
from placeknot.sources.literals import literal_table

SCORE_FEATURES = {
    "same_name": "place_name <> '' AND place_name = entity_label",
    "same_country": "country <> '' AND country = entity_country",
    "has_page": "page_en <> ''",
    "same_ext_id": "ext_id_status = 'EQ'",
    "distance": "distance_km / 100",
}
RIDGE_PENALTY = 0.0005

_WEIGHTS_SCHEMA = "feature STRING, mean_value DOUBLE, weight DOUBLE"


def fit_feature_weights(matches: DataFrame) -> DataFrame:
    """Return the mean and logistic regression weight of each feature, or no rows unless both classes are present.

    Identical examples are aggregated first, so each optimiser iteration reads one weighted row per distinct example.
    """
    features = (
        expr(f"coalesce(DOUBLE({formula}), 0) AS {name}")
        for name, formula in SCORE_FEATURES.items()
    )
    label = expr("DOUBLE(entity = link) AS label")
    examples = materialize(
        matches.filter("link <> ''").groupBy(label, *features).count()
    )
    mean_exprs = (
        f"try_divide(sum({name} * count), sum(count))"
        for name in ("label", *SCORE_FEATURES)
    )
    positive_rate, *feature_means = examples.selectExpr(*mean_exprs).first()
    if positive_rate in (None, 0, 1):
        return literal_table(matches.sparkSession, [], _WEIGHTS_SCHEMA)
    # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
    regression = LogisticRegression(
        weightCol="count",
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        tol=1e-8,
        maxIter=500,
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*SCORE_FEATURES)))
    )
    rows = [
        ("intercept", 1.0, model.intercept),
        *zip(SCORE_FEATURES, feature_means, model.coefficients.toArray()),
    ]
    return literal_table(matches.sparkSession, rows, _WEIGHTS_SCHEMA)


def calibration(matches: DataFrame) -> DataFrame:
    """Return each distinct match score of linked places with its link `probability` from isotonic regression."""
    score_stats = materialize(
        matches.filter("link <> ''")
        .groupBy("score")
        .agg(expr("count(*) AS n"), expr("count_if(entity = link) AS n_links"))
        .selectExpr("*", "n_links / n AS share")
    )
    if score_stats.isEmpty():
        return score_stats.withColumnRenamed("share", "probability")
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="share",
        weightCol="n",
        predictionCol="probability",
    )
    return regression.fit(score_stats).transform(score_stats).drop("share")
