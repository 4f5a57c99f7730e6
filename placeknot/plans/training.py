"""Training jobs that learn models and parameters that would otherwise be configured manually."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from placeknot.graph.model import Graph
from placeknot.learning import link_model
from placeknot.learning.agreement_model import with_match_probability
from placeknot.learning.comparisons import build_comparison_pairs
from placeknot.learning.score_fitting import calibration, fit_feature_weights
from placeknot.matching.deliveries import read_matches
from placeknot.matching.ranking import best_candidate_agg
from placeknot.operators.joins import salted_join
from placeknot.operators.lineage import materialize_columnar
from placeknot.sources.inputs import read_places
from placeknot.sources.outputs import Outputs

log = logging.getLogger(__name__)


def learn_link_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a match classifier on existing links and score all place-entity pairs within 50 km.

    One in five places is held out for evaluation. The model is saved as `link_model`.
    """
    pairs = build_comparison_pairs(
        read_places(spark, input_dir), Graph.read(spark, input_dir)
    )
    examples = materialize_columnar(link_model.build_labelled_examples(pairs))
    training = examples.filter("in_training")
    if training.isEmpty():
        log.warning(
            "No linked place has an entity nearby, so there is nothing to learn from"
        )
        scored = examples.withColumn("probability", lit(0.5))
    else:
        model_path = Outputs.at(spark, output_dir).path("link_model")
        link_model.train(training).write().overwrite().save(model_path)
        scored = link_model.with_probability(
            examples, LogisticRegressionModel.load(model_path)
        )
    n_places, accuracy = link_model.compute_holdout_accuracy(scored).first()
    log.info(
        "Share of the %d held-out places whose link ranks first: %s", n_places, accuracy
    )
    return scored.select("fid", "entity", "is_link", "in_training", "probability")


def learn_unlabelled_match_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate match probabilities for all pairs within 50 km with an unsupervised model of agreement patterns."""
    return with_match_probability(
        build_comparison_pairs(
            read_places(spark, input_dir), Graph.read(spark, input_dir)
        )
    )


def fit_score_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the weights of an additive match score to the existing links."""
    return fit_feature_weights(read_matches(spark, input_dir))


def calibrate_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate each match score to the probability that the candidate is the feature's linked entity."""
    return calibration(read_matches(spark, input_dir))


def learn_country_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each gazetteer country name to a country entity in the graph by plurality vote of the linked places."""
    graph = Graph.read(spark, input_dir)
    link_counts = (
        read_places(spark, input_dir)
        .filter("country <> '' AND link <> ''")
        .groupBy("country", "link")
        .count()
    )
    entity_countries = (
        graph.statements("country", best=True)
        .selectExpr("entity AS link", "obj AS entity")
        .distinct()
    )
    country_mapping = (
        salted_join(link_counts, entity_countries, ["link"])
        .groupBy("country", "entity")
        .agg(expr("sum(count) AS n_votes"))
        .groupBy("country")
        .agg(
            best_candidate_agg("n_votes").alias("winner"),
            expr("sum(n_votes) AS all_votes"),
        )
        .selectExpr(
            "country", "winner.entity AS country_entity", "winner.n_votes", "all_votes"
        )
    )
    return graph.with_label(
        country_mapping, "country_entity", "country_label"
    ).selectExpr(
        "country",
        "country_entity",
        "country_label",
        "n_votes",
        "n_votes / all_votes AS vote_share",
        "country_label <> country AS is_alias",
    )
