"""Streaming jobs that incrementally update the `candidates`, `winners` and `suggestions` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placeknot.graph.model import Graph
from placeknot.matching.deliveries import current_rows
from placeknot.matching.index import SearchIndex
from placeknot.matching.nearby import places_with_valid_coordinates, nearest_first_order
from placeknot.matching.ranking import best_first_order
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import run_concurrently
from placeknot.operators.ranking import first_row, top_k
from placeknot.sources.inputs import stream_table
from placeknot.sources.keyed_table import KeyedTable
from placeknot.sources.outputs import Outputs
from placeknot.sources.replies import explode_bindings, unusable_replies, with_bindings
from placeknot.streaming.runner import run_until_drained, upsert_stream

SUGGESTION_KM = 100

_VERSION_COLUMNS = ("fid", "entity", "score", "written_at", "row_id")
_WINNER_SCHEMA = (
    "fid BIGINT, entity STRING, score DOUBLE, second_entity STRING, n_candidates BIGINT"
)
_SUGGESTION_SCHEMA = "fid BIGINT, entity STRING, distance_km DOUBLE, agrees BOOLEAN"


def stream_reply_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert candidates from incoming service replies into `candidates`, keeping the lowest step for each pair.

    Unusable replies are written to the `unusable_replies` dead-letter table.
    """
    outputs = Outputs.at(spark, output_dir)
    parsed = with_bindings(
        stream_table(spark, input_dir, "service_replies", files_per_batch)
    )
    bindings = (
        explode_bindings(parsed)
        .filter("entity <> ''")
        .select("request_id", "fid", "entity", "step", "sent_at")
    )
    candidates = (
        bindings.dropDuplicates(["request_id", "entity"])
        .groupBy("fid", "entity")
        .agg(
            expr("min(step) AS step"),
            expr("min(sent_at) AS first_seen"),
            expr("max(sent_at) AS last_seen"),
            expr("count(*) AS n_requests"),
        )
    )
    unusable = unusable_replies(parsed).dropDuplicates(["request_id"])
    stored_candidates, _ = run_concurrently(
        spark,
        partial(upsert_stream, outputs, "candidates", candidates, ["fid", "entity"]),
        partial(upsert_stream, outputs, "unusable_replies", unusable, ["request_id"]),
    )
    return stored_candidates


def stream_best_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each feature's best match in the `winners` table as workers write new and updated rows.

    A rerun can lower a score, so any previously outranked candidate may become the best match. All candidates are
    therefore retained, in the `candidate_versions` table rather than in per-feature streaming state. Each micro-batch
    looks up and re-ranks the candidates of the affected features.
    """
    outputs = Outputs.at(spark, output_dir)
    match_stream = stream_table(
        spark, input_dir, "match_shards", files_per_batch
    ).select(*_VERSION_COLUMNS)
    schema = match_stream.schema.toDDL()
    versions = KeyedTable(
        outputs,
        "candidate_versions",
        schema,
        ["fid", "entity"],
        version=["written_at", "row_id"],
    )
    winners = KeyedTable(outputs, "winners", _WINNER_SCHEMA, ["fid"])

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        updates = materialize(current_rows(batch_df))
        versions.upsert(updates, batch_no)
        winners.upsert(
            _select_winners(
                versions.read(materialize(updates.select("fid").distinct()))
            ),
            batch_no,
        )

    run_until_drained(outputs, "winners", match_stream, process_batch)
    return winners.read()


def _select_winners(candidates: DataFrame) -> DataFrame:
    best_matches = (
        top_k(candidates, ["fid"], best_first_order(), 2)
        .groupBy("fid")
        .agg(
            expr("min_by(entity, rank) AS entity"),
            expr("max(score) AS score"),
            expr("min(entity) FILTER (WHERE rank = 2) AS second_entity"),
        )
    )
    return best_matches.join(
        candidates.groupBy("fid").agg(expr("count(score) AS n_candidates")), "fid"
    )


def stream_place_suggestions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """For each incoming place, upsert the nearest entity with a matching name within 100 km into `suggestions`."""
    outputs = Outputs.at(spark, output_dir)
    graph = Graph.read(spark, input_dir)
    names = graph.terms(["label", "alt"]).selectExpr("entity", "term AS search_key")
    index = SearchIndex.build(graph, names.distinct())
    suggestions = KeyedTable(outputs, "suggestions", _SUGGESTION_SCHEMA, ["fid"])

    def process_batch(places: DataFrame, batch_no: int) -> None:
        name_matches = index.nearest(
            places_with_valid_coordinates(places, expr("place_name AS search_key")),
            SUGGESTION_KM,
        )
        nearest = first_row(
            name_matches, ["fid"], [*nearest_first_order(), "distance_km"]
        )
        joined = places.select("fid", "link").join(nearest, "fid", "left")
        updates = joined.selectExpr(
            "fid", "entity", "distance_km", "(entity = link) IS TRUE AS agrees"
        )
        suggestions.upsert(updates, batch_no)

    place_stream = stream_table(spark, input_dir, "places", files_per_batch)
    run_until_drained(
        outputs,
        "suggestions",
        place_stream.select("fid", "place_name", "link", "lon", "lat"),
        process_batch,
    )
    return suggestions.read()
