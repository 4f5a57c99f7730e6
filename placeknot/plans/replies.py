"""Jobs that process stored replies from a graph service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, explode, expr, lit, sequence

from placeknot.functions.ids import ext_id
from placeknot.functions.text import fold, fold_array, split_list
from placeknot.graph.profiles import LIST_FIELDS
from placeknot.matching.audit import UNKNOWN_DISTANCE
from placeknot.matching.matcher import gate_step, to_match_schema
from placeknot.matching.nearby import places_with_valid_coordinates
from placeknot.matching.scoring import with_score, with_spellings
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.parallel import ensure_min_parallelism
from placeknot.operators.ranking import first_row
from placeknot.sources.inputs import read_places, read_table
from placeknot.sources.outputs import Outputs
from placeknot.sources.replies import (
    DECIMAL_PATTERN,
    explode_bindings,
    deduplicate_bindings,
    unusable_replies,
    explode_variables,
    with_bindings,
)

_TEXT_VARIABLES = ("label", "description", "country", "aliases", "ext_ids", "page_en")
_ALL_VARIABLES = (
    *_TEXT_VARIABLES,
    "label_ru",
    "types",
    "population",
    "sister_city",
    "page_es",
    "page_ru",
    "page_zh",
    "page_ceb",
)


def parse_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON replies into typed candidate rows and write unusable replies to `quarantined_replies`."""
    replies = with_bindings(_read_replies(spark, input_dir))
    parsed = materialize(
        replies.withColumn("body", expr("IF(bindings IS NULL, body, NULL)"))
    )
    Outputs.at(spark, output_dir).table(
        "quarantined_replies", unusable_replies(parsed).distinct()
    )
    return (
        explode_bindings(parsed, _TEXT_VARIABLES)
        .select(
            "request_id",
            "binding_no",
            "fid",
            "step",
            "entity",
            *_TEXT_VARIABLES,
            "distance_km",
        )
        .distinct()
        .withColumnRenamed("label", "entity_label")
        .fillna({"distance_km": UNKNOWN_DISTANCE})
    )


def reply_variables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the variables and value types the service returns in each search step, including unknown variables.

    Reports each variable's binding count, its empty and numeric value counts, and the fraction of the step's bindings
    that contain it. Replies are deduplicated by `request_id`.
    """
    successful = read_table(spark, input_dir, "service_replies").filter(
        "http_status = 200"
    )
    deduplicated = first_row(
        successful.select("request_id", "step", "http_status", "body"),
        ["request_id"],
        ["step"],
    )
    counts = materialize(
        explode_variables(with_bindings(deduplicated))
        .groupBy("step", "variable", "value_type")
        .agg(
            expr("count(*) AS n_bindings"),
            expr("count_if(value = '') AS n_empty"),
            expr(f"count_if(value RLIKE {DECIMAL_PATTERN}) AS n_numeric"),
            expr("count_if(variable_no = 0) AS n_first"),
        )
    )
    totals = counts.groupBy("step").agg(expr("sum(n_first) AS n_all"))
    counts_with_totals = skew_join(
        counts.filter("variable IS NOT NULL"), totals, "step"
    )
    return counts_with_totals.selectExpr(
        "* EXCEPT (n_first, n_all)", "n_bindings / n_all AS coverage"
    )


def reply_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate candidates across search steps, keeping the earliest step for each place-entity pair."""
    candidates = deduplicate_bindings(_read_replies(spark, input_dir))
    return candidates.select(
        "fid", "entity", "step", "request_id", "distance_km", "n_steps"
    )


def score_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score stored replies against the places without querying the graph again, and write `reply_matches`."""
    candidates = (
        deduplicate_bindings(_read_replies(spark, input_dir), _ALL_VARIABLES)
        .withColumnsRenamed(
            {"label": "entity_label", "label_ru": "name_ru", "country": "countries"}
        )
        .withColumns({name: split_list(name) for name in LIST_FIELDS})
    )
    derived_cols = {
        "is_alias": expr("array_contains(aliases, coalesce(place_name, ''))"),
        "in_aliases": array_contains(
            fold_array("aliases"), fold("coalesce(place_name, '')")
        ),
        "ext_id": ext_id(),
        "same_ext_id": array_contains("ext_ids", ext_id()),
        "has_ext_id": expr("size(ext_ids) > 0"),
        "has_population": expr("population <> ''"),
        "has_sister_city": expr("sister_city <> ''"),
        "population": expr("try_cast(population AS BIGINT)"),
    }
    pairs = skew_join(
        with_spellings(candidates), with_spellings(read_places(spark, input_dir)), "fid"
    ).withColumns(derived_cols)
    matches = Outputs.at(spark, output_dir).table(
        "reply_matches", to_match_schema(with_score(pairs))
    )
    return matches.select(
        "fid", "entity", "step", "score", "name_status", "ext_id_status", "link_status"
    )


def resume_work_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each place's incomplete search steps and their failed request count, for resuming an interrupted run."""
    places = places_with_valid_coordinates(
        read_places(spark, input_dir), ext_id().alias("ext_id")
    )
    required_steps = places.select(
        "fid", explode(sequence(lit(1), gate_step())).alias("step")
    )
    requests = with_bindings(_read_replies(spark, input_dir)).selectExpr(
        "fid", "step", "request_id", "bindings IS NOT NULL AS usable"
    )
    attempts = (
        requests.distinct()
        .groupBy("fid", "step")
        .agg(expr("any(usable) AS done"), expr("count(*) AS n"))
    )
    return (
        required_steps.join(attempts, ["fid", "step"], "left")
        .filter("done IS NOT TRUE")
        .groupBy("fid")
        .agg(
            expr(
                "array_join(CAST(sort_array(collect_list(step)) AS ARRAY<STRING>), ',') AS missing_steps"
            ),
            expr("coalesce(sum(n), 0) AS failed_requests"),
        )
    )


def _read_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, input_dir, "service_replies"))
