"""Parsers for the JSON replies of a graph query service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, from_json

from placeknot.functions.evaluation import evaluate_once
from placeknot.functions.ids import extract_entity_id
from placeknot.operators.ranking import first_row

DECIMAL_PATTERN = r"r'\A-?[0-9]+(\.[0-9]+)?\z'"

_ENVELOPE_SCHEMA = (
    "ARRAY<STRUCT<results: STRUCT<bindings: ARRAY<STRING>>, seal: STRING>>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_bindings(replies: DataFrame) -> DataFrame:
    """Add a `bindings` array with the raw JSON of each result. It is null if and only if the reply is unusable.

    A usable reply has HTTP status 200 and a body of exactly one valid JSON value with an array at results.bindings.
    """
    # Spark unquotes string elements of an array, so a string that contains JSON would be mistaken for an object.
    # After masking all escape sequences, only real objects still contain a quote.
    masked_bindings = _parse_bindings_sql(r"regexp_replace(body, r'\\.', '_')")
    object_bindings = f"""zip_with(_found, {masked_bindings}, (text, plain) -> IF(contains(plain, '"'), text, NULL))"""
    parsed = replies.withColumn(
        "_found",
        evaluate_once(
            expr(f"IF(http_status = 200, {_parse_bindings_sql('body')}, NULL)")
        ),
    )
    has_escaped_quote = r"""body RLIKE r'\\("|u0022)'"""
    return parsed.selectExpr(
        *replies.columns,
        f"IF({has_escaped_quote}, {object_bindings}, _found) AS bindings",
    )


def _parse_bindings_sql(body_sql: str) -> str:
    """Return a SQL expression that strictly parses a reply body and extracts results.bindings.

    Spark ignores trailing content after a JSON value. To detect it, the body is wrapped in a two-element array that
    ends with the body's hash as a sentinel.
    """
    envelope = f"""concat('[', {body_sql}, ',{{"seal":"', xxhash64(body), '"}}]')"""
    parsed = f"from_json({envelope}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    is_valid_envelope = (
        "size(items) = 2 AND get(items, 1).seal = STRING(xxhash64(body))"
    )
    return f"transform(array({parsed}), items -> IF({is_valid_envelope}, items[0].results.bindings, NULL))[0]"


def unusable_replies(parsed: DataFrame) -> DataFrame:
    """Return the request metadata and raw body of the replies rejected by `with_bindings`."""
    return parsed.filter("bindings IS NULL").select(
        "request_id", "fid", "step", "sent_at", "http_status", "body"
    )


def explode_bindings(parsed: DataFrame, variables: Sequence[str] = ()) -> DataFrame:
    """Return one row per binding, with `binding_no`, `entity`, `distance_km` and the given variables.

    Missing strings default to ''. `distance_km` is null unless the distance is a plain decimal number.
    """
    schema = ", ".join(
        f"{name} STRUCT<value: STRING>" for name in ("place", "distance", *variables)
    )
    distance_sql = (
        f"nullif(regexp_extract(_binding.distance.value, {DECIMAL_PATTERN}, 0), '')"
    )
    return (
        parsed.selectExpr("*", "posexplode(bindings) AS (binding_no, _text)")
        .withColumn("_binding", evaluate_once(from_json("_text", schema)))
        .select(
            *(
                column
                for column in parsed.columns
                if column not in ("body", "bindings")
            ),
            "binding_no",
            extract_entity_id("_binding.place.value").alias("entity"),
            expr(f"CAST({distance_sql} AS DOUBLE) AS distance_km"),
            *(
                expr(f"coalesce(_binding.{name}.value, '') AS {name}")
                for name in variables
            ),
        )
    )


def explode_variables(parsed: DataFrame) -> DataFrame:
    """Return one row per binding and `variable`, with its `value_type` and `value`. Missing strings default to ''.

    Bindings are parsed as VARIANT, so any variable name works without a schema. `variable_no` is the zero-based
    position within a binding. An empty or non-object binding yields one row with a null `variable`.
    """
    # VARIANT rejects objects with duplicate keys, so re-serialize those bindings with the last value for each key.
    reversed_entries = "reverse(map_entries(from_json(_text, 'MAP<STRING, STRUCT<type: STRING, value: STRING>>')))"
    unique_entries = "filter(entries, (entry, at) -> array_position(entries.key, entry.key) = at + 1)"
    deduped_json = f"to_json(map_from_entries(transform(array({reversed_entries}), entries -> {unique_entries})[0]))"
    binding_sql = f"IF(startswith(_text, '{{'), coalesce(try_parse_json(_text), try_parse_json({deduped_json})), NULL)"
    passthrough_columns = [*parsed.drop("body", "bindings").columns, "binding_no"]
    return (
        parsed.selectExpr("*", "posexplode(bindings) AS (binding_no, _text)")
        .selectExpr(*passthrough_columns, f"{binding_sql} AS _binding")
        .lateralJoin(
            parsed.sparkSession.tvf.variant_explode_outer(col("_binding").outer())
        )
        .selectExpr(
            *passthrough_columns,
            "coalesce(pos, 0) AS variable_no",
            "key AS variable",
            "coalesce(try_variant_get(value, '$.type', 'STRING'), '') AS value_type",
            "coalesce(try_variant_get(value, '$.value', 'STRING'), '') AS value",
        )
    )


def deduplicate_bindings(
    replies: DataFrame, variables: Sequence[str] = ()
) -> DataFrame:
    """Keep the first binding of the lowest step for each place and entity, using each step's latest usable reply.

    `n_steps` is the number of steps that found the pair. Bindings without an entity or a distance are dropped.
    """
    usable_replies = with_bindings(replies).filter("bindings IS NOT NULL")
    latest_replies = first_row(
        usable_replies, ["fid", "step"], [desc("sent_at"), desc("request_id")]
    )
    struct_fields = ", ".join(
        ["step", "binding_no", "request_id", "radius_km", "distance_km", *variables]
    )
    return (
        explode_bindings(latest_replies, variables)
        .filter("entity <> '' AND distance_km IS NOT NULL")
        .groupBy("fid", "entity")
        .agg(
            expr(f"min(struct({struct_fields})) AS finding"),
            expr("size(collect_set(step)) AS n_steps"),
        )
        .select("fid", "entity", "finding.*", "n_steps")
        .drop("binding_no")
    )
