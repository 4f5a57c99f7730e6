"""Data quality checks that catch input problems before they cause bad matches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from placeknot.graph.model import GRAPH_TABLES, Graph
from placeknot.operators.components import connected_components, label_components
from placeknot.operators.joins import skew_join
from placeknot.operators.lineage import materialize
from placeknot.operators.neighbours import max_distance
from placeknot.operators.proximity import proximity_edges
from placeknot.sources.inputs import read_places, read_table

PROFILED_TABLES = (*GRAPH_TABLES, "match_shards")
REFERRING_PROPS = (
    "instance_of",
    "subclass_of",
    "country",
    "sister_city",
    "has_capital",
    "capital_of",
)
SCATTERED_KM = 50
DUPLICATE_ENTITY_KM = 5


def profile_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every input column in one scan per table: row, null and empty-string counts, and max string length."""
    tables = {"places": read_places(spark, input_dir)}
    tables |= {name: read_table(spark, input_dir, name) for name in PROFILED_TABLES}
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_stats_sql(position: int, column: str, is_string: bool) -> str:
        string_expr = column if is_string else "STRING(NULL)"
        return f"""struct(
            '{table_name}' AS table_name, '{column}' AS column_name, {position} AS column_no, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, count_if({string_expr} = '') AS n_empty,
            max(length({string_expr})) AS max_length)"""

    stats_exprs = (
        build_stats_sql(i, name, dtype == "string")
        for i, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS measured").selectExpr(
        "inline(measured)"
    )


def key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List unique key violations. `n_versions` = 1 means the same row was delivered more than once."""

    def find_duplicates(
        check_name: str, df: DataFrame, key_cols: list[str], version_col: str
    ) -> DataFrame:
        counts = df.groupBy(*key_cols).agg(
            expr("count(*) AS n_rows"), count_distinct(version_col).alias("n_versions")
        )
        key_text = f"concat_ws('@', {', '.join(f'STRING({column})' for column in key_cols)}) AS key_text"
        return counts.filter("n_rows > 1").selectExpr(
            f"'{check_name}' AS check_name", key_text, "n_rows", "n_versions"
        )

    return (
        find_duplicates(
            "pair",
            read_table(spark, input_dir, "match_shards"),
            ["fid", "entity"],
            "row_id",
        )
        .union(
            find_duplicates(
                "request",
                read_table(spark, input_dir, "service_replies"),
                ["fid", "step"],
                "request_id",
            )
        )
        .union(
            find_duplicates(
                "link",
                read_places(spark, input_dir).filter("link <> ''"),
                ["link"],
                "fid",
            )
        )
    )


def dangling_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find IDs that are referenced by links or claims but are missing from the graph."""
    graph = Graph.read(spark, input_dir)
    links = (
        read_places(spark, input_dir)
        .filter("link <> ''")
        .groupBy(expr("'link' AS prop"), "link")
        .count()
    )
    claims = (
        graph.statements(*REFERRING_PROPS)
        .groupBy("prop", "obj")
        .agg(count_distinct("entity"))
    )
    known_ids = reduce(
        DataFrame.union, (graph.rows(table).select("entity") for table in GRAPH_TABLES)
    ).distinct()
    references = links.union(claims).toDF("origin", "unknown_id", "n_referrers")
    return references.join(
        known_ids.toDF("unknown_id"), "unknown_id", "left_anti"
    ).select(*references.columns)


def scattered_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entities with points more than 50 km apart, which makes their mean distance unreliable for matching."""
    points = Graph.read(spark, input_dir).points()
    multi_point = materialize(
        points.groupBy("entity")
        .agg(expr("INT(count(*)) AS n_points"))
        .filter("n_points > 1")
    )
    spreads = max_distance(
        skew_join(points, multi_point, "entity", "left_semi"), ["entity"]
    )
    return multi_point.join(
        spreads.toDF("entity", "spread_km").filter(f"spread_km > {SCATTERED_KM}"),
        "entity",
    )


def duplicate_entity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster entities that likely describe the same place, such as bot-created duplicates.

    Two entities are connected if they share an external ID, or have the same English label and lie within 5 km.
    Each connected component forms one cluster.
    """
    graph = Graph.read(spark, input_dir)
    ext_ids = graph.real_ext_ids()
    shared_ids = (
        ext_ids.groupBy("ext_id")
        .agg(expr("min(entity) AS dst"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    id_edges = skew_join(ext_ids, shared_ids, "ext_id").selectExpr(
        "entity AS src", "dst"
    )

    labels = graph.labels()
    shared_labels = skew_join(
        labels,
        labels.groupBy("label").count().filter("count > 1"),
        "label",
        "left_semi",
    )
    geo_edges = proximity_edges(
        skew_join(graph.points(), shared_labels, "entity"),
        "entity",
        DUPLICATE_ENTITY_KM,
        ["label"],
    )
    return label_components(connected_components(id_edges.union(geo_edges))).toDF(
        "entity", "cluster_id", "cluster_size"
    )
