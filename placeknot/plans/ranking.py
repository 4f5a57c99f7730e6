"""Jobs that merge and rank the candidate rows produced by external workers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from placeknot.conventions import EXT_ID_STEP, LAST_CLASS_STEP
from placeknot.matching import views
from placeknot.matching.deliveries import as_match_table, read_matches
from placeknot.matching.matcher import (
    ALWAYS_SEARCH_LABELS,
    HIGH_CONFIDENCE_SCORE,
    MATCH_COLUMNS,
    gate_step,
)
from placeknot.matching.ranking import (
    best_matches,
    best_candidate_agg,
    graded_matches,
    ranked_matches,
    top_candidates,
)
from placeknot.operators.joins import with_membership
from placeknot.operators.parallel import run_concurrently
from placeknot.sources.files import list_names
from placeknot.sources.inputs import (
    InputError,
    flagged_countries,
    read_validated,
    read_table,
)
from placeknot.sources.outputs import Outputs
from placeknot.sources.store import Layout, TableStore

NO_SCORE = -1000


def merge_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[str] = (),
    shards: Sequence[int] = (),
) -> DataFrame:
    """Merge worker outputs into the `merged_matches` table, with reruns superseding earlier rows.

    `deliveries` names one input per worker under `input_dir`: Parquet with the declared schema, or a run's output
    directory. If omitted, the given `shards` of match_shards (default: all) are read from their `shard=N` partition
    directories, or in a single scan if the data is unpartitioned. Each row is read once. If an input is missing or
    the merge fails, the existing table is left unchanged.
    """
    commit = TableStore(spark, Outputs.at(spark, output_dir).folder).begin()
    observation = Observation()
    if deliveries:
        df = _read_deliveries(spark, [f"{input_dir}/{name}" for name in deliveries])
    else:
        df = _read_landed_shards(spark, f"{input_dir}/match_shards.parquet", shards)
    if shards:
        df = df.filter(col("shard").isin(*shards)).observe(
            observation, collect_set("shard").alias("shards")
        )
    merged = commit.stage("merged_matches", partial(as_match_table, df))
    if shards and (
        missing_shards := set(shards).difference(
            [] if merged.isEmpty() else observation.get["shards"]
        )
    ):
        raise InputError(f"match_shards lacks the shards {sorted(missing_shards)}")
    commit.publish()
    return merged.select(
        "fid",
        "entity",
        "row_id",
        "shard",
        "place_key",
        "step",
        "distance_km",
        "score",
        "written_at",
    )


def _read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    snapshots = {path: TableStore(spark, path).snapshot() for path in paths}
    parquet_paths = [
        path for path, snapshot in snapshots.items() if not snapshot.commit_no
    ]
    df = read_validated(spark, "match_shards", parquet_paths, MATCH_COLUMNS)
    run_dfs = (
        snapshot.read("matches").select(*df.columns)
        for snapshot in snapshots.values()
        if snapshot.commit_no
    )
    return reduce(DataFrame.union, run_dfs, df)


def _read_landed_shards(
    spark: SparkSession, path: str, shards: Sequence[int]
) -> DataFrame:
    if partition_dirs := [
        name for name in list_names(spark, path) if name.startswith("shard=")
    ]:
        partition_paths = [
            f"{path}/{name}"
            for name in {f"shard={shard}" for shard in shards} or partition_dirs
        ]
        return read_validated(
            spark, "match_shards", partition_paths, MATCH_COLUMNS, basePath=path
        )
    return read_validated(spark, "match_shards", [path], MATCH_COLUMNS)


def rank_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the candidate pairs to one graded best match per feature, with runners-up and near ties.

    Writes the `ranked`, `best_matches`, `same_ext_id` and `top_three` tables in a single commit, which fails if any of
    them has a duplicate `fid`, then publishes the views on `ranked`.
    """
    commit = TableStore(spark, Outputs.at(spark, output_dir).folder).begin()
    layout = Layout(unique=["fid"])
    matches = read_matches(spark, input_dir)
    ranked = commit.stage("ranked", partial(ranked_matches, matches), layout)
    derived_tables = {
        "best_matches": partial(ranked.select, *matches.columns),
        "same_ext_id": partial(_best_by_ext_id, ranked),
        "top_three": partial(
            ranked.select, "fid", "n_top", "near_ties", "top_entities", "top_scores"
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(commit.stage, name, build, layout)
            for name, build in derived_tables.items()
        ),
    )
    commit.publish()
    views.publish(views.ranked_views(ranked))
    return ranked.select(
        "fid",
        "entity",
        "score",
        "distance_km",
        "top_entities",
        "near_ties",
        "rival_entity",
        "match_status",
    )


def top_three_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the top three candidates per feature, flagging near ties with the best match."""
    top = top_candidates(read_matches(spark, input_dir))
    return top.select(
        "fid", "candidate_rank", "entity", "score", "distance_km", "near_tie"
    )


def best_same_ext_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each feature's best candidate with the same external ID and flag whether it competes with the best match."""
    return _best_by_ext_id(ranked_matches(read_matches(spark, input_dir)))


def _best_by_ext_id(ranked: DataFrame) -> DataFrame:
    matches = ranked.filter("same_ext_id_entity IS NOT NULL")
    result = matches.selectExpr(
        "fid",
        "same_ext_id_entity",
        "same_ext_id_score",
        "entity",
        "rival_entity IS NOT NULL",
    )
    return result.toDF("fid", "entity", "score", "best_entity", "is_rival")


def band_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each best match to the score, tie, distance and agreement bands used in the reports."""
    return graded_matches(read_matches(spark, input_dir)).select(
        "fid",
        "has_link",
        "link_status",
        "ext_id_status",
        "score_band",
        "n_top",
        "near_ties",
        "tie_band",
        "distance_band",
    )


def label_step_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine whether each feature still needs the expensive label search after the preceding step."""
    max_score_exprs = (
        expr(
            f"greatest({NO_SCORE}D, max(score) FILTER (WHERE step = {step})) AS max_{step}"
        )
        for step in (LAST_CLASS_STEP, EXT_ID_STEP)
    )
    best_expr = best_candidate_agg("score", "ext_id", "country").alias("best")
    features = (
        read_matches(spark, input_dir).groupBy("fid").agg(best_expr, *max_score_exprs)
    )
    return (
        with_membership(
            features,
            "best.country",
            flagged_countries(spark, input_dir, ALWAYS_SEARCH_LABELS),
            "always",
        )
        .withColumn("gate_step", gate_step("best.ext_id"))
        .withColumn(
            "step_max",
            expr(
                f"IF(gate_step = {EXT_ID_STEP}, max_{EXT_ID_STEP}, max_{LAST_CLASS_STEP})"
            ),
        )
        .withColumn(
            "search_labels", (col("step_max") < HIGH_CONFIDENCE_SCORE) | col("always")
        )
        .select("fid", "gate_step", "step_max", "search_labels")
    )


def rerun_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List features whose best match or its score changed between the earliest and latest row versions."""
    version = "struct(written_at, row_id)"
    return (
        read_table(spark, input_dir, "match_shards")
        .groupBy("fid", "entity")
        .agg(
            expr(f"min_by(score, {version}) AS old_score"),
            expr(f"max_by(score, {version}) AS new_score"),
        )
        .groupBy("fid")
        .agg(
            best_candidate_agg("old_score").alias("old"),
            best_candidate_agg("new_score").alias("new"),
        )
        .selectExpr(
            "fid",
            "old.entity AS old_entity",
            "old.old_score",
            "new.entity AS new_entity",
            "new.new_score",
        )
        .selectExpr("*", "old_entity <> new_entity AS winner_changed")
        .filter("winner_changed OR old_score <> new_score")
    )


def step_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count candidates, best matches and good best matches per search step to measure each step's contribution."""
    matches = read_matches(spark, input_dir)
    step_stats = matches.groupBy("step").agg(
        expr("count(*) AS n_candidates"), expr("max(score) AS max_score")
    )
    best_by_step = best_matches(matches).groupBy("step")
    best_counts = best_by_step.agg(
        expr("count(*) AS n_best"),
        expr(f"count_if({views.GOOD_MATCH_FILTER}) AS n_good"),
    )
    return step_stats.join(best_counts, "step", "left").fillna(0)
