"""Ingest candidate rows delivered by external workers, handling reruns and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from placeknot.functions.ids import place_key
from placeknot.matching.ranking import ranked_matches
from placeknot.matching.scoring import ext_id_status, link_status
from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import materialize
from placeknot.operators.ranking import first_row
from placeknot.sources.inputs import read_table
from placeknot.sources.store import Layout, Snapshot, TableStore

PAIR_KEY = ["fid", "entity"]


def current_rows(delivered: DataFrame) -> DataFrame:
    """Return the latest row for each (feature, entity) pair."""
    return first_row(delivered, PAIR_KEY, [desc("written_at"), desc("row_id")])


def with_statuses(matches: DataFrame) -> DataFrame:
    """Add `link_status` and `ext_id_status`, derived from each match's stored string columns."""
    same_ext_id = "ext_id <> '' AND contains(entity_ext_ids, concat('#', ext_id, '#'))"
    has_ext_id = "entity_ext_ids NOT IN ('', '##')"
    return matches.withColumns(
        {
            "link_status": link_status(),
            "ext_id_status": ext_id_status(same_ext_id, has_ext_id),
        }
    )


def as_match_table(delivered: DataFrame) -> DataFrame:
    """Deduplicate the delivered rows and add the key and status columns that ranking requires."""
    return with_statuses(current_rows(delivered).withColumn("place_key", place_key()))


def read_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read match_shards as a deduplicated match table."""
    return as_match_table(read_table(spark, input_dir, "match_shards"))


def commit_delivery(
    store: TableStore, delivered: DataFrame, bucket_count: int
) -> Snapshot:
    """Upsert a delivery into the `matches` and `ranked` tables, creating them with `bucket_count` buckets if needed.

    A row is applied if its pair is new or it is newer than the stored row, regardless of score. Only the affected
    features are re-ranked and only their buckets rewritten, so a duplicate or stale delivery writes nothing.
    Both tables are published atomically, and neither is published if a pair or a feature would be duplicated.
    """
    commit = store.begin()
    incoming = as_match_table(delivered)
    if "matches" not in commit.base.tables:
        matches = commit.stage(
            "matches", lambda: incoming, Layout("fid", bucket_count, PAIR_KEY)
        )
        commit.stage(
            "ranked",
            lambda: ranked_matches(matches),
            Layout("fid", bucket_count, ["fid"]),
        )
        return commit.publish()

    version = "struct(written_at, row_id)"
    stored = commit.base.read("matches", commit.base.buckets_of("matches", delivered))
    joined = incoming.join(
        stored.selectExpr(*PAIR_KEY, f"{version} AS stored"), PAIR_KEY, "left"
    )
    upserts = materialize(
        joined.filter(f"stored IS NULL OR stored < {version}").drop("stored")
    )
    affected_fids = materialize(upserts.select("fid").distinct())
    matches = commit.replace_rows("matches", upserts.select(*PAIR_KEY), lambda: upserts)
    commit.replace_rows(
        "ranked",
        affected_fids,
        lambda: ranked_matches(
            make_id_joiner(affected_fids, "fid", "left_semi")(matches)
        ),
    )
    return commit.publish()
