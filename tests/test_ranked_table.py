"""Test the ranked match table against a Python sort and check which data it shuffles."""

import random

import pytest

from placeknot.matching.deliveries import read_matches
from placeknot.matching.ranking import ranked_matches
from placeknot.operators.lineage import materialize
from tests.plans import get_executed_plan, settings


@pytest.fixture(scope="module")
def matches(spark, odd_dir):
    """Create pairs with many tied scores, a third of them sharing one fid. Each description is the entity ID."""
    rng = random.Random(5)
    pairs = [
        (
            n % 3 and rng.randint(1, 80),
            f"Q{n}",
            float(rng.randint(0, 6)),
            rng.choice(["EQ", "NE", "NE", None]),
            f"Q{n}",
        )
        for n in range(600)
    ]
    pairs_df = spark.createDataFrame(
        pairs,
        "fid long, entity string, score double, ext_id_status string, description string",
    )
    return materialize(
        pairs_df.unionByName(
            read_matches(spark, odd_dir).limit(0), allowMissingColumns=True
        )
    )


def test_best_match_top_entities_and_rival_entity_match_python_sort(matches):
    pairs = sorted(
        matches.collect(), key=lambda pair: (-pair.score, len(pair.entity), pair.entity)
    )
    expected = []
    for fid in sorted({pair.fid for pair in pairs}):
        candidates = [pair for pair in pairs if pair.fid == fid]
        ext_id_match = next(
            (pair.entity for pair in candidates if pair.ext_id_status == "EQ"), None
        )
        top_entities = "#".join(pair.entity for pair in candidates[:3])
        expected.append(
            (
                fid,
                candidates[0].description,
                top_entities,
                None if ext_id_match == candidates[0].entity else ext_id_match,
            )
        )
    ranked_df = ranked_matches(matches).select(
        "fid", "description", "top_entities", "rival_entity"
    )
    assert sorted(ranked_df.collect()) == expected


def test_only_best_match_scan_reads_wide_columns(spark, matches, tmp_path):
    matches.write.parquet(str(tmp_path / "matches"))
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(
            ranked_matches(spark.read.parquet(str(tmp_path / "matches")))
        )
    assert sorted(
        "description" in line for line in plan.splitlines() if "FileScan" in line
    ) == [False, True]
    assert plan.count("Exchange hashpartitioning") == 3


def test_bulky_mode_selects_best_matches_before_sorting_full_rows(matches):
    ranked_df = ranked_matches(matches, bulky=True)
    assert "LeftSemi" in get_executed_plan(ranked_df).rpartition("WindowGroupLimit")[2]
    assert sorted(ranked_df.collect()) == sorted(ranked_matches(matches).collect())
