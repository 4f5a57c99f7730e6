"""Tests for the outputs and resume behaviour of the end-to-end jobs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placeknot.graph.model import Graph
from placeknot.matching.matcher import Matcher
from placeknot.matching.search import prefilter_graph, search
from placeknot.plain_sql import plain_sql
from placeknot.plans.auditing import describe_links
from placeknot.plans.searching import label_candidates
from placeknot.sources.inputs import input_version, read_places
from tests.compare import assert_same_rows, connect
from tests.plans import get_executed_plan, settings
from tests.tables import build_arrow_table, read_text, write_input_tables

CITY_RULE = (1, 1, "Q11", [], None, None, None, [], None)


def place(fid, **attributes):
    return {
        "fid": fid,
        "place_name": "Almeda",
        "country": "Norland",
        "lon": 100.0,
        "lat": 0.0,
        **attributes,
    }


@pytest.fixture
def town_dir(tmp_path):
    """Write inputs where Q1 is a city and an exact match, Q2 matches only by external ID and Q3 only by label."""
    return write_input_tables(
        tmp_path / "in",
        places=[
            place(1, link="Q1", ext_id_raw="5.0"),
            place(2, ext_id_raw="6.0"),
            place(3, ext_id_raw="6.0", country="Southia"),
            place(4, lon=None),
        ],
        claims=[
            *(
                ("Q1", prop, obj, "best")
                for prop, obj in (
                    ("instance_of", "Q11"),
                    ("country", "Q70"),
                    ("ext_id", "5"),
                )
            ),
            ("Q1", "population", "12", "best"),
            ("Q1", "sister_city", "Q2", "best"),
            ("Q2", "ext_id", "6", "best"),
        ],
        entity_names=[
            *((entity, "en", "label", "Almeda") for entity in ("Q1", "Q2", "Q3")),
            ("Q1", "en", "alt", "Almeda"),
            ("Q70", "en", "label", "Norland"),
        ],
        sitelinks=[
            (entity, "en", f"https://en.example/{entity}") for entity in ("Q1", "Q2")
        ],
        coords=[(entity, 100.0, 0.01) for entity in ("Q1", "Q2", "Q3")],
        search_rules=[CITY_RULE],
        country_flags=[("Southia", "always_search_labels")],
    )


def test_details_cover_only_candidates_and_array_columns_are_not_shuffled_with_pairs(
    spark, odd_dir
):
    single_place_df = (
        read_places(spark, odd_dir)
        .filter("abs(lon - 10) <= 1 AND abs(lat - 48) <= 1")
        .orderBy("fid")
        .limit(1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = Matcher.read(spark, odd_dir).candidates(single_place_df)
        plan_above_last_join = get_executed_plan(result.match_table()).partition(
            "SortMergeJoin"
        )[0]
    candidates = {row.entity for row in result.pairs.collect()}
    assert (
        0 < len(candidates) < 40
        and {row.entity for row in result.details.collect()} == candidates
    )
    assert (
        not {"aliases", "types", "ext_ids"} & set(result.pairs.columns)
        and "Exchange" not in plan_above_last_join
    )


def test_matcher_for_place_subset_builds_smaller_index_with_same_results(
    spark, odd_dir
):
    places_df = read_places(spark, odd_dir)
    full_index = Matcher.read(spark, odd_dir).index
    subset_df = places_df.filter("abs(lon) > 179 OR abs(lat) > 89 OR fid % 29 = 0")
    subset_index = Matcher.read(spark, odd_dir, only_for=subset_df).index
    expected = search(subset_df, full_index).toArrow()
    assert (
        expected.num_rows > 0 and subset_index.filed.count() < full_index.filed.count()
    )
    assert_same_rows(search(subset_df, subset_index).toArrow(), expected)


def test_prefilter_graph_keeps_entities_matching_by_proximity_label_or_external_id(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        places=[place(1, lon=179.9, ext_id_raw="5.0")],
        claims=[
            ("Q2", "ext_id", "5", "best"),
            ("Q4", "ext_id", "6", "best"),
            ("Q11", "subclass_of", "Q10", "best"),
        ],
        entity_names=[("Q3", "de", "label", "Almeda"), ("Q4", "en", "alt", "Almeda")],
        coords=[
            ("Q1", -178.8, 0.0),
            *((entity, 170.0, 0.0) for entity in ("Q2", "Q3", "Q4")),
        ],
    )
    subgraph = prefilter_graph(
        Graph.read(spark, input_dir), read_places(spark, input_dir)
    )
    assert sorted(row.entity for row in subgraph.points().collect()) == [
        "Q1",
        "Q2",
        "Q3",
    ]
    assert subgraph.subclass_edges().collect() == [("Q11", "Q10")]


def test_finds_entity_with_many_labels_and_points(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        places=[
            place(fid, place_name=f"Name {fid}", lon=100 + fid / 10)
            for fid in range(40, 120)
        ],
        entity_names=[("Q1", "de", "label", f"Name {n}") for n in range(100)]
        + [("Q2", "en", "label", "Name 41")],
        coords=[
            (entity, 100 + i / 10, 0.1) for i in range(80) for entity in ("Q1", "Q2")
        ],
    )
    expected = connect(input_dir).sql(plain_sql(label_candidates)).to_arrow_table()
    assert_same_rows(label_candidates(spark, input_dir).toArrow(), expected)


def test_input_version_detects_same_size_rewrite_and_ignores_directory_mtime(
    spark, tmp_path
):
    part_file = tmp_path / "coords.parquet" / "part-0.parquet"
    part_file.parent.mkdir()

    def write_and_get_size_and_version(lon):
        pq.write_table(
            build_arrow_table("coords", [("Q1", lon, 0.0)]),
            part_file,
            compression="none",
        )
        return part_file.stat().st_size, input_version(spark, str(tmp_path), ["coords"])

    (size, version), (new_size, new_version) = write_and_get_size_and_version(
        1.0
    ), write_and_get_size_and_version(2.0)
    assert size == new_size and version != new_version
    os.utime(part_file.parent, (0, 0))
    assert input_version(spark, str(tmp_path), ["coords"]) == new_version
