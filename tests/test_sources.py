import csv

import pyarrow.parquet as pq
import pytest

from placeknot.operators.lineage import new_checkpoint_path, get_checkpoint_dir
from placeknot.sources import inputs
from placeknot.sources.inputs import InputError, read_places
from placeknot.sources.keyed_table import KeyedTable
from placeknot.sources.literals import literal_table
from placeknot.sources.outputs import Outputs
from tests.odd_world import NAMES
from tests.plans import settings
from tests.tables import build_arrow_table, read_text, write_input_tables

PLACES = [
    {
        "fid": 7,
        "place_name": 'Almeda, "Old"\nTown',
        "registry_id": 12,
        "link": "Q1",
        "lon": 1.5,
    },
    {"fid": -7, "place_name": "almeda", "link": ""},
    {"fid": 8},
]


def test_missing_column_raises_input_error(spark, tmp_path):
    pq.write_table(
        build_arrow_table("places", PLACES).drop_columns("lat"),
        tmp_path / "places.parquet",
    )
    with pytest.raises(InputError, match="places in: lat"):
        read_places(spark, str(tmp_path))


def test_reads_places_from_csv(spark, tmp_path):
    with open(tmp_path / "places.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, build_arrow_table("places", []).column_names)
        writer.writeheader()
        writer.writerows(PLACES)
    rows = read_places(spark, str(tmp_path)).collect()
    assert len(rows) == 3 and PLACES[0].items() <= rows[0].asDict().items()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *NAMES,
        *(first + second for first in '\\"\r\n, \0\ufeff' for second in '\\"\r\n, x'),
        "x" * 100_000,
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    round_trip_df = Outputs(spark, str(tmp_path)).csv(
        "texts", literal_table(spark, rows, "a STRING, n INT, b STRING")
    )
    assert round_trip_df.orderBy("n").collect() == rows


def test_markdown_is_sorted_across_part_files_and_escapes_cells(spark, tmp_path):
    df = literal_table(
        spark,
        [(10, "a|b\\"), (9, "two\r\nlines"), (None, ""), (9, None)],
        "n INT, text STRING",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        Outputs(spark, str(tmp_path)).markdown("report", "Title", df)
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_text(tmp_path / "report") == [
        "# Title",
        "",
        "n|text|",
        "---|---|",
        "NULL||",
        "9|NULL|",
        "9|two<br>lines|",
        r"10|a\|b\\|",
    ]


def test_keyed_table_upsert_keeps_latest_values_and_overwrites_replayed_batch(
    spark, tmp_path
):
    table = KeyedTable(
        Outputs(spark, str(tmp_path)), "table", "key INT, value STRING", ["key"]
    )
    assert table.read().collect() == []
    batches = [
        (9, [(1, "old"), (2, "kept")]),
        (10, [(1, "torn"), (4, "torn")]),
        (10, [(1, "new"), (3, "new")]),
    ]
    for batch_id, rows in batches:
        table.upsert(literal_table(spark, rows, table.schema), batch_id)
    assert sorted(table.read().collect()) == [(1, "new"), (2, "kept"), (3, "new")]


def test_checkpoint_paths_are_unique_and_under_configured_directory(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert new_checkpoint_path(spark, "x").startswith(
        get_checkpoint_dir(spark)
    ) and new_checkpoint_path(spark, "x") != new_checkpoint_path(spark, "x")


def test_input_version_tracks_only_specified_tables(spark, tmp_path):
    initial_version = inputs.input_version(
        spark, write_input_tables(tmp_path), ["places", "coords"]
    )
    pq.write_table(
        build_arrow_table("claims", [("Q1", "topic", "Q2", "best")]),
        tmp_path / "claims.parquet",
    )
    assert (
        inputs.input_version(spark, str(tmp_path), ["places", "coords"])
        == initial_version
    )
    pq.write_table(build_arrow_table("places", PLACES), tmp_path / "places.parquet")
    assert (
        inputs.input_version(spark, str(tmp_path), ["places", "coords"])
        != initial_version
    )
