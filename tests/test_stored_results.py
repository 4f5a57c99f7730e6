"""Tests for the tables, views and files that jobs write."""

import csv
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from placeknot import cli
from placeknot.plans import gazetteer, proposals, review
from tests.compare import assert_same_rows, connect
from tests.tables import read_text, write_input_tables


def test_load_places_quarantines_bad_points(spark, odd_dir, tmp_path):
    gazetteer.load_places(spark, odd_dir, str(tmp_path))
    assert len(list((tmp_path / "places").glob("shard=*"))) == 10
    assert "bad_point" not in pq.read_table(tmp_path / "places")["problem"].to_pylist()
    assert set(
        pq.read_table(tmp_path / "quarantined_places")["problem"].to_pylist()
    ) == {"bad_point"}


def test_apply_link_updates_is_idempotent(spark, sample_dir, tmp_path):
    first_result = proposals.apply_link_updates(
        spark, sample_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        proposals.apply_link_updates(spark, sample_dir, str(tmp_path)).toArrow(),
        first_result,
    )


def test_apply_review_list_is_idempotent(spark, tmp_path):
    places = [
        {"fid": 1, "place_name": "A", "link": "Q1", "lon": 2.5},
        {"fid": 2, "place_name": "B"},
    ]
    lines = [
        (1, "1|A|||||1|Q5|"),
        (2, "1 | A | | | | | 1 | Q6 |"),
        (3, "2|Renamed|||||1|Q7|"),
    ]
    input_dir = write_input_tables(tmp_path / "in", places=places, review_lines=lines)
    assert (
        review.apply_review_list(spark, input_dir, str(tmp_path / "out"))
        .filter("changed")
        .count()
        == 1
    )
    before = pq.read_table(tmp_path / "in/places.parquet")
    after = pq.read_table(tmp_path / "out/reviewed_places").sort_by("fid")
    assert after["link"].to_pylist() == ["Q6", None]
    assert (
        after.drop_columns("link").to_pylist()
        == before.drop_columns("link").to_pylist()
    )
    assert pq.read_table(tmp_path / "out/unmatched_lines")["line_id"].to_pylist() == [3]

    shutil.copytree(tmp_path / "out/reviewed_places", tmp_path / "again/places.parquet")
    shutil.copy(tmp_path / "in/review_lines.parquet", tmp_path / "again")
    assert (
        review.apply_review_list(spark, str(tmp_path / "again"))
        .filter("changed")
        .isEmpty()
    )


def test_cli_runs_job_and_writes_result(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["key_violations", odd_dir, "--output-dir", str(tmp_path), "--show", "2"])
    assert "check_name" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "results/key_violations").num_rows > 0
    with pytest.raises(SystemExit):
        cli.main(["describe_links", str(tmp_path), "--country", "Norland"])
    assert "places.parquet is absent" in capsys.readouterr().err
