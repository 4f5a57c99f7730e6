"""Test jobs against hand-computed results, using small inputs with rows on both sides of each threshold."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from placeknot.plans import auditing, classes, proposals, ranking
from placeknot.sources.inputs import InputError
from placeknot.sources.keyed_table import KeyedTable
from tests.odd_world import START_TIME
from tests.tables import read_text, write_input_tables


def make_candidate(fid, entity, score, **overrides):
    defaults = {
        "shard": fid % 2,
        "distance_km": 1.0,
        "step": 1,
        "page_en": "page",
        "place_name": "A",
        "written_at": START_TIME,
    }
    return {
        "fid": fid,
        "entity": entity,
        "score": float(score),
        **defaults,
        **overrides,
    }


INPUT_CANDIDATES = [
    make_candidate(
        1,
        "Q1",
        150,
        link="Q1",
        place_name="Almeda",
        entity_label="Álmeda",
        distance_km=5.0,
    ),
    make_candidate(2, "Q1", 125, link="Q2"),
    make_candidate(2, "Q2", 100, link="Q2", step=8),
    make_candidate(
        3, "Q3", 121, link="Q50", distance_km=20.0, ext_id="7", entity_ext_ids="#77#"
    ),
    make_candidate(4, "Q4", 90, distance_km=100.5),
    make_candidate(5, "Q5", 200, page_en="", ext_id="7"),
    make_candidate(5, "Q6", -499, ext_id="7", entity_ext_ids="#7#", step=8),
    make_candidate(6, "Q7", 75, link="Q7"),
    make_candidate(7, "Q10", 130),
    make_candidate(7, "Q10", -5, written_at=START_TIME + timedelta(hours=1)),
    make_candidate(7, "Q8", -5),
]


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    """Q1 is at lon 20, lat 0 and has only a Russian label. Q50 is a disambiguation page via a subclass cycle."""
    place_rows = [
        ("Q1", "Nørland", 20, 0.44),
        ("Q1", "Norland", 20, 0.46),
        ("Q1", "Norland", 20, 1),
        ("Q1", "Norland", -20, 0),
        ("Q1", "Southia", 20, 0.46),
        ("Q50", "", 0, 0),
        ("Q51", "", 0, 0),
        ("Q52", "", 0, 0),
        (None, "", 0, 0),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("by_hand"),
        match_shards=[
            {**row, "row_id": row_id} for row_id, row in enumerate(INPUT_CANDIDATES)
        ],
        places=[
            {
                "fid": fid,
                "place_name": "Omsk",
                **dict(zip(("link", "country", "lon", "lat"), place)),
            }
            for fid, place in enumerate(place_rows, start=1)
        ],
        claims=[
            (entity, prop, obj, "best")
            for entity, prop, obj in [
                ("Q1", "country", "Q70"),
                ("Q50", "instance_of", "Q60"),
                ("Q50", "instance_of", "Q61"),
                ("Q60", "subclass_of", "Q61"),
                ("Q61", "subclass_of", "Q60"),
                ("Q61", "subclass_of", "Q9"),
            ]
        ],
        entity_names=[("Q70", "en", "label", "Norland"), ("Q1", "ru", "label", "Омск")],
        sitelinks=[("Q1", "ru", "page"), ("Q51", "ceb", "page"), ("Q52", "de", "page")],
        coords=[("Q1", 20.0, 0.0)],
        spellings=[(glyph, latin, "cyrillic") for glyph, latin in zip("Омск", "Omsk")],
        review_lines=[
            (1, "2 | A |||||1| Q2 |"),
            (2, "4|A|||||1|Q4|"),
            (3, "5|A|||||0|Q9|"),
        ],
    )


def test_validation_and_triage_register_views_and_log_counts(spark, input_dir, caplog):
    proposals.link_validation(spark, input_dir)
    assert (
        spark.table("validated").first().fid,
        spark.table("not_validated").count(),
    ) == (1, 6)
    with caplog.at_level("INFO", "placeknot"):
        auditing.triage_links(spark, input_dir)
    assert [row.fid for row in spark.table("link_triage").collect()] == list(
        range(1, 10)
    )
    assert "'': 2, 'DEL-disambiguation': 1" in caplog.text


def test_merge_shards_requires_requested_shards_to_exist(spark, input_dir):
    assert {
        row.fid for row in ranking.merge_shards(spark, input_dir, shards=[0]).collect()
    } == {2, 4, 6}
    with pytest.raises(InputError, match=r"shards \[2\]"):
        ranking.merge_shards(spark, input_dir, shards=[0, 1, 2])


def test_link_updates_recover_from_partial_upsert(
    spark, input_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_after_partial_upsert(table, df, batch_no):
        original_upsert(table, df.limit(1) if batch_no else df, batch_no)
        if batch_no:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(KeyedTable, "upsert", fail_after_partial_upsert)
        proposals.apply_link_updates(spark, input_dir, str(tmp_path))
    changed_df = proposals.apply_link_updates(spark, input_dir, str(tmp_path)).filter(
        "outcome <> 'kept'"
    )
    assert sorted(changed_df.collect()) == [
        (2, "Q2", "Q1", "updated"),
        (3, "Q50", "Q3", "updated"),
        (4, None, "Q4", "inserted"),
    ]
