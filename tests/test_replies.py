"""Tests for stored graph service replies. All response bodies, including the malformed ones, are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from placeknot.plans import replies
from placeknot.streaming.ingest import stream_reply_ingest
from tests.odd_world import START_TIME
from tests.tables import write_input_tables

BINDING = {
    "place": {"value": "http://graph.example/entity/Q1"},
    "label": {"value": "Almeda"},
    "description": {"value": 'the "old" town'},
    "distance": {"value": "2.5"},
}
VALID_REPLY = json.dumps({"results": {"bindings": [BINDING]}})
REPLY_WITH_STRING_ELEMENT = json.dumps(
    {"results": {"bindings": [json.dumps(BINDING), [BINDING], BINDING]}}
)
MALFORMED_REPLIES = [
    f'{VALID_REPLY},"x":1',
    f'{VALID_REPLY},"complete":true}} <html>502',
    f'1,"reply":{VALID_REPLY}',
    f"{VALID_REPLY},{VALID_REPLY}",
    f'{VALID_REPLY},{{"seal":"0"}}] <html>502',
    f"{VALID_REPLY}]",
]
FAILED_REQUEST_IDS = list(range(10, 10 + len(MALFORMED_REPLIES)))


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    reply_records = [
        (1, 1, VALID_REPLY),
        (2, 2, REPLY_WITH_STRING_ELEMENT),
        *(
            (request_id, 3, body)
            for request_id, body in zip(FAILED_REQUEST_IDS, MALFORMED_REPLIES)
        ),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("replies"),
        places=[
            {
                "fid": 1,
                "place_name": "Almeda",
                "ext_id_raw": "-1.0",
                "lon": 0.0,
                "lat": 0.0,
            }
        ],
        service_replies=[
            (request_id, 0, 1, step, 50, START_TIME, 0, 1.0, 200, body)
            for request_id, step, body in reply_records
        ]
        * 2,
    )


def test_quarantines_malformed_bodies_and_extracts_entities_only_from_json_objects(
    spark, input_dir, tmp_path
):
    rows = (
        replies.parse_replies(spark, input_dir, str(tmp_path))
        .orderBy("request_id", "binding_no")
        .collect()
    )
    assert [(row.request_id, row.entity) for row in rows] == [
        (1, "Q1"),
        (2, ""),
        (2, ""),
        (2, "Q1"),
    ]
    assert (rows[0].description, rows[0].distance_km, rows[1].distance_km) == (
        'the "old" town',
        2.5,
        -1,
    )
    assert (
        pq.read_table(tmp_path / "quarantined_replies")
        .sort_by("request_id")["body"]
        .to_pylist()
        == MALFORMED_REPLIES
    )


def test_malformed_bodies_count_as_failed_requests(spark, input_dir):
    assert replies.resume_work_list(spark, input_dir).collect() == [
        (1, "3,4,5,6,7", len(MALFORMED_REPLIES))
    ]
    assert replies.reply_candidates(spark, input_dir).collect() == [
        (1, "Q1", 1, 1, 2.5, 2)
    ]


def test_streaming_ingest_quarantines_malformed_bodies(spark, input_dir, tmp_path):
    (candidate,) = stream_reply_ingest(spark, input_dir, str(tmp_path)).collect()
    assert (candidate.entity, candidate.step, candidate.n_requests) == ("Q1", 1, 2)
    assert (
        sorted(pq.read_table(tmp_path / "unusable_replies")["request_id"].to_pylist())
        == FAILED_REQUEST_IDS
    )


def test_scored_replies_are_stored_as_a_match_table(spark, input_dir, tmp_path):
    replies.score_replies(spark, input_dir, str(tmp_path))
    (match_row,) = pq.read_table(tmp_path / "reply_matches").to_pylist()
    assert (match_row["place_key"], match_row["score"]) == (
        "1#Almeda###",
        100 + 10 - 20 - 120 + 10,
    )


def test_variables_are_discovered_without_a_schema(spark, tmp_path):
    bindings = r"""[
        {"h\u00f6he": {"type": "literal", "value": "-12.5"}, "a.b c": {"value": "1e3"}, "": {"type": null}},
        {"höhe": {"type": "literal", "value": "12\n"}, "Höhe": "bare"},
        {"höhe": {"type": "literal", "value": "overruled"}, "höhe": {"type": "uri", "value": ""}},
        {}, null, [{"höhe": {}}], "text", 7]"""
    body = f'{{"results": {{"bindings": {bindings}}}}}'
    reply_records = [
        (1, 3, 200, body),
        (1, 3, 200, body),
        (2, 3, 500, body),
        (3, 3, 200, body[:-1]),
        (4, 4, 200, VALID_REPLY),
    ]
    rows = [
        dict(zip(("request_id", "step", "http_status", "body"), reply))
        for reply in reply_records
    ]
    variables_df = replies.reply_variables(
        spark, write_input_tables(tmp_path, service_replies=rows)
    )
    assert sorted(
        variables_df.filter("step = 3 OR variable = 'distance'").collect()
    ) == [
        (3, "", "", 1, 1, 0, 0.125),
        (3, "Höhe", "", 1, 1, 0, 0.125),
        (3, "a.b c", "", 1, 0, 0, 0.125),
        (3, "höhe", "literal", 2, 0, 1, 0.25),
        (3, "höhe", "uri", 1, 1, 0, 0.125),
        (4, "distance", "", 1, 0, 1, 1.0),
    ]
