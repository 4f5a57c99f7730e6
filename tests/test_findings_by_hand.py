"""Test diagnostic and data quality jobs against hand-computed results on small inputs."""

import pytest

from placeknot.plans.auditing import missing_ext_ids
from placeknot.plans.quality import profile_tables
from placeknot.plans.statistics import frequent_claims
from tests.tables import write_input_tables
from tests.test_linking import place

KM_PER_DEGREE = 111.195


def make_claims(entity, **values):
    return [(entity, prop, obj, "best") for prop, obj in values.items() if obj]


def make_pages(*entities):
    return [(entity, "en", f"https://en.example/{entity}") for entity in entities]


def test_ext_id_is_proposed_only_for_valid_link_with_exactly_one_id(spark, tmp_path):
    links = [("Q1", None), ("Q1", "-1.0"), ("Q1", "9.0"), ("Q2", None), ("Q3", None)]
    ext_ids = [("Q1", "11"), ("Q1", "0"), ("Q2", "21"), ("Q2", "22"), ("Q3", "31")]
    input_dir = write_input_tables(
        tmp_path,
        places=[
            place(fid, link=link, ext_id_raw=ext_id_raw)
            for fid, (link, ext_id_raw) in enumerate(links)
        ],
        claims=[(entity, "ext_id", ext_id, "best") for entity, ext_id in ext_ids],
        sitelinks=make_pages("Q1", "Q2"),
        coords=[(entity, 100.0, 0.0) for entity in ("Q1", "Q2", "Q3")],
    )
    assert sorted(missing_ext_ids(spark, input_dir).collect()) == [
        (0, "Q1", "11"),
        (1, "Q1", "11"),
    ]


def test_frequent_claims_and_column_profiles(spark, tmp_path):
    values = [*["Q5"] * 5, *["Q6"] * 3, "Q7", "Q800", "", None, None]
    input_dir = write_input_tables(
        tmp_path,
        claims=[(f"Q{n}", "topic", obj, "normal") for n, obj in enumerate(values)],
    )
    assert sorted(frequent_claims(spark, input_dir, 0.3).collect()) == [
        ("topic", "Q5", 5),
        ("topic", "Q6", 3),
    ]
    assert ("claims", "obj", 3, 13, 2, 1, 4) in profile_tables(
        spark, input_dir
    ).collect()
