"""Test matching on dense data, where candidate pairs far outnumber places and entities."""

import pytest

from placeknot.matching.index import SearchIndex
from placeknot.matching.search import search
from placeknot.operators import radius
from tests.compare import connect
from tests.plans import settings


@pytest.mark.parametrize(
    "radii",
    [{}, {"spark.placeknot.step_radii_km": "600,600,600,600,600,600,600,1200,400"}],
)
def test_grid_cell_fanout_is_bounded_regardless_of_radius(spark, monkeypatch, radii):
    places_df = spark.range(500).selectExpr(
        "id AS fid",
        "'Town' AS place_name",
        "'7.0' AS ext_id_raw",
        "id * 0.7D - 175 AS lon",
        "id % 61 - 35D AS lat",
    )
    index_df = spark.sql(
        "SELECT 'Q1' AS entity, 1 AS method, '' AS search_key, 1 AS step, -175D AS lon, -35D AS lat"
    )
    original_join = radius.salted_join
    join_input_counts = []

    def spy_salted_join(centres_df, *args, **kwargs):
        join_input_counts.append(centres_df.count())
        return original_join(centres_df, *args, **kwargs)

    monkeypatch.setattr(radius, "salted_join", spy_salted_join)
    with settings(spark, radii):
        assert (0, "Q1") in search(places_df, SearchIndex(index_df)).select(
            "fid", "entity"
        ).collect()
    assert sum(join_input_counts) < 8 * 500
