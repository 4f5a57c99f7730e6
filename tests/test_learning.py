import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from placeknot.graph.model import GRAPH_TABLES
from placeknot.plain_sql import expand_definitions
from placeknot.plans import training
from tests.compare import assert_same_rows, connect
from tests.odd_world import START_TIME
from tests.tables import build_arrow_table, write_input_tables


def count_links_ranked_strictly_first(connection, metric, condition="true"):
    """Count places in the `scored` view whose linked entity has the strictly highest `metric`.

    Return that count and the number of places whose linked entity was scored.
    """
    query = f"""
        SELECT count(*) FILTER (own > coalesce(other, -1e9)), count(own)
        FROM (SELECT max({metric}) FILTER (entity = link) AS own, max({metric}) FILTER (entity <> link) AS other
              FROM scored JOIN clean_places USING (fid) JOIN point_distances USING (fid, entity)
              WHERE {condition} GROUP BY fid)"""
    return connection.sql(expand_definitions(query)).fetchall()[0]


def test_link_model_outperforms_nearest_entity_baseline_on_holdout(
    spark, sample_dir, tmp_path, caplog
):
    with caplog.at_level("INFO", "placeknot"):
        scored = training.learn_link_model(spark, sample_dir, str(tmp_path)).toArrow()
    connection = connect(sample_dir).register("scored", scored)
    pairs_query = """SELECT fid, entity, entity = link AS is_link, link <> '' AND fid % 5 <> 0 AS in_training
               FROM nearby_pairs JOIN clean_places USING (fid)"""
    assert_same_rows(
        scored.drop_columns("probability"),
        connection.sql(expand_definitions(pairs_query)).to_arrow_table(),
    )
    assert all(
        0 <= probability <= 1 for probability in scored["probability"].to_pylist()
    )

    num_correct, num_held_out = count_links_ranked_strictly_first(
        connection, "probability", "NOT in_training"
    )
    assert (
        num_correct
        > count_links_ranked_strictly_first(connection, "-km", "NOT in_training")[0]
        and num_correct >= 0.85 * num_held_out
    )
    assert (
        f"Share of the {num_held_out} held-out places whose link ranks first: {num_correct / num_held_out}"
        in caplog.messages
    )
    assert (tmp_path / "link_model/metadata").is_dir()


def test_unlabelled_model_recovers_withheld_links(spark, large_sample_dir, tmp_path):
    for table in GRAPH_TABLES:
        shutil.copy(f"{large_sample_dir}/{table}.parquet", tmp_path)
    places = pq.read_table(f"{large_sample_dir}/places.parquet").to_pylist()
    pq.write_table(
        build_arrow_table("places", ({**place, "link": None} for place in places)),
        tmp_path / "places.parquet",
    )
    scored = training.learn_unlabelled_match_model(spark, str(tmp_path)).toArrow()
    connection = connect(large_sample_dir).register("scored", scored)
    assert count_links_ranked_strictly_first(
        connection, "probability"
    ) > count_links_ranked_strictly_first(connection, "-km")

    # The links and the review list both contain many errors, so evaluate accuracy only where they agree.
    confirmed_filter = "(fid::TEXT, link) IN (SELECT (fid_text, entity) FROM accepted_lines WHERE is_well_formed)"
    num_correct, num_linked = count_links_ranked_strictly_first(
        connection, "probability", confirmed_filter
    )
    assert num_linked > 100 and num_correct >= 0.9 * num_linked
    rates_query = f"""
        SELECT avg(is_match) FILTER (entity = link), avg(is_match) FILTER (entity <> link)
        FROM (SELECT *, (probability > 0.5)::INT AS is_match FROM scored) JOIN clean_places USING (fid)
        WHERE {confirmed_filter}"""
    [(recall, false_positive_rate)] = connection.sql(
        expand_definitions(rates_query)
    ).fetchall()
    assert recall > 0.9 and false_positive_rate < 0.15


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_fitted_weights_reach_the_optimum_of_newtons_method(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    query = """
        SELECT entity = link, 1, nullif(place_name, '') = entity_label, nullif(country, '') = entity_country,
               page_en <> '', agrees, distance_km / 100
        FROM current_rows WHERE link <> ''"""
    examples = np.nan_to_num(
        np.array(connect(input_dir).sql(expand_definitions(query)).fetchall(), float)
    )
    labels = examples[:, 0]
    features = examples[:, 1:]
    penalty = np.array([0] + [0.0005] * 5)

    def objective(weights):
        margins = features @ weights
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins) + penalty @ weights**2
        )

    optimum = np.zeros(6)
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ optimum))
        gradient = (
            features.T @ (predicted - labels) / len(labels) + 2 * penalty * optimum
        )
        hessian = features.T * predicted * (1 - predicted) @ features / len(
            labels
        ) + np.diag(2 * penalty)
        optimum -= np.linalg.solve(hessian, gradient)

    fitted = training.fit_score_weights(spark, input_dir).collect()
    assert [row.mean_value for row in fitted] == pytest.approx(features.mean(axis=0))
    assert (
        objective(np.array([row.weight for row in fitted])) < objective(optimum) + 1e-6
    )


def test_fit_returns_no_weights_for_single_class_data(spark, tmp_path):
    row = {
        "row_id": 1,
        "fid": 1,
        "entity": "Q1",
        "link": "Q1",
        "distance_km": 1.0,
        "score": 1.0,
        "written_at": START_TIME,
    }
    assert training.fit_score_weights(
        spark, write_input_tables(tmp_path, match_shards=[row])
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_calibration_matches_pool_adjacent_violators_algorithm(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    query = """
        SELECT score, count(*), count_if(entity = link) FROM current_rows WHERE link <> '' GROUP BY 1 ORDER BY 1"""
    counts = connect(input_dir).sql(expand_definitions(query)).fetchall()
    pools = []
    for _, n, num_links in counts:
        pool = np.array([num_links, n, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    expected = [
        num_links / n for num_links, n, num_scores in pools for _ in range(num_scores)
    ]

    calibrated = training.calibrate_scores(spark, input_dir).orderBy("score").collect()
    assert [row[:3] for row in calibrated] == counts
    assert [row.probability for row in calibrated] == pytest.approx(expected, abs=1e-12)
