"""Test jobs with no SQL equivalent against their error bounds or a brute-force implementation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from placeknot.jobs import discover_jobs
from placeknot.plain_sql import expand_definitions, plain_sql
from placeknot.plans import proposals, review, statistics
from tests import brute_force
from tests.compare import connect
from tests.tables import write_input_tables

JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if not plain_sql(job)
}


def query(input_dir, statement):
    return connect(input_dir).sql(expand_definitions(statement)).fetchall()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            statistics.score_quantiles,
            "SELECT step, list(score) FROM current_rows GROUP BY 1",
        ),
        (
            statistics.link_distance_quantiles,
            "SELECT country, list(distance_km) FROM audited_links WHERE distance_km >= 0 GROUP BY 1",
        ),
    ],
    ids=["scores", "distances"],
)
def test_quantiles_are_input_values_within_rank_error(
    spark, request, folder, job, statement
):
    input_dir = request.getfixturevalue(folder)
    groups = dict(query(input_dir, statement))
    rows = job(spark, input_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(groups)
    for group, n, *estimates in rows:
        assert n == len(groups[group])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            count_lt, count_le = (
                sum(value <= estimate + eps for value in groups[group])
                for eps in (-1e-6, 1e-6)
            )
            assert (
                count_lt < count_le
                and count_lt <= (quantile + 0.01) * n
                and count_le >= (quantile - 0.01) * n
            )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    rows = [
        {"fid": n // 2, "entity": f"Q{n}", "country": "Large"} for n in range(80_000)
    ]
    rows += [{"fid": n, "entity": "Q1", "country": [None, ""][n % 2]} for n in range(9)]
    input_dirs = write_input_tables(
        tmp_path / "1", match_shards=rows
    ), write_input_tables(tmp_path / "2", match_shards=rows[::-1] * 2)
    baseline, duplicated = (
        sorted(statistics.distinct_candidate_estimates(spark, path).collect())
        for path in input_dirs
    )
    assert [row[:3] for row in baseline] == [
        ("all", "", 80_009),
        ("country", "", 9),
        ("country", "Large", 80_000),
    ]
    estimates = [count for row in baseline for count in row[3:]]
    assert estimates == pytest.approx([40_000, 80_000, 9, 1, 40_000, 80_000], rel=0.03)
    assert [row[3:] for row in duplicated] == [row[3:] for row in baseline]


def test_review_sample_fills_each_stratum_regardless_of_row_order(
    spark, sample_dir, tmp_path
):
    best_rows = set(query(sample_dir, "SELECT fid, score_band, entity FROM best_rows"))
    band_sizes = Counter(band for _, band, _ in best_rows)
    sample = review.review_sample(spark, sample_dir).collect()
    assert {row[:3] for row in sample} <= best_rows and all(
        row.stratum_size == band_sizes[row.score_band] for row in sample
    )
    assert Counter(row.score_band for row in set(sample)) == {
        band: min(size, 100) for band, size in band_sizes.items()
    }

    shard_rows = pq.read_table(f"{sample_dir}/match_shards.parquet").to_pylist()
    reversed_dir = write_input_tables(tmp_path, match_shards=shard_rows[::-1])
    assert sorted(review.review_sample(spark, reversed_dir).collect()) == sorted(sample)
    assert sorted(review.review_sample(spark, sample_dir, seed=1).collect()) != sorted(
        sample
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_one_to_one_links_match_greedy_assignment(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    ranked_candidates = query(
        input_dir,
        """SELECT fid, entity, score, candidate_rank = 1 FROM current_rows WHERE score > 75
           ORDER BY score DESC, fid, length(entity), entity""",
    )
    assigned_pairs = brute_force.greedy_assignment(
        [row[:2] for row in ranked_candidates]
    )
    expected = [row for row in ranked_candidates if row[:2] in assigned_pairs]
    assert sorted(proposals.one_to_one_links(spark, input_dir).collect()) == sorted(
        expected
    )


@pytest.mark.slow
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL.values(), ids=JOBS_WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() in ([], [("all", "", 0, 0, 0)])
