"""The searches, comparisons and checks of a graph so small that the answers are worked out by hand.

Everything lies on the equator, where a degree is 111.195 km. Place 2 and Q2 face each other across the date line.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from placeknot.plans import (
    auditing,
    classes,
    comparing,
    gazetteer,
    quality,
    searching,
    training,
)
from tests.tables import write_input_tables

HOME_COUNTRY_CODES = {"country_a3": "XAA", "country_a2": "XA"}
PLACES = [
    {
        "place_name": "Martha",
        "lon": 100,
        "link": "Q1",
        "country": "Norland",
        "ext_id_raw": "5.0",
        **HOME_COUNTRY_CODES,
    },
    {"place_name": "Søby", "lon": 179.9, "link": "Q2", "country": "Nørland"},
    {"place_name": "MARHTAS", "link": "Q1", "country": "Norland"},
    {"place_name": "Ash", "lon": 0, "link": "q7"},
    {"place_name": " ASH", "lon": 0.17, "link": "q7"},
    {"place_name": "ash", "lon": 0.36, **HOME_COUNTRY_CODES},
]
LONGITUDES = {
    "Q1": [100.1, 100.1, 100.3, 101, 200],
    "Q2": [-179.9],
    "Q3": [110.7],
    "Q4": [110.8],
    "Q30": [110.84],
    "Q5": [110.89],
    "Q6": [1.3],
}
BEST_CLAIMS = """
    Q1 instance_of Q11, Q1 country Q70, Q1 ext_id 5, Q1 sister_city Q2,
    Q1 population 9, Q1 population 10, Q1 population many,
    Q2 instance_of Q20, Q2 country Q70, Q2 ext_id -1, Q3 ext_id 5, Q4 ext_id 5, Q5 ext_id -1,
    Q11 subclass_of Q10, Q20 subclass_of Q21, Q21 subclass_of Q20"""
OTHER_CLAIMS = [
    ("Q3", "instance_of", "Q10", "deprecated"),
    ("Q20", "subclass_of", "Q10", "normal"),
]
LABELS = {
    "Q1": "Marhta",
    "Q2": "Sboy",
    "Q4": "Twin",
    "Q30": "Twin",
    "Q5": "Twin",
    "Q11": "city",
    "Q70": "Norland",
}
ALIASES = [("Q1", "Old Town"), ("Q1", "Mártha"), ("Q2", "Søby")]

EXPECTED_OUTPUTS = {
    gazetteer.select_places: (
        "selection, fid",
        [("everything", fid) for fid in range(1, 7)]
        + [
            ("country", 1),
            ("country", 6),
            ("country_unlinked", 6),
            ("shard_linked", 3),
        ],
    ),
    gazetteer.duplicate_places: ("*", [(4, 5, 18.903, True)]),
    searching.radius_pairs: ("*", [(1, "Q1", 2, 22.239), (2, "Q2", 1, 22.239)]),
    searching.class_step_candidates: (
        "fid, entity, step, distance_km",
        [(1, "Q1", 1, 51.891)],
    ),
    searching.ext_id_candidates: (
        "*",
        [(1, "Q1", "5", 51.891), (1, "Q3", "5", 1189.787)],
    ),
    searching.alias_candidates: (
        "*",
        [(1, "Q1", False, 11.12), (2, "Q2", True, 22.239)],
    ),
    searching.search_radius_counts: (
        "*",
        [
            (1, 1, 1, 1, 1),
            (2, 1, 1, 1, 1),
            (4, 0, 0, 0, 1),
            (5, 0, 0, 0, 1),
            (6, 0, 0, 1, 1),
        ],
    ),
    searching.entity_profiles: (
        "entity_label, types, countries, ext_ids, aliases, sites, population, has_sister_city, n_points",
        [
            ("Marhta", "city", "Norland", "5", "Mártha#Old Town", "en#ru", 10, True, 3),
            ("Sboy", "", "Norland", "-1", "Søby", "ceb", None, False, 1),
            *(
                (label, "", "", ext_ids, "", "", None, False, 1)
                for label, ext_ids in [
                    ("Q3", "5"),
                    ("Twin", "5"),
                    ("Twin", ""),
                    ("Twin", "-1"),
                    ("Q6", ""),
                ]
            ),
        ],
    ),
    comparing.fold_names: (
        "*",
        [("Søby", "Soby"), ("Mártha", "Martha")]
        + [
            (term, term)
            for term in ("Martha", "MARHTAS", "Ash", " ASH", "ash", "Марта", "Old Town")
        ]
        + [(label, label) for label in set(LABELS.values())],
    ),
    comparing.name_similarity: (
        "*",
        [(1, "Q1", 2, 0.833, 0.944, 0.961), (2, "Q2", 2, 0.75, 0.917, 0.925)],
    ),
    comparing.typo_distances: ("*", [(1, "Q1", 1, 2), (2, "Q2", 1, 2)]),
    comparing.phonetic_matches: (
        "*",
        [(1, "Q1", "MRTH", "MRHT", 4), (2, "Q2", "SBY", "SBY", 6)],
    ),
    comparing.closest_labels: (
        "*",
        [(1, 2, 1, "Q1"), (2, 2, 1, "Q2"), (3, 1, 1, "Q1")],
    ),
    comparing.evidence_points: (
        "*",
        [
            (1, "Q1", "EQ", "EQ", 40 + 8 + 15 - 5 + 40 + 15),
            (2, "Q2", "Na", "EQ", -1120 - 5 + 15),
        ],
    ),
    classes.subclass_closure: (
        "*",
        [(name, name, 0) for name in ("Q10", "Q11", "Q20", "Q21")]
        + [("Q11", "Q10", 1), ("Q20", "Q21", 1), ("Q21", "Q20", 1)],
    ),
    classes.subclass_cycles: ("*", [("Q20", "Q20", 2), ("Q21", "Q20", 2)]),
    classes.class_members: (
        "*",
        [("Q10", "Q1", False, True), ("Q10", "Q3", True, False)],
    ),
    classes.step_entities: ("*", [(1, "Q1", 1), (2, "Q1", 2), (2, "Q3", 2)]),
    classes.rule_yield: ("*", [(1, 1, 1, 1, 0), (2, 2, 2, 1, 0), (3, 3, 0, 0, 0)]),
    classes.uncovered_classes: ("*", [("Q20", "Q20", 1, 1)]),
    quality.dangling_references: (
        "*",
        [("instance_of", "Q10", 1), ("link", "q7", 2), ("subclass_of", "Q10", 2)],
    ),
    quality.scattered_entities: ("*", [("Q1", 3, 100.076)]),
    quality.duplicate_entity_clusters: (
        "*",
        [(entity, "Q1", 4) for entity in ("Q1", "Q3", "Q4", "Q30")],
    ),
    auditing.localized_names: (
        "fid, name_en, name_ru, page_en, page_ceb",
        [(fid, "Marhta", "Марта", "en/Q1", "") for fid in (1, 3)]
        + [(2, "Sboy", "", "", "ceb/Q2"), (4, "", "", "", ""), (5, "", "", "", "")],
    ),
    training.learn_country_aliases: (
        "*",
        [
            ("Norland", "Q70", "Norland", 2, 1, False),
            ("Nørland", "Q70", "Norland", 1, 1, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("graph_by_hand"),
        places=[
            {"fid": fid, "lat": 0, **place} for fid, place in enumerate(PLACES, start=1)
        ],
        coords=[
            (entity, lon, 0)
            for entity, longitudes in LONGITUDES.items()
            for lon in longitudes
        ],
        claims=[(*claim.split(), "best") for claim in BEST_CLAIMS.split(",")]
        + OTHER_CLAIMS,
        entity_names=[
            *((entity, "en", "label", label) for entity, label in LABELS.items()),
            *((entity, "en", "alt", alias) for entity, alias in ALIASES),
            ("Q1", "ru", "label", "Марта"),
        ],
        sitelinks=[
            ("Q1", "ru", "ru/Q1"),
            ("Q1", "en", "en/Q1"),
            ("Q2", "ceb", "ceb/Q2"),
        ],
        search_rules=[
            (1, 1, "Q11", [], None, None, None, [], None),
            (2, 2, None, ["Q10"], None, None, None, [], None),
            (3, 3, "Q20", [], None, None, None, [], "ext_id"),
        ],
    )


@pytest.fixture(scope="module")
def results(spark, input_dir):
    """The future rows of each job. A small job keeps only one core busy, so several run at a time."""

    def run(job):
        return (
            job(spark, input_dir)
            .select(*EXPECTED_OUTPUTS[job][0].split(", "))
            .collect()
        )

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run, job) for job in EXPECTED_OUTPUTS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS, ids=lambda job: job.__name__)
def test_job_gives_the_answer_worked_out_by_hand(results, job):
    def rounded(row):
        return tuple(
            round(value, 3) if isinstance(value, float) else value for value in row
        )

    assert Counter(map(rounded, results[job].result())) == Counter(
        EXPECTED_OUTPUTS[job][1]
    )
