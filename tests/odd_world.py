"""A small synthetic dataset dominated by dirty data and boundary values. The corrupt text is synthetic too."""

import json
import random
from datetime import UTC, datetime, timedelta

NAN = float("nan")
NAMES = [
    "Álmeda",
    "Almeda",
    "ALMEDA",
    "Álmeda",
    " Almeda ",
    "Almdea",
    "Almeda,Norland",
    "Almeda,Eastmark",
    "Großbæk",
    "Grossbaek",
    "Øre Þorp",
    "Ore Thorp",
    "Ǣsir",
    "Łódka",
    "Lodka",
    "Алмеда",
    "𠀀山",
    "𠀀川",
    "A",
    "Aa",
    "ca",
    "abc",
    "123",
    "Q7",
    "́",
    "Almeda" * 12,
    "Almeda" * 11 + "Almdea",
    "a#b",
    "a|b",
    'say "x", y',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "NULL",
    '"',
    "\t",
]
COUNTRIES = ["Norland", "Nørland", "norland", "Southia", "Union of Southia", "", None]
INVALID_LINKS = ["q7", "Q7 ", "Q7\n", "Q" + "9" * 19, "Q404"]
EXT_IDS = ["1", "12", "123", "0", "-1", "77", "", None]
ANCHOR_POINTS = [
    (10, 48),
    (59.9, 30.1),
    (179.9, -16),
    (-179.9, -16),
    (0, 89.8),
    (140, -89.9),
    (0, 0),
    (-70, -30),
    (48, 10),
]
INVALID_POINTS = [
    (None, 1.0),
    (1.0, None),
    (NAN, 0.0),
    (0.0, NAN),
    (181.0, 0.0),
    (0.0, -91.0),
    (float("inf"), 0.0),
]
BOUNDARY_POINTS = [
    (180.0, -16.0),
    (-180.0, -16.0),
    (5.0, 90.0),
    (-100.0, 90.0),
    (0.0, -90.0),
    (0.0, 0.0),
    (60.0, 30.0),
]
SCORES = [
    -1200,
    -500,
    -499,
    -10,
    -0.0,
    0.0,
    29,
    30,
    60,
    75,
    76,
    80,
    90,
    100,
    120,
    125,
    150,
    200,
]
DISTANCES = [
    -2.0,
    -1.0,
    0.0,
    4.9,
    5.0,
    10.0,
    14.0,
    15.0,
    20.0,
    30.0,
    35.0,
    50.0,
    60.0,
    100.0,
    100.5,
]
SPELLINGS = {**dict(zip("Алмеда", "Almeda")), "𠀀": "", "山": "ca", "川": "A a"}
SITES = ["en", "de", "es", "fr", "pt", "ru", "zh", "ceb", "sv"]
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# Q9 and Q10 are the disambiguation page and settlement classes. Each has a long subclass chain with cycles.
SUBCLASS_EDGES = [
    *((f"Q{n + 1}", f"Q{n}") for n in range(10, 40)),
    *((f"Q{n + 1}", f"Q{n}") for n in range(50, 58)),
    ("Q50", "Q9"),
    ("Q15", "Q22"),
    ("Q30", "Q12"),
    ("Q53", "Q53"),
    ("Q60", "Q61"),
    ("Q61", "Q60"),
    ("Q61", "Q13"),
]
CLASSES = ["Q5", "Q9", "Q10", "Q11", "Q12", "Q13", "Q16", "Q21", "Q40", "Q58", "Q60"]
ENTITY_IDS = ["Q7", "Q8", *(f"Q{n}" for n in range(90, 220))]

SEARCH_RULES = [
    (1, 1, "Q11", [], None, None, None, [], None),
    (9, 2, "Q12", [], None, "Q70", None, [], None),
    (3, 2, None, ["Q20", "Q60"], None, None, None, [], None),
    (4, 3, None, ["Q10"], None, None, "en", ["Q16", "Q21"], "has_capital"),
    (5, 4, None, ["Q13", "Q13"], "capital_of", None, None, [], None),
    (6, 5, None, [], None, None, "ru", [], None),
    (7, 6, None, [], None, None, None, ["Q5", "Q9", "Q10", "Q58", "Q40"], "country"),
    (8, 7, None, [], "sister_city", None, None, [], None),
    (2, 7, None, ["Q999"], None, None, None, [], None),
    (10, 1, None, [], "topic", None, None, [], "topic"),
]


class EdgeCaseDataset:
    """Generate edge-case input tables deterministically from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list]:
        places = [self._place(fid) for fid in (1775, *range(-12, 130))]
        return {
            "places": places,
            "claims": self._redeliver(self._claims()),
            "entity_names": self._redeliver(self._names()),
            "sitelinks": self._redeliver(self._sitelinks()),
            "coords": self._redeliver(
                [
                    (entity, *self._point())
                    for entity in self._some(ENTITY_IDS, 190) + ["Q8"] * 60
                ]
            ),
            "search_rules": SEARCH_RULES,
            "country_flags": [
                ("Southia", "always_search_labels"),
                ("Union of Southia", "name_exempt"),
            ],
            "spellings": [(glyph, latin, "any") for glyph, latin in SPELLINGS.items()],
            "review_lines": list(enumerate(self._review_lines(places))),
            "service_replies": self._redeliver(
                [self._reply(request_id) for request_id in range(500)]
            ),
            "match_shards": self._redeliver(self._delivered_rows(places)),
        }

    def _pick(self, *values):
        return self.random.choice(values)

    def _some(self, values: list, count: int) -> list:
        return self.random.choices(values, k=count)

    def _redeliver(self, rows: list) -> list:
        rows = rows + self._some(rows, len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def _point(self) -> tuple:
        random_value = self.random.random()
        if random_value < 0.2:
            return self._pick(*INVALID_POINTS, *BOUNDARY_POINTS)
        (lon, lat), stddev = self._pick(*ANCHOR_POINTS), self._pick(0.03, 0.3, 1.0)
        lon = lon + self.random.gauss(0, stddev)
        lat = lat + self.random.gauss(0, stddev)
        return (lon + 180) % 360 - 180, max(
            -90.0, min(90.0, lat * self._pick(*[1] * 9, -1))
        )

    def _link(self) -> str | None:
        return self._pick(
            *self._some(ENTITY_IDS, 8), None, "", "", self._pick(*INVALID_LINKS)
        )

    def _place(self, fid: int) -> dict:
        lon, lat = self._point()
        ext_id = self._pick(*EXT_IDS)
        return {
            **{
                column: self._pick(*NAMES, "", None)
                for column in ("place_name", "name_alt", "name_ascii", "ls_name")
            },
            "fid": fid,
            "country": self._pick(*COUNTRIES),
            "province": self._pick("Eastmark", "", None),
            "country_a3": self._pick("XAA", "xaa", None),
            "country_a2": self._pick("XA", "XB", None),
            "link": self._link(),
            "ext_id_raw": ext_id and ext_id + self._pick("", ".0", ".0.0"),
            "scale_rank": self._pick(2, 10, None),
            "lon": lon,
            "lat": lat,
        }

    def _claims(self) -> list[tuple]:
        values_by_prop = {
            "instance_of": CLASSES,
            "country": ["Q70", "Q71", "Q72", "Q73", "Q405"],
            "ext_id": EXT_IDS + [str(number) for number in range(500, 560)],
            "population": [
                "9",
                "10",
                "007",
                "many",
                "-5",
                "1.5",
                "12\n",
                "٣",
                "9" * 18,
                "9" * 19,
            ],
            **{
                prop: ["Q7", "Q406"]
                for prop in ("sister_city", "has_capital", "capital_of", "topic")
            },
        }
        props = ["instance_of"] * 3 + ["country", "ext_id"] + list(values_by_prop)
        ranks = ["best"] * 4 + ["normal", "deprecated"]
        claims = [
            (
                self._pick(*ENTITY_IDS),
                prop,
                self._pick(*values_by_prop[prop] * 3, "", None),
                self._pick(*ranks),
            )
            for prop in self._some(props, 800)
        ]
        ignored_claims = [
            ("Q5", "subclass_of", "Q10", "normal"),
            ("Q5", "subclass_of", "", "best"),
        ]
        return (
            claims
            + [
                (child, "subclass_of", parent, "best")
                for child, parent in SUBCLASS_EDGES
            ]
            + ignored_claims
        )

    def _names(self) -> list[tuple]:
        languages = ["en"] * 6 + ["ru", "ru", "de", "cz", "cs", "zh", "en-gb"]
        kinds = ["label", "label", "alt", "alt", "description"]
        names = [
            (entity, self._pick(*languages), self._pick(*kinds), self._pick(*NAMES, ""))
            for entity in self._some(ENTITY_IDS, 1200)
        ]
        labels = {
            "Q70": "Norland",
            "Q71": "Union of Southia",
            "Q72": "Norland",
            "Q10": "settlement",
            "Q11": "city",
        }
        return names + [
            (entity, "en", "label", label) for entity, label in labels.items()
        ]

    def _sitelinks(self) -> list[tuple]:
        pages = dict.fromkeys(
            zip(self._some(ENTITY_IDS, 300), self._some(SITES + ["en", "ceb"] * 3, 300))
        )
        return [
            (entity, site, self._pick(*[f"https://{site}.example/{entity}"] * 9, ""))
            for entity, site in pages
        ]

    def _review_lines(self, places: list[dict]) -> list[str]:
        lines = [
            "# Heading",
            "",
            "fid | name | c | p | r | checked | ok | entity | note",
            "1|2|3|4|5|6|1",
            "||||||1|",
        ]
        for place in self._some(places, 250):
            fid = self._pick(*[place["fid"]] * 6, f"0{place['fid']}", "x", "")
            name = self._pick(*[place["place_name"] or ""] * 4, "Outdated")
            entity = self._pick(*self._some(ENTITY_IDS[:12], 4), "", "q7", "Q7\n")
            fields = [
                fid,
                name,
                "c",
                "p",
                1,
                "2025-02-01",
                self._pick("1", "1", "1", "0", "1\t"),
                entity,
                "note",
            ]
            lines.append(self._pick(" | ", "|").join(map(str, fields)))
        return lines

    def _binding(self) -> object:
        entity_uri = f"http://graph.example/entity/{self._pick(*ENTITY_IDS[:8])}"
        flags = ("population", "sister_city", *(f"page_{site}" for site in SITES))
        values = {
            "place": self._pick(*[entity_uri] * 8, "a/b", "////", "a/b/c/d/Q7/e"),
            "distance": self._pick(
                *map(str, DISTANCES), "7", "1e3", "5.", ".5", " 5", "5\n", "NaN", ""
            ),
            "country": self._pick("Norland", "Norland#Southia", ""),
            "aliases": "#".join(self._some([*NAMES, ""], 12)),
            "ext_ids": self._pick("1#12", "123", "#", "-1", ""),
            **{
                field: self._pick(*NAMES, "")
                for field in ("label", "label_ru", "description")
            },
            **{field: self._pick("x", "") for field in flags},
        }
        present_fields = [field for field in values if self.random.random() < 0.9]
        binding = {
            field: {"type": "literal", "value": values[field]}
            for field in present_fields
        }
        return self._pick(
            *[binding] * 20,
            {},
            None,
            5,
            {**binding, "label": "bare text"},
            {**binding, "label": {}},
        )

    def _reply(self, request_id: int) -> tuple:
        bindings = [self._binding() for _ in range(self._pick(0, 1, 2, 4))]
        body = json.dumps(
            {"results": {"bindings": bindings}}, ensure_ascii=self._pick(True, False)
        )
        corrupt_bodies = [
            body[:-1],
            body[:-2],
            body + "x",
            body + "}",
            body + body,
            f"[{body}]",
            body.replace('"', "'"),
        ]
        unexpected_bodies = [
            '{"results": {"bindings": {}}}',
            '{"results": {"bindings": "[]"}}',
            '{"results": []}',
        ]
        unexpected_bodies += ["<html>", "", None]
        seconds = 1000 * self.random.randrange(400) + self._pick(0, 0, 0.000001)
        return (
            request_id,
            self._pick(0, 0, 1, 2),
            self._pick(*range(-3, 22), 9999),
            self.random.randint(1, 9),
            100,
            START_TIME + timedelta(seconds=seconds),
            self._pick(0, 3),
            self.random.random(),
            self._pick(*[200] * 12, 500, None),
            self._pick(*[body] * 40, f" {body}\n", *corrupt_bodies, *unexpected_bodies),
        )

    def _delivered_rows(self, places: list[dict]) -> list[dict]:
        rows = []
        for row_id, place in enumerate(self._some(places, 500) + [places[5]] * 150):
            entity = self._pick(*ENTITY_IDS[:12], *self._some(ENTITY_IDS, 6))
            rows.append(
                {
                    **{
                        column: place[column]
                        for column in ("fid", "place_name", "province", "ls_name")
                    },
                    **{
                        column: self._pick(*NAMES[:5] * 4, *NAMES, "", None)
                        for column in ("entity_label", "description")
                    },
                    **{
                        column: self._pick(*COUNTRIES)
                        for column in ("country", "entity_country")
                    },
                    "row_id": row_id,
                    "shard": self._pick(0, 1, 2, -1),
                    "scale_rank": self._pick("2", "10", "", None),
                    "link": self._pick(
                        entity, self._pick(*ENTITY_IDS[:12]), self._link(), "", None
                    ),
                    "ext_id": self._pick(*EXT_IDS),
                    "entity": entity,
                    "entity_types": self._pick("#city#", "#city#town#", "##", "", None),
                    "entity_ext_ids": self._pick(
                        "#1#12#", "#123#", "#-1#0#77#", "##", "", None
                    ),
                    "page_en": self._pick(*["https://en.example/page"] * 4, "", None),
                    "distance_km": self._pick(*DISTANCES),
                    "step": self._pick(1, 3, 7, 8, 9),
                    "score": self._pick(*SCORES),
                    "written_at": START_TIME
                    + timedelta(hours=self.random.randrange(3)),
                }
            )
        return rows
