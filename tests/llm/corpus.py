"""Helpers for building small test corpora. All text is synthetic."""

import random

from placeknot.sources.literals import literal_table

SYLLABLES = {
    "north": "ka ri to mu sen lo va hei".split(),
    "south": "ção lhe gua nho ém ir ble oz".split(),
    "east": "жа ли ко ну вет до ры сам".split(),
}
# The operators' internal column names, added to test documents to catch name collisions.
COLLIDING_COLUMNS = (
    "score label row lines line key keys owner group class_id kept document removed place weight pool ids spans "
    "verdict n_tokens sign m lot size"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!! ???",
    "12 345",
    "\0",
    "é",
    "𠀀山 😀 İstanbul ẞ",
    "a\r\nb\r\n",
    "x" * 70_000,
]


def prose(seed, words=120, language="north", line_words=20):
    """Generate deterministic text from synthetic words, one sentence per line."""
    rng = random.Random(f"{seed} {language}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, words, line_words)
    )


def documents(spark, rows, lang=None):
    """Build a DataFrame from texts (IDs start at 0) or (doc_id, text) pairs, always adding `COLLIDING_COLUMNS`."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (doc_id, text, lang(doc_id) if lang else None, None, text and len(text) or 0)
        for doc_id, text in rows
    ]
    df = literal_table(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS))


def labels(spark, labels_by_doc_id):
    return literal_table(
        spark, list(labels_by_doc_id.items()), "doc_id long, label int"
    )


def rows_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
