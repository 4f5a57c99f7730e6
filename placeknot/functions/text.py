"""String helpers for null handling, accent folding and '#'-delimited lists."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, transform, translate, when

# Maps a SQL string expression to the normalized form used for comparison.
TextNormalizer = Callable[[str], Column]

# ASCII replacements for Latin letters that have no canonical decomposition, and for the no-break space.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "þ": "th",
    "ı": "i",
    "Æ": "AE",
    "Œ": "OE",
    "Ø": "O",
    "Ł": "L",
    "Đ": "D",
    "Ð": "D",
    "Þ": "Th",
    "\N{NO-BREAK SPACE}": " ",
}
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_ACCENTED_LATIN = "".join(map(chr, range(0x00C0, 0x0250)))


def _to_base_letter(letter: str) -> str:
    base = unicodedata.normalize("NFD", letter)[0]
    replacement = ASCII_TRANSLITERATIONS.get(base, base)
    return replacement if len(replacement) == 1 else base


_BASE_LETTERS = {
    letter: _to_base_letter(letter)
    for letter in (*_ACCENTED_LATIN, *ASCII_TRANSLITERATIONS)
    if _to_base_letter(letter) != letter
}


def fold_column(text: Column) -> Column:
    """Strip Latin accents and expand ligatures, preserving case and other scripts."""
    # translate() deletes the combining marks because they have no counterpart in its last argument.
    folded = translate(
        text, "".join(_BASE_LETTERS) + _COMBINING_MARKS, "".join(_BASE_LETTERS.values())
    )
    for letter, replacement in ASCII_TRANSLITERATIONS.items():
        if len(replacement) > 1:
            folded = replace(folded, lit(letter), lit(replacement))
    return folded


def fold(text: str) -> Column:
    """Apply `fold_column` to a SQL expression, skipping values that are already ASCII."""
    return when(expr(f"octet_length({text}) = length({text})"), expr(text)).otherwise(
        fold_column(expr(text))
    )


def fold_array(texts: str) -> Column:
    """Apply accent folding to every element of an array."""
    return transform(texts, fold_column)


def or_empty(column: str) -> Column:
    """Replace null with '', keeping the column name."""
    return expr(f"coalesce({column}, '') AS {column}")


def split_list(text: str) -> Column:
    """Split a '#'-delimited string into its non-empty items."""
    return expr(f"array_remove(split(coalesce({text}, ''), '#'), '')")


def join_list(column: str) -> Column:
    """Format an array column as 'a#b', keeping the column name."""
    return expr(f"concat_ws('#', {column}) AS {column}")


def to_delimited_string(items: str) -> Column:
    """Format an array as '#a#b#', so that a substring search can match whole items."""
    return expr(f"concat('#', concat_ws('#', {items}), '#')")
