"""Similarity search over match-rating codes without an all-pairs comparison.

Two codes are rated by their matching letters, compared first from the left and then from the right. An *alignment* is
a set of position pairs that can match. A *pass* permutes the letters of codes of two given lengths into a sort key, so
codes that share a key prefix sort next to each other. Passes are chosen so that every alignment is a prefix of some
pass's permutation. A code's best matches, or equally good ones, are therefore its nearest neighbours in at least one
pass. The cost is linear in the number of distinct codes.

Known limitation: when lengths differ by two, an extra match from the left can prevent several matches from the right,
so such a neighbour may displace a better one.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from placeknot.functions import phonetic
from placeknot.functions.evaluation import evaluate_once
from placeknot.functions.phonetic import MAX_CODE_LENGTH
from placeknot.operators.ordering import sorted_neighbours
from placeknot.sources.literals import literal_table

# Pairs of 1-based positions: (position in the query code, position in the candidate code).
Alignment = tuple[tuple[int, int], ...]


def most_similar_codes(queries: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Return pairs of a query `code` and a `known_code` that meet the minimum rating, with their `rating`.

    The result includes each code's top `k` matches, and always the exact match if there is one. Each input must be a
    single column of distinct codes and is read twice.
    """
    probes = _with_blocking_keys(queries.toDF("code"), 0)
    targets = _with_blocking_keys(known.toDF("code"), 1).withColumnsRenamed(
        {"code": "known_code", "block": "known_block"}
    )
    neighbours = sorted_neighbours(probes, targets, ["pass_no"], "key", k).filter(
        "block = known_block"
    )
    columns = "code", "known_code"
    rated = (
        neighbours.select(*columns)
        .distinct()
        .withColumn("rating", evaluate_once(phonetic.match_rating(*columns)))
    )
    return rated.filter(col("rating") >= phonetic.minimum_rating(*columns))


@cache
def passes() -> list[tuple[tuple[int, int], int, Alignment]]:
    """Return the two code lengths, the minimum number of matching letters and the letter order for each pass."""
    pass_specs = []
    for lengths in product(range(1, MAX_CODE_LENGTH + 1), repeat=2):
        if max(lengths) - min(lengths) <= phonetic.MAX_LENGTH_DIFFERENCE:
            min_rating = next(
                rating
                for limit, rating in phonetic.MINIMUM_RATINGS.items()
                if sum(lengths) <= limit
            )
            min_matches = min_rating - (MAX_CODE_LENGTH - max(lengths))
            valid_alignments = {
                alignment
                for alignment in alignments(*lengths)
                if len(alignment) >= min_matches
            }
            pass_specs += [
                (lengths, min_matches, order)
                for order in _covering_orders(valid_alignments)
            ]
    return pass_specs


def alignments(length: int, other_length: int) -> Iterator[Alignment]:
    """Yield all alignments: a subset of positions matched from the left, then a subset of the rest from the right."""
    for from_left in _subsets(range(1, min(length, other_length) + 1)):
        unmatched = (
            [pos for pos in range(end, 0, -1) if pos not in from_left]
            for end in (length, other_length)
        )
        for from_right in _subsets(list(zip(*unmatched))):
            yield tuple(sorted([*zip(from_left, from_left), *from_right]))


def _subsets(items: Sequence) -> Iterator[tuple]:
    return chain.from_iterable(
        combinations(items, size) for size in range(len(items) + 1)
    )


def _covering_orders(required: set[Alignment]) -> Iterator[Alignment]:
    """Yield a small set of letter orders such that every required alignment is a prefix of one.

    Each order is built greedily from back to front, preferring prefixes that are not yet covered.
    """
    uncovered = set(required)
    for prefix in sorted(required, key=lambda alignment: (-len(alignment), alignment)):
        if prefix in uncovered:
            uncovered.remove(prefix)
            order = ()
            while prefix:
                shorter_prefix = max(
                    combinations(prefix, len(prefix) - 1), key=uncovered.__contains__
                )
                order = (*set(prefix).difference(shorter_prefix), *order)
                prefix = shorter_prefix
                uncovered.discard(prefix)
            yield order


def _with_blocking_keys(codes: DataFrame, side: int) -> DataFrame:
    """Add a sort `key` and a blocking key `block` for each pass of the code's length. Valid matches share a block."""
    rows = [
        (pass_no, lengths[side], min_matches, [pair[side] for pair in order])
        for pass_no, (lengths, min_matches, order) in enumerate(passes())
    ]
    pass_specs = literal_table(
        codes.sparkSession,
        rows,
        "pass_no INT, letters INT, needed INT, positions ARRAY<INT>",
    )
    key_letters = ", ".join(
        f"substring(code, get(positions, {i}), 1)" for i in range(MAX_CODE_LENGTH)
    )
    joined = codes.join(broadcast(pass_specs), F.length("code") == col("letters"))
    return joined.selectExpr(
        "pass_no",
        f"concat_ws('', {key_letters}) AS key",
        "left(key, needed) AS block",
        "code",
    )
