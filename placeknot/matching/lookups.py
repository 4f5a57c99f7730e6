"""Check whether a place's name and external id appear in an entity's lists of aliases and external ids.

The lists are never shuffled with the pairs. They are either attached to the entity and read in the stage that builds
the pairs or, since their size is unbounded, kept as tables that each pair joins to on a single lookup key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from placeknot.functions.ids import ext_id
from placeknot.functions.text import TextNormalizer, fold
from placeknot.operators.joins import skew_join

# Place columns that a pair needs to compute its lookup keys.
LOOKUP_COLUMNS = ("place_name", "ext_id_raw")


class ListLookup(NamedTuple):
    """A lookup table keyed by `entity` and `item`, the place-side key expression, and the result columns to derive."""

    items: DataFrame
    wanted: Column
    findings: dict[str, str]

    @property
    def answer(self) -> str:
        """The name of the value column (the third in `items`), which the `findings` expressions reference."""
        return self.items.columns[2]


def alias_lookup(aliases: DataFrame, normalizer: TextNormalizer = fold) -> ListLookup:
    """Build a lookup from (entity, alias) rows. `in_aliases` flags a normalized name match, `is_alias` an exact one."""
    grouped = aliases.toDF("entity", "term").groupBy(
        "entity", normalizer("term").alias("item")
    )
    return ListLookup(
        grouped.agg(F.expr("collect_set(term) AS spellings")),
        normalizer("coalesce(place_name, '')"),
        {
            "in_aliases": "spellings IS NOT NULL",
            "is_alias": "array_contains(spellings, place_name) IS TRUE",
        },
    )


def ext_id_lookup(ext_ids: DataFrame) -> ListLookup:
    """Build a lookup from (entity, external id) rows. `same_ext_id` flags a match on the place's external id."""
    ids = ext_ids.toDF("entity", "item").distinct().withColumn("listed", lit(True))
    return ListLookup(ids, ext_id(), {"same_ext_id": "listed IS TRUE"})


def with_lookups(pairs: DataFrame, lookups: Sequence[ListLookup]) -> DataFrame:
    """Join narrow pairs to the lookup tables and replace their LOOKUP_COLUMNS with the lookup results."""
    joined = pairs
    for lookup in lookups:
        joined = skew_join(
            joined.withColumn("item", lookup.wanted),
            lookup.items,
            ["entity", "item"],
            "left",
        )
    result_exprs = (
        f"{expr} AS {name}"
        for lookup in lookups
        for name, expr in lookup.findings.items()
    )
    return joined.selectExpr(*pairs.drop(*LOOKUP_COLUMNS).columns, *result_exprs)


def with_lookup_keys(places: DataFrame, lookups: Sequence[ListLookup]) -> DataFrame:
    """Add each lookup's key column to the places, for use by `with_lookup_results`."""
    return places.select(
        "*", *(lookup.wanted.alias(f"{lookup.answer}_wanted") for lookup in lookups)
    )


def with_lookup_lists(entities: DataFrame, lookups: Sequence[ListLookup]) -> DataFrame:
    """Add each lookup's items to the entities as an array column, for use by `with_lookup_results`."""
    for lookup in lookups:
        items_agg = F.expr(
            f"sort_array(collect_list(struct(item, {lookup.answer}))) AS {lookup.answer}_list"
        )
        entities = entities.join(
            lookup.items.groupBy("entity").agg(items_agg).hint("merge"),
            "entity",
            "left",
        )
    return entities


def with_lookup_results(pairs: DataFrame, lookups: Sequence[ListLookup]) -> DataFrame:
    """Replace the pairs' lookup key and list columns with the lookup results, without a join."""
    for lookup in lookups:
        column = lookup.answer
        value = F.expr(
            f"get({column}_list, INT(array_position({column}_list.item, {column}_wanted)) - 1).{column}"
        )
        results = {name: F.expr(expr) for name, expr in lookup.findings.items()}
        pairs = (
            pairs.withColumn(column, value)
            .withColumns(results)
            .drop(column, f"{column}_list", f"{column}_wanted")
        )
    return pairs
