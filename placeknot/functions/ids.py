"""Expressions for place and entity identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit

SHARD_COUNT = 10
NO_EXT_ID = "-1"


def id_sort_key(entity: str = "entity") -> Column:
    """Return a sort key that orders entity ids by length, then by code point, so that Q9 precedes Q10."""
    return expr(f"named_struct('length', length({entity}), 'id', {entity})")


def min_entity_id(entity: str = "entity") -> Column:
    """Aggregate a group to its smallest entity id, ordered by `id_sort_key`."""
    return F.min(id_sort_key(entity))["id"]


def ext_id(raw: str = "ext_id_raw") -> Column:
    """Truncate a float-formatted external id at the decimal point. Null becomes ''."""
    return expr(f"substring_index(coalesce({raw}, ''), '.', 1)")


def place_key() -> Column:
    """Build a human-readable key: fid, name, country, province and label-set name joined by '#'."""
    key_parts = ", ".join(
        f"coalesce({column}, '')"
        for column in ("place_name", "country", "province", "ls_name")
    )
    return expr(f"concat_ws('#', CAST(fid AS STRING), {key_parts})")


def compute_shard_id(fid: str = "fid", shard_count: int = SHARD_COUNT) -> Column:
    """Return the non-negative shard id of a feature."""
    return expr(f"CAST(pmod({fid}, {shard_count}) AS INT)")


def link_number(link: str = "link") -> Column:
    """Extract the numeric part of an entity id, or null if the id is malformed."""
    return expr(
        rf"IF({link} RLIKE r'\AQ[0-9]{{1,18}}\z', try_cast(substring({link}, 2) AS BIGINT), NULL)"
    )


def extract_entity_id(url: str) -> Column:
    """Extract the id from a URL like http://host/entity/Q1, or '' if there is none."""
    return expr(f"coalesce(split_part({url}, '/', 5), '')")


def entity_address(entity: str, prefix: str) -> Column:
    """Build the URL of an entity, or '' if the id is null or empty."""
    return coalesce(concat(lit(prefix), expr(f"nullif({entity}, '')")), lit(""))
