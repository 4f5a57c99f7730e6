"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored under its job's name in the `sql` directory next to the job. The queries implement the definitions
directly, using brute-force comparisons instead of optimized searches, so they are only suitable for small inputs. The
tests validate job output against them.

A query may reference another query, or a definition in plans/sql/common, by name. `{{A for B: query}}` substitutes
definition A for every reference to B in the query and its dependencies.
"""

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from itertools import batched

_TABLE_REFERENCE_PATTERN = re.compile(r"(?:(?<=FROM )|(?<=JOIN ))\w+")
_SUBSTITUTION_PATTERN = re.compile(r"\{\{(\w+) for (\w+):(.*?)\}\}", re.DOTALL)


def plain_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the input tables, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return (
        expand_definitions(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def expand_definitions(
    statement: str, replacement: str = "", replaced_table: str = ""
) -> str:
    """Return the statement with its direct and transitive dependencies prepended as CTEs."""
    definitions, ctes = _load_definitions(), {}

    def resolve_references(sql: str, current_cte: str = "") -> str:
        def resolve_table(match: re.Match) -> str:
            name = (
                replacement
                if match[0] == replaced_table and current_cte != replacement
                else match[0]
            )
            if name in definitions and name not in ctes:
                ctes[name] = (
                    f"{name} AS (\n{resolve_references(definitions[name], name)})"
                )
            return name

        return _TABLE_REFERENCE_PATTERN.sub(resolve_table, sql)

    first, *rest = _SUBSTITUTION_PATTERN.split(statement)
    body = resolve_references(first)
    for name, table, query, trailing_sql in batched(rest, 4):
        body += expand_definitions(query, name, table) + resolve_references(
            trailing_sql
        )
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes.values()), body)
        if ctes
        else body
    )


@cache
def _load_definitions() -> dict[str, str]:
    sql_dir = files("placeknot.plans") / "sql"
    sql_files = (
        path
        for directory in (sql_dir, sql_dir / "common")
        for path in directory.iterdir()
        if path.is_file()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
