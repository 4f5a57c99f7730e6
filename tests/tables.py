"""Helpers for writing small test input tables and reading job output."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placeknot.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def build_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build the named input table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_input_tables(input_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, ())),
            input_dir / f"{table_name}.parquet",
        )
    return str(input_dir)


def read_text(output_dir: Path) -> list[str]:
    """Return the lines from all part files of a text output."""
    return "".join(
        part_file.read_text("utf-8") for part_file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def get_parquet_mtimes(store_dir: Path) -> dict[Path, int]:
    """Map each Parquet data file in the store to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in (store_dir / "data").rglob("*.parquet")
    }
