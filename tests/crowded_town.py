"""A synthetic dataset where every place is near every entity, so candidate pairs far outnumber input rows."""

from pathlib import Path

from pyspark.sql import DataFrame

from tests.plans import get_executed_plan
from tests.tables import write_input_tables

PLACES, ENTITIES = 40, 50


def write_crowded_town(output_dir: Path, skew_rows: int = 0) -> str:
    """Write the dataset's input tables.

    Each entity has one to three points, some out of range. The first gets `skew_rows` extra points and aliases.
    """
    entity_ids = range(100, 100 + ENTITIES)
    return write_input_tables(
        output_dir,
        places=[
            {
                "fid": n,
                "place_name": f"Town {n % 9}",
                "ext_id_raw": f"{n % 7 - 1}.0",
                "lon": 100 + n / 1e3,
                "lat": 0.0,
            }
            for n in range(PLACES)
        ],
        claims=[
            (f"Q{n}", prop, obj, "best")
            for n in entity_ids
            for prop, obj in (("instance_of", f"Q{11 + n % 4}"), ("ext_id", str(n % 5)))
        ],
        entity_names=[
            *(
                (f"Q{n}", "en", kind, f"Town {n % size}")
                for n in entity_ids
                for kind, size in (("label", 7), ("alt", 4))
            ),
            *(("Q100", "en", "alt", f"Tówn {n}") for n in range(skew_rows)),
        ],
        sitelinks=[(f"Q{n}", "en", f"https://en.example/{n}") for n in entity_ids[::3]],
        coords=[
            *(
                (f"Q{n}", 100 + offset, n / 1e4)
                for n in entity_ids
                for offset in (0.1, -1.0, 0.3)[: n % 3 + 1]
            ),
            *(("Q100", 100 + n / 20, 0.2) for n in range(skew_rows)),
        ],
        search_rules=[
            (n, step, f"Q{11 + n}", [], None, None, None, [], None)
            for n, step in enumerate((1, 4, 7))
        ],
    )


def is_shuffled_after_pairing(pairs_df: DataFrame) -> bool:
    """Return whether the executed plan has a shuffle downstream of the distance join."""
    plan_lines = get_executed_plan(pairs_df).splitlines()
    join_index = next(
        i for i, line in enumerate(plan_lines) if "Join" in line and "_centre_x" in line
    )
    return any("Exchange" in line for line in plan_lines[:join_index])
