"""Detect and collapse periodic runs: spans of text in which the same word sequence repeats consecutively.

Each text is exploded into overlapping tiles for each octave (power-of-two range) of periods. Tiles are repartitioned
across tasks and processed independently, so a very long text parallelizes like many short ones. A shuffle by text and
period then merges the fragments into runs. Texts that produce no tiles have no runs and bypass the shuffles.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from placeknot.functions.evaluation import evaluate_once
from placeknot.llm.blocks import apply_text_udf, iter_text_blocks
from placeknot.llm.run_tiles import PeriodicRunConfig, Tiling, find_periodic_fragments
from placeknot.operators.lineage import materialize

_EMPTY_RUNS_SQL = (
    "CAST(array() AS ARRAY<STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>>)"
)


def collapse_runs(
    documents: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its `runs` sorted by start and period, and its `text` with repetitions removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span that
    meets the thresholds in `config`, described by its `start`, `length` and smallest `period`, all in words. Runs may
    overlap and nest. A word and its preceding whitespace are removed if the word falls after the first period of any
    run; the rest of the text is unchanged.

    Null and empty texts have no runs and are returned unchanged. Texts of any length are searched in full. Rows are
    processed independently, so duplicates are preserved and ids may be null. Empty input gives empty output. Other
    columns are ignored.
    """

    def has_tiles(block: list[bytes]) -> pa.Array:
        mask = np.zeros(len(block), bool)
        for _, text_indices, _ in Tiling(block, config).boundaries():
            mask[text_indices] = True
        return pa.array(mask)

    texts = documents.select("doc_id", evaluate_once(col("text")).alias("text"))
    is_candidate = apply_text_udf(has_tiles, "boolean")
    candidates = materialize(
        texts.filter(is_candidate).withColumn("row", monotonically_increasing_id())
    )
    runs = _merge_fragments(
        _find_fragments(_split_into_tiles(candidates, config), config), config
    )
    runs_by_row = runs.groupBy("row").agg(
        expr("sort_array(collect_list(struct(start, period, length))) AS runs")
    )
    with_runs = candidates.join(runs_by_row.hint("shuffle_hash"), "row", "left")
    with_runs = with_runs.withColumn("runs", expr(f"coalesce(runs, {_EMPTY_RUNS_SQL})"))
    collapsed = with_runs.select(
        "doc_id",
        "runs",
        arrow_udf(_collapse_texts, "string")("text", "runs").alias("text"),
    )
    return collapsed.union(
        texts.filter(~is_candidate).selectExpr("doc_id", _EMPTY_RUNS_SQL, "text")
    )


def strongest_run(runs: str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""
    is_stronger_sql = "run.length * best.period > best.length * run.period"
    return expr(
        f"aggregate({runs}, get({runs}, 0), (best, run) -> IF({is_stronger_sql}, run, best))"
    )


def _split_into_tiles(texts: DataFrame, config: PeriodicRunConfig) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            for block in iter_text_blocks(batch["text"]):
                tiling = Tiling(block, config)
                for octave, text_indices, boundaries in tiling.boundaries():
                    words = [
                        tiling.tile(octave, *location)
                        for location in zip(text_indices, boundaries)
                    ]
                    octaves = np.full(len(words), octave)
                    yield pa.record_batch(
                        {
                            "row": row_ids[text_indices],
                            "octave": octaves,
                            "at": boundaries,
                            "words": words,
                        }
                    )
                row_ids = row_ids[len(block) :]

    return texts.select("row", "text").mapInArrow(
        split_partition, "row long, octave long, at long, words binary"
    )


def _find_fragments(tiles: DataFrame, config: PeriodicRunConfig) -> DataFrame:
    """Find the periodic fragments in each tile: word ranges [`first`, `end`) that recur one `period` later."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = [
                (row_id, *fragment)
                for row_id, octave, boundary, words in zip(*batch.to_pydict().values())
                for fragment in find_periodic_fragments(words, octave, boundary, config)
            ]
            yield pa.record_batch(
                list(np.array(fragments, np.int64).reshape(-1, 4).T),
                ["row", "period", "first", "end"],
            )

    return tiles.repartition("row", "octave", "at").mapInArrow(
        search_partition, "row long, period long, first long, end long"
    )


def _merge_fragments(fragments: DataFrame, config: PeriodicRunConfig) -> DataFrame:
    """Merge adjacent or overlapping fragments per text and period, and keep the spans that meet the run thresholds."""
    window = Window.partitionBy("row", "period").orderBy("first", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "opening",
            when(col("first") > coalesce(previous_max_end, lit(-1)), col("first")),
        )
        .withColumn("start", F.max("opening").over(window))
        .groupBy("row", "period", "start")
        .agg(expr("max(end) + period - start AS length"))
        .filter(
            f"length >= greatest({config.min_words}, {config.min_repeats} * period)"
        )
    )


def _collapse_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.large_binary()), runs)
    return pa.array(
        [
            _remove_repetitions(text.as_py(), text_runs.as_py())
            for text, text_runs in pairs
        ]
    ).view(pa.string())


def _remove_repetitions(text: bytes, runs: Sequence[dict[str, int]]) -> bytes:
    codes = np.frombuffer(text + b" ", np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_ends = np.flatnonzero(~is_whitespace[:-1] & is_whitespace[1:]) + 1
    segments, offset = [], 0
    for first, end in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        segments.append(text[offset : word_ends[first - 1]])
        offset = max(offset, word_ends[end - 1])
    return b"".join([*segments, text[offset:]])
