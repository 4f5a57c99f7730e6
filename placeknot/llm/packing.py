"""Hierarchical packing of documents into training sequences of several context sizes."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeknot.llm.tokenizing import ID_TYPE, Tokenizer

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long, rank long, ids binary"
)
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes (`tiers`, ascending) and training step shape: `ranks` devices with `rank_tokens` tokens each.

    Documents are packed within pools, each holding about `pool_bytes` of text.
    """

    tiers: tuple[int, ...] = (256, 512, 1_024, 2_048)
    ranks: int = 8
    rank_tokens: int = 4_096
    end_id: int = 1
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(self.tiers)
            or self.tiers[-1] > self.rank_tokens
        ):
            raise ValueError(
                "Tiers must rise, and the largest must fit into rank_tokens."
            )


class DocumentChunk(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at index `document` of its pool."""

    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, split them into chunks and pack the chunks into sequences.

    Returns one row per chunk: `doc_id`, with `start` and `length` within the document's `doc_tokens`; `sequence_id`,
    with the `offset` in that sequence and its size, `tier`; the assigned training step and device, `step_id` and
    `rank`; and the token `ids` as little-endian 32-bit integers. At most one sequence per pool is not full.

    A single shuffle hash-partitions documents into pools, which mixes sources and makes the result independent of the
    input layout. A null or empty text yields only `end_id`. Rows are deduplicated by id and text, null ids are treated
    like any other id, and other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    # Add a fixed overhead per document, so that a pool of empty texts is also bounded in size.
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + 64)).first()[0] or 0
    )
    pool_id = pmod(
        xxhash64("doc_id", "text"), lit(total_bytes // config.pool_bytes + 1)
    )
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = {
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        }
        sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
        chunks = _pack_pool(key[0].as_py(), *zip(*sorted_rows), tokenizer, config)
        yield pa.record_batch(
            [list(column) for column in zip(*chunks)], schema=arrow_schema
        )

    return (
        texts.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence from `pack_documents`, with `ids` zero-padded to its tier and `piece_lengths`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, (col("tier") * ID_TYPE.itemsize).cast("int"), lit(b"\0")
    )
    keys = ["sequence_id", "tier", "step_id", "rank"]
    sequences = chunks.groupBy(*keys).agg(sorted_chunks)
    return sequences.select(
        *keys, padded.alias("ids"), col("pieces.length").alias("piece_lengths")
    )


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[DocumentChunk]]]:
    """Pack documents of the given lengths into sequences, grouped by tier.

    Full-length chunks of the largest tier are split off first, and the remainder goes to the smallest tier that fits.
    Tiers are packed in descending order: the longest pending chunk starts a sequence, and the longest chunks that still
    fit, from the same or a smaller tier, fill the remaining space. Only if none fits is the shortest chunk split.
    """
    max_length = tiers[-1]
    pending = sorted(
        DocumentChunk(min(max_length, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_length)
    )
    sequences = {tier: [] for tier in tiers}
    while pending:
        sequence = [pending.pop()]
        tier = tiers[bisect_left(tiers, sequence[0].length)]
        remaining = tier - sequence[0].length
        while remaining and pending:
            chunk = pending.pop(max(bisect_left(pending, (remaining + 1,)) - 1, 0))
            if chunk.length > remaining:
                insort(
                    pending,
                    DocumentChunk(
                        chunk.length - remaining,
                        chunk.document,
                        chunk.start + remaining,
                    ),
                )
                chunk = chunk._replace(length=remaining)
            sequence.append(chunk)
            remaining -= chunk.length
        sequences[tier].append(sequence)
    return sequences


def balance_steps(
    sequences: dict[int, list[list[DocumentChunk]]], config: PackingConfig
) -> Iterator[tuple[int, int, int, list[DocumentChunk]]]:
    """Assign sequences to training steps and ranks, yielding `(tier, step, rank, sequence)`.

    A step waits for its slowest device, so each step gets sequences of one tier with similar attention cost (the sum of
    squared chunk lengths), distributed across ranks in snake order.
    """
    rank_order = [*range(config.ranks), *reversed(range(config.ranks))]
    step = 0
    for tier, tier_sequences in sequences.items():
        by_cost = sorted(
            tier_sequences,
            key=lambda sequence: -sum(chunk.length**2 for chunk in sequence),
        )
        for batch in batched(by_cost, config.ranks * (config.rank_tokens // tier)):
            for index, sequence in enumerate(batch):
                yield tier, step, rank_order[index % len(rank_order)], sequence
            step += 1


def _pack_pool(
    pool_id: int,
    doc_ids: Sequence[int | None],
    texts: Sequence[bytes],
    tokenizer: Tokenizer,
    config: PackingConfig,
) -> Iterator[tuple]:
    end_token = np.array([config.end_id], ID_TYPE).tobytes()
    token_size = ID_TYPE.itemsize
    base_id = pool_id << _POOL_SHIFT
    encoded = [
        ids + end_token for ids in tokenizer.encode(pa.array(texts, pa.large_binary()))
    ]
    lengths = [len(ids) // token_size for ids in encoded]
    assignments = balance_steps(pack_sequences(lengths, config.tiers), config)
    for sequence_id, (tier, step, rank, sequence) in enumerate(assignments, base_id):
        offset = 0
        for length, doc_index, start in sequence:
            ids = encoded[doc_index][start * token_size : (start + length) * token_size]
            placement = sequence_id, offset, tier, base_id + step, rank
            yield doc_ids[doc_index], start, length, lengths[doc_index], *placement, ids
            offset += length
