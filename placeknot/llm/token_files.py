"""Store a tokenized corpus as Arrow files of fixed-length sequences that a training job can memory-map.

The output directory contains the data files under `sequences` and a Parquet table, `index`. Each data file uses the
Arrow IPC file format: a stream of record batches followed by a footer with their offsets. Each row is one sequence:

    input_ids       fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it
    attention_mask  fixed-size list of booleans, false for the padding at the end of a file
    doc_ends        the `doc_id` and `end` offset of each document that ends in the sequence

The index is written last and lists the committed files, so orphaned files from failed tasks are never read. Tasks open
files through pyarrow.fs, so the directory must be on a shared mount, HDFS or an object store.
"""

import os
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from placeknot.llm.blocks import to_list_array, to_struct_array
from placeknot.llm.tokenizing import ID_TYPE, Tokenizer
from placeknot.llm.workers import configure_worker_path

_MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class TokenLayout:
    """Output layout: tokens per sequence, sequences per record batch, input text bytes per file and the end token id."""

    sequence_length: int = 2_048
    batch_sequences: int = 256
    file_bytes: int = 64 << 20
    end_id: int = 1


def write_token_files(
    documents: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new directory in ascending `doc_id` order.

    A single shuffle range-partitions the texts by id. Each task then streams its partition to one file, holding one
    batch in memory at a time. A document can span any number of sequences but never crosses files. Null or empty text
    produces only `end_id`. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are
    preserved. Empty input produces an empty index. Other columns are ignored.
    """
    output_dir = (
        output_dir if urlparse(output_dir).scheme else os.path.abspath(output_dir)
    )
    texts_df = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    total_bytes = (
        texts_df.selectExpr("sum(coalesce(octet_length(text), 0) + 16L)").first()[0]
        or 0
    )
    n_partitions = max(
        total_bytes // layout.file_bytes + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_token_bytes = np.array([layout.end_id], ID_TYPE).tobytes()
        encoded_docs = (
            (doc_id, np.frombuffer(ids + end_token_bytes, ID_TYPE))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
            )
        )
        if first_doc := next(encoded_docs, None):
            id_type = (
                np.uint16
                if max(tokenizer.largest_id(), layout.end_id) < 1 << 16
                else np.uint32
            )
            partition_id = TaskContext.get().partitionId()
            relative_path = f"sequences/{partition_id:06}-{uuid.uuid4().hex}.arrow"
            stats = _write_file(
                f"{output_dir}/{relative_path}",
                _iter_sequence_batches(
                    chain([first_doc], encoded_docs), layout, id_type
                ),
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_no": partition_id, "file": relative_path, **stats}]
            )

    sorted_df = texts_df.repartitionByRange(
        n_partitions, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    files_df = sorted_df.mapInArrow(
        write_partition,
        "file_no long, file string, n_docs long, n_tokens long, n_sequences long",
    )
    offset_exprs = (
        f"sum(n_{unit}s) OVER (ORDER BY file_no) - n_{unit}s AS first_{unit}"
        for unit in ("token", "sequence")
    )
    files_df.selectExpr("*", *offset_exprs).write.parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    The ids include the end token and are always little-endian 32-bit integers, regardless of the stored type.
    """
    input_dir = input_dir if urlparse(input_dir).scheme else os.path.abspath(input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                open_token_file(f"{input_dir}/{entry['file']}"), entry["first_token"]
            )

    configure_worker_path()
    index_df = spark.read.parquet(f"{input_dir}/index").select("file", "first_token")
    return index_df.repartition(index_df.count() or 1).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequenceDataset:
    """Random-access dataset of the sequences in a directory, for data loaders. Does not require a Spark session."""

    def __init__(self, input_dir: str):
        file_system, path = _resolve_filesystem(f"{input_dir}/index")
        index = (
            pq.read_table(path, filesystem=file_system).sort_by("file_no").to_pydict()
        )
        self._firsts = index["first_sequence"]
        self._count = sum(index["n_sequences"])
        self._file = lru_cache(_MAX_OPEN_FILES)(
            lambda file_index: open_token_file(
                f"{input_dir}/{index['file'][file_index]}"
            )
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, sequence_index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. On a mounted file system both are zero-copy views."""
        if not 0 <= sequence_index < self._count:
            raise IndexError(sequence_index)
        file_index = bisect_right(self._firsts, sequence_index) - 1
        reader = self._file(file_index)
        batch_index, row_index = divmod(
            sequence_index - self._firsts[file_index],
            int(reader.schema.metadata[b"batch_sequences"]),
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def open_token_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file, memory-mapping it if the file system allows."""
    file_system, path = _resolve_filesystem(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if not urlparse(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _iter_sequence_batches(
    documents: Iterable[tuple[int | None, np.ndarray]],
    layout: TokenLayout,
    id_type: type,
) -> Iterator[pa.RecordBatch]:
    capacity = layout.sequence_length * layout.batch_sequences
    ids = np.zeros(capacity, id_type)
    n_tokens = 0
    doc_id_by_end = {}
    for doc_id, remaining in documents:
        while len(remaining):
            chunk = remaining[: capacity - n_tokens]
            remaining = remaining[capacity - n_tokens :]
            ids[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            if not len(remaining):
                doc_id_by_end[n_tokens] = doc_id
            if n_tokens == capacity:
                yield _build_record_batch(ids, n_tokens, doc_id_by_end, layout)
                ids = np.zeros(capacity, id_type)
                n_tokens = 0
                doc_id_by_end = {}
    if n_tokens:
        yield _build_record_batch(ids, n_tokens, doc_id_by_end, layout)


def _build_record_batch(
    ids: np.ndarray,
    n_tokens: int,
    doc_id_by_end: dict[int, int | None],
    layout: TokenLayout,
) -> pa.RecordBatch:
    length = layout.sequence_length
    n_rows = -(-n_tokens // length)
    row_indices, last_token_offsets = np.divmod(
        np.fromiter(doc_id_by_end, np.int32) - 1, length
    )
    doc_ends = to_struct_array(
        doc_id=pa.array(doc_id_by_end.values(), pa.int64()),
        end=pa.array(last_token_offsets + 1),
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(
            pa.array(ids[: n_rows * length]), length
        ),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(n_rows * length) < n_tokens), length
        ),
        "doc_ends": to_list_array(doc_ends, row_indices, n_rows),
    }
    return pa.record_batch(
        columns, metadata={"batch_sequences": str(layout.batch_sequences)}
    )


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> dict[str, int]:
    (file_system, path), first_batch = _resolve_filesystem(path), next(batches)
    stats = {"n_docs": 0, "n_tokens": 0, "n_sequences": 0}
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            stats["n_docs"] += len(batch["doc_ends"].values)
            stats["n_tokens"] += batch["attention_mask"].values.true_count
            stats["n_sequences"] += batch.num_rows
    return stats


def _iter_document_batches(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each batch, carrying trailing token ids over to the next batch."""
    buffered_ids = []
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        buffered_ids.append(batch["input_ids"].values.to_numpy())
        doc_ends = batch["doc_ends"].values
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        if len(doc_ends):
            ids = np.concatenate(buffered_ids, dtype=ID_TYPE)
            end_offsets = (
                row_indices * batch["input_ids"].type.list_size
                + doc_ends.field("end").to_numpy()
            )
            boundaries = np.append(0, end_offsets + len(ids) - len(buffered_ids[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ends.field("doc_id"),
                    "start": token_offset + boundaries[:-1],
                    "n_tokens": np.diff(boundaries),
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(
                            ids[: boundaries[-1]], boundaries[1:-1]
                        )
                    ],
                }
            )
            buffered_ids = [ids[boundaries[-1] :]]
            token_offset = token_offset + boundaries[-1]
