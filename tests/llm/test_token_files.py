"""Test reading token files with Spark, the dataset loader and PyArrow. All texts are synthetic."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers
from pyspark.errors import AnalysisException

from placeknot.llm import jobs
from placeknot.llm.token_files import (
    TokenLayout,
    TokenSequenceDataset,
    read_token_files,
    write_token_files,
)
from placeknot.llm.tokenizing import DEFAULT_TOKENIZER, Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_packing import reference_token_ids

LAYOUT = TokenLayout(sequence_length=12, batch_sequences=5)
# The tokenizer gives a quotation mark inside a run of punctuation the same ID as the end-of-document token.
TEXTS = [
    *EDGE_CASE_TEXTS,
    'He said ""no"".',
    "<|endoftext|>",
    prose(0, 40_000),
    *(prose(n, n % 40) for n in range(150)),
]


def read_token_rows(spark, folder):
    rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "files"
    rows = [(-doc_id, text) for doc_id, text in enumerate(TEXTS)]
    write_token_files(
        documents(spark, rows), Tokenizer(spark), output_dir.as_uri(), LAYOUT
    )
    (output_dir / "sequences/000001-lost.arrow").write_text(
        "made up: what a lost task left behind"
    )
    return output_dir


@pytest.fixture(scope="module")
def encoded():
    return [[*ids, 1] for ids in reference_token_ids(TEXTS[::-1])]


def test_documents_round_trip_in_doc_id_order(spark, folder, encoded):
    starts = accumulate(map(len, encoded), initial=0)
    assert any(1 in ids[:-1] for ids in encoded)
    assert read_token_rows(spark, folder) == list(
        zip(range(1 - len(TEXTS), 1), starts, map(len, encoded), encoded)
    )


def test_dataset_provides_zero_copy_random_access(folder, encoded):
    dataset = TokenSequenceDataset(str(folder))
    index = pd.read_parquet(folder / "index")
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [dataset[i] for i in reversed(range(len(dataset)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 12 and ids.dtype == np.uint16
        for ids, mask in reversed_sequences
    )
    assert not any(ids.flags.owndata for ids, _ in reversed_sequences)
    unmasked = [
        ids[mask.to_numpy(zero_copy_only=False)]
        for ids, mask in reversed(reversed_sequences)
    ]
    assert np.concatenate(unmasked).tolist() == [
        token for ids in encoded for token in ids
    ]
    assert 1 < len(index) and sum(
        mask.false_count > 0 for _, mask in reversed_sequences
    ) <= len(index)
    assert index.n_docs.sum() == len(TEXTS)
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_token_file_is_readable_as_arrow_stream(folder):
    entry = pd.read_parquet(folder / "index").iloc[0]
    table = pa.ipc.open_stream((folder / entry.file).read_bytes()[8:]).read_all()
    assert table.num_rows == entry.n_sequences
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 12),
        pa.list_(pa.bool_(), 12),
    ]


def test_handles_null_ids_duplicate_rows_and_large_vocabulary(spark, tmp_path):
    extended_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    extended_tokenizer.add_special_tokens([f"<{i}>" for i in range(17_000)])
    extended_tokenizer.save(str(tmp_path / "wide.json"))
    rows = [(7, "<16999>"), (None, ""), (7, "<16999>")]
    write_token_files(
        documents(spark, rows),
        Tokenizer(spark, str(tmp_path / "wide.json")),
        str(tmp_path / "files"),
    )
    ids = [extended_tokenizer.token_to_id("<16999>"), 1]
    assert ids[0] >= 1 << 16
    assert read_token_rows(spark, tmp_path / "files") == [
        (None, 0, 1, [1]),
        (7, 1, 2, ids),
        (7, 3, 2, ids),
    ]


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), Tokenizer(spark), str(tmp_path))
    assert (
        read_token_rows(spark, tmp_path) == []
        and len(TokenSequenceDataset(str(tmp_path))) == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["text"]), Tokenizer(spark), str(tmp_path))


def test_checksum_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id").text
    )
    checksums = [
        zlib.crc32(np.array([*ids, 1], "<u4")) for ids in reference_token_ids(texts)
    ]
    actual = jobs.token_file_checksums(spark, sample_dir).orderBy("doc_id").toPandas()
    assert actual.ids_crc32.tolist() == checksums and actual.start.equals(
        actual.n_tokens.cumsum() - actual.n_tokens
    )
