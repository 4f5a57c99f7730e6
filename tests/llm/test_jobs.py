"""Integration tests for the jobs and the corpus pipeline, using the sample tables."""

import hashlib
import shutil
import zlib
from collections import Counter
from functools import partial

import pandas as pd
import pytest

import corpus_pipeline
from placeknot.llm import __main__ as command_line
from placeknot.llm import jobs
from placeknot.llm.near_duplicates import cluster_near_duplicates
from placeknot.operators import joins
from placeknot.operators.parallel import run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_secret_scan import reference_secret_spans


def table(directory, name):
    return pd.read_parquet(f"{directory}/{name}")


@pytest.mark.parametrize(
    ("job", "name", "truth", "prediction", "fold", "accuracy"),
    [
        (jobs.document_languages, "documents", "lang", "lang_pred", (5, 0), 0.98),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.97),
        (jobs.quality_scores, "labels", "quality", "predicted", (3, 1), 0.98),
    ],
)
def test_predicts_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path, job, name, truth, prediction, fold, accuracy
):
    for table_name in ("documents", "labels"):
        shutil.copyfile(
            f"{sample_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    truth_df = table(sample_dir, f"{name}.parquet")
    held_out = truth_df.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
    )
    corrupted_labels = truth_df[truth].mask(
        held_out, "wrong" if truth == "lang" else 1 - truth_df[truth]
    )
    truth_df.assign(**{truth: corrupted_labels}).to_parquet(
        tmp_path / f"{name}.parquet"
    )

    result_df = job(spark, str(tmp_path)).toPandas()
    assert (
        len(result_df) == len(table(sample_dir, "documents.parquet"))
        and result_df.score.between(0, 1).all()
    )
    eval_df = truth_df[held_out].merge(result_df)
    assert (
        eval_df.held_out.all()
        and (eval_df[truth] == eval_df[prediction]).mean() >= accuracy
    )


def test_secret_report_lists_and_hashes_spans(spark, sample_dir):
    report_df = (
        jobs.secret_report(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents.parquet"))
    )
    assert report_df.n_assign.sum() > 0
    for row in report_df.itertuples():
        expected = [
            ":".join(map(str, span)) for span in reference_secret_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected
        ) <= set(row.spans.split(","))


def test_cli_ledger_counts_unchanged_corpus_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    for run_name in ("first", "second"):
        command_line.main(
            [
                "token_totals",
                sample_dir,
                f"{tmp_path}/{run_name}",
                "--ledger-dir",
                f"{tmp_path}/ledger",
            ]
        )
    texts = table(sample_dir, "documents.parquet").text
    assert table(tmp_path, "second").n_tokens.sum() == sum(
        map(len, reference_token_ids(texts))
    )
    assert len(list((tmp_path / "ledger").iterdir())) == 1


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample plus a synthetic duplicate of a high-quality document, rewrapped so line dedup leaves it intact."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for table_name in ("labels", "benchmark"):
        shutil.copyfile(
            f"{sample_dir}/{table_name}.parquet", data_dir / f"{table_name}.parquet"
        )
    raw_df = table(sample_dir, "documents.parquet")
    high_quality_df = table(sample_dir, "labels.parquet").query("quality == 1")
    original_df = raw_df[
        raw_df.doc_id.isin(high_quality_df.doc_id) & (raw_df.text.str.count("\n") > 5)
    ].nsmallest(1, "doc_id")
    duplicate_df = original_df.assign(
        doc_id=raw_df.doc_id.max() + 1, text=original_df.text.str.replace("\n", " ")
    )
    pd.concat([raw_df, duplicate_df], ignore_index=True).to_parquet(
        data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished_run(spark, corpus_dir, tmp_path_factory):
    """Run the pipeline on the sample corpus and return its output directory and result."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    return (
        output_dir,
        corpus_pipeline.run(spark, corpus_dir, str(output_dir)).toPandas(),
    )


def test_each_pipeline_stage_takes_effect(spark, corpus_dir, finished_run):
    output_dir, packed = finished_run
    raw = table(corpus_dir, "documents.parquet")
    filtered, line_deduped, doc_deduped, clean, _ = (
        table(output_dir, name) for name, _ in corpus_pipeline.STAGES
    )
    for before, after in zip(
        (raw, filtered, line_deduped, doc_deduped),
        (filtered, line_deduped, doc_deduped, clean),
    ):
        assert set(after.doc_id) < set(before.doc_id) and len(after) > 0.8 * len(before)
        assert (
            after.dtypes.equals(raw.dtypes)
            and (after.n_chars == after.text.str.len()).all()
        )

    assert filtered.merge(table(corpus_dir, "labels.parquet")).quality.mean() > 0.99
    lines = line_deduped.text.str.split("\n").explode()
    assert lines[lines.str.strip() != ""].is_unique and doc_deduped.text.is_unique
    clusters = cluster_near_duplicates(
        jobs.read_corpus_table(spark, corpus_dir)
    ).toPandas()
    assert doc_deduped.merge(clusters).class_id.is_unique
    assert not any(
        item in text
        for item in table(corpus_dir, "benchmark.parquet").text
        for text in clean.text
    )
    assert packed.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(clean.doc_id, reference_token_ids(clean.text))
    }
    assert (packed.ids.map(zlib.crc32) == packed.ids_crc32).all()


@pytest.mark.parametrize(
    "filter_words", [joins.MAX_FILTER_WORDS, pytest.param(0, marks=pytest.mark.slow)]
)
def test_large_corpus_join_strategies_produce_same_rows(
    spark, corpus_dir, finished_run, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    names, stages = zip(*corpus_pipeline.STAGES)
    stage_outputs = [spark.read.parquet(str(finished_run[0] / name)) for name in names]

    def matches_expected(stage, input_df, expected_df):
        return Counter(stage(spark, input_df, corpus_dir).collect()) == Counter(
            expected_df.collect()
        )

    cases = zip(
        stages,
        [jobs.read_corpus_table(spark, corpus_dir), *stage_outputs],
        stage_outputs,
    )
    assert run_concurrently(
        spark, *(partial(matches_expected, *case) for case in cases)
    ) == [True] * len(stages)


def test_failed_pipeline_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    stage_calls = []

    def drop_document(doc_id, _spark, docs_df, _input_dir):
        stage_calls.append(doc_id)
        if stage_calls == [0, 1]:
            raise OSError("made-up failure")
        return docs_df.where(f"doc_id <> {doc_id}")

    def write_input(name, n_rows):
        pd.DataFrame({"doc_id": range(n_rows)}).to_parquet(tmp_path / f"{name}.parquet")

    for name in ("documents", "labels", "benchmark"):
        write_input(name, 3)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"without_{n}", partial(drop_document, n)) for n in (0, 1)],
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(OSError, match="made-up"):
        run()
    assert run().collect() == run().collect() == [(2,)] and stage_calls == [0, 1, 1]
    write_input("documents", 4)
    assert run().count() == 2 and stage_calls == [0, 1, 1, 0, 1]


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_TEXTS, *[(None, prose(1)), (20, prose(2))] * 2]],
    ids=["none", "odd"],
)
def test_every_stage_handles_edge_case_inputs(spark, sample_dir, rows):
    input_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, input_df, sample_dir)
        assert result_df.dtypes == input_df.dtypes or name == "packing"
        assert {row.doc_id for row in result_df.collect()} <= {
            row.doc_id for row in input_df.collect()
        }
