from collections import Counter

import pyarrow.parquet as pq

from placeknot.llm.token_ledger import TokenLedger
from placeknot.llm.tokenizing import Tokenizer
from placeknot.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_packing import reference_token_ids, tokenizer_path


def make_changes(spark, *rows):
    df = literal_table(
        spark, rows, "doc_id long, tokenizer string, source string, n_tokens long"
    )
    return df.selectExpr("*", "'en' AS lang", "0L AS text_hash", "7 AS sign")


def totals(ledger):
    return {
        (row.source, row.tokenizer): (row.n_docs, row.n_tokens)
        for row in ledger.totals().collect()
    }


def test_inserts_updates_and_deletes_apply_to_totals_exactly_once(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), snapshot_every=2)
    assert totals(ledger) == {}
    first_batch_df = make_changes(
        spark,
        *[(1, "v1", "web", 10)] * 2,
        (2, "v1", "web", 5),
        (3, "v1", None, 2),
        (1, "v2", "web", 8),
    )
    assert ledger.commit("first", first_batch_df)
    assert totals(ledger) == {
        ("web", "v1"): (2, 15),
        (None, "v1"): (1, 2),
        ("web", "v2"): (1, 8),
    }

    updates = (
        (1, "v1", "books", 11),
        (1, "v1", "books", 12),
        (3, "v1", None, 9),
        (3, "v1", None, None),
    )
    assert ledger.commit(
        "second",
        make_changes(spark, *updates, (99, "v1", "web", None), (None, "v1", "web", 1)),
    )
    assert not ledger.commit("first", first_batch_df)
    assert totals(ledger) == {
        ("web", "v1"): (1, 5),
        ("books", "v1"): (1, 12),
        ("web", "v2"): (1, 8),
    }

    # The second batch wrote a snapshot, so the first batch's entries are never read again.
    for part_file in min((tmp_path / "ledger").iterdir()).glob("entries/*.parquet"):
        part_file.write_text("deliberately corrupted")
    assert ledger.commit(
        "third", make_changes(spark, (2, "v1", "web", None))
    ) and ledger.commit("empty", make_changes(spark))
    assert totals(ledger) == {("books", "v1"): (1, 12), ("web", "v2"): (1, 8)}


def test_incomplete_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = make_changes(spark, (1, "v1", "web", 10))
    ledger.commit("only", batch_df)
    next(tmp_path.glob("*/totals/_SUCCESS")).unlink()
    assert totals(ledger) == {}
    assert ledger.commit("only", batch_df) and totals(ledger) == {
        ("web", "v1"): (1, 10)
    }


def test_reconcile_matches_full_recount_and_writes_only_changes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    tokenizer = Tokenizer(spark)
    before = dict(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(20))]))
    after = {n: text for n, text in before.items() if n != 12} | {
        13: "shorter now",
        77: prose(77, 30_000),
    }
    ledger.reconcile(
        "monday", documents(spark, before.items(), lambda n: "ab"[n % 2]), tokenizer
    )
    ledger.reconcile(
        "tuesday",
        documents(spark, [*after.items()] * 2, lambda n: "ab"[n % 2 or n == 14]),
        tokenizer,
    )
    expected_counts = Counter()
    for n, ids in zip(after, reference_token_ids(after.values())):
        expected_counts["ab"[n % 2 or n == 14]] += len(ids)
    assert {
        row.lang: row.n_tokens for row in ledger.totals().collect()
    } == expected_counts
    entries = (
        pq.read_table(max(tmp_path.iterdir()) / "entries")
        .select(["doc_id", "sign"])
        .to_pylist()
    )
    signs = sorted(tuple(entry.values()) for entry in entries)
    assert signs == [(12, -1), (13, -1), (13, 1), (14, -1), (14, 1), (77, 1)]

    other_tokenizer = Tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    ledger.reconcile(
        "other tokenizer", documents(spark, ["two words"]), other_tokenizer
    )
    ledger.reconcile("emptied", documents(spark, []), tokenizer)
    assert totals(ledger) == {(None, other_tokenizer.version): (1, 2)}


def test_reverting_to_earlier_corpus_restores_its_totals(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    tokenizer = Tokenizer(spark)
    corpora = {
        "small": documents(spark, ["two words"]),
        "large": documents(spark, ["now three words", "more"]),
    }
    applied = [
        ledger.reconcile(name, corpora[name], tokenizer)
        for name in ("small", "large", "small", "small")
    ]
    assert applied == [True, True, True, False] and totals(ledger) == {
        (None, tokenizer.version): (1, 2)
    }
