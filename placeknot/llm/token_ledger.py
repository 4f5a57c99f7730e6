"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas."""

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from placeknot.llm.tokenizing import ID_TYPE, Tokenizer
from placeknot.operators.joins import make_id_joiner
from placeknot.operators.lineage import materialize
from placeknot.sources.files import exists, list_subfolders

_KEY_COLUMNS = ["doc_id", "tokenizer"]
_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_COUNT_SCHEMA = "doc_id long, tokenizer string, n_tokens long, source string, lang string, text_hash long"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return token counts for `documents` (`doc_id`, `text`, `source`, `lang`) as ledger changes. Null text counts 0."""

    def token_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(ids) // ID_TYPE.itemsize for ids in tokenizer.encode(texts)],
            pa.int64(),
        )

    return (
        _select_document_versions(documents, tokenizer)
        .withColumn("n_tokens", arrow_udf(token_counts, "long")("text"))
        .drop("text")
    )


def _select_document_versions(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    group_cols = [col(name).cast("string") for name in ("source", "lang")]
    version = lit(tokenizer.version).alias("tokenizer")
    text_hash = xxhash64("text").alias("text_hash")
    return documents.select(
        col("doc_id").cast("long"), version, *group_cols, text_hash, "text"
    )


class TokenLedger:
    """An append-only ledger with one subfolder per batch, holding its signed entries and the resulting totals.

    A batch is committed once its totals are fully written. A failed attempt leaves a folder that readers ignore, and
    nothing is ever overwritten. A snapshot of the current counts is written every `snapshot_every` batches to bound
    the history that each batch reads. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot_every: int = 16):
        self._spark = spark
        self._folder = folder
        self._snapshot_every = snapshot_every

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` by `source`, `lang` and `tokenizer`. Keeps null keys and omits empty groups."""
        return self._read(
            [f"{batch}/totals" for batch in self._batches()[-1:]], _TOTALS_SCHEMA
        )

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch of changes idempotently. Return False if `batch_id` was already committed.

        `changes` has the schema returned by `count_tokens`. Each row upserts its document for that tokenizer, or
        deletes it if `n_tokens` is null. The old count is recorded as a negative entry and the new one as a positive
        entry, and the totals are updated only from the sums of these entries.

        If a document has several changes, a delete takes precedence, then the highest count. Deleting an unknown
        document is a no-op. Rows with a null id or tokenizer and extra columns are ignored. Empty batches are recorded.
        """
        batches = self._batches()
        if self._holds(batches, batch_id):
            return False
        self._append(batches, batch_id, changes)
        return True

    def reconcile(
        self, batch_id: str, documents: DataFrame, tokenizer: Tokenizer
    ) -> bool:
        """Commit the changes that sync the ledger with `documents`, unless the latest batch already has this id.

        Only new and changed documents are tokenized. An older batch id can be reused to restore that corpus state.
        """
        batches = self._batches()
        if self._holds(batches[-1:], batch_id):
            return False
        self._append(
            batches, batch_id, self._differences(batches, documents, tokenizer)
        )
        return True

    def _differences(
        self, batches: list[str], documents: DataFrame, tokenizer: Tokenizer
    ) -> DataFrame:
        entries = self._entries(batches).filter(col("tokenizer") == tokenizer.version)
        if entries.isEmpty():
            return count_tokens(documents, tokenizer)

        row_hash = xxhash64("text_hash", isnull("source"), "source", "lang")
        incoming = (
            _select_document_versions(documents, tokenizer)
            .groupBy("doc_id")
            .agg(F.min(row_hash), F.max(row_hash))
        )
        stored = _get_active_entries(entries).withColumn("held", row_hash)
        joined = stored.join(incoming.toDF("doc_id", "low", "high"), "doc_id", "full")
        changed = materialize(joined.filter("NOT (held <=> low AND held <=> high)"))
        filter_to_changed = make_id_joiner(
            changed.filter("low IS NOT NULL").select("doc_id"), "doc_id", "left_semi"
        )
        upserts = count_tokens(
            filter_to_changed(_select_document_versions(documents, tokenizer)),
            tokenizer,
        )
        deletes = changed.filter("low IS NULL").select(*_KEY_COLUMNS)
        return upserts.unionByName(deletes, allowMissingColumns=True)

    def _append(self, batches: list[str], batch_id: str, changes: DataFrame) -> None:
        schema = StructType.fromDDL(_COUNT_SCHEMA)
        typed = changes.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        ).dropna(subset=_KEY_COLUMNS)
        top_change = F.max(
            struct(
                isnull("n_tokens").alias("deletes"), *typed.drop(*_KEY_COLUMNS).columns
            )
        ).alias("winner")
        changes = materialize(
            typed.groupBy(*_KEY_COLUMNS)
            .agg(top_change)
            .select(*_KEY_COLUMNS, "winner.*")
            .drop("deletes")
        )

        # Skip the semi join for the first batch: it holds the whole corpus and there is no history to filter yet.
        history = self._entries(batches)
        superseded = _get_active_entries(
            make_id_joiner(changes.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_semi")(
                history
            )
            if batches
            else history
        )
        upserts = changes.dropna(subset="n_tokens").withColumn("sign", lit(1))
        path = f"{self._folder}/{len(batches):010}-{_hash_batch_id(batch_id)}-{uuid.uuid4().hex}"
        upserts.unionByName(superseded.withColumn("sign", lit(-1))).write.parquet(
            f"{path}/entries"
        )
        entries = self._read([f"{path}/entries"], f"{_COUNT_SCHEMA}, sign int")
        if (len(batches) + 1) % self._snapshot_every == 0:
            snapshot = _get_active_entries(history.unionByName(entries))
            snapshot.withColumn("sign", lit(1)).write.parquet(f"{path}/snapshot")

        deltas = entries.selectExpr(
            *_GROUP_COLUMNS,
            "CAST(sign AS LONG) AS n_docs",
            "sign * n_tokens AS n_tokens",
        )
        sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
        totals = self.totals().unionByName(deltas).groupBy(*_GROUP_COLUMNS).agg(*sums)
        totals.filter("n_docs > 0").write.parquet(f"{path}/totals")

    def _batches(self) -> list[str]:
        attempts = (
            list_subfolders(self._spark, self._folder)
            if exists(self._spark, self._folder)
            else []
        )
        return [
            attempt
            for attempt in attempts
            if exists(self._spark, f"{attempt}/totals/_SUCCESS")
        ]

    @staticmethod
    def _holds(batches: list[str], batch_id: str) -> bool:
        return any(
            f"-{_hash_batch_id(batch_id)}-" in batch.rpartition("/")[2]
            for batch in batches
        )

    def _entries(self, batches: list[str]) -> DataFrame:
        """Read the latest snapshot and all signed entries written after it."""
        paths = []
        for batch in reversed(batches):
            has_snapshot = exists(self._spark, f"{batch}/snapshot")
            paths.append(f"{batch}/snapshot" if has_snapshot else f"{batch}/entries")
            if has_snapshot:
                break
        return self._read(paths, f"{_COUNT_SCHEMA}, sign int")

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)


def _get_active_entries(entries: DataFrame) -> DataFrame:
    """Return the counts that have not been retracted by a later entry."""
    balances = entries.groupBy(*entries.drop("sign").columns).agg(
        F.sum("sign").alias("balance")
    )
    return balances.filter("balance > 0").drop("balance")


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:32]
