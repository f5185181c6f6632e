"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

To avoid re-tokenizing the whole corpus after every change, a batch tokenizes only the documents
whose digest differs from the one in the journal. For each, it retracts the previous counts and adds
the new ones. These signed rows are summed per group and appended to the totals. The journal and
totals are committed atomically, and a batch whose name is already committed is skipped, so a failed
job can safely be retried.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.llm.corpus import deduplicate_by_id
from stockflow.llm.subwords import Vocabulary
from stockflow.llm.tasks import Columns, map_chunks
from stockflow.operators.joins import semi_join, anti_join
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import LONG, STRING, Table, schema
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append, replace

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]

_REVISION_KEY = ["doc_id", "digest"]
_COLUMN_TYPES = dict.fromkeys(GROUP_COLUMNS, STRING) | dict.fromkeys(
    MEASURE_COLUMNS, LONG
)
JOURNAL = Table("token_journal", schema(doc_id=LONG, digest=LONG, **_COLUMN_TYPES))
TOTALS = Table("token_totals", schema(**_COLUMN_TYPES))


def _sum_deltas(deltas_df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed deltas per key, dropping keys whose measures all net to zero."""
    summed_df = deltas_df.groupBy(*keys).agg(*sum_columns(*MEASURE_COLUMNS))
    return summed_df.where(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)


def _document_digest() -> Column:
    """Hash the columns that affect a document's counts, with null flags as xxhash64 skips nulls."""
    return F.xxhash64("text", "source", F.isnull("source"), "lang", F.isnull("lang"))


def _count(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_tokens(chunk: pa.Table) -> Columns:
        _, offsets = vocabulary.encode(chunk["text"])
        byte_counts = pc.binary_length(chunk["text"]).fill_null(0)
        return *chunk.drop_columns("text").columns, np.diff(offsets), byte_counts

    key_schema = "doc_id bigint, digest bigint, source string, lang string"
    texts_df = docs.select(*_REVISION_KEY, "source", "lang", "text")
    counts_df = map_chunks(
        texts_df, count_tokens, f"{key_schema}, n_tokens bigint, n_bytes bigint"
    )
    return counts_df.select(
        "*", *alias_columns(tokenizer=F.lit(vocabulary.version), n_docs=F.lit(1))
    )


class TokenLedger:
    """Maintains a journal of per-document count deltas and the derived totals in a table store."""

    def __init__(self, store: TableStore):
        self.store = store

    def apply(self, batch: str, changes: DataFrame, vocabulary: Vocabulary) -> None:
        """Apply a named batch of changes to the counts of one tokenizer version, at most once.

        Each row of ``doc_id``, ``text``, ``source`` and ``lang`` upserts a document. If the optional
        ``deleted`` column is true, the row deletes the document if it exists. For duplicate ids, a
        delete takes precedence, followed by the greatest text. Rows with a null id are ignored.
        Null text counts as a document with zero tokens, and a null source or language forms its own
        group. Special tokens are not counted. Other columns are ignored, an empty batch is a no-op,
        and even a very long text is tokenized in a single task.
        """
        self._commit(f"tokens:{vocabulary.version}:{batch}", changes, vocabulary)

    @scratch_scope()
    def _commit(self, name: str, changes: DataFrame, vocabulary: Vocabulary) -> None:
        if self.store.has_batch(name):
            return
        has_deletes = "deleted" in changes.columns
        is_deleted = F.col("deleted").eqNullSafe(True) if has_deletes else F.lit(False)
        string_cols = [
            F.col(column).cast("string") for column in ("text", "source", "lang")
        ]
        changes = deduplicate_by_id(
            changes, "doc_id", is_deleted.alias("deleted"), *string_cols
        )

        # Filter on the batch's id range so that journal files outside it are pruned.
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        journal_df = self.store.read(JOURNAL).where(
            F.col("tokenizer") == vocabulary.version
        )
        entries_df = semi_join(
            journal_df.where(F.col("doc_id").between(min_id, max_id)), changes, "doc_id"
        )
        stale_df = materialize(
            _sum_deltas(entries_df, [*_REVISION_KEY, *GROUP_COLUMNS])
        )
        upserts_df = changes.where(~F.col("deleted")).withColumn(
            "digest", _document_digest()
        )
        if not stale_df.isEmpty():
            revisions_df = materialize(upserts_df.select(_REVISION_KEY))
            upserts_df = semi_join(
                upserts_df,
                materialize(anti_join(revisions_df, stale_df, _REVISION_KEY)),
                "doc_id",
            )
            stale_df = anti_join(stale_df, revisions_df, _REVISION_KEY)
        retractions_df = stale_df.withColumns(
            {measure: -F.col(measure) for measure in MEASURE_COLUMNS}
        )
        signed_df = _count(upserts_df, vocabulary).unionByName(retractions_df)
        deltas_df = materialize(
            _sum_deltas(signed_df, [*_REVISION_KEY, *GROUP_COLUMNS])
        )
        self.store.commit(
            name,
            append(JOURNAL, deltas_df),
            append(TOTALS, _sum_deltas(deltas_df, GROUP_COLUMNS)),
        )

    def sync(self, batch: str, docs: DataFrame, vocabulary: Vocabulary) -> None:
        """Apply a full corpus snapshot as a batch, upserting its documents and deleting all others.

        The batch is skipped only if it was the last one applied, so earlier snapshots can be restored.
        """
        journal_df = self.store.read(JOURNAL).where(
            F.col("tokenizer") == vocabulary.version
        )
        deletes_df = anti_join(journal_df.select("doc_id").distinct(), docs, "doc_id")
        upserts_df = docs.select("doc_id", "text", "source", "lang")
        name = self.store.rebuild_name(JOURNAL, f"tokens:{vocabulary.version}:{batch}")
        self._commit(
            name,
            union_by_name(upserts_df, deletes_df.withColumn("deleted", F.lit(True))),
            vocabulary,
        )

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group."""
        return _sum_deltas(self.store.read(TOTALS), GROUP_COLUMNS)

    def compact(self) -> None:
        """Compact all deltas into one row per document and per group, leaving totals unchanged."""
        compacted_df = _sum_deltas(
            self.store.read(JOURNAL), [*_REVISION_KEY, *GROUP_COLUMNS]
        )
        self.store.commit(
            f"tokens:compact:{len(self.store.batches(JOURNAL))}",
            replace(JOURNAL, compacted_df.orderBy("doc_id")),
            replace(TOTALS, self.totals()),
        )
