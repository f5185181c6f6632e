"""Shared document model for the operators that compare, count or pack documents.

Documents are keyed by ``doc_id``, and rows with a null id are dropped. Rows that share an id are
deduplicated by keeping the maximum row, compared column by column with ``text`` first, so results
do not depend on row order. Null text is treated as empty. Operators select the columns they need
up front, so extra columns cannot cause name collisions. Empty input produces empty output.

Long texts are never truncated. Each text is processed in a single task and takes tens of times its
size in memory, so executor memory per core limits the maximum text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stockflow.operators.joins import anti_join
from stockflow.sources.schemas import INT, LONG, STRING, Table, schema

DOCUMENTS = Table(
    "documents",
    schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)
LABELS = Table("labels", schema(doc_id=LONG, quality=INT))
BENCHMARK = Table("benchmark", schema(item_id=LONG, text=STRING))
EMBEDDINGS = Table(
    "embeddings", schema(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT)
)


def deduplicate_by_id(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select ``key`` as a bigint and the given columns, keeping the maximum row per non-null key.

    Eagerly runs a job on the key column to check for duplicates, so the other columns are only
    shuffled when duplicates exist.
    """
    df = df.select(F.col(key).cast("bigint"), *columns).where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where(F.col("count") > 1).count():
        return df
    max_rows = df.groupBy(key).agg(F.max(F.struct(*df.columns[1:])).alias("row"))
    return max_rows.select(key, "row.*")


def documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``text`` and the given columns."""
    return deduplicate_by_id(docs, "doc_id", F.col("text").cast("string"), *columns)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, preserving all columns."""
    # Rejected ids grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    rejected_ids = rejected.select("doc_id").hint("shuffle_hash")
    return anti_join(docs.where(F.isnotnull("doc_id")), rejected_ids, "doc_id")


def fold(num_folds: int) -> Column:
    """Assign a holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
