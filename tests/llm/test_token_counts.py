"""Token count tests: incremental totals match a full recount after any sequence of changes."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import token_counts as counting
from stockflow.llm.queries import token_counts
from stockflow.llm.subwords import Vocabulary
from stockflow.llm.token_counts import JOURNAL, TokenLedger
from stockflow.sources.store import TableStore
from tests.llm.support import generate_words
from tests.support.failures import stopped_at_commit
from tests.support.tables import assert_same_rows, collect_sorted


def changes(spark, *rows):
    schema = "doc_id long, text string, source string, lang string, deleted boolean"
    return spark.createDataFrame(list(rows), schema).withColumn(
        "n_tokens", F.lit("extra")
    )


def reference_token_counts(docs, vocabulary, ids_of):
    totals = defaultdict(lambda: np.zeros(3, int))
    for text, source, lang in docs:
        totals[source, lang] += 1, len(ids_of(text)), len((text or "").encode())
    return [
        (*group_key, vocabulary.version, *counts)
        for group_key, counts in totals.items()
    ]


def test_totals_reflect_inserts_updates_and_deletes(spark, output, vocabulary, ids_of):
    rng, active_docs = random.Random(5), {}
    ledger = TokenLedger(TableStore(spark, output))
    for batch_id in range(3):
        rows = []
        for doc_id in rng.sample(range(40), 25):
            text = rng.choice([None, "", " ".join(generate_words(rng.random(), 9))])
            active_docs[doc_id] = (
                text,
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
            )
            rows.append((doc_id, *active_docs[doc_id], rng.choice([True, False, None])))
            if rows[-1][-1]:
                del active_docs[doc_id]
        ledger.apply(str(batch_id), changes(spark, *rows), vocabulary)
        assert_same_rows(
            ledger.totals(),
            reference_token_counts(active_docs.values(), vocabulary, ids_of),
        )
    ledger.compact()
    assert ledger.store.read(JOURNAL).count() == len(active_docs)
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(active_docs.values(), vocabulary, ids_of),
    )


def test_batch_is_applied_exactly_once_across_failures_and_replays(
    spark, output, vocabulary
):
    def open_ledger():
        return TokenLedger(TableStore(spark, output))

    insert_df = changes(spark, (1, "one two", "web", "en", False))
    with stopped_at_commit(1):
        open_ledger().apply("insert", insert_df, vocabulary)
    assert open_ledger().totals().collect() == []
    with stopped_at_commit(1, recorded=True):
        open_ledger().apply("insert", insert_df, vocabulary)
    open_ledger().apply(
        "move", changes(spark, (1, "one", "books", "en", False)), vocabulary
    )
    open_ledger().apply("insert", insert_df, vocabulary)
    open_ledger().apply("nothing", changes(spark), vocabulary)
    assert collect_sorted(open_ledger().totals()) == [
        ("books", "en", vocabulary.version, 1, 1, 3)
    ]


def test_edge_case_rows_with_two_tokenizer_versions(spark, output, vocabulary):
    rows = [
        (None, "no id"),
        (1, "a"),
        (1, "b b"),
        (1, "b b"),
        (2, "gone"),
        (3, "so " * 200_000),
    ]
    tombstone = (2, None, None, None, True)
    batch_df = changes(spark, *[(*row, "web", "en", None) for row in rows], tombstone)
    bpe_vocabulary = Vocabulary.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    ledger = TokenLedger(TableStore(spark, output))
    for vocab in (vocabulary, bpe_vocabulary):
        ledger.apply("first", batch_df, vocab)
    assert collect_sorted(ledger.totals(), "tokenizer", "n_docs", "n_tokens") == [
        (bpe_vocabulary.version, 2, 200_003),
        (vocabulary.version, 2, 200_002),
    ]


def test_only_changed_documents_are_tokenized(spark, output, vocabulary, monkeypatch):
    def spy_count(docs, vocabulary, original_count=counting._count):
        tokenized_ids.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
        return original_count(docs, vocabulary)

    ledger = TokenLedger(TableStore(spark, output))
    tokenized_ids = []
    monkeypatch.setattr(counting, "_count", spy_count)
    initial_rows = [(n, "one", "en", None, False) for n in (1, 2, 3)]
    updated_rows = [
        initial_rows[0],
        (2, "one two", "en", None, False),
        (3, "one", None, "en", False),
    ]
    for batch_id, rows in [
        ("first", initial_rows),
        ("second", updated_rows),
        ("second", updated_rows),
    ]:
        ledger.sync(batch_id, changes(spark, *rows), vocabulary)
    assert tokenized_ids == [[1, 2, 3], [2, 3]]
    assert collect_sorted(ledger.totals(), "source", "n_tokens") == [
        (None, 1),
        ("en", 3),
    ]


def test_successive_corpus_snapshots_match_reference(
    spark, medium, small, output, vocabulary, ids_of
):
    for data_dir in (small, medium, small):
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
            "text", "source", "lang"
        )
        expected = reference_token_counts(docs_df.collect(), vocabulary, ids_of)
        assert_same_rows(token_counts(spark, data_dir, output), expected)
