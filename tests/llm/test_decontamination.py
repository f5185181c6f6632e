"""Check partition filtering and bit-parallel verification against the full edit distance table."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm.corpus import exclude_documents
from stockflow.llm.decontamination import find_closest_match, find_leaks
from stockflow.llm.queries import decontamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    find_best_substring_match,
    create_documents_df,
    generate_words,
)
from tests.support.tables import assert_same_rows, collect_sorted

SYMBOLS = st.integers(0, 3)


def create_items_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=90), st.lists(SYMBOLS, max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == find_best_substring_match(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "index_bytes"), [(0, 10**6), (0.2, 300), (0.4, 10**6)]
)
def test_finds_all_matches_within_error_rate(spark, error_rate, index_bytes):
    rng = random.Random(7)
    items = [generate_words(n, rng.randrange(5, 30), 12) for n in range(12)]
    docs = []
    for n in range(120):
        edited_item = list(rng.choice(items))
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(edited_item) + 1)
            edited_item[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(2), 12
            )
        docs.append(
            generate_words(f"a{n}", n % 9, 12)
            + edited_item
            + generate_words(f"z{n}", n % 5, 12)
        )
    expected = [
        (doc_id, item_id, *best_match, len(item), True)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (best_match := find_best_substring_match(item, doc))[0]
        <= len(item) * error_rate + 1e-9
    ]
    docs, items = ([*enumerate(map(" ".join, texts))] for texts in (docs, items))
    leaks_df = find_leaks(
        create_documents_df(spark, docs),
        create_items_df(spark, items),
        error_rate,
        5,
        index_bytes,
    )
    assert len(expected) > 20
    assert_same_rows(leaks_df, expected)


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    # Synthetic benchmark question.
    question = "Which émigré painted the well-known blue horse?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, " ?! "),
        (4, "the same"),
        (None, "lone"),
    ]
    reformatted = "WHICH ÉMIGRÉ painted “the” well known\nblue horse"
    rows = [
        (1, f"Q: {reformatted}."),
        (2, "pad " * 200_000 + question),
        (3, "The same."),
        (4, "Lone"),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, question), *EDGE_CASE_ROWS])
    matches_df = find_leaks(docs_df, create_items_df(spark, items))
    assert collect_sorted(matches_df.where("NOT is_conclusive")) == [
        (-5, 4, 0, 3, 2, False)
    ]
    leaks_df = matches_df.where("is_conclusive").drop("is_conclusive")
    expected = [
        (None, 1, 0, 8),
        (1, 1, 0, 9),
        (2, 1, 0, 200_008),
        (3, 4, 0, 2),
        (4, None, 0, 1),
    ]
    assert collect_sorted(leaks_df.drop("item_words")) == expected
    assert_same_rows(
        exclude_documents(docs_df, leaks_df).select("doc_id", "text"),
        EDGE_CASE_ROWS[1:],
    )


def test_empty_documents_or_items(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_items_df(spark, EDGE_CASE_ROWS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, EDGE_CASE_ROWS), create_items_df(spark, [])
        ).collect()
        == []
    )


def test_full_corpus_finds_verbatim_leaks_and_reports_correct_distances(
    spark, production, medium, corpus
):
    items = dict(spark.read.parquet(f"{medium}/benchmark.parquet").collect())
    leaks = decontamination(spark, medium).collect()
    exact_matches = {
        (d, i)
        for d, text in corpus.items()
        for i, item in items.items()
        if item in text
    }
    assert exact_matches and exact_matches <= {
        (leak.doc_id, leak.item_id) for leak in leaks
    }
    for doc_id, item_id, distance, end_word, *_ in leaks:
        texts = items[item_id], corpus[doc_id]
        item, doc = (re.findall(r"[^\W_]+", text.lower()) for text in texts)
        assert (distance, end_word) == find_best_substring_match(
            item, doc
        ) and distance <= len(item) / 5
