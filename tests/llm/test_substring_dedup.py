"""Substring dedup tests: relative Lempel-Ziv factors cover exactly the repeated word windows."""

import random
from hashlib import sha256

import pytest

from stockflow.llm.queries import substring_dedup
from stockflow.llm.substring_dedup import (
    find_long_factors,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    find_repeated_window_positions,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_sorted


def test_finds_window_across_factor_boundary():
    target = b"a b c d e".split()
    reference = b"a b c d x c d e".split()
    assert list(find_long_factors(target, reference, 3)) == [(0, 4, 0), (2, 3, 5)]


def test_factor_can_overlap_its_source():
    assert list(find_long_factors(b"a b a b a b a".split(), None, 3)) == [(2, 5, 0)]


def test_preserves_surrounding_whitespace_and_reports_sources(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c d"), (2, "x\n\na  b\tc d y\nB c d"), (3, "z b c d\n")]
    )
    assert collect_sorted(
        remove_repeated_passages(docs_df, 3), "doc_id", "text", "spans"
    ) == [
        (1, "a b c d", []),
        (2, "x\n\ny\nB c d", [(1, 5)]),
        (3, "z ", [(1, 4)]),
    ]
    assert collect_sorted(find_repeated_passages(docs_df, 3)) == [
        (2, 1, 4, 1, 0),
        (3, 1, 3, 1, 1),
    ]


@pytest.mark.parametrize(("window", "block_words"), [(1, 50), (6, 4), (20, 64)])
def test_overlapping_repeats_and_edge_case_rows_match_reference(
    spark, many_shards, window, block_words
):
    rng = random.Random(window)
    passage = generate_words("passage", 300)
    rows = [
        *EDGE_CASE_ROWS,
        (900, "la " * 700),
        (901, "do re mi " * 9),
        (902, "hum " * (window + 1)),
    ]
    for n in range(90):
        start = rng.randrange(280)
        excerpt = passage[start : start + rng.randrange(45)]
        rows.append(
            (
                n,
                " ".join(
                    generate_words(n, rng.randrange(30), 3)
                    + excerpt
                    + generate_words(-n, n % 4)
                ),
            )
        )
    words_by_doc = {
        doc_id: split_words(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    repeated_positions = find_repeated_window_positions(words_by_doc, window)

    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_words
    ).collect()
    assert sorted(row.doc_id for row in result) == list(words_by_doc)
    for doc_id, text, n_words, n_removed, spans in result:
        removed_positions, words = repeated_positions[doc_id], words_by_doc[doc_id]
        assert [pos for span in spans for pos in range(*span)] == sorted(
            removed_positions
        )
        assert split_words(text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (n_words, n_removed) == (len(words), len(removed_positions))


def test_long_duplicate_passage_and_empty_input(spark):
    text = " ".join(generate_words("long", 150_000))
    result_df = remove_repeated_passages(
        create_documents_df(spark, [(1, text), (2, f"first {text} last")])
    )
    assert collect_sorted(result_df, "doc_id", "text") == [(1, text), (2, "first last")]
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_full_corpus_matches_reference(spark, production, medium, corpus):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in corpus.items()}
    expected = []
    for doc_id, removed_positions in find_repeated_window_positions(
        words_by_doc, 20
    ).items():
        retained_text = " ".join(
            word
            for pos, word in enumerate(words_by_doc[doc_id])
            if pos not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words_by_doc[doc_id]),
                len(removed_positions),
                sha256(retained_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(substring_dedup(spark, medium), expected)
