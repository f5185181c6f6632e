"""Check the connected components from the tiled Jaccard join against an all-pairs comparison."""

import random

import numpy as np
import pytest

from stockflow.llm import jaccard_join as join
from stockflow.llm.queries import jaccard_join
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    compute_jaccard_groups,
)
from tests.support.tables import assert_same_rows, collect_sorted


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["this", "that"])
    return " ".join(words)


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in (1, 30, 900, 20_000):
        hashes = np.sort(rng.integers(0, 2**64, size + 40, np.uint64))
        x, y = hashes[40:], hashes[:-9]
        differing_bits = int.from_bytes(join.build_bitmap(x)) ^ int.from_bytes(
            join.build_bitmap(y)
        )
        assert 0.8 < differing_bits.bit_count() / len(set(x) ^ set(y)) <= 1
        assert join.overlap(x, y) == len(set(x) & set(y))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = generate_words("tie", 30)
    texts = [
        words[:14],
        words[:12],
        words[15:28],
        words[15:26],
        ["Hi", "you"],
        ["hi\tYOU"],
        ["hi"],
    ]
    rows = [*enumerate(map(" ".join, texts)), (7, ""), (8, " "), (9, "É"), (10, "é")]
    groups = collect_sorted(
        join.cluster_similar_documents(create_documents_df(spark, rows))
    )
    assert [size for _, size, _ in groups] == [10, 8, 9, 7, 1, 1, 1, 0, 0, 1, 1]
    assert [component_id for _, _, component_id in groups] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_dense_clusters_chains_and_edge_case_rows(
    spark, many_shards, monkeypatch, percent, width
):
    monkeypatch.setattr(join, "TILE", 7)
    monkeypatch.setattr(join, "CROWD", 3)
    rng = random.Random(percent)
    base = generate_words("base", 70)
    chain = generate_words("chain", 120)
    texts = [apply_random_edits(base, rng.randrange(4), rng) for _ in range(70)]
    texts += [" ".join(chain[start : start + 40]) for start in range(0, 80, 3)]
    texts += [" ".join(chain[::-1][:size]) for size in range(4, 120, 7)]
    texts += [" ".join(generate_words(n, rng.randrange(12), 2)) for n in range(50)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    groups_df = join.cluster_similar_documents(
        create_documents_df(spark, rows), percent / 100, width
    )
    assert_same_rows(
        groups_df, compute_jaccard_groups(get_texts_by_id(rows), percent, width)
    )


def test_long_near_duplicates_and_empty_input(spark):
    rng = random.Random(1)
    words = generate_words("long", 60_000)
    rows = [
        (n, apply_random_edits(words, n_edits, rng))
        for n, n_edits in enumerate([0, 1_000, 2_000])
    ]
    groups_df = join.cluster_similar_documents(create_documents_df(spark, rows))
    assert collect_sorted(groups_df, "component_id") == [(0,), (0,), (2,)]
    assert (
        join.cluster_similar_documents(create_documents_df(spark, [])).collect() == []
    )


def test_multiple_corpora_are_clustered_independently(spark, many_shards):
    chain = generate_words("chain", 100)
    windows = [" ".join(chain[start : start + 40]) for start in range(0, 60, 3)]
    # The second corpus reuses IDs from the first but has only every other window, so it forms no chain.
    corpora = [
        dict(enumerate(windows)),
        dict(enumerate([*windows[::-2], windows[1]], 5)),
        {},
    ]
    groups_df = join.cluster_documents_per_corpus(
        [create_documents_df(spark, texts.items()) for texts in corpora]
    )
    expected = [
        (n, *row)
        for n, texts in enumerate(corpora)
        for row in compute_jaccard_groups(texts)
    ]
    assert (
        len({(corpus_id, component_id) for corpus_id, _, _, component_id in expected})
        == 1 + 10
    )
    assert_same_rows(groups_df, expected)


def test_full_corpus_matches_reference(spark, production, medium, corpus):
    assert_same_rows(jaccard_join(spark, medium), compute_jaccard_groups(corpus))
