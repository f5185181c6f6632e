"""Tests that phrase counts from the chunk dictionary match a full scan of every document."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm import collocations as mining
from stockflow.llm.collocations import find_collocations
from stockflow.llm.phrase_counts import (
    PhraseChunker,
    build_chunk_dictionary,
    frequent_phrases,
)
from stockflow.llm.queries import phrase_collocations
from tests.llm.support import (
    LOWER_CASE,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    run_sql_definition,
    generate_words,
    create_tagged_documents_df,
)
from tests.support.tables import assert_same_rows, collect_sorted


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for start in range(len(words)):
                for n_words in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + n_words]),
                    ] += 1
    return counts


def reference_collocations(rows, min_count, top, max_words):
    counts = reference_ngram_counts(rows, max_words)
    candidates = []
    padded_phrases = {
        (lang, ngram): f" {' '.join(ngram)} "
        for lang, ngram in counts
        if ngram[1:] and counts[lang, ngram] >= min_count
    }
    for (lang, words), phrase in padded_phrases.items():
        count, other_keys = counts[lang, words], (
            key for key in padded_phrases if key[0] == lang and key[1] != words
        )
        if not any(
            phrase in padded_phrases[key] and 2 * counts[key] >= count
            for key in other_keys
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left_count, right_count = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            candidates.append(
                (
                    lang,
                    -(10**6 * count * count // (left_count * right_count)),
                    -count,
                    phrase[1:-1],
                    left_count,
                    right_count,
                )
            )
    ranks = Counter()
    for lang, score, count, phrase, left_count, right_count in sorted(candidates):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase, -count, left_count, right_count, counts[
                lang, ()
            ], -score


def generate_documents(count):
    rng = random.Random(6)
    words = ["a", "A", "b", "É", "é", "😀", "\uffff", "x\x00"]
    words += ["new york city", "ad hoc", "so so so"]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", " ;", "\r\n", "\x0b", "?!", ":"]

    def generate_text():
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )

    texts = [generate_text() for _ in range(count // 2)]
    return [
        (doc_id, rng.choice(texts), rng.choice(["en", "", "und", None]))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    "parser", [PhraseChunker(2, 1), PhraseChunker(3, 4), PhraseChunker(5, 1000)]
)
def test_counts_each_occurrence_once_regardless_of_chunk_boundaries(
    spark, many_shards, parser
):
    rows = generate_documents(120)
    counts = reference_ngram_counts(rows, parser.max_words).items()
    expected = [
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in counts
        if count >= 2 or not ngram
    ]
    assert_same_rows(
        frequent_phrases(create_tagged_documents_df(spark, rows, "lang"), 2, parser),
        expected,
    )


def test_chunks_overlap_by_one_window_and_are_prefix_free():
    words = generate_words(1, 3_000, 12)
    chunks = PhraseChunker(3, 5).parse(
        pa.table({"lang": ["en"], "text": [" ".join(words)]})
    )
    first_chunk, *remaining_chunks = [
        text.decode().split() for text in chunks["text"].to_pylist()
    ]
    assert (
        first_chunk + [word for chunk in remaining_chunks for word in chunk[2:]]
        == words
    )
    interior_chunks = set(map(tuple, remaining_chunks[:-1]))
    assert len(interior_chunks) > 100
    assert not any(
        chunk[:length] in interior_chunks
        for chunk in interior_chunks
        for length in range(len(chunk))
    )


def test_deduplicates_repeated_passage_regardless_of_offset(spark):
    passage = generate_words(0, 1_000)
    rows = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 7) + passage), "en")
        for doc_id in range(1, 101)
    ]
    chunks_df = build_chunk_dictionary(
        create_tagged_documents_df(spark, rows, "lang")
    ).rows
    total_length, max_frequency = chunks_df.agg(
        F.sum(F.length("text")), F.max("frequency")
    ).first()
    assert max_frequency == 100 and total_length < 0.1 * sum(
        len(text) for _, text, _ in rows
    )


@pytest.mark.parametrize("max_words", [3, 4])
def test_scores_ties_and_nested_phrases_match_reference(spark, max_words):
    rows = generate_documents(200)
    result_df = find_collocations(
        create_tagged_documents_df(spark, rows, "lang"),
        6,
        70,
        parser=PhraseChunker(max_words, 3),
    )
    assert_same_rows(result_df, reference_collocations(rows, 6, 70, max_words))


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**15
    rows = [("", 0, 9 * count), ("x", 1, count + 1), ("y", 1, count), ("x y", 2, count)]
    counts_df = spark.createDataFrame(rows, "phrase string, n_words int, count long")
    counts_df = counts_df.withColumn("lang", F.lit("en"))
    monkeypatch.setattr(mining, "frequent_phrases", lambda *_: counts_df)
    assert collect_sorted(find_collocations(None)) == [
        ("en", 1, "x y", count, count + 1, count, 9 * count, 999_999)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "on and " * 150_000), (2, "?!")]
    result_df = find_collocations(
        create_tagged_documents_df(spark, [(*row, None) for row in rows], "lang"),
        min_count=1,
    )
    expected = reference_collocations(
        [(*row, None) for row in get_texts_by_id(rows).items()], 1, 2000, 3
    )
    assert_same_rows(result_df, expected)
    for rows_without_words in ([], [(1, None, "en"), (2, " . ", "en")]):
        assert (
            find_collocations(
                create_tagged_documents_df(spark, rows_without_words, "lang")
            ).collect()
            == []
        )


def test_full_corpus_matches_sql_definition(spark, production, medium):
    assert_same_rows(
        phrase_collocations(spark, medium),
        run_sql_definition(medium, "top_collocations"),
    )
