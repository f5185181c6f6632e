"""Resampling tests: table-driven CRC-32 matches zlib and samples match a naive reference."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import resampling
from stockflow.llm.checksums import BLOCK_BYTES, crc32_spans
from stockflow.llm.queries import importance_resampling
from stockflow.llm.resampling import HashedNgramFeatures, resample
from tests.llm.support import (
    LOWER_CASE,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
)
from tests.support.tables import assert_same_rows, collect_sorted


def reference_resampling(texts, targets, percent, features, min_words, seed):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngram_sizes = range(features.shortest, features.longest + 1)
        ngrams = [
            words[pos : pos + n]
            for n in ngram_sizes
            for pos in range(len(words) - n + 1)
        ]
        return [crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for text in texts.values() for bucket in hash_ngrams(text)
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    rows = []
    for doc_id, text in texts.items():
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        log_ratios = [floor(1000 * log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        uniform = (
            int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + floor(-1000 * log(-log(uniform)))
        rows.append((doc_id, len(tokenize(text)), len(log_ratios), weight, score))
    eligible = sorted((-row[4], row[0]) for row in rows if row[1] >= min_words)
    sampled = eligible[: percent * len(eligible) // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(sampled, 1)}
    return [(*row, ranks.get(row[0])) for row in rows]


def test_crc32_spans_matches_zlib_across_lengths():
    rng = random.Random(0)
    data = rng.randbytes(300_000)
    lengths = [
        *range(1, 5 * BLOCK_BYTES),
        64 * BLOCK_BYTES,
        64 * BLOCK_BYTES + 1,
        123_457,
        len(data),
    ]
    rng.shuffle(lengths)
    spans = [
        (pos, pos + size)
        for size in lengths
        for pos in [rng.randint(0, len(data) - size)]
    ]
    for input_spans in (spans, spans[:0]):
        checksums = crc32_spans(
            np.frombuffer(data, np.uint8), *np.array(input_spans, int).reshape(-1, 2).T
        )
        assert checksums.tolist() == [
            crc32(data[start:end]) for start, end in input_spans
        ]


@pytest.mark.parametrize(
    "features",
    [
        HashedNgramFeatures(1, 1),
        HashedNgramFeatures(1, 2, 97),
        HashedNgramFeatures(3, 4),
    ],
)
def test_ngram_resampling_matches_reference_on_edge_case_rows(spark, features):
    rng = random.Random(3)
    parts = [
        "Ab",
        "ab",
        "É",
        "é",
        "7",
        "x" * 70,
        " ",
        "  ",
        "_",
        "-",
        "\n",
        "\x00",
        "\xa0",
        "😀",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(60)))) for n in range(300)]
    rows += [*EDGE_CASE_ROWS, (300, "very long, " * 60_000), (301, "y" * 700_000)]
    targets = [(None, "ab É ab"), (1, "7-ab 7"), (1, "7-ab 7"), (2, None)]
    actual_df = resample(
        create_documents_df(spark, rows),
        create_documents_df(spark, targets),
        33,
        features,
        8,
        seed=5,
    )
    expected = reference_resampling(
        get_texts_by_id(rows), [text for _, text in targets], 33, features, 8, 5
    )
    assert_same_rows(actual_df, expected)


def test_breaks_ties_by_smallest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel", lambda seed: F.lit(0.0))
    docs_df = create_documents_df(spark, [(n, "the same") for n in range(199)])
    sampled_df = resample(docs_df, docs_df, 50, min_words=2).dropna()
    assert collect_sorted(sampled_df, "doc_id", "rank") == [
        (n, n + 1) for n in range(99)
    ]


def test_sample_favors_target_distribution(spark):
    def generate_text(seed, topic):
        return " ".join(topic + word for word in generate_words(seed, 40, 50))

    docs_df = create_documents_df(
        spark,
        [(n, generate_text(n, "law" if n % 5 == 0 else "ad")) for n in range(500)],
    )
    target_df = create_documents_df(
        spark, [(n, generate_text(-n, "law")) for n in range(1, 200)]
    )
    sampled = collect_sorted(
        resample(docs_df, target_df, features=HashedNgramFeatures(longest=1)).dropna(),
        "doc_id",
    )
    assert len(sampled) == 50 and sum(doc_id % 5 == 0 for (doc_id,) in sampled) >= 45


def test_empty_source_or_target(spark):
    assert (
        resample(
            create_documents_df(spark, []), create_documents_df(spark, EDGE_CASE_ROWS)
        ).collect()
        == []
    )
    actual_df = resample(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_documents_df(spark, []),
        100,
        min_words=0,
    )
    assert_same_rows(
        actual_df,
        reference_resampling(
            get_texts_by_id(EDGE_CASE_ROWS), [], 100, HashedNgramFeatures(), 0, 0
        ),
    )


def test_full_corpus_matches_reference(spark, production, medium, corpus):
    benchmark_texts = [
        text
        for _, text in collect_sorted(spark.read.parquet(f"{medium}/benchmark.parquet"))
    ]
    expected = reference_resampling(
        corpus, benchmark_texts, 10, HashedNgramFeatures(1, 1, 10_000), 20, 2024
    )
    assert_same_rows(
        importance_resampling(spark, medium), [(r[0], *r[2:]) for r in expected]
    )
