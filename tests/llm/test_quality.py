"""Quality classifier tests: rule sparsity, Spark scoring parity and held-out accuracy."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockflow.llm.corpus import fold
from stockflow.llm.quality import quality_score, text_statistics, train_classifier
from stockflow.llm.queries import quality_classifier, quality_rules
from stockflow.llm.rule_ensemble import (
    fit_rules,
    fit_lasso_logistic,
    generate_candidate_rules,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    write_documents,
)
from tests.support.tables import collect_sorted


def reference_statistics(text):
    data = (text or "").encode()
    symbol_pattern = rb"[^A-Za-z0-9 \t\r\n.,;:'\x80-\xff]"
    words = data.split()
    n_words = len(words) or 1
    n_bytes = sum(map(len, words))
    trigrams = list(zip(words, words[1:], words[2:]))
    patterns = dict(
        capitals=b"[A-Z]",
        digits=b"[0-9]",
        punctuation=b"[.,;:']",
        symbols=symbol_pattern,
    )
    return {
        name: len(re.findall(pattern, data)) / (n_bytes or 1)
        for name, pattern in patterns.items()
    } | {
        "words": len(words),
        "word_bytes": n_bytes / n_words,
        "words_per_line": len(words) / (data.count(b"\n") + 1),
        "short_words": sum(len(word) <= 3 for word in words) / n_words,
        "symbol_words": sum(bool(re.match(symbol_pattern, word[-1:])) for word in words)
        / n_words,
        "stutters": sum(a == b for a, b in pairwise(words)) / n_words,
        "top_word": max(Counter(words).values(), default=0) / n_words,
        "distinct_words": len(set(words)) / n_words,
        "distinct_trigrams": (len(set(trigrams)) + 1) / (len(trigrams) + 1),
    }


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((12, 3_000)) < 0.4
    labels = (
        rng.random(3_000) < 1 / (1 + np.exp(1 - 3 * features[0] + 2 * features[1]))
    ) * 1.0
    intercept, *weights = fit_lasso_logistic(list(features), labels, penalty=30)
    gradient = features @ (1 / (1 + np.exp(-intercept - weights @ features)) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-30, 30], rel=0.1)
        and (np.abs(gradient[2:]) < 30).all()
    )


def test_learns_conjunction_and_compiles_to_spark_expression(spark):
    rng = np.random.default_rng(1)
    sample = {name: rng.random(2_000) for name in "abcd"}
    labels = (sample["a"] > 0.6) & (sample["b"] <= 0.5)
    ensemble = fit_rules(sample, labels * 1.0)
    assert (
        0
        < len(ensemble.weights)
        < len(generate_candidate_rules(sample, labels * 1.0, 40, 3)) / 5
    )
    assert "a > 0.6" in str(ensemble) or "a <= 0.6" in str(ensemble)

    log_odds = ensemble.intercept + sum(
        weight * np.all([c.holds(sample[c.feature]) for c in rule], axis=0)
        for rule, weight in ensemble.weights.items()
    )
    features_df = spark.createDataFrame(pd.DataFrame(sample))
    probabilities = [
        row[0]
        for row in features_df.select(ensemble.probability(F.struct("*"))).collect()
    ]
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((log_odds > 0) == labels).mean() > 0.995


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark, [(1, "go"), (2, "go go go go\nNOW!! 42, fine"), (3, None)], 1
    )
    rows = collect_sorted(docs_df.select("doc_id", text_statistics(F.col("text"))))
    _, text_stats, null_stats = (statistics for _, statistics in rows)
    assert text_stats.asDict() == {
        "words": 7,
        "word_bytes": 20 / 7,
        "words_per_line": 3.5,
        "short_words": 5 / 7,
        "capitals": 3 / 20,
        "digits": 2 / 20,
        "punctuation": 1 / 20,
        "symbols": 2 / 20,
        "symbol_words": 1 / 7,
        "stutters": 3 / 7,
        "top_word": 4 / 7,
        "distinct_words": 4 / 7,
        "distinct_trigrams": 5 / 6,
    }
    assert null_stats == (0,) * 12 + (1,)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, (" " if n % 2 else "!! ").join(generate_words(n, 30))) for n in range(60)
    ]
    label_rows = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 1),
        (-7, 0),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (100, "long " * 300_000)]
    )
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    classifier = train_classifier(docs_df, labels_df, max_examples=30)
    scores = docs_df.select(
        "doc_id", quality_score(classifier, F.col("text"))
    ).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(round(score) == n % 2 for n, score in scores if n in range(40, 60))


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(-5, 1), (-4, 1)], 0.75)])
def test_uninformative_labels_and_empty_input(spark, marks, score):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame(marks, "doc_id long, quality int")
    score_col = quality_score(train_classifier(docs_df, labels_df), F.col("text"))
    assert collect_sorted(docs_df.select(score_col).distinct()) == [
        (pytest.approx(score),)
    ]
    assert create_documents_df(spark, []).select(score_col).collect() == []
    assert train_classifier(create_documents_df(spark, []), labels_df).weights == {}


def test_predicts_held_out_labels(spark, production, large):
    scores_df = quality_classifier(spark, large)
    assert scores_df.count() == spark.read.parquet(f"{large}/documents.parquet").count()
    labels_df = spark.read.parquet(f"{large}/labels.parquet")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, medium, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    flipped_quality = F.when(fold(5) == 0, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{medium}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert quality_rules(spark, str(tmp_path)) == quality_rules(spark, medium)


def test_scores_match_reference(spark, medium, corpus, tmp_path):
    rows = [*corpus.items(), *EDGE_CASE_ROWS]
    data_dir = write_documents(spark, rows, tmp_path)
    (tmp_path / "labels.parquet").symlink_to(f"{medium}/labels.parquet")
    ensemble = quality_rules(spark, data_dir)
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        stats, log_odds = reference_statistics(text), ensemble.intercept
        for rule, weight in ensemble.weights.items():
            log_odds += weight * all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        score = 1 / (1 + np.exp(-log_odds))
        expected.append((doc_id, pytest.approx(score), score >= 0.3))
    assert (
        collect_sorted(
            quality_classifier(spark, data_dir), "doc_id", "score", "predicted"
        )
        == expected
    )
