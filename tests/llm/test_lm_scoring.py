"""Check that the attention model is causal, normalized and trainable, and that the unigram baseline is exact."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import lm_scoring as scoring
from stockflow.llm.attention import AttentionModel, windows
from stockflow.llm.lm_scoring import (
    TrainingConfig,
    compute_attention_scores,
    compute_unigram_scores,
)
from stockflow.llm.queries import lm_scoring
from stockflow.llm.token_pairs import TokenGroups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    split_lowercase_words,
)
from tests.support.tables import assert_same_rows, collect_sorted

TOKENS = 9


@pytest.fixture
def model():
    initial_model = AttentionModel.untrained(
        np.arange(1.0, TOKENS + 1), np.arange(TOKENS) % 3, 4, 5
    )
    return replace(
        initial_model,
        weights=np.random.default_rng(1).normal(0, 0.6, len(initial_model.weights)),
    )


@pytest.fixture
def batch():
    ids = np.random.default_rng(2).integers(TOKENS, size=20)
    return next(windows(ids, np.array([0, 3, 20]), 5, 2))


def reference_add_one_scores(tokens_by_doc, training_ids):
    counts = Counter(
        token for doc_id in training_ids for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def tokenize_words(texts):
    return {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }


def approximate_softmax(scores, factors=1):
    """Compute softmax with exp interpolated linearly between powers of two, as in the float32 path."""
    exponent, fraction = np.divmod(np.clip(scores, -30, 30) / log(2), 1)
    weights = 2**exponent * (1 + fraction) * factors
    return weights / weights.sum()


def reference_log_probability(ids, trained, overlap):
    """Return the log10 probability of ``ids``, which end with the EOS token, without batching or masking."""
    (model, groups, log_lifts), inputs, total = trained, np.roll(ids, 1), 0
    layers = replace(model, weights=model.weights.astype(float)).layers
    for pos, target in enumerate(ids):
        stride = model.context - overlap
        key_positions = np.array(
            range(max(pos - overlap, 0) // stride * stride, pos) or [pos]
        )
        token_embedding = layers.embedding[inputs[pos]]
        context_embeddings = layers.embedding[inputs[key_positions]]
        attention_weights = approximate_softmax(
            context_embeddings @ (token_embedding @ layers.query),
            np.exp(layers.nearness[pos - key_positions]),
        )
        logits = layers.from_token @ token_embedding + layers.from_context @ (
            attention_weights @ context_embeddings
        )
        total += log(
            approximate_softmax(logits + layers.bias[:, 0])[model.classes[target]]
        )
        pair_index = (
            groups.of_token[inputs[pos]] * groups.shares.size + groups.of_token[target]
        )
        total += model.log_shares[target] + log_lifts[pair_index]
    return total / log(10)


@pytest.mark.parametrize("overlap", [0, 2, 4])
def test_windows_score_each_token_once(overlap):
    offsets = np.cumsum([0, 1, 2, 4, 5, 6, 8, 9, 3_000])
    batches = windows(np.arange(offsets[-1]), offsets, 5, overlap)
    doc_indices, inputs, targets, score_mask = map(np.concatenate, zip(*batches))
    assert targets[score_mask].tolist() == list(range(offsets[-1]))
    assert ((inputs + 1) % offsets[-1] == targets)[score_mask].all()
    assert (
        np.bincount(doc_indices, score_mask.sum(axis=1)).tolist()
        == np.diff(offsets).tolist()
    )
    context_lengths = np.broadcast_to(np.arange(5), score_mask.shape)
    assert (
        context_lengths >= np.minimum(overlap, targets - offsets[doc_indices, None])
    )[score_mask].all()


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_token_probabilities_sum_to_one(model, batch, precision):
    model = replace(model, weights=model.weights.astype(precision))
    candidates = [
        batch._replace(targets=np.full_like(batch.targets, n)) for n in range(TOKENS)
    ]
    total = sum(np.exp(model.log_probabilities(candidate)) for candidate in candidates)
    assert total[batch.scored] == pytest.approx(1)


@pytest.mark.parametrize("per_class", [1, 2, 5])
def test_bigram_counts_only_redistribute_probability_within_class(model, per_class):
    groups = TokenGroups.deal(np.arange(1.0, TOKENS + 1), model.classes, per_class)
    observed_cells = groups.cells(np.array([0, 4] * 20 + [1, 3, 6, 0, 7]))
    log_lifts = groups.log_lifts(np.bincount(observed_cells, minlength=groups.n_cells))
    all_pairs = np.array(list(np.ndindex(TOKENS, TOKENS))).ravel()
    lifts = np.exp(log_lifts[groups.cells(all_pairs)[1::2]]).reshape(TOKENS, TOKENS)
    for within_class_probs in lifts * np.exp(model.log_shares):
        assert np.bincount(model.classes, within_class_probs) == pytest.approx(
            1, abs=1e-5
        )
    assert lifts[8] == pytest.approx(1)
    assert per_class == 1 or lifts[0, 4] > 1 > lifts[0, 1]


def test_attention_is_causal(model, batch):
    inputs = batch.inputs.copy()
    inputs[:, 3] = (inputs[:, 3] + 1) % TOKENS
    changed = model.log_probabilities(
        batch._replace(inputs=inputs)
    ) != model.log_probabilities(batch)
    assert changed.any(axis=0).tolist() == [False, False, False, True, True]


def test_gradients_match_finite_differences(model, batch):
    def loss(weights):
        return -replace(model, weights=weights).log_probabilities(batch).sum()

    input_grads, other_grads = model.gradients(batch)
    embedding_grads = np.zeros_like(model.layers.embedding)
    np.add.at(embedding_grads, batch.inputs, input_grads)
    steps = np.eye(len(model.weights)) * 1e-6
    numerical_grads = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert np.append(embedding_grads, other_grads) == pytest.approx(
        numerical_grads, abs=1e-5
    )


def test_attention_learns_context_beyond_previous_token(spark, vocabulary):
    # The color depends on the word before "is", so a bigram model cannot predict it.
    rng = random.Random(0)
    phrases = ["rose is red", "sky is blue", "dark red", "pale blue"]
    rows = [(n, " . ".join(rng.choices(phrases, k=4_000))) for n in range(90)]
    rows += [(-1, "rose is red . sky is blue"), (-2, "rose is blue . sky is red")]
    scores_df = compute_attention_scores(
        create_documents_df(spark, rows, 2), F.col("doc_id") >= 0, vocabulary
    )
    (_, swapped_score), (_, correct_score) = collect_sorted(
        scores_df.where("doc_id < 0"), "doc_id", "score"
    )
    assert correct_score > swapped_score + 2


def test_scores_stay_finite_with_excessive_learning_rate(spark, vocabulary, corpus):
    docs_df = create_documents_df(spark, [*corpus.items(), (-1, "so " * 200_000)], 1)
    high_lr_config = TrainingConfig(rounds=1, learning_rate=1.0)
    scores = collect_sorted(
        compute_attention_scores(docs_df, F.lit(True), vocabulary, high_lr_config),
        "score",
    )
    assert all(-np.inf < score < 0 for (score,) in scores)


def test_scores_edge_case_rows_independently_of_held_out_text(
    spark, vocabulary, ids_of
):
    def compute_scores(held_out_text):
        docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (5, held_out_text)], 1)
        return collect_sorted(
            compute_attention_scores(docs_df, F.col("doc_id") != 5, vocabulary)
        )

    first = compute_scores("the same")
    second = compute_scores("so " * 100_000)
    texts = get_texts_by_id([*EDGE_CASE_ROWS, (5, "the same")])
    assert [(n, count) for n, _, count in first] == [
        (n, len(ids_of(texts[n])) + 1) for n in texts
    ]
    assert all(-np.inf < score < 0 for _, score, _ in first + second)
    training_scores = [
        [score for n, score, _ in rows if n != 5] for rows in (first, second)
    ]
    assert training_scores[0] == pytest.approx(training_scores[1])


def test_empty_training_set_gives_uniform_distribution(spark, vocabulary):
    docs_df = create_documents_df(spark, [(1, "one two")])
    uniform_score = -3 * log10(vocabulary.size + 1)
    assert collect_sorted(
        compute_attention_scores(docs_df, F.lit(False), vocabulary)
    ) == [(1, pytest.approx(uniform_score), 3)]
    assert collect_sorted(compute_unigram_scores(docs_df, F.lit(False))) == [
        (1, 3, 0, 0, 0)
    ]
    assert (
        compute_attention_scores(
            create_documents_df(spark, []), F.lit(True), vocabulary
        ).collect()
        == []
    )
    assert (
        compute_unigram_scores(create_documents_df(spark, []), F.lit(True)).collect()
        == []
    )


def test_unigram_scores_match_reference_across_shards(spark, many_shards):
    rows = [
        (n, " ".join(generate_words(n, n, 400) + ["The", "THE", "É"]))
        for n in range(150)
    ] + EDGE_CASE_ROWS
    tokens_by_doc = tokenize_words(get_texts_by_id(rows))
    expected = reference_add_one_scores(
        tokens_by_doc, [doc_id for doc_id in tokens_by_doc if doc_id < 100]
    )
    assert_same_rows(
        compute_unigram_scores(create_documents_df(spark, rows), F.col("doc_id") < 100),
        expected,
    )


def test_attention_scores_match_per_token_reference(
    spark, small, vocabulary, ids_of, monkeypatch
):
    def train_spy(*args, original=scoring._train):
        trained_models.append(original(*args))
        return trained_models[0]

    trained_models = []
    monkeypatch.setattr(scoring, "_train", train_spy)
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    for text, score in collect_sorted(
        docs_df.join(lm_scoring(spark, small), "doc_id"), "text", "score"
    ):
        expected = reference_log_probability(
            [*ids_of(text), vocabulary.size],
            trained_models[0],
            TrainingConfig().overlap,
        )
        assert score == pytest.approx(expected, rel=1e-5)


def test_full_corpus_baseline_and_held_out_scores(
    spark, production, medium, corpus, ids_of
):
    result = lm_scoring(spark, medium)
    training_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    baseline_df = result.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(
        baseline_df, reference_add_one_scores(tokenize_words(corpus), training_ids)
    )

    held_out_scores = dict(collect_sorted(result.where("held_out"), "doc_id", "score"))
    assert set(held_out_scores) == set(corpus) - training_ids
    subwords = {doc_id: [*ids_of(text), None] for doc_id, text in corpus.items()}
    unigram_total = sum(
        row[-1]
        for row in reference_add_one_scores(subwords, training_ids)
        if row[0] in held_out_scores
    )
    assert sum(held_out_scores.values()) > 0.8 * unigram_total


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, production, large):
    held_out_df = lm_scoring(spark, large).where("held_out")
    model_total, baseline_total = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_total > baseline_total
