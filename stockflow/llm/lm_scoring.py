"""Score documents by their likelihood under a language model trained on the corpus.

The corpus is tokenized once. One pass counts all training tokens, and those counts are used to
cluster tokens with similar preceding contexts into classes. The attention model is then trained for
one epoch, split into a few rounds: in each round, every partition runs gradient descent from the
broadcast weights on its share of that round's documents, and the results are averaged (local SGD).
Another pass counts all training bigrams, which distribute each class's probability among its
tokens, and a final pass scores all documents.

Only the model and the counts are collected and broadcast, and their sizes are fixed by the
vocabulary and ``TrainingConfig``. A failed task is simply retried from its round's initial weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.llm.arrays import lengths_to_offsets, from_binary, to_binary
from stockflow.llm.attention import BATCH_TOKENS, AttentionModel, windows
from stockflow.llm.corpus import documents
from stockflow.llm.shards import ShardEntries, Shards, summed
from stockflow.llm.subwords import Vocabulary
from stockflow.llm.tasks import Columns, iter_chunks, map_chunks, sum_partitions
from stockflow.llm.token_pairs import TokenGroups
from stockflow.llm.words import Words
from stockflow.sources.scratch import materialize, materialize_and_release

# Number of hash buckets for the preceding token in each token's context profile.
_PROFILE_SIZE = 61
# Additive smoothing for token counts, so that unseen tokens have a nonzero probability.
_SMOOTHING = 0.1
# Element-wise clipping bounds for per-token gradients and for embeddings, so that the weights
# cannot overflow for any input text or learning rate.
_MAX_GRADIENT = 1
_MAX_EMBEDDING = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. Time per token grows with the first three fields."""

    width: int = 8
    context: int = 16
    classes: int = 16
    groups: int = 128  # per class; bigrams are counted in (classes * groups) ** 2 cells
    overlap: int = 4  # context tokens shared by consecutive scoring windows
    rounds: int = 3
    learning_rate: float = 0.02


class _LanguageModel(NamedTuple):
    attention: AttentionModel
    groups: TokenGroups
    log_lifts: np.ndarray


def _token_id_dtype(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document as token ``ids``, followed by a model-specific end-of-sequence (EOS) id."""

    def encode(chunk: pa.Table) -> Columns:
        ids, offsets = vocabulary.encode(chunk["text"], end=vocabulary.size)
        packed = to_binary(ids.astype(_token_id_dtype(vocabulary.size + 1)), offsets)
        return chunk["doc_id"], chunk["is_training"], packed

    return map_chunks(docs, encode, "doc_id bigint, is_training boolean, ids binary")


def _build_context_profiles(tokens: DataFrame, size: int) -> np.ndarray:
    """Count the occurrences of each token by the hash bucket of its preceding token."""

    def count_partition(tables: Iterator[pa.Table]) -> np.ndarray:
        counts = np.zeros(size * _PROFILE_SIZE, np.int64)
        for table in tables:
            ids, _ = from_binary(table["ids"], _token_id_dtype(size))
            np.add.at(
                counts,
                ids.astype(np.int64) * _PROFILE_SIZE + np.roll(ids, 1) % _PROFILE_SIZE,
                1,
            )
        return counts

    return sum_partitions(
        tokens.select("ids"), count_partition, size * _PROFILE_SIZE
    ).reshape(size, _PROFILE_SIZE)


def _count_group_bigrams(tokens: DataFrame, groups: TokenGroups) -> np.ndarray:
    """Count the bigrams for each ordered pair of token groups."""

    def count_partition(tables: Iterator[pa.Table]) -> np.ndarray:
        counts = np.zeros(groups.n_cells, np.int64)
        for table in tables:
            ids, _ = from_binary(table["ids"], _token_id_dtype(len(groups.of_token)))
            np.add.at(counts, groups.cells(ids), 1)
        return counts

    return sum_partitions(tokens.select("ids"), count_partition, groups.n_cells)


def cluster_tokens(
    profiles: np.ndarray, n_classes: int, n_iterations: int = 20
) -> np.ndarray:
    """Cluster tokens by profile likelihood, using the most frequent tokens as initial centroids."""
    centroids = profiles[np.argsort(-profiles.sum(axis=1), kind="stable")[:n_classes]]
    for _ in range(n_iterations):
        probabilities = (centroids + _SMOOTHING) / (centroids + _SMOOTHING).sum(
            axis=1, keepdims=True
        )
        assignments = (profiles @ np.log(probabilities).T).argmax(axis=1)
        centroids = (assignments == np.arange(len(centroids))[:, None]) @ profiles
    return np.unique(assignments, return_inverse=True)[1]


def _train_in_place(
    model: AttentionModel,
    tables: Iterator[pa.Table],
    rate: float,
    token_rates: np.ndarray,
) -> int:
    """Train a model in place and return the number of tokens processed.

    The small dense layers use RMSprop. Embeddings use sparse SGD updates with gradient clipping.
    """
    embedding, dense_weights = np.split(model.weights, [len(token_rates) * model.width])
    flat_indices = np.arange(len(embedding)).reshape(-1, model.width)
    step_sizes = np.repeat(-rate * token_rates.astype(np.float32), model.width).reshape(
        flat_indices.shape
    )
    mean_sq_grad, step, n_tokens = 0.0, 0, 0
    for table in tables:
        ids, offsets = from_binary(table["ids"], _token_id_dtype(len(token_rates)))
        n_tokens += len(ids)
        for step, batch in enumerate(
            windows(ids, offsets, model.context, 0, True), step + 1
        ):
            embedding_grad, dense_grad = model.gradients(batch)
            embedding_grad.clip(-_MAX_GRADIENT, _MAX_GRADIENT, out=embedding_grad)
            embedding_grad *= step_sizes.take(batch.inputs, axis=0)
            np.add.at(
                embedding,
                flat_indices.take(batch.inputs, axis=0).ravel(),
                embedding_grad.ravel(),
            )
            mean_sq_grad += (dense_grad**2 - mean_sq_grad) / min(step, 50)
            dense_weights -= rate * dense_grad / (np.sqrt(mean_sq_grad) + 1e-6)
        embedding.clip(-_MAX_EMBEDDING, _MAX_EMBEDDING, out=embedding)
    return n_tokens


def _train_round(
    model: AttentionModel, tokens: DataFrame, rate: float, token_rates: np.ndarray
) -> AttentionModel:
    """Run one round of local SGD, averaging the partitions' updates weighted by token count."""
    broadcast_state = tokens.sparkSession.sparkContext.broadcast((model, token_rates))

    def train_partition(tables: Iterator[pa.Table]) -> np.ndarray:
        initial_model, rates = broadcast_state.value
        # Use the built-in dtype: NumPy's ``add.at`` is 15x slower with the unpickled copy of it.
        local_model = replace(
            initial_model, weights=initial_model.weights.view(np.float32).copy()
        )
        n_tokens = _train_in_place(local_model, tables, rate, rates)
        return np.append(local_model.weights - initial_model.weights, 1.0) * n_tokens

    weighted_sum = sum_partitions(
        tokens.select("ids"), train_partition, len(model.weights) + 1
    )
    broadcast_state.unpersist()
    return replace(
        model,
        weights=model.weights
        + np.float32(weighted_sum[:-1] / max(weighted_sum[-1], 1)),
    )


def _train(tokens: DataFrame, size: int, training: TrainingConfig) -> _LanguageModel:
    profiles = _build_context_profiles(tokens, size)
    counts = profiles.sum(axis=1) + _SMOOTHING
    classes = cluster_tokens(profiles, training.classes)
    model = AttentionModel.untrained(counts, classes, training.width, training.context)
    # Updates are summed over a token's occurrences in a batch, so frequent tokens need a lower rate.
    token_rates = 25 / (5 + BATCH_TOKENS * counts / counts.sum())
    for round_idx in range(training.rounds):
        round_tokens = tokens.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(training.rounds)) == round_idx
        )
        model = _train_round(
            model, round_tokens, training.learning_rate / (1 + round_idx), token_rates
        )
    groups = TokenGroups.deal(counts, classes, training.groups)
    return _LanguageModel(
        model, groups, groups.log_lifts(_count_group_bigrams(tokens, groups))
    )


def _score_documents(
    tokens: DataFrame, model: _LanguageModel, overlap: int
) -> DataFrame:
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.Table) -> Columns:
        attention, groups, log_lifts = broadcast_model.value
        ids, offsets = from_binary(
            chunk["ids"], _token_id_dtype(len(attention.classes))
        )
        log_probs = np.add.reduceat(
            log_lifts.take(groups.cells(ids)), offsets[:-1], dtype=np.float64
        )
        for batch in windows(ids, offsets, attention.context, overlap):
            np.add.at(
                log_probs,
                batch.documents,
                attention.log_probabilities(batch).sum(axis=1),
            )
        return chunk["doc_id"], log_probs / log(10), np.diff(offsets)

    return map_chunks(
        tokens, score_chunk, "doc_id bigint, score double, n_subwords bigint"
    )


def compute_attention_scores(
    docs: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each document's ``score``, the log10 probability of its ``n_subwords`` ids, including EOS.

    The model is trained only on documents where ``is_training`` is true, and is uniform if there
    are none. A null or empty text consists of just the EOS token. The weights, and therefore the
    scores, vary slightly with the input partitioning. A very long text is tokenized in one task and
    scored there one batch of windows at a time. Other columns are ignored, and empty input gives
    empty output. See ``corpus`` for null and duplicate ids.
    """
    if not 0 <= training.overlap < training.context:
        raise ValueError("the overlap must be at least 0 and less than the context")
    docs = documents(docs, is_training.alias("is_training"))
    tokens = materialize(_tokenize(docs, vocabulary))
    model = _train(tokens.where("is_training"), vocabulary.size + 1, training)
    return materialize_and_release(
        tokens, _score_documents(tokens, model, training.overlap)
    )


def _count_training_words(shard: pa.Table) -> ShardEntries:
    """Return each distinct word's training count; ``extra`` maps each occurrence to its entry."""
    chunk_words = (
        Words.of(pc.ascii_lower(chunk["text"])) for chunk in iter_chunks(shard)
    )
    hashes, counts = map(
        np.concatenate, zip(*[(words.hashes, words.counts) for words in chunk_words])
    )
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    train_ids = word_ids[np.repeat(shard["is_training"].to_numpy(), counts)]
    return ShardEntries(
        unique_hashes,
        np.bincount(train_ids, minlength=len(unique_hashes))[:, None],
        counts,
        word_ids,
    )


def _compute_unigram_stats(
    shard: pa.Table, words: ShardEntries, totals: np.ndarray
) -> Columns:
    counts, has_words = totals[:, 0], words.counts > 0
    starts = lengths_to_offsets(words.counts)[:-1][has_words]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(shard.num_rows, values.dtype)
        sums[has_words] = np.add.reduceat(values.take(words.extra), starts)
        return sums

    # Each of a word's c training occurrences contributes 1/c to the distinct word count.
    word_stats = np.sign(counts), np.log10(counts + 1), 1 / np.maximum(counts, 1)
    return (
        shard["doc_id"],
        shard["is_training"],
        words.counts,
        *map(sum_per_document, word_stats),
    )


def compute_unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return each document's log10 probability under a unigram model, as a baseline for other models.

    Tokens are the ASCII-lowercased words followed by one EOS token. ``base_score`` is the sum of
    log10((c + 1) / (N + V + 1)) over the document's ``n_tokens``, where c is the token's count in
    the ``is_training`` documents, N is their total token count (``train_tokens``) and V is their
    vocabulary size. ``n_known`` counts the tokens with c > 0. A null text is treated as empty. See
    ``corpus`` for null and duplicate ids.
    """
    shards = Shards.of(
        documents(docs, is_training.eqNullSafe(True).alias("is_training"))
    )
    schema = "doc_id long, is_training boolean, words long, known long, logs double, kinds double"
    doc_stats = materialize(
        shards.tally(_count_training_words, summed, _compute_unigram_stats, schema)
    )
    totals = F.count("*"), coalesce_zero(F.sum("words")), coalesce_zero(F.sum("kinds"))
    n_eos, n_words, n_distinct_words = (
        doc_stats.where("is_training").agg(*totals).first()
    )
    n_tokens = F.col("words") + 1
    denominator = n_words + n_eos + round(n_distinct_words) + min(n_eos, 1) + 1
    return doc_stats.select(
        "doc_id",
        *alias_columns(
            n_tokens=n_tokens,
            n_known=F.col("known") + min(n_eos, 1),
            train_tokens=F.lit(n_words + n_eos).cast("bigint"),
            base_score=F.col("logs") + log10(n_eos + 1) - n_tokens * log10(denominator),
        ),
    )
