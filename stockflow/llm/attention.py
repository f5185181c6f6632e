"""A small causal self-attention language model with backpropagation, implemented in NumPy.

The model has one layer with one head, so the key projection is folded into the query projection and
the value projection into the output. Attention uses a learned relative position bias. A softmax over
the full vocabulary would cost a thousand times more than the layer, so the model predicts the next
token's class and estimates its within-class probability from counts (Goodman, ICASSP 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockflow.llm.arrays import parent_row_indices, concat_ranges

# Tokens per training step. Scoring uses larger batches purely to reduce overhead.
BATCH_TOKENS = 4096
_SCORING_TOKENS = 16384
# Logits are clipped to this before exp, which is much cheaper than subtracting each row's maximum.
_MAX_LOGIT = 30


class WindowBatch(NamedTuple):
    """A batch of context windows, each from one document."""

    documents: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: (
        np.ndarray
    )  # loss mask: false for padding and for overlap with the previous window


def windows(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    context: int,
    overlap: int,
    for_training: bool = False,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows that score each token once, shuffled if ``for_training``.

    Every document must end with the EOS token, which is also the input for its first token. Each
    window after a document's first starts with ``overlap`` tokens that only serve as context.
    """
    stride = context - overlap
    window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    doc_idx = parent_row_indices(window_counts)
    window_idx = concat_ranges(0, window_counts)
    starts = offsets[doc_idx] + window_idx * stride
    n_remaining = offsets[doc_idx + 1] - starts
    n_skipped = np.where(window_idx > 0, overlap, 0)
    padded = np.concatenate([token_ids[-1:], token_ids, np.zeros(context, np.int64)])
    tokens = sliding_window_view(padded, context)
    prefix_masks = np.tri(context + 1, context, -1, dtype=bool)
    order = np.arange(len(starts))
    batch_tokens = _SCORING_TOKENS
    if for_training:
        order = np.random.default_rng(0).permutation(order)
        batch_tokens = BATCH_TOKENS
    for rows in np.array_split(
        order, ceil(len(order) / max(batch_tokens // context, 1))
    ):
        loss_mask = prefix_masks.take(
            n_remaining[rows], 0, mode="clip"
        ) > prefix_masks.take(n_skipped[rows], 0)
        yield WindowBatch(
            doc_idx[rows], tokens[starts[rows]], tokens[starts[rows] + 1], loss_mask
        )


class LayerWeights(NamedTuple):
    """Per-layer views into the model's flat weight vector."""

    embedding: np.ndarray  # vocabulary x width
    query: np.ndarray  # width x width
    nearness: np.ndarray  # relative position bias, indexed by distance
    from_token: np.ndarray  # classes x width
    from_context: np.ndarray  # classes x width
    bias: np.ndarray  # classes x 1


class _Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    attention: (
        np.ndarray
    )  # keys x windows x queries, so that sums over keys add whole rows
    attended: np.ndarray
    chances: np.ndarray  # class probabilities, classes x tokens
    truths: np.ndarray  # flat index of each target's class in ``chances``


def _fast_exp(scores: np.ndarray) -> np.ndarray:
    """Compute exp, interpolating linearly between powers of two for float32 (Schraudolph, 1999).

    The approximation is six times faster, and a softmax using it is still properly normalized.
    """
    scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores)
    if scores.dtype != np.float32:
        return np.exp(scores)
    scores *= 2**23 / log(2)
    scores += 127 * 2**23
    return scores.astype(np.int32).view(np.float32)


def _flatten_batch(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _batch_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_batch(values) @ matrix).reshape(*values.shape[:-1], -1)


def _attention_scores(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the key-query dot products within each window, shaped keys x windows x queries."""
    n_windows, context, _ = keys.shape
    scores = np.empty((context, n_windows, context), keys.dtype)
    np.matmul(keys, queries.mT, out=scores.swapaxes(0, 1))
    return scores


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, stored as one flat vector for averaging, and count-based token statistics."""

    weights: np.ndarray
    width: int
    context: int
    n_classes: int
    classes: np.ndarray  # class id of each token
    log_shares: np.ndarray  # natural log of each token's probability within its class

    @classmethod
    def untrained(
        cls, counts: np.ndarray, classes: np.ndarray, width: int, context: int
    ) -> "AttentionModel":
        """Initialize to the unigram distribution. Counts must be positive and no class may be empty."""
        class_counts = np.bincount(classes, counts)
        n_params = (
            len(counts) * width
            + width**2
            + context
            + len(class_counts) * (2 * width + 1)
        )
        token_log_probs = np.log(counts / class_counts[classes])
        model = cls(
            np.zeros(n_params, np.float32),
            width,
            context,
            len(class_counts),
            classes,
            token_log_probs,
        )
        layers = model.layers
        layers.embedding[:] = np.random.default_rng(0).normal(
            0, 0.3, layers.embedding.shape
        )
        layers.nearness[:] = -np.log1p(np.arange(context))
        layers.bias[:, 0] = np.log(class_counts / class_counts.sum())
        return model

    @property
    def layers(self) -> LayerWeights:
        width = self.width
        output_shape = (self.n_classes, self.width)
        embedding_shape = (len(self.classes), width)
        query_shape = (width, width)
        shapes = (
            embedding_shape,
            query_shape,
            (self.context,),
            output_shape,
            output_shape,
            (self.n_classes, 1),
        )
        parts = np.split(
            self.weights, np.cumsum([prod(shape) for shape in shapes[:-1]])
        )
        return LayerWeights(*map(np.ndarray.reshape, parts, shapes))

    def _distances(self) -> np.ndarray:
        """Return the relative positions (query minus key), shaped keys x queries."""
        return np.arange(self.context) - np.arange(self.context)[:, None]

    def _forward(self, batch: WindowBatch, layers: LayerWeights) -> _Activations:
        embedded = layers.embedding.take(batch.inputs, axis=0)
        queries = _batch_matmul(embedded, layers.query)
        distances = self._distances()
        # Mask the diagonal, since the current token already feeds the output directly. Only the
        # first token of a window, which has no preceding context, attends to itself.
        causal_mask = np.exp(layers.nearness)[distances] * (distances > 0)
        causal_mask[0, 0] = 1
        attention = _fast_exp(_attention_scores(embedded, queries))
        attention *= causal_mask[:, None].repeat(len(embedded), axis=1)
        attention *= 1 / attention.sum(axis=0)
        attended = attention.transpose(1, 2, 0) @ embedded
        logits = layers.from_token @ _flatten_batch(embedded).T
        logits += layers.from_context @ _flatten_batch(attended).T
        logits += layers.bias
        class_probs = _fast_exp(logits)
        class_probs *= 1 / class_probs.sum(axis=0)
        n_tokens = batch.targets.size
        target_indices = self.classes.take(
            batch.targets
        ).ravel() * n_tokens + np.arange(n_tokens)
        return _Activations(
            embedded, queries, attention, attended, class_probs, target_indices
        )

    def log_probabilities(self, batch: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each scored target, and 0 for masked targets."""
        activations = self._forward(batch, self.layers)
        class_log_probs = np.log(activations.chances.take(activations.truths)).reshape(
            batch.targets.shape
        )
        return (class_log_probs + self.log_shares.take(batch.targets)) * batch.scored

    def gradients(self, batch: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss w.r.t. the embedded inputs and the other layers."""
        layers = self.layers
        embedded, queries, attention, attended, grad_logits, target_indices = (
            self._forward(batch, layers)
        )
        grad_logits.ravel()[target_indices] -= 1
        grad_logits *= batch.scored.ravel().astype(grad_logits.dtype)
        grad_attended = (grad_logits.T @ layers.from_context).reshape(embedded.shape)
        grad_scores = _attention_scores(embedded, grad_attended)
        grad_scores *= attention
        grad_scores -= attention * grad_scores.sum(axis=0)
        grad_queries = grad_scores.transpose(1, 2, 0) @ embedded
        grad_embedded = (grad_logits.T @ layers.from_token).reshape(embedded.shape)
        grad_embedded += attention.swapaxes(0, 1) @ grad_attended
        grad_embedded += grad_scores.swapaxes(0, 1) @ queries
        grad_embedded += _batch_matmul(grad_queries, layers.query.T)
        grad_position_bias = np.ones(len(embedded), grad_scores.dtype) @ grad_scores
        layer_grads = (
            _flatten_batch(embedded).T @ _flatten_batch(grad_queries),
            np.bincount(np.abs(self._distances()).ravel(), grad_position_bias.ravel()),
            grad_logits @ _flatten_batch(embedded),
            grad_logits @ _flatten_batch(attended),
            grad_logits.sum(axis=1),
        )
        return grad_embedded, np.concatenate(layer_grads, axis=None)
