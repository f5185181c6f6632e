"""Bigram adjustments to within-class token probabilities, estimated from token pair counts.

Attention predicts the class of the next token. The token within that class depends mostly on the
previous token, as in the spelling of a word, which is cheap to model with counts. Each class's
tokens are assigned to a fixed number of groups (Brown et al., 1992), so every bigram in the corpus
is counted in a table whose size is independent of both the corpus and the vocabulary.
"""

from dataclasses import dataclass

import numpy as np

from stockflow.llm.arrays import concat_ranges

# Absolute discount: subtracted from each observed bigram count to reserve mass for unseen bigrams.
_DISCOUNT = 0.8


@dataclass(frozen=True)
class TokenGroups:
    """A subdivision of token classes into groups, used to index the bigram count table."""

    of_token: np.ndarray
    shares: (
        np.ndarray
    )  # classes x groups per class: each group's fraction of its class's count

    @classmethod
    def deal(
        cls, counts: np.ndarray, classes: np.ndarray, groups_per_class: int
    ) -> "TokenGroups":
        """Group each class's tokens round-robin by descending count to separate frequent ones."""
        class_sizes = np.bincount(classes)
        rank = np.empty(len(classes), np.int64)
        rank[np.lexsort((-counts, classes))] = concat_ranges(0, class_sizes)
        groups = classes * groups_per_class + rank % groups_per_class
        totals = np.bincount(
            groups, counts, len(class_sizes) * groups_per_class
        ).reshape(-1, groups_per_class)
        return cls(groups, totals / totals.sum(axis=1, keepdims=True))

    @property
    def n_cells(self) -> int:
        return self.shares.size**2

    def cells(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's bigram table index. All documents must end with the same token id."""
        groups = self.of_token.take(token_ids)
        return np.roll(groups, 1) * self.shares.size + groups

    def log_lifts(self, pair_counts: np.ndarray) -> np.ndarray:
        """Return each cell's lift on the within-class token probability, as a natural log.

        A class's probabilities still sum to 1 after any token; without counts they are unchanged.
        """
        counts = pair_counts.reshape(-1, *self.shares.shape)
        backoff_mass = _DISCOUNT * np.count_nonzero(counts, axis=2, keepdims=True) + 1
        lifts = (
            np.maximum(counts - _DISCOUNT, 0)
            / np.where(self.shares > 0, self.shares, 1)
            + backoff_mass
        )
        lifts /= counts.sum(axis=2, keepdims=True) + 1
        return np.log(lifts, dtype=np.float32).ravel()
