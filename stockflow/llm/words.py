"""Vectorized word tokenization and 64-bit hashing, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stockflow.llm.arrays import ArrowColumn, from_binary, concat_ranges

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` hashes by recursive doubling."""
    if width == 1:
        return hashes
    count = max(len(hashes) - width + 1, 0)
    half = width // 2
    half_hashes = rolling_hashes(hashes, half)
    combined = (
        half_hashes[:count] * pow(_GOLDEN_RATIO_64, half, 2**64)
        + half_hashes[half : half + count]
    )
    return combined * _GOLDEN_RATIO_64 + hashes[width - 1 :] if width % 2 else combined


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace (space, tab, LF, VT, FF and CR)."""

    data: np.ndarray  # UTF-8 bytes of all texts, each preceded by a separator space
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray
    bounds: np.ndarray  # text i contains words bounds[i] to bounds[i + 1], exclusive
    fences: (
        np.ndarray
    )  # separator offsets: text i lies between fences[i] and fences[i + 1]

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        """Split texts into words. Null texts have no words."""
        raw_bytes, offsets = from_binary(texts, np.uint8)
        # Pad the end with spaces so that any word can be read eight bytes at a time.
        data = np.insert(raw_bytes, np.append(offsets, [len(raw_bytes)] * 7), _SPACE)
        is_whitespace = (data == _SPACE) | (data - 0x09 <= 0x0D - 0x09)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        separators = offsets + np.arange(len(offsets))
        return cls(data, starts, ends, np.searchsorted(starts, separators), separators)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

        hashes = mix64(read_chunks(self.starts, self.sizes)) + self.sizes.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_chunks = (self.sizes[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = read_chunks(
            self.starts[word_idx] + offsets, self.sizes[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO_64)
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word n-grams within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            rolling_hashes(self.hashes, width)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        word_bytes = self.data[
            concat_ranges(self.starts[indices], self.sizes[indices] + 1)
        ]
        word_bytes[np.cumsum(self.sizes[indices] + 1) - 1] = _SPACE
        return word_bytes.tobytes().decode(errors="replace").split(" ")[:-1]
