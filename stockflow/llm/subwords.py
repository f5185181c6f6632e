"""Subword tokenization of whole texts, using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, compress
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockflow.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    from_binary,
    split_by_weight,
    concat_ranges,
    to_binary,
)
from stockflow.llm.words import Words
from stockflow.sources.files import Location

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Per-worker cache limits: log2 of the number of words, and the token ids retained between batches.
_MEMO_BITS = 22
_MEMO_IDS = 1 << 23
# Bytes of uncached words passed to the tokenizer per call.
_BYTES_PER_ENCODE_CALL = 4096
_PROBE_TEXT = "It's  a\tSMALL\n\nprobe, naïve (42x)... Don't e-mail U.S. firms!?"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need a copy of the tokenizer file."""

    version: str  # file name and content digest
    size: int
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer from a local path or Spark-readable URL (default: ``$TOKENIZER_DIR``)."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        url = path if ":/" in path else f"file:{os.path.abspath(path)}"
        definition = Location(spark, url).read_text()
        version = (
            f"{PurePosixPath(path).stem}@{sha256(definition.encode()).hexdigest()[:12]}"
        )
        size = Tokenizer.from_str(definition).get_vocab_size()
        return cls(version, size, spark.sparkContext.broadcast(definition))

    def encode(
        self, texts: ArrowColumn, end: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts within a task, returning the token ids and per-text offsets.

        No special tokens are added except ``end``, which is appended to each text if given.
        """
        if self.version not in _encoders:
            _encoders.clear()
            _encoders[self.version] = _CachingEncoder(self.definition.value)
        ids, offsets = _encoders[self.version].encode(texts)
        if end is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """A per-worker tokenizer that caches token ids by word where possible.

    If a tokenizer marks word ends and ignores case and whitespace, a text's token ids are the
    concatenated ids of its words. Most words repeat, so caching them in a fixed-size hash table is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.special_words = [token.content.encode().lower() for token in added_tokens]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array(
            [bool(suffix and t and t.endswith(suffix)) for t in tokens]
        )

        self.hashes = np.zeros(1 << _MEMO_BITS, np.uint64)
        self.spans = np.zeros(
            (1 << _MEMO_BITS, 2), np.int32
        )  # start and length in ``self.ids``
        self.ids = np.zeros(_MEMO_IDS, np.uint32)
        self.used = 0
        self.is_wordwise = bool(suffix) and np.array_equal(
            self._by_word(pa.array([_PROBE_TEXT]))[0], self._apart([_PROBE_TEXT])[0]
        )

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        if self.is_wordwise:
            return self._by_word(texts)
        ids, lengths = self._apart(texts.fill_null("").to_pylist())
        return ids, lengths_to_offsets(lengths)

    def _split(self, texts: ArrowColumn) -> Words:
        """Split into words, lowercasing A-Z and separating trailing punctuation for more cache hits."""
        raw, offsets = from_binary(texts, np.uint8)
        lowered = raw.tobytes().lower()
        if any(word in lowered for word in self.special_words):
            return Words.of(texts)
        # Preserve case before a possible combining mark: j composes with a caron, but J does not.
        data = np.frombuffer(lowered, np.uint8).copy()
        before_combining = np.flatnonzero(raw[1:] >= 0xCC)
        data[before_combining] = raw[before_combining]
        is_letter = data - ord("a") < 26
        is_punctuation = data - ord("!") <= ord("/") - ord("!")
        split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
        spaced = np.insert(data, split_points, ord(" "))
        return Words.of(
            to_binary(spaced, offsets + np.searchsorted(split_points, offsets))
        )

    def _by_word(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        words = self._split(texts)
        if self.used + len(words.data) > _MEMO_IDS:
            self.hashes[:], self.used = 0, 0
        slots = (words.hashes >> (64 - _MEMO_BITS)).view(np.int64)
        spans = self.spans.take(slots, axis=0)
        misses = np.flatnonzero(self.hashes.take(slots) != words.hashes)
        if len(misses):
            hashes, first_indices, inverse = np.unique(words.hashes[misses], True, True)
            new_spans = self._learn(words, misses[first_indices])
            spans[misses] = new_spans[inverse]
            unique_slots, insert_indices = np.unique(
                slots[misses[first_indices]], return_index=True
            )
            self.hashes[unique_slots], self.spans[unique_slots] = (
                hashes[insert_indices],
                new_spans[insert_indices],
            )
        starts, lengths = spans.T
        return (
            self.ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, words: Words, new: np.ndarray) -> np.ndarray:
        """Encode the words at indices ``new``, cache their ids and return their ``self.ids`` spans."""
        strings = words.spell(new)
        spans = np.empty((len(new), 2), np.int32)
        is_alpha = np.fromiter(map(str.isalpha, strings), bool)
        alpha_words = list(compress(strings, is_alpha))
        alpha_indices = np.flatnonzero(is_alpha)
        for batch in split_by_weight(
            words.sizes[new[alpha_indices]], _BYTES_PER_ENCODE_CALL
        ):
            spans[alpha_indices[batch]] = self._store(
                *self._together(alpha_words[batch])
            )
        spans[~is_alpha] = self._store(*self._apart(list(compress(strings, ~is_alpha))))
        return spans

    def _store(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        offsets = self.used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * offsets[-1])
        self.ids[offsets[0] : offsets[-1]], self.used = ids, offsets[-1]
        return np.column_stack([offsets[:-1], lengths])

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string, or separately if any is split into several words."""
        ids, _ = self._apart([" ".join(words)])
        word_ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._apart(words)
        )

    def _apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


_encoders: dict[str, _CachingEncoder] = {}
