"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item with an edit budget of k is split into k + 1 pieces. By the pigeonhole principle, every
match contains at least one piece unchanged. Documents are scanned map-side for these pieces, and
the window around each hit is verified with Myers' bit-parallel edit distance (JACM 1999). No match
within the budget is missed, and document text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import (
    ArrowColumn,
    from_binary,
    parent_row_indices,
    concat_ranges,
    to_binary,
)
from stockflow.llm.tasks import Columns, rows_to_columns, map_chunks
from stockflow.llm.words import Words, rolling_hashes
from stockflow.sources.scratch import materialize

# Approximate bytes of item text per broadcast index shard. Each shard needs one document scan.
INDEX_BYTES = 16 << 20

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, distance int, item_words int, end_word bigint, "
    "is_conclusive boolean"
)
_ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


def extract_normalized_words(texts: ArrowColumn) -> Words:
    """Tokenize texts into lowercase runs of letters, marks and digits."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, bounds = from_binary(cleaned, np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    return Words.of(to_binary(normalized, bounds))


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any text span, and its earliest end.

    The current column of the distance matrix is encoded as two bit vectors, marking the rows with
    a positive and a negative vertical delta. Myers' notation is used: ``pv`` and ``mv`` for the
    vertical deltas, and ``ph`` and ``mh`` for the horizontal ones.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    pv, mv, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & pv) + pv) ^ pv) | match_mask | mv
        ph = mv | ~(diagonal_zero | pv)
        mh = pv & diagonal_zero
        distance += bool(ph & last_row_mask) - bool(mh & last_row_mask)
        if distance < best[0]:
            best = distance, end
        pv = (mh << 1 | ~(diagonal_zero | ph << 1)) & full_mask
        mv = ph << 1 & diagonal_zero & full_mask
    return best


class PieceIndex:
    """Index of benchmark item pieces, sorted by hash for binary search."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = extract_normalized_words(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes
        self.bounds = words.bounds
        self.sizes = words.counts
        self.min_words = min_words
        self.budgets = (self.sizes * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.minimum(self.budgets + 1, self.sizes)
        item_idx = parent_row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offsets = piece_idx * self.sizes[item_idx] // piece_counts[item_idx]
        lengths = (piece_idx + 1) * self.sizes[item_idx] // piece_counts[
            item_idx
        ] - offsets
        self.lengths = np.unique(lengths).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        for length in self.lengths:
            starts = (self.bounds[item_idx] + offsets)[lengths == length]
            hashes[lengths == length] = rolling_hashes(self.words, length)[starts]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item_idx[order]
        self.offsets = offsets[order]
        # Prefilter on a sparse bitmap of hash prefixes, so most n-grams skip the binary search.
        self.shift = 64 - (len(hashes).bit_length() + 5)
        self.occupied = np.zeros(1 << (64 - self.shift), bool)
        self.occupied[hashes >> self.shift] = True

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the document index, item index and candidate window bounds for each piece hit."""
        for length in self.lengths:
            ngram_hashes = rolling_hashes(words.hashes, length)
            positions = np.flatnonzero(
                self.occupied[(ngram_hashes >> self.shift).view(np.int64)]
            )
            first_hit = np.searchsorted(self.hashes, ngram_hashes[positions], "left")
            hit_counts = (
                np.searchsorted(self.hashes, ngram_hashes[positions], "right")
                - first_hit
            )
            positions = np.repeat(positions, hit_counts)
            piece_idx = concat_ranges(first_hit, hit_counts)
            doc_idx, item_idx = (
                np.searchsorted(words.bounds, positions, "right") - 1,
                self.items[piece_idx],
            )
            start = positions - self.offsets[piece_idx]
            size = self.sizes[item_idx]
            budget = self.budgets[item_idx]
            low = np.maximum(start - budget, words.bounds[doc_idx])
            high = np.minimum(start + size + budget, words.bounds[doc_idx + 1])
            yield from zip(
                *[values.tolist() for values in (doc_idx, item_idx, low, high)]
            )

    def search(self, docs: pa.Table) -> Columns:
        """Find matches in a batch of documents, merging overlapping windows before verification."""
        words = extract_normalized_words(docs["text"])
        doc_ids = docs["doc_id"].to_pylist()
        windows: list[list[int]] = []
        for doc_idx, item_idx, low, high in sorted(set(self._hits(words))):
            if (
                windows
                and windows[-1][:2] == [doc_idx, item_idx]
                and low <= windows[-1][3]
            ):
                windows[-1][3] = max(windows[-1][3], high)
            else:
                windows.append([doc_idx, item_idx, low, high])
        rows = []
        for doc_idx, item_idx, low, high in windows:
            pattern = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            distance, end = find_closest_match(pattern, words.hashes[low:high].tolist())
            if distance <= self.budgets[item_idx]:
                end_word = low + end - words.bounds[doc_idx]
                is_conclusive = len(pattern) >= min(
                    self.min_words, words.counts[doc_idx]
                )
                ids = doc_ids[doc_idx], self.item_ids[item_idx]
                rows.append((*ids, distance, len(pattern), end_word, is_conclusive))
        return rows_to_columns(rows, 6)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the closest match for each ``doc_id`` and each ``item_id`` found in that document.

    An item of ``item_words`` words matches a span of a document if their word-level edit distance
    is at most ``error_rate * item_words``, ignoring case, punctuation and whitespace. Each row has
    the minimum ``distance`` and the earliest ``end_word`` (exclusive) at that distance. All matching
    pairs are reported. Items shorter than ``min_words`` may match by chance, so ``is_conclusive``
    is only set for them if the document has no more words than the item.

    Null texts and texts without words never match, extra columns are ignored, and the result is
    empty if either input is. Long texts are searched in full within a single task. Rows with
    duplicate ids are all searched, and null ids are reported as null.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("bigint"), text)
    items = (
        items.select(F.col("item_id").cast("bigint"), text).where(text != "").distinct()
    )
    num_shards = ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / index_bytes
    )

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        index = PieceIndex(shard_items.toArrow(), error_rate, min_words)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        # Materialize the matches so that executors hold only one index shard at a time.
        matches = materialize(
            map_chunks(
                docs, lambda chunk: broadcast_index.value.search(chunk), _LEAKS_SCHEMA
            )
        )
        broadcast_index.destroy()
        return matches

    grouped_matches = reduce(
        DataFrame.union, map(search_shard, range(num_shards))
    ).groupBy("doc_id", "item_id")
    closest = F.min(F.struct("distance", "end_word", "item_words")).alias("closest")
    leaks = grouped_matches.agg(closest, F.some("is_conclusive").alias("is_conclusive"))
    return leaks.select("doc_id", "item_id", "closest.*", "is_conclusive")
