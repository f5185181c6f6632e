"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A word is removed if it lies in a window of consecutive words that also starts earlier in the
corpus, either in a document with a smaller id or at an earlier position in the same document.

1. **Blocks.** Documents are split into blocks that overlap by ``window - 1`` words. Every window
   has an anchor (its minimum-hash phrase, or minimizer) and can only repeat if its anchor does.
   Blocks are therefore trimmed to the windows with repeated anchors, which prunes most blocks.
2. **Index.** Every window of every block is indexed by its first occurrence. This identifies all
   the reference blocks that a block must be parsed against. Regardless of how many duplicates a
   passage has, each is paired only with the first occurrence.
3. **Parse.** Each block is greedily factorized against each of its references, comparing actual
   words rather than hashes. Factors of at least ``window`` words are the duplicate spans.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockflow.llm.arrays import (
    lengths_to_offsets,
    changes,
    parent_row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_list_array,
)
from stockflow.llm.corpus import documents
from stockflow.llm.shards import ShardEntries, Shards, least, unit_counts, summed
from stockflow.llm.tasks import Columns, iter_chunks, rows_to_columns, map_chunks
from stockflow.llm.words import Words, mix64, rolling_hashes
from stockflow.operators.joins import lookup_join

# Candidate phrases per window. With this value, about one in four phrases becomes an anchor.
_ANCHOR_CHOICES = 7
_SPARE_BITS = 9

_BLOCKS_SCHEMA = "doc_id bigint, block bigint, start bigint, text binary"
_REFERENCES_SCHEMA = (
    "source_doc_id bigint, source_block bigint, source_start bigint, source_text binary"
)
_TARGETS_SCHEMA = "doc_id bigint, start bigint, text binary, source_doc_id bigint, source_block bigint"
_FACTORS_SCHEMA = "doc_id bigint, start bigint, length bigint, source_doc_id bigint, source_start bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>"
)


def find_long_factors(
    target: list[bytes], reference: list[bytes] | None, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield greedy factors ``(start, length, source)`` matching at least ``window`` reference words.

    Without a reference, the target is matched against itself and a source must start before its
    factor. A standard greedy parse would miss a repeated window that straddles two factors, so
    parsing resumes at the first window that crosses a factor's boundary, and factors may overlap.
    """
    # Map each word to a single character so that matching can use ``str.find``.
    word_to_char = {
        word: chr(code) for code, word in enumerate({*target, *(reference or ())})
    }
    target_str = "".join(map(word_to_char.get, target))
    reference_str = (
        target_str if reference is None else "".join(map(word_to_char.get, reference))
    )

    def find_source(length: int) -> int:
        end = start + length - 1 if reference is None else len(reference_str)
        return reference_str.find(target_str[start : start + length], 0, end)

    start = 0
    while start + window <= len(target_str):
        if find_source(window) >= 0:
            candidate_lengths = range(window + 1, len(target_str) - start + 1)
            length = window + bisect_left(
                candidate_lengths, True, key=lambda n: find_source(n) < 0
            )
            yield start, length, find_source(length)
            start += length - window
        start += 1


def _select_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's anchor, a mask of new anchor occurrences, and window counts per text."""
    num_choices = min(_ANCHOR_CHOICES, (window + 1) // 2)
    phrase_hashes = rolling_hashes(words.hashes, window - num_choices + 1)
    num_windows = max(len(phrase_hashes) - num_choices + 1, 0)
    minima = reduce(
        np.minimum,
        [phrase_hashes[shift : shift + num_windows] for shift in range(num_choices)],
    )
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    anchors = minima[window_starts]
    # If a window's last phrase equals the minimum, it is a new anchor occurrence, as in "a a a a".
    is_new = changes(anchors) | (
        phrase_hashes[window_starts + num_choices - 1] == anchors
    )
    is_new[lengths_to_offsets(window_counts)[:-1][window_counts > 0]] = True
    return anchors, is_new, window_counts


def _find_candidate_blocks(shards: Shards, window: int, block_words: int) -> Shards:
    """Return the blocks that may contain a repeated window, with their ``start`` word offsets."""
    mask = shards.key_mask(_SPARE_BITS)

    def extract_anchors(shard: pa.Table) -> ShardEntries:
        keys, anchor_counts = [], []
        for chunk in iter_chunks(shard):
            anchors, is_new, window_counts = _select_anchors(
                Words.of(chunk["text"]), window
            )
            keys.append(mix64(anchors[is_new]) & mask)
            anchor_counts.append(row_sums(is_new, lengths_to_offsets(window_counts)))
        keys = np.concatenate(keys)
        return ShardEntries(keys, unit_counts(keys), np.concatenate(anchor_counts))

    def trim_blocks(shard: pa.Table, _: ShardEntries, totals: np.ndarray) -> Columns:
        is_repeated, rows = totals[:, 0] > 1, []
        for chunk in iter_chunks(shard):
            words = Words.of(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            _, is_new, window_counts = _select_anchors(words, window)
            is_candidate = is_repeated[np.cumsum(is_new) - 1]
            is_repeated = is_repeated[is_new.sum() :]
            row_indices = parent_row_indices(window_counts)[is_candidate]
            starts = concat_ranges(0, window_counts)[is_candidate]
            is_block_start = changes(row_indices) | changes(starts // block_words)
            for row_idx, first, last in zip(
                row_indices[is_block_start],
                starts[is_block_start],
                starts[np.roll(is_block_start, -1)],
            ):
                byte_start = words.starts[words.bounds[row_idx] + first]
                byte_end = words.ends[words.bounds[row_idx] + last + window - 1]
                content = words.data[byte_start:byte_end].tobytes()
                rows.append((doc_ids[row_idx], first // block_words, first, content))
        return rows_to_columns(rows, 4)

    return shards.alike(
        shards.tally(extract_anchors, summed, trim_blocks, _BLOCKS_SCHEMA)
    )


def _join_reference_blocks(blocks: Shards, window: int, block_words: int) -> DataFrame:
    """Join each block to the blocks containing the first occurrences of its repeated windows."""

    def extract_windows(shard: pa.Table) -> ShardEntries:
        chunk_windows = [
            Words.of(chunk["text"]).windows(window) for chunk in iter_chunks(shard)
        ]
        keys, counts = map(np.concatenate, zip(*chunk_windows))
        doc_ids = shard["doc_id"].to_numpy()
        starts = shard["start"].to_numpy()
        positions = np.column_stack(
            [np.repeat(doc_ids, counts), concat_ranges(starts, counts)]
        )
        return ShardEntries(keys, positions, counts)

    def resolve_references(
        shard: pa.Table, windows: ShardEntries, first_positions: np.ndarray
    ) -> Columns:
        is_duplicate = (first_positions != windows.values).any(axis=1)
        pairs = (
            parent_row_indices(windows.counts)[is_duplicate],
            first_positions[is_duplicate, 0],
            first_positions[is_duplicate, 1] // block_words,
        )
        distinct_pairs = np.unique(
            np.column_stack(pairs)[np.any([*map(changes, pairs)], 0)], axis=0
        )
        targets = shard.select(["doc_id", "start", "text"]).take(distinct_pairs[:, 0])
        return *targets.columns, distinct_pairs[:, 1], distinct_pairs[:, 2]

    targets_df = blocks.tally(
        extract_windows, least, resolve_references, _TARGETS_SCHEMA
    )
    references_df = blocks.apply(
        lambda shard: shard.drop_columns("shard").columns, _REFERENCES_SCHEMA
    )
    return lookup_join(
        targets_df, references_df, ["source_doc_id", "source_block"], "inner"
    )


def _compute_factors(shards: Shards, window: int, block_words: int) -> DataFrame:
    if window < 1 or not 1 <= block_words <= 500_000 - window:
        raise ValueError(
            "window and block_words must be positive, and together at most 500,000"
        )

    def factorize_pairs(pairs: pa.Table) -> Columns:
        rows = []
        for pair in pairs.to_pylist():
            doc_id, offset = pair["doc_id"], pair["start"]
            source_doc_id = pair["source_doc_id"]
            source_offset = pair["source_start"]
            is_self_reference = (doc_id, offset) == (source_doc_id, source_offset)
            reference = None if is_self_reference else pair["source_text"].split()
            for start, length, source_start in find_long_factors(
                pair["text"].split(), reference, window
            ):
                rows.append(
                    (
                        doc_id,
                        offset + start,
                        length,
                        source_doc_id,
                        source_offset + source_start,
                    )
                )
        return rows_to_columns(rows, 5)

    pairs_df = _join_reference_blocks(
        _find_candidate_blocks(shards, window, block_words), window, block_words
    )
    return map_chunks(pairs_df, factorize_pairs, _FACTORS_SCHEMA)


def _remove_covered_words(shard: pa.Table, factors: pa.Table) -> Columns:
    """Remove the words covered by ``factors`` from a shard's texts."""
    words = Words.of(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    id_order = np.argsort(doc_ids)
    factor_rows = id_order[
        np.searchsorted(doc_ids[id_order], factors["doc_id"].to_numpy())
    ]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    factor_starts = words.bounds[factor_rows] + factors["start"].to_numpy()
    np.add.at(coverage_deltas, factor_starts, 1)
    np.subtract.at(coverage_deltas, factor_starts + factors["length"].to_numpy(), 1)
    covered = np.flatnonzero(np.cumsum(coverage_deltas))

    row_indices = np.searchsorted(words.bounds, covered, "right") - 1
    n_removed = np.bincount(row_indices, minlength=len(doc_ids))
    is_span_start = changes(row_indices) | changes(covered - np.arange(len(covered)))
    row_indices = row_indices[is_span_start]
    span_starts = covered[is_span_start]
    span_ends = covered[np.roll(is_span_start, -1)] + 1
    relative_offsets = [
        span_starts - words.bounds[row_indices],
        span_ends - words.bounds[row_indices],
    ]
    spans = pa.StructArray.from_arrays(relative_offsets, ["start", "end"])

    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.fences[row_indices + 1],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.fences] = False
    for removed_range in map(slice, byte_starts, byte_ends):
        keep_mask[removed_range] = False
    sizes = np.diff(words.fences) - 1
    np.subtract.at(sizes, row_indices, byte_ends - byte_starts)
    texts = to_binary(words.data[keep_mask], lengths_to_offsets(sizes)).view(
        pa.large_string()
    )
    spans_per_text = np.bincount(row_indices, minlength=len(doc_ids))
    return doc_ids, texts, words.counts, n_removed, to_list_array(spans, spans_per_text)


def find_repeated_passages(
    docs_df: DataFrame, window: int = 20, block_words: int = 1024
) -> DataFrame:
    """Return the factors: ``length`` words at ``start`` that occur earlier in ``source_doc_id``.

    Factors may overlap, and a passage that crosses block boundaries yields multiple factors.
    """
    return _compute_factors(Shards.of(documents(docs_df)), window, block_words)


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 20, block_words: int = 1024
) -> DataFrame:
    """Return each document's ``text`` without repeated windows, and the removed word ``spans``.

    Words are compared without normalization. Duplicates are detected in the original input, not in
    the remaining text, and may overlap their earlier occurrence. A span is removed along with its
    trailing whitespace; all other whitespace is preserved. Null text becomes an empty string, and
    text shorter than a window is unchanged. Even a very long text is split into words in a single
    task, then compared in blocks of ``block_words``, which does not affect the result. Other columns
    are ignored, and empty input yields empty output. See ``corpus`` for null and duplicate ids.
    """
    shards = Shards.of(documents(docs_df))
    factors_df = _compute_factors(shards, window, block_words).select(
        "doc_id", "start", "length"
    )
    return shards.apply_with(
        shards.alike(factors_df).rows, _remove_covered_words, _RESULT_SCHEMA
    )
