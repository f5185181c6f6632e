"""Count the phrases in a corpus using prefix-free parsing (Boucher et al., 2019).

1. **Parse.** A window of words whose hash is divisible by ``spacing`` is a trigger. A chunk runs
   from one trigger to the end of the next, so adjacent chunks overlap by one window. Boundaries are
   content-defined: a repeated passage is split into the same chunks wherever it occurs.
2. **Dictionary.** Deduplicate the chunks, recording how often each one occurs.
3. **Count.** Count phrases within the distinct chunks, weighted by chunk frequency. A window is one
   word shorter than the longest phrase, so every phrase is fully contained in the chunk where it
   starts; a phrase that starts in the overlap belongs to the later chunk.

Phrases are shuffled as 64-bit hashes in compressed arrays (see ``shards``). Only frequent phrases
are converted back to strings, each by a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import sum_columns
from stockflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_row_indices,
    concat_ranges,
    to_binary,
)
from stockflow.llm.corpus import documents
from stockflow.llm.shards import ShardEntries, Shards
from stockflow.llm.tasks import Columns, map_partitions
from stockflow.llm.words import Words, mix64, rolling_hashes

# Default language code for documents with a null ``lang``.
UNDETERMINED_LANG = "und"
# Phrases never span these characters.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_DELIMITER_BYTE = ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(
    CLAUSE_DELIMITERS + b"\t", b"\n" * len(CLAUSE_DELIMITERS) + b" "
).lower()
# Number of input batches (16 MB in total) whose chunks a task pre-aggregates before the shuffle.
_MERGED_PIECES = 32
_CHUNK_KEY_COLUMNS = ["lang", "text", "is_last"]
_CHUNKS_SCHEMA = "lang string, text binary, is_last boolean, frequency bigint"
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def _slice_word_spans(words: Words, firsts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return the bytes of each word range from ``firsts`` (inclusive) to ``stops`` (exclusive)."""
    byte_lengths = words.ends[stops - 1] - words.starts[firsts]
    return to_binary(
        words.data.take(concat_ranges(words.starts[firsts], byte_lengths)),
        lengths_to_offsets(byte_lengths),
    )


def _build_phrases(words: Words, firsts: np.ndarray, lengths: np.ndarray) -> list[str]:
    """Build space-separated phrases of ``lengths`` words starting at the indices in ``firsts``."""
    word_iter = iter(words.spell(concat_ranges(firsts, lengths)))
    return [" ".join(islice(word_iter, length)) for length in lengths.tolist()]


def _assign_clause_ids(words: Words) -> np.ndarray:
    """Assign each word a clause id that increments at every delimiter and text boundary."""
    is_clause_start = np.zeros(len(words.starts) + 1, bool)
    is_clause_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == _DELIMITER_BYTE))
    ] = True
    is_clause_start[words.bounds] = True
    return np.cumsum(is_clause_start[:-1], dtype=np.int32)


def _merge_total_and_first_shard(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(firsts)
    totals = np.add.reduceat(values[:, 0], group_starts)
    return np.column_stack([totals, np.minimum.reduceat(values[:, 1], group_starts)])


@dataclass(frozen=True)
class PhraseChunker:
    """Splits texts into overlapping chunks that preserve all phrases of up to ``max_words`` words."""

    max_words: int = 3
    spacing: int = 16  # mean number of words between consecutive triggers

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.spacing < 1:
            raise ValueError("max_words must be at least 2, and spacing positive")

    @property
    def window(self) -> int:
        return self.max_words - 1

    def parse(self, docs: pa.Table) -> pa.Table:
        """Split the texts into chunks, in order. ``is_last`` marks each text's final chunk."""
        data, offsets = from_binary(docs["text"], np.uint8)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words = Words.of(to_binary(normalized, offsets))
        hashes, window_counts = words.windows(self.window)
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[
            concat_ranges(words.bounds[:-1], window_counts)[
                (hashes >> 32) % self.spacing == 0
            ]
        ] = True
        is_boundary[words.bounds] = True

        boundaries = np.flatnonzero(is_boundary)
        doc_indices = np.searchsorted(words.bounds, boundaries[:-1], "right") - 1
        is_last = boundaries[1:] == words.bounds[doc_indices + 1]
        texts = _slice_word_spans(
            words, boundaries[:-1], boundaries[1:] + self.window * ~is_last
        )
        return pa.table(
            [docs["lang"].take(doc_indices), texts, is_last], _CHUNK_KEY_COLUMNS
        )

    def own_words(self, chunks: pa.Table, words: Words) -> np.ndarray:
        """Count the words in each chunk, excluding its overlap with the next chunk."""
        return words.counts - self.window * ~chunks["is_last"].to_numpy()

    def phrases(self, chunks: pa.Table) -> ShardEntries:
        """Hash each phrase starting before a chunk's trailing overlap, weighted by chunk frequency."""
        words = Words.of(chunks["text"])
        word_counts = self.own_words(chunks, words)
        starts = concat_ranges(words.bounds[:-1], word_counts)
        chunk_indices = parent_row_indices(word_counts)
        clause_ids = np.append(_assign_clause_ids(words), [0] * self.window)
        salts, frequencies = (chunks[name].to_numpy() for name in ("salt", "frequency"))
        keys, weights, phrase_starts = [], [], []
        for length in range(1, self.max_words + 1):
            in_same_clause = clause_ids[starts] == clause_ids[starts + length - 1]
            starts = starts[in_same_clause]
            chunk_indices = chunk_indices[in_same_clause]
            hashes = rolling_hashes(words.hashes, length)[starts]
            keys.append(mix64(hashes ^ salts.view(np.uint64)[chunk_indices]))
            weights.append(frequencies[chunk_indices])
            phrase_starts.append(starts)
        counts_by_length = np.array([len(part) for part in keys])
        values = np.full((counts_by_length.sum(), 2), chunks["shard"][0].as_py())
        values[:, 0] = np.concatenate(weights)
        return ShardEntries(
            np.concatenate(keys),
            values,
            counts_by_length,
            np.concatenate(phrase_starts),
        )


def build_chunk_dictionary(
    docs: DataFrame, chunker: PhraseChunker = PhraseChunker()
) -> Shards:
    """Return the distinct chunks per ``lang`` with their ``frequency``, sharded by hash."""

    def parse_partition(tables: Iterator[pa.Table]) -> Iterator[Columns]:
        parsed = map(chunker.parse, tables)
        while batches := list(islice(parsed, _MERGED_PIECES)):
            groups = pa.concat_tables(batches).group_by(
                _CHUNK_KEY_COLUMNS, use_threads=False
            )
            yield groups.aggregate([([], "count_all")]).select(
                [*_CHUNK_KEY_COLUMNS, "count_all"]
            ).columns

    docs = documents(docs, F.col("lang").cast("string")).fillna(
        UNDETERMINED_LANG, "lang"
    )
    chunks_df = map_partitions(
        docs.select("lang", "text"), parse_partition, _CHUNKS_SCHEMA
    )
    # Each word starts up to ``max_words`` phrases, so use that many times more shards than for documents.
    shards = Shards.of(docs)
    n_shards = shards.count * chunker.max_words
    sharded_df = chunks_df.withColumn(
        "shard", F.pmod(F.xxhash64(*_CHUNK_KEY_COLUMNS), F.lit(n_shards))
    )
    distinct_df = (
        sharded_df.repartition("shard")
        .groupBy("shard", *_CHUNK_KEY_COLUMNS)
        .agg(*sum_columns("frequency"))
    )
    return replace(
        shards, rows=distinct_df.withColumn("salt", F.xxhash64("lang")), count=n_shards
    )


def frequent_phrases(
    docs: DataFrame, min_count: int, chunker: PhraseChunker = PhraseChunker()
) -> DataFrame:
    """Return each ``phrase`` per ``lang``, with ``n_words``, whose ``count`` is at least ``min_count``.

    Words are split on spaces, tabs and ``CLAUSE_DELIMITERS``, and ASCII letters are lowercased.
    Overlapping occurrences are all counted. An extra row with an empty phrase holds the total word
    count of each language.
    """

    def emit_frequent_phrases(
        chunks: pa.Table, entries: ShardEntries, totals: np.ndarray
    ) -> Columns:
        words = Words.of(chunks["text"])
        should_emit = (totals[:, 0] >= min_count) & (
            totals[:, 1] == chunks["shard"][0].as_py()
        )
        emit_indices = np.flatnonzero(should_emit)[
            np.unique(entries.keys[should_emit], return_index=True)[1]
        ]
        phrase_starts = entries.extra[emit_indices]
        lengths = np.searchsorted(
            lengths_to_offsets(entries.counts), emit_indices, "right"
        )
        langs = chunks["lang"].take(
            np.searchsorted(words.bounds, phrase_starts, "right") - 1
        )

        weighted_word_counts = (
            chunker.own_words(chunks, words) * chunks["frequency"].to_numpy()
        )
        by_lang = pa.table(
            {"lang": chunks["lang"], "n": weighted_word_counts}
        ).group_by("lang", False)
        lang_totals = by_lang.aggregate([("n", "sum")])
        return (
            langs.to_pylist() + lang_totals["lang"].to_pylist(),
            _build_phrases(words, phrase_starts, lengths) + [""] * lang_totals.num_rows,
            np.append(lengths, [0] * lang_totals.num_rows),
            np.append(totals[emit_indices, 0], lang_totals["n_sum"]),
        )

    dictionary = build_chunk_dictionary(docs, chunker)
    counts_df = dictionary.tally(
        chunker.phrases,
        _merge_total_and_first_shard,
        emit_frequent_phrases,
        _COUNTS_SCHEMA,
    )
    return counts_df.groupBy("lang", "phrase", "n_words").agg(*sum_columns("count"))
