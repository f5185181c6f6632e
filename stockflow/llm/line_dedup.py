"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of each window of ``min_lines`` consecutive line hashes is selected as a fingerprint, so
two identical runs of that length are guaranteed to share one at the same offset. Fingerprints that
occur more than once are extended in both directions into the runs that selected them, and all but
the first occurrence of each run is removed. Longer repeats are removed as the union of their runs.

A single repeated line, such as a footer on every page, is shorter than a window. A second step
finds those among the lines that remain after the runs are removed.

Positions are joined to a per-key count or first position and are never self-joined, so a line that
appears on every page costs no more than any other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.llm.arrays import (
    parent_row_indices,
    concat_ranges,
    to_list_array,
    combine_chunks,
)
from stockflow.llm.corpus import documents
from stockflow.llm.tasks import Columns, map_chunks
from stockflow.operators.joins import lookup_join, anti_join
from stockflow.operators.unions import union_by_name
from stockflow.sources.scratch import materialize, release, materialize_and_release

WHITESPACE = " \t\n\x0b\x0c\r"

_LINES_SCHEMA = (
    "doc_id bigint, line int, hash bigint, is_long boolean, is_fingerprint boolean, "
    "up int, down int, hashes array<bigint>, lines array<int>"
)


def _count_leading_true(conditions: np.ndarray) -> np.ndarray:
    """Count the true values before the first false value in each row."""
    return np.logical_and.accumulate(conditions, axis=1).sum(axis=1)


def _winnow(docs: pa.Table, min_lines: int, long_line: int) -> Columns:
    """Return the number and hash of each non-blank line, and whether it is a window's minimum.

    A line is the rightmost minimum of the windows that extend at most ``up`` lines before it and
    ``down`` lines after it. The surrounding ``hashes`` and ``lines`` are set only for fingerprints.
    """
    doc_lines = pc.split_pattern(combine_chunks(docs["text"]).fill_null(""), "\n")
    line_counts = doc_lines.value_lengths().to_numpy()
    trimmed = pc.ascii_trim(doc_lines.flatten(), WHITESPACE)
    non_blank = np.flatnonzero(pc.binary_length(trimmed))
    doc_idx = parent_row_indices(line_counts)[non_blank]
    line_numbers = concat_ranges(0, line_counts)[non_blank]
    contents = trimmed.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[non_blank]
    hashes = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(np.int64)
    is_long = pc.utf8_length(trimmed).to_numpy()[non_blank] >= long_line

    radius = min_lines - 1
    raw_idx = np.arange(len(doc_idx))[:, None] + np.arange(-radius, radius + 1)
    context_idx = raw_idx.clip(0, len(doc_idx) - 1)
    in_doc = (context_idx == raw_idx) & (doc_idx[context_idx] == doc_idx[:, None])
    context_hashes = hashes[context_idx]
    up = _count_leading_true(
        np.fliplr((in_doc & (context_hashes >= hashes[:, None]))[:, :radius])
    )
    down = _count_leading_true(
        (in_doc & (context_hashes > hashes[:, None]))[:, radius + 1 :]
    )
    is_fingerprint = up + down >= radius
    sizes = is_fingerprint * context_idx.shape[1]
    context = [
        to_list_array(values[is_fingerprint].ravel(), sizes)
        for values in (context_hashes, line_numbers[context_idx])
    ]
    return (
        docs["doc_id"].take(doc_idx),
        line_numbers,
        hashes,
        is_long,
        is_fingerprint,
        up,
        down,
        *context,
    )


def _fingerprint_lines(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """Apply winnowing to each document in the task that reads it, without a shuffle."""
    winnow = partial(_winnow, min_lines=min_lines, long_line=long_line)
    return map_chunks(docs.select("doc_id", "text"), winnow, _LINES_SCHEMA)


def _filter_duplicate_hashes(lines: DataFrame) -> DataFrame:
    """Keep lines with a duplicate hash; ``is_matched`` flags fingerprints that share it with another fingerprint."""
    counts = alias_columns(n=F.count("*"), n_fingerprints=F.count_if("is_fingerprint"))
    duplicate_hashes = (
        lines.groupBy("hash").agg(*counts).where(F.col("n") > 1).hint("shuffle_hash")
    )
    is_matched = F.col("is_fingerprint") & (F.col("n_fingerprints") > 1)
    duplicate_lines = lookup_join(lines, duplicate_hashes, "hash", "inner").withColumn(
        "is_matched", is_matched
    )
    return duplicate_lines.drop("n", "n_fingerprints", "is_fingerprint")


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Extend each fingerprint in both directions into the runs that selected it."""

    def build_run(offset: int) -> Column:
        hashes, lines = (
            F.slice(name, min_lines - offset, min_lines) for name in ("hashes", "lines")
        )
        return F.struct(*alias_columns(run=F.xxhash64(hashes), lines=lines))

    def is_window_minimum(offset: int) -> Column:
        return (F.col("up") >= offset) & (F.col("down") >= min_lines - 1 - offset)

    runs = [
        F.when(is_window_minimum(offset), build_run(offset))
        for offset in range(min_lines)
    ]
    return matches.select("doc_id", F.inline(F.array_compact(F.array(*runs))))


def _filter_later_occurrences(df: DataFrame, key: str, line: Column) -> DataFrame:
    """Keep the rows whose key also occurs at an earlier position."""
    position = F.struct("doc_id", line.alias("line"))
    key_stats = df.groupBy(key).agg(
        *alias_columns(first=F.min(position), n=F.count("*"))
    )
    duplicate_keys = key_stats.where(F.col("n") > 1).hint("shuffle_hash")
    return lookup_join(df, duplicate_keys, key, "inner").where(
        position > F.col("first")
    )


def _find_repeated_run_lines(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the distinct ``doc_id`` and ``line`` of all lines in runs that also start earlier."""
    repeats = _filter_later_occurrences(
        _extend_matches(lines.where("is_matched"), min_lines), "run", F.col("lines")[0]
    )
    return repeats.select("doc_id", F.explode("lines").alias("line")).distinct()


def _find_repeated_long_lines(lines: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Return the long lines outside ``run_lines`` that also occur earlier.

    Excluding ``run_lines`` first is safe because it never contains a line's first occurrence.
    """
    remaining = anti_join(
        lines.where("is_long"), run_lines.hint("shuffle_hash"), ["doc_id", "line"]
    )
    return _filter_later_occurrences(remaining, "hash", F.col("line")).select(
        "doc_id", "line"
    )


def _find_lines_to_remove(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """Return the sorted ``removed_lines`` and ``n_in_runs`` for each document with lines to remove."""
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    lines = materialize(
        _fingerprint_lines(docs, min_lines, long_line).where(
            "is_fingerprint OR is_long"
        )
    )
    lines = materialize_and_release(lines, _filter_duplicate_hashes(lines))
    run_lines = materialize(_find_repeated_run_lines(lines, min_lines))
    duplicates = union_by_name(
        run_lines.withColumn("in_run", F.lit(True)),
        _find_repeated_long_lines(lines, run_lines),
    )
    aggregates = alias_columns(
        removed_lines=F.sort_array(F.collect_list("line")), n_in_runs=F.count("in_run")
    )
    removals = materialize(duplicates.groupBy("doc_id").agg(*aggregates))
    release(lines, run_lines)
    return removals


def _line_numbers_to_mask(numbers_col: str) -> Column:
    """Convert sorted line numbers to a boolean mask, so a very long text is filtered in one pass."""
    previous = F.slice(F.array_prepend(numbers_col, -1), 1, F.size(numbers_col))
    gaps = F.zip_with(
        numbers_col, previous, lambda line, prev_line: line - prev_line - 1
    )
    segments = F.transform(
        gaps, lambda n: F.array_append(F.array_repeat(F.lit(False), n), True)
    )
    return F.flatten(segments)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    long_line: int = 200,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Remove from each document's ``text`` the runs of lines that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or on a preceding line of the same document. A
    run is ``min_lines`` consecutive lines. A duplicate line outside such runs is also removed if it
    has at least ``long_line`` characters. Lines are split on line feeds and compared by the 64-bit
    hash of their trimmed text. Blank lines are kept, and neither count towards a run nor end it.

    Also returns ``n_lines``, ``n_removed``, the number removed as part of runs (``n_in_runs``), the
    zero-based ``removed_lines``, and the passthrough columns in ``carry``. A text without duplicates
    is returned unchanged, even if it is null (no lines) or empty (one blank line). A very long text
    is processed in one task, with time and memory linear in its size. Empty input gives empty
    output. See ``corpus`` for null and duplicate ids.
    """
    passthrough = [F.struct(*carry).alias("carried")] if carry else []
    docs = documents(docs, *passthrough)
    removals = _find_lines_to_remove(docs, min_lines, long_line)
    # This side grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting texts.
    removals = removals.withColumn(
        "flags", _line_numbers_to_mask("removed_lines")
    ).hint("shuffle_hash")
    lines = F.split("text", "\n")
    retained_lines = F.filter(
        lines, lambda _, index: ~F.get("flags", index).eqNullSafe(True)
    )
    output_cols = alias_columns(
        text=F.when(F.isnull("flags"), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        n_lines=coalesce_zero(F.array_size(lines)).cast("bigint"),
        n_removed=coalesce_zero(F.array_size("removed_lines")).cast("bigint"),
        n_in_runs=coalesce_zero("n_in_runs"),
        removed_lines=F.coalesce("removed_lines", F.array()),
    )
    return lookup_join(docs, removals, "doc_id").select(
        "doc_id", *output_cols, *["carried.*"] * bool(carry)
    )
