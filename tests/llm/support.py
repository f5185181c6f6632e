"""Synthetic test documents and naive reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockflow.definitions import definition

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "shard",
    "count",
    "hash",
    "line",
    "start",
    "label",
    "size",
    "score",
    "row",
    "flags",
]

# Null ids and texts, blank texts, duplicate rows, conflicting texts for one id, and min/max int64 ids.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c \n"),
    (-5, "twice the same row"),
    (-5, "twice the same row"),
    (-4, "a lesser text"),
    (-4, "the greater text"),
    (-3, "Ünïcode stays 😀 one\x1fword \x00 İ"),
    (2**63 - 1, "x" * 5_000),
]


def create_documents_df(spark, rows, num_partitions=3):
    """Create documents from ``(doc_id, text)`` rows, with extra columns whose names conflict."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_tagged_documents_df(spark, rows, tag_column):
    """Create documents from ``(doc_id, text, value)`` rows, with the value in ``tag_column``."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, {tag_column} string"
    ).repartition(3)
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "weight", "rank"]}
    )


def create_full_documents_df(spark, rows):
    """Like ``create_documents_df``, but with all columns of the documents table."""
    null_string = F.lit(None).cast("string")
    metadata = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(metadata)


def write_documents(spark, rows, directory):
    create_full_documents_df(spark, rows).write.parquet(
        f"{directory}/documents.parquet"
    )
    return str(directory)


def run_sql_definition(directory, name):
    """Run the named SQL definition in DuckDB on a directory's documents and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{directory}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(definition(name)).fetchall()


def get_texts_by_id(rows):
    """Map each non-null id to its lexicographically greatest text, in id order."""
    sorted_rows = sorted(
        (i, text is not None, text) for i, text in rows if i is not None
    )
    return {doc_id: text for doc_id, _, text in sorted_rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(LOWER_CASE))


def generate_words(seed, count, vocab_size=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def find_repeated_window_positions(sequences, window_size):
    """Return, per id, the positions covered by a window already seen in this or an earlier sequence."""
    seen, covered = set(), {}
    for doc_id, items in sequences.items():
        covered[doc_id] = set()
        for start in range(len(items) - window_size + 1):
            window = tuple(items[start : start + window_size])
            if window in seen:
                covered[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return covered


def get_component_min_ids(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_jaccard_groups(texts, threshold_percent=80, shingle_size=5):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    min_ids = get_component_min_ids(texts, edges)
    return [(doc_id, len(shingles[doc_id]), min_ids[doc_id]) for doc_id in texts]


def find_best_substring_match(pattern, text):
    """Return the minimum edit distance to any substring of ``text`` and its earliest end offset.

    Evaluates the full dynamic programming table.
    """
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def unpack_token_ids(chunks):
    """Reassemble each document's token ids from rows of packed chunks."""
    ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(ids[chunk.doc_id])
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    return ids
