"""Check word splitting, hashing, tokenization and corpus-wide counts against reference implementations."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm import subwords
from stockflow.llm.arrays import lengths_to_offsets, row_sums
from stockflow.llm.corpus import documents
from stockflow.llm.shards import (
    FAN_IN_CONF,
    SHARD_BYTES_CONF,
    ShardEntries,
    Shards,
    unit_counts,
    summed,
)
from stockflow.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    split_words,
)
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "é",
    "é",
    "😀",
    "^",
    "'s",
    "7",
    "\x00",
    "<|endoftext|>",
    "ΟΣ",
]
TEXT_FRAGMENTS += [",", ".", "”", "İ", "'LL", "<|ENDOFTEXT|>"]
WHITESPACE_CHARS = [" ", "\n", "\t", "\x0b", "\x1c", " "]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS + WHITESPACE_CHARS)).map("".join),
    min_size=1,
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    word_lists = [split_words(text) for text in texts]
    assert words.spell(np.arange(words.bounds[-1])) == sum(word_lists, [])
    windows = [
        tuple(doc_words[start : start + width])
        for doc_words in word_lists
        for start in range(len(doc_words) - width + 1)
    ]
    hashes, counts = words.windows(width)
    assert counts.tolist() == [
        max(len(doc_words) - width + 1, 0) for doc_words in word_lists
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
@example(["J\u030c j\u030c W\u030a"])
def test_cached_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end=2)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(t) + [2] for t in texts
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_after_cache_overflow(
    spark, corpus, monkeypatch, file
):
    monkeypatch.setattr(subwords, "_encoders", {})
    monkeypatch.setattr(subwords, "_MEMO_BITS", 6)
    monkeypatch.setattr(subwords, "_MEMO_IDS", 3_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    vocabulary = subwords.Vocabulary.load(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for text in list(corpus.values())[:60]:
        ids, _ = vocabulary.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_deduplication_keeps_max_row_per_doc_id(spark):
    assert_same_rows(
        documents(create_documents_df(spark, EDGE_CASE_ROWS)),
        get_texts_by_id(EDGE_CASE_ROWS).items(),
    )


@pytest.mark.parametrize("fan_in", [3, 1_000])
def test_tally_returns_global_word_counts_at_any_aggregation_depth(spark, fan_in):
    def build_entries(shard):
        words = Words.of(shard["text"])
        return ShardEntries(words.hashes, unit_counts(words.hashes), words.counts)

    def sum_per_document(shard, entries, totals):
        return shard["doc_id"], row_sums(
            totals[:, 0], lengths_to_offsets(entries.counts)
        )

    rows = [
        (n, " ".join(["the"] * (n % 3) + generate_words(n, n % 9, 60)))
        for n in range(80)
    ]
    counts = Counter(word for _, text in rows for word in text.split())
    with session_settings(spark, {SHARD_BYTES_CONF: "80", FAN_IN_CONF: str(fan_in)}):
        shards = Shards.of(documents(create_documents_df(spark, rows)))
        assert shards.count > 9
        totals_df = shards.tally(
            build_entries, summed, sum_per_document, "doc_id long, total long"
        )
    assert_same_rows(
        totals_df, [(n, sum(map(counts.get, text.split()))) for n, text in rows]
    )
