"""Packing tests: documents round-trip exactly, sequences are full and steps are balanced."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm.packing import fill_sequences, pack_documents
from stockflow.llm.queries import packing
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    unpack_token_ids,
)


def summarize_sequences(pieces):
    """Yield each sequence's tier and token count, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate([piece.length for piece in sequence], initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= sequence[
            0
        ].tier
        assert len({(piece.tier, piece.step_id, piece.rank) for piece in sequence}) == 1
        yield sequence[0].tier, total


def reference_packing(lengths, tiers):
    """Yield each sequence's tier and pieces, using a linear best-fit search of pending pieces."""
    starts = [
        (n, start)
        for n, length in lengths.items()
        for start in range(0, length, max(tiers))
    ]
    pending = [(min(lengths[n] - start, max(tiers)), n, start) for n, start in starts]
    while pending:
        tier = remaining = min(tier for tier in tiers if tier >= max(pending)[0])
        pieces = []
        while remaining and pending:
            chosen = max(
                (piece for piece in pending if piece[0] <= remaining),
                default=min(pending),
            )
            length, doc_id, start = pending.pop(pending.index(chosen))
            if length > remaining:
                pending.append((length - remaining, doc_id, start + remaining))
            pieces.append((doc_id, start, min(length, remaining)))
            remaining -= min(length, remaining)
        yield tier, pieces


def test_gaps_are_filled_from_shorter_tiers():
    packed = fill_sequences([11, 6, 2, 3, 4], (4, 8))
    assert packed[8] == [[(8, 0, 0)], [(6, 1, 0), (2, 2, 0)]]
    assert packed[4] == [[(4, 4, 0)], [(3, 3, 0), (1, 0, 8)], [(2, 0, 9)]]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 70)), st.sets(st.integers(1, 32), min_size=1))
def test_packs_each_token_once_and_pads_at_most_one_sequence(lengths, tiers):
    packed_positions, padding = [], []
    for tier, sequences in fill_sequences(lengths, sorted(tiers)).items():
        padding += [
            tier - sum(piece.length for piece in sequence) for sequence in sequences
        ]
        for length, doc_index, start in sum(sequences, []):
            packed_positions += [
                (doc_index, pos) for pos in range(start, start + length)
            ]
    assert sorted(packed_positions) == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_edge_case_rows_round_trip_across_shards(
    spark, many_shards, vocabulary, ids_of
):
    rows = [(n, " ".join(generate_words(n, n))) for n in range(60)] + [
        *EDGE_CASE_ROWS,
        (99, "so " * 30_000),
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows), vocabulary, 7, tiers=(16, 48), ranks=3
    ).collect()
    assert unpack_token_ids(pieces) == {
        n: ids_of(text) + [7] for n, text in get_texts_by_id(rows).items()
    }
    assert {tier for tier, _ in summarize_sequences(pieces)} == {16, 48}
    repacked = pack_documents(
        create_documents_df(spark, rows[::-1], 5),
        vocabulary,
        7,
        tiers=(16, 48),
        ranks=3,
    ).collect()
    assert sorted(repacked) == sorted(pieces)


def test_at_most_one_partial_step_per_tier_across_shards(
    spark, many_shards, vocabulary
):
    rows = [(n, " ".join(generate_words(n, n % 40))) for n in range(600)]
    pieces = pack_documents(
        create_documents_df(spark, rows), vocabulary, 7, tiers=(32, 128), ranks=3
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 15
    steps = defaultdict(Counter)
    for piece in pieces:
        steps[piece.tier, piece.step_id][piece.rank] += piece.offset == 0
    assert len({step_id for _, step_id in steps}) == len(steps)
    full_step_counts = {
        tier: dict.fromkeys(range(3), 128 // tier) for tier in (32, 128)
    }
    partial_step_tiers = [
        tier for (tier, _), counts in steps.items() if counts != full_step_counts[tier]
    ]
    assert len(partial_step_tiers) == len(set(partial_step_tiers))


def test_empty_input(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary, 2).collect() == []


def test_full_corpus_packing_is_lossless_and_balanced(
    spark, production, medium, corpus, ids_of
):
    pieces = packing(spark, medium).collect()
    ids_by_doc = {
        doc_id: np.array(ids_of(text) + [2], "<u4") for doc_id, text in corpus.items()
    }
    packed_counts = Counter()
    costs = defaultdict(Counter)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        costs[piece.step_id][piece.rank] += piece.length**2
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequences = list(summarize_sequences(pieces))
    assert {tier for tier, _ in sequences} == {512, 1024, 2048, 4096}
    assert sum(total < tier for tier, total in sequences) <= 1
    synchronized_cost = sum(
        max(rank_costs.values()) * len(rank_costs) for rank_costs in costs.values()
    )
    assert synchronized_cost < 1.1 * sum(
        rank_costs.total() for rank_costs in costs.values()
    )


def test_sequences_match_reference_packing(spark, production, medium, corpus, ids_of):
    sequences = defaultdict(list)
    for piece in packing(spark, medium).orderBy("offset").collect():
        sequences[piece.tier, piece.sequence_id].append(
            (piece.doc_id, piece.start, piece.length)
        )
    lengths = {doc_id: len(ids_of(text)) + 1 for doc_id, text in corpus.items()}
    expected = reference_packing(lengths, (512, 1024, 2048, 4096))
    assert sorted((tier, pieces) for (tier, _), pieces in sequences.items()) == sorted(
        expected
    )
