"""Pack documents into training sequences of several context lengths.

Attention cost is quadratic in sequence length, so short documents are best trained on in short
contexts, while long documents should not be split to fit them. Each shard of the corpus, a random
mix of its sources, is tokenized once and packed in four stages:

1. **Route.** Assign each document to the shortest tier that fits it. A document longer than every
   tier fills whole sequences of the longest tier, and its remainder is routed like a document.
2. **Pack.** From the longest tier down, greedily add the longest segments that fit to a sequence.
3. **Fill.** Fill the remaining space from the shorter tiers, with whole documents while any fit and
   then a prefix of the shortest one left, so that only a shard's last sequence needs padding.
4. **Balance.** Group each tier's sequences into training steps with the same token count in every
   tier, and distribute them so that all ranks in a step have about the same attention cost.

The few sequences that do not form a full step within their shard are then regrouped across shards.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.llm.arrays import lengths_to_offsets, to_binary
from stockflow.llm.corpus import documents
from stockflow.llm.shards import Shards
from stockflow.llm.subwords import Vocabulary
from stockflow.llm.tasks import Columns, iter_chunks
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.scratch import materialize

SEQUENCE_LENGTH_TIERS = (512, 1024, 2048, 4096)

# Sentinel rank for sequences that do not form a full step within their shard.
_LEFTOVER_ID = -1
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int, step_id bigint, rank int"
)


class Segment(NamedTuple):
    """A contiguous span of one document's token ids. Segments sort by length."""

    length: int
    document: int
    start: int


class _TieredSegmentPool:
    """Segments waiting to be packed, sorted by length within each tier."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = sizes
        self.waiting: list[list[Segment]] = [[] for _ in sizes]

    def route(self, segment: Segment) -> None:
        insort(self.waiting[bisect_left(self.sizes, segment.length)], segment)

    def take(self, capacity: int) -> Segment | None:
        """Pop the longest segment that fits, or split a prefix off the shortest if none does."""
        for segments in reversed(self.waiting):
            if n_fitting := bisect_right(
                segments, capacity, key=lambda segment: segment.length
            ):
                return segments.pop(n_fitting - 1)
        for segments in filter(None, self.waiting):
            length, document, start = segments.pop(0)
            self.route(Segment(length - capacity, document, start + capacity))
            return Segment(capacity, document, start)
        return None


def fill_sequences(
    doc_lengths: list[int], tiers: Sequence[int]
) -> dict[int, list[list[Segment]]]:
    """Pack documents of the given lengths into sequences by tier. At most one is not full."""
    pool = _TieredSegmentPool(tiers)
    for document, length in enumerate(doc_lengths):
        for start in range(0, length, tiers[-1]):
            pool.route(Segment(min(length - start, tiers[-1]), document, start))
    sequences_by_tier: dict[int, list[list[Segment]]] = {tier: [] for tier in tiers}
    for tier, pending_segments in zip(reversed(tiers), reversed(pool.waiting)):
        while pending_segments:
            sequence, capacity = [], tier
            while capacity and (segment := pool.take(capacity)):
                sequence.append(segment)
                capacity -= segment.length
            sequences_by_tier[tier].append(sequence)
    return sequences_by_tier


def attention_cost(sequence: list[Segment]) -> int:
    """Count the token pairs that attend to each other when cross-document attention is masked."""
    return sum(segment.length**2 for segment in sequence)


def balance_steps(
    sequences: list[list[Segment]], ranks: int, sequences_per_rank: int
) -> Iterator[list[tuple[int, list[Segment]]]]:
    """Group sequences of similar cost into steps and assign them to ranks in snake order."""
    sorted_by_cost = sorted(sequences, key=attention_cost, reverse=True)
    rank_order = [*range(ranks), *reversed(range(ranks))] * sequences_per_rank
    for start in range(0, len(sorted_by_cost), ranks * sequences_per_rank):
        yield list(
            zip(rank_order, sorted_by_cost[start : start + ranks * sequences_per_rank])
        )


def _generate_placements(
    doc_lengths: list[int], tiers: Sequence[int], ranks: int
) -> Iterator[tuple]:
    sequence_index = step_index = 0
    for tier, sequences in fill_sequences(doc_lengths, tiers).items():
        sequences_per_rank = tiers[-1] // tier
        for step in balance_steps(sequences, ranks, sequences_per_rank):
            for assigned_rank, sequence in step:
                offset = 0
                rank = (
                    assigned_rank
                    if len(step) == ranks * sequences_per_rank
                    else _LEFTOVER_ID
                )
                for length, document, start in sequence:
                    yield document, start, length, sequence_index, offset, tier, step_index, rank
                    offset += length
                sequence_index += 1
            step_index += 1


def _rebalance_leftovers(
    leftover_df: DataFrame, tiers: list[int], ranks: int, base_step_id: int
) -> DataFrame:
    """Regroup all shards' leftover sequences into balanced steps with ids after ``base_step_id``."""
    negated_cost = alias_columns(less_cost=-F.sum(F.col("length") * F.col("length")))
    costs_df = materialize(
        leftover_df.groupBy("tier", "sequence_id").agg(*negated_cost)
    )
    sorted_by_cost = Sequences.of(costs_df, ["tier"], ["less_cost", "sequence_id"])
    row_index = F.col("place") - 1
    sequences_per_step = ranks * F.floor(tiers[-1] / F.col("tier"))
    snake_index = row_index % sequences_per_step % (2 * ranks)
    tier_position = F.array_position(F.lit(tiers), F.col("tier"))
    assignment_columns = alias_columns(
        step_id=base_step_id
        + F.call_function("div", row_index, sequences_per_step) * len(tiers)
        + tier_position,
        rank=F.least(snake_index, 2 * ranks - 1 - snake_index).cast("int"),
    )
    assignments_df = sorted_by_cost.scan(place=running_count()).rows.select(
        "sequence_id", *assignment_columns
    )
    return lookup_join(
        leftover_df.drop("step_id", "rank"),
        assignments_df.hint("shuffle_hash"),
        "sequence_id",
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    ranks: int = 8,
) -> DataFrame:
    """Return one row per packed segment, with its token ``ids`` as little-endian 32-bit integers.

    Each document is encoded as its subword ids followed by ``eos_token_id``, ``doc_tokens`` tokens
    in total; a null or empty text is encoded as ``eos_token_id`` alone. Every token belongs to
    exactly one segment, which begins at position ``start`` in its document and ``offset`` in its
    sequence. The sequence holds up to ``tier`` tokens and is assigned to one ``rank`` in training
    step ``step_id``. Sequence and step ids are unique but not consecutive, and at most one step per
    tier is incomplete. Ties in length are broken by ``doc_id``.

    A very long text is tokenized in a single task and spans as many sequences as it needs. Other
    columns are ignored, and empty input produces empty output. See ``corpus`` for how null and
    duplicate ids are handled.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1:
        raise ValueError("packing needs a tier, and tiers and ranks must be positive")

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("doc_id")
        encoded = [
            vocabulary.encode(chunk["text"], eos_token_id)
            for chunk in iter_chunks(shard)
        ]
        token_ids = np.concatenate([chunk_ids for chunk_ids, _ in encoded], dtype="<u4")
        doc_lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        # Sorted by document and start, the segments are contiguous in ``token_ids``.
        placements = np.array(
            sorted(_generate_placements(doc_lengths.tolist(), tiers, ranks))
        )
        document, start, length, sequence_index, offset, tier, step_index, rank = (
            placements.T
        )
        base_id = shard["shard"][0].as_py() << 32
        segment_columns = (
            shard["doc_id"].take(document),
            start,
            length,
            to_binary(token_ids, lengths_to_offsets(length)),
        )
        placement_columns = (
            base_id + sequence_index,
            offset,
            tier,
            base_id + step_index,
            rank,
        )
        return *segment_columns, doc_lengths[document], *placement_columns

    shards = Shards.of(documents(docs))
    segments_df = materialize(shards.apply(pack_shard, _PIECES_SCHEMA))
    is_leftover = F.col("rank") == _LEFTOVER_ID
    rebalanced_df = _rebalance_leftovers(
        segments_df.where(is_leftover), tiers, ranks, shards.count << 32
    )
    return segments_df.where(~is_leftover).unionByName(rebalanced_df)
