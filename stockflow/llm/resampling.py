"""Select documents similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Both corpora are summarized as counts of hashed word n-grams. A document's weight is the mean log
ratio of its features' target and source probabilities, and documents are sampled by Gumbel top-k.

Texts are scanned twice and never shuffled. Only the bucket counts, whose size is configurable, are
collected to the driver, and ranking uses a partitioned sort of the ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
    to_binary,
)
from stockflow.llm.checksums import crc32_spans
from stockflow.llm.corpus import documents
from stockflow.llm.draws import gumbel
from stockflow.llm.tasks import Columns, map_chunks, sum_partitions
from stockflow.llm.words import Words
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.scratch import materialize

# Logarithms are stored in fixed point (integer thousandths) so that sums are order-independent.
SCALE = 1000
# Limits the size of the collected and broadcast arrays, at 8 bytes per bucket.
MAX_BUCKETS = 1 << 22

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of ``shortest`` to ``longest`` words, joined by spaces and hashed with CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"runs need 1 word or more, and there are 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram and the n-gram count per text."""
        data = words.data
        starts = words.starts
        ends = words.ends
        if self.longest > 1:
            # Keep exactly one space after each word so that every n-gram is a slice of one buffer.
            data = data.take(concat_ranges(starts, words.sizes + 1))
            offsets = lengths_to_offsets(words.sizes + 1)
            starts, ends = offsets[:-1], offsets[1:] - 1
        for length in range(self.shortest, self.longest + 1):
            counts = np.maximum(words.counts - length + 1, 0)
            ngram_starts = concat_ranges(words.bounds[:-1], counts)
            checksums = crc32_spans(
                data, starts[ngram_starts], ends[ngram_starts + length - 1]
            )
            yield checksums % self.buckets, counts


def _extract_words(texts: ArrowColumn) -> Words:
    data, offsets = from_binary(texts, np.uint8)
    return Words.of(
        to_binary(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )


def count_bucket_features(df: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""

    def count_partition(tables: Iterator[pa.Table]) -> np.ndarray:
        counts = np.zeros(features.buckets, np.int64)
        for table in tables:
            for buckets, _ in features.of(_extract_words(table["text"])):
                np.add.at(counts, buckets, 1)
        return counts

    return sum_partitions(
        df.select(F.col("text").cast("string")), count_partition, features.buckets
    )


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled, floored target-to-source log ratio, with add-one smoothing."""
    ratios = (target + 1) * (source + 1).sum() / ((source + 1) * (target + 1).sum())
    return np.array([floor(SCALE * log(ratio)) for ratio in ratios.tolist()], np.int64)


def _compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_chunk_weights(chunk: pa.Table) -> Columns:
        words = _extract_words(chunk["text"])
        n_features, log_ratio_sum = np.zeros((2, chunk.num_rows), np.int64)
        for buckets, counts in features.of(words):
            n_features += counts
            log_ratio_sum += row_sums(
                broadcast_log_ratios.value.take(buckets), lengths_to_offsets(counts)
            )
        return (
            chunk["doc_id"],
            words.counts,
            n_features,
            log_ratio_sum // np.maximum(n_features, 1),
        )

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return map_chunks(docs, compute_chunk_weights, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Among documents with at least ``min_words`` words, the top ``percent`` percent by score (rounded
    down) are selected, with ties broken by the smaller id. Selected documents are ranked from 1;
    all others have a null rank.

    A text that is null or has no words has no features and a weight of 0. Every row of ``target``
    is counted, including duplicates; an empty target is treated as uniform over the buckets. A long
    text is processed in a single task and needs about 30 times its size in memory. Other columns
    are ignored, and empty input produces empty output. See ``corpus`` for how null and duplicate
    ids are handled.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    docs = documents(docs)
    log_ratios = compute_bucket_log_ratios(
        count_bucket_features(docs, features), count_bucket_features(target, features)
    )
    score = F.col("weight") + F.floor(SCALE * gumbel(seed))
    ranking_columns = alias_columns(
        score=score, too_short=F.col("n_words") < min_words, lag=-score
    )
    scored_df = materialize(
        _compute_importance_weights(docs, log_ratios, features).select(
            "*", *ranking_columns
        )
    )

    sample_size = percent * scored_df.where(~F.col("too_short")).count() // 100
    ranked = Sequences.of(scored_df, [], ["too_short", "lag", "doc_id"]).scan(
        rank=running_count()
    )
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return ranked.rows.withColumn("rank", rank).drop("too_short", "lag")
