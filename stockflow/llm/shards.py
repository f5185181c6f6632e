"""Document shards of a few megabytes each, with corpus-wide aggregation over words or phrases.

Several operators need a corpus-wide statistic for every word or phrase in every document, such as
its frequency or first occurrence. With one row per occurrence, the aggregation and the join back
would shuffle many times the corpus size. ``Shards.tally`` follows the same three steps (aggregate
per shard, aggregate per key, join back), but packs a shard's keys for an entire hash range into one
row as a compressed array. The texts are shuffled only once, regardless of how often they are read.

Shards are hash-partitioned by ``doc_id``, so no source or group of duplicates can cause skew, and a
retried task sees the same rows. A key that occurs in every document still produces only one entry
per shard, and no task merges entries from more than ``fan_in`` shards.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import changes, split_by_weight
from stockflow.llm.tasks import (
    Columns,
    rows_to_columns,
    configure_workers,
    make_table_builder,
)

# Session config: target text bytes per shard, and the maximum number of shards merged per task.
SHARD_BYTES_CONF = "spark.stockflow.shards.bytes"
FAN_IN_CONF = "spark.stockflow.shards.fanIn"
DEFAULT_SHARD_BYTES = 6 << 20
DEFAULT_FAN_IN = 1024

_PACKETS_SCHEMA = "shard bigint, bucket bigint, keys binary, values binary"
_RESPONSES_SCHEMA = "shard bigint, bucket bigint, values binary"


class ShardEntries(NamedTuple):
    """One shard's key-value input to ``Shards.tally``. Keys need not be unique."""

    keys: np.ndarray  # uniformly distributed unsigned 64-bit hashes
    values: np.ndarray  # 64-bit integers, one row per entry
    counts: np.ndarray  # number of words or phrases in each row of the shard
    extra: np.ndarray | None = None  # additional data needed to process the totals


# Reduces the value rows of each key, given rows sorted by key and a mask of each key's first row.
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def summed(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum the value rows of each key."""
    return np.add.reduceat(values, np.flatnonzero(firsts))


def least(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Return the lexicographically smallest value row of each key."""
    starts = np.flatnonzero(firsts)
    group_ids = np.cumsum(firsts) - 1
    is_tied, minima = np.ones(len(values), bool), []
    for column in values.T:
        minima.append(
            np.minimum.reduceat(
                np.where(is_tied, column, np.iinfo(np.int64).max), starts
            )
        )
        is_tied &= column == minima[-1][group_ids]
    return np.column_stack(minima)


def unit_counts(keys: np.ndarray) -> np.ndarray:
    """Return a value of 1 per entry, for count aggregations."""
    return np.ones((len(keys), 1), np.int64)


@dataclass(frozen=True)
class Shards:
    """Rows with a ``doc_id``, partitioned by ``shard``. All uses in a query share one shuffle."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Shards":
        """Shard the documents based on their total text size. Triggers a Spark job."""
        spark = docs_df.sparkSession
        configure_workers(spark)
        text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        shard_bytes = int(spark.conf.get(SHARD_BYTES_CONF, str(DEFAULT_SHARD_BYTES)))
        return cls(docs_df, ceil(text_bytes / shard_bytes), text_bytes).alike(docs_df)

    def alike(self, df: DataFrame) -> "Shards":
        """Co-partition another DataFrame with these shards by ``doc_id``."""
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.count))
        return replace(self, rows=df.withColumn("shard", shard_id).repartition("shard"))

    def key_mask(self, spare_bits: int) -> int:
        """Return a bit mask that truncates keys, trading rare collisions for a smaller shuffle.

        A masked key collides with that of another phrase with probability below ``2 ** -spare_bits``.
        """
        return 2**64 - 2 ** max(64 - self.text_bytes.bit_length() - spare_bits + 1, 0)

    def apply(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply a function to each non-empty shard."""
        return _apply_per_group(self.rows, ["shard"], func, schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``shard`` and apply a function to each pair of groups."""
        return _apply_per_cogroup(self.rows, other_df, ["shard"], func, schema)

    def tally(
        self,
        extract_entries: Callable[[pa.Table], ShardEntries],
        merge: MergeFunction,
        finalize: Callable[[pa.Table, ShardEntries, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Aggregate values by key across all shards, then process each shard with the totals.

        ``finalize`` receives a shard, its entries, and the merged values for each entry's key.
        """
        fan_in = int(self.rows.sparkSession.conf.get(FAN_IN_CONF, str(DEFAULT_FAN_IN)))
        num_buckets = min(self.count, fan_in)

        def pre_aggregate(shard: pa.Table) -> Columns:
            keys, values, *_ = extract_entries(shard)
            return _encode_packets(
                shard["shard"][0].as_py(), _merge_keys(keys, values, merge), num_buckets
            )

        def finalize_shard(shard: pa.Table, responses: pa.Table) -> Columns:
            entries = extract_entries(shard)
            if not responses.num_rows:
                return finalize(shard, entries, entries.values)
            order = np.argsort(entries.keys)
            inverse = _inverse_indices(order, changes(entries.keys[order]))
            return finalize(
                shard,
                entries,
                _decode_packet_values(responses.sort_by("bucket"))[inverse],
            )

        responses_df = _answers(
            self.apply(pre_aggregate, _PACKETS_SCHEMA),
            merge,
            self.count,
            num_buckets,
            fan_in,
        )
        return self.apply_with(responses_df, finalize_shard, schema)


def _apply_per_group(
    df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    make_table = make_table_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return make_table(func(group))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _apply_per_cogroup(
    df: DataFrame, other_df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    make_table = make_table_builder(schema)
    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    other_df = other_df.select(*[F.col(name).alias(name) for name in other_df.columns])
    cogrouped = df.groupBy(*keys).cogroup(other_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: make_table(func(left, right)), schema
    )


class _MergedEntries(NamedTuple):
    keys: np.ndarray  # distinct and sorted
    values: np.ndarray
    order: np.ndarray  # indices that sort the input entries by key
    firsts: np.ndarray  # mask of each key's first entry, in sorted order


def _merge_keys(
    keys: np.ndarray, values: np.ndarray, merge: MergeFunction
) -> _MergedEntries:
    order = np.argsort(keys)
    keys = keys[order]
    firsts = changes(keys)
    return _MergedEntries(
        keys[firsts], merge(values.take(order, axis=0), firsts), order, firsts
    )


def _inverse_indices(order: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Return the index of each entry's key among the sorted distinct keys."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(firsts) - 1
    return inverse


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers by byte plane, so unused bytes take almost no space."""
    planes = np.ascontiguousarray(values).view(np.uint8).T
    return bytes([len(planes)]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return planes.T.copy().view(np.int64)


def _decode_packet_values(packets: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_decompress_ints(payload) for payload in packets["values"].to_pylist()]
    )


def _encode_packets(shard_id: int, merged: _MergedEntries, num_buckets: int) -> Columns:
    """Split sorted keys into equal-width hash ranges and delta-encode each range as a packet."""
    bucket_ids = (merged.keys >> 32) * num_buckets >> 32
    is_bucket_end = np.append(changes(bucket_ids)[1:], True)[: len(bucket_ids)]
    rows = []
    for part in split_by_weight(is_bucket_end, 1):
        deltas = np.diff(merged.keys[part], prepend=np.uint64(0))
        rows.append(
            (
                shard_id,
                bucket_ids[part.start],
                _compress_ints(deltas[:, None]),
                _compress_ints(merged.values[part]),
            )
        )
    return rows_to_columns(rows, 4)


def _answers(
    packets_df: DataFrame,
    merge: MergeFunction,
    num_shards: int,
    num_buckets: int,
    fan_in: int,
) -> DataFrame:
    """Return one response per packet, holding the corpus-wide values of its keys.

    With more than ``fan_in`` shards this is a tree aggregation: packets from each group of
    ``fan_in`` shards are merged and forwarded in finer buckets as a single relay shard, whose
    responses are then propagated back down.
    """

    def merge_packets(group: pa.Table) -> tuple[_MergedEntries, np.ndarray]:
        keys = [
            np.cumsum(_decompress_ints(deltas).view(np.uint64))
            for deltas in group["keys"].to_pylist()
        ]
        split_points = np.cumsum([len(part) for part in keys[:-1]], dtype=np.int64)
        return (
            _merge_keys(np.concatenate(keys), _decode_packet_values(group), merge),
            split_points,
        )

    def build_responses(
        group: pa.Table, parent_responses: pa.Table | None = None
    ) -> Columns:
        merged, split_points = merge_packets(group)
        totals = (
            merged.values
            if parent_responses is None
            else _decode_packet_values(parent_responses.sort_by("finer"))
        )
        parts = np.split(
            totals.take(_inverse_indices(merged.order, merged.firsts), axis=0),
            split_points,
        )
        return group["shard"], group["bucket"], [_compress_ints(part) for part in parts]

    if num_shards <= fan_in:
        return _apply_per_group(
            packets_df, ["bucket"], build_responses, _RESPONSES_SCHEMA
        )

    num_relays = ceil(num_shards / fan_in)
    split_factor = min(num_relays, fan_in)

    def forward_packets(group: pa.Table) -> Columns:
        return _encode_packets(
            group["relay"][0].as_py(),
            merge_packets(group)[0],
            num_buckets * split_factor,
        )

    def int_divide(col_name: str, divisor: int) -> Column:
        return F.expr(f"{col_name} DIV {divisor}")

    relayed_df = packets_df.withColumn("relay", int_divide("shard", fan_in))
    relay_keys = ["relay", "bucket"]
    forwarded_df = _apply_per_group(
        relayed_df, relay_keys, forward_packets, _PACKETS_SCHEMA
    )
    parent_df = _answers(
        forwarded_df, merge, num_relays, num_buckets * split_factor, fan_in
    )
    parent_df = parent_df.toDF("relay", "finer", "values").withColumn(
        "bucket", int_divide("finer", split_factor)
    )
    return _apply_per_cogroup(
        relayed_df, parent_df, relay_keys, build_responses, _RESPONSES_SCHEMA
    )
