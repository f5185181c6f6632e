"""Set similarity join using MinHash LSH, followed by exact verification.

Two sets with Jaccard similarity ``s`` agree on one MinHash with probability ``s``. They become a
candidate pair if they agree on all three hashes of any band. With 64 bands, recall is 98.5% at a
similarity of 0.4 and practically 100% from 0.5 up.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.pairs import (
    count_shared_groups,
    pairs_sharing_group,
    explode_pairs,
    add_pair_sizes,
)
from stockflow.operators.sequences import Sequences, running_count
from stockflow.operators.sizing import tasks_for
from stockflow.sources.scratch import materialize, materialize_and_release

HASHES_PER_BAND = 3
# Bands are aggregated a few at a time, as Spark's codegen handles hundreds of aggregates poorly.
BANDS_PER_PART = 8
# Items in larger buckets go through exact prefix filtering instead of all-pairs expansion.
MAX_BUCKET_ITEMS = 32


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _compute_lsh_buckets(memberships: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per ``item`` and ``part`` of the bands, with its ``size`` and ``buckets``.

    A task holds the hashes of every item it sees, so range partitioning limits it to a few items.
    Ranges can also split an item, which spreads a hot item across many tasks.
    """

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return F.xxhash64(*[F.min(F.xxhash64(F.lit(seed), "draw")) for seed in seeds])

    part_ids = list(range(math.ceil(num_bands / BANDS_PER_PART)))
    num_partitions = tasks_for(
        memberships.sparkSession, memberships.count() * len(part_ids)
    )
    return (
        memberships.repartitionByRange(num_partitions, "item", "group")
        .withColumn("part", F.explode(F.lit(part_ids)))
        .withColumn("draw", F.xxhash64("part", "group"))
        .groupBy("item", "part")
        .agg(
            *alias_columns(
                size=F.count("*"),
                buckets=F.array(*map(hash_band, range(BANDS_PER_PART))),
            )
        )
    )


def _prefix_filter_candidates(
    memberships: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs by prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

    There are no false negatives: with each item's groups sorted by ascending frequency, two similar
    items must share a group in their prefixes. Oversized buckets are caused by very frequent
    groups, and those sort last.
    """
    group_counts = memberships.groupBy("group").agg(
        *alias_columns(popularity=F.count("*"))
    )
    ordered = Sequences.of(
        lookup_join(memberships, group_counts, "group"),
        ["item"],
        ["popularity", "group"],
    )
    ranked = lookup_join(ordered.scan(rank=running_count()).rows, sizes, "item")
    in_prefix = _meets_threshold(
        F.col("size") - F.col("rank") + 1, F.col("size"), threshold
    )
    prefixes = materialize(ranked.where(in_prefix).select("group", "item"))
    return pairs_sharing_group(prefixes, prefixes)


def find_similar_items(
    df: DataFrame,
    item_col: str,
    group_col: str,
    threshold: Fraction,
    min_size: int = 1,
    num_bands: int = 64,
    bucket_items: int = MAX_BUCKET_ITEMS,
) -> DataFrame:
    """Find item pairs ``a < b`` whose group sets have Jaccard similarity of at least ``threshold``.

    ``shared`` and ``similarity`` are exact, but a few qualifying pairs may be missed. Items in
    fewer than ``min_size`` groups are excluded. Thresholds below 0.4 need a higher ``num_bands``.
    """
    memberships = materialize(
        df.select(*alias_columns(item=item_col, group=group_col)).distinct()
    )
    signatures = materialize(
        _compute_lsh_buckets(memberships, num_bands).where(F.col("size") >= min_size)
    )
    sizes = signatures.where(F.col("part") == 0).select("item", "size")
    item_buckets = signatures.select("item", F.explode("buckets").alias("bucket"))
    # Most buckets hold one item, so partial aggregation before the shuffle would only waste memory.
    num_partitions = tasks_for(df.sparkSession, signatures.count() * BANDS_PER_PART)
    bucket_counts = (
        item_buckets.repartition(num_partitions, "bucket").groupBy("bucket").count()
    )
    bucket_counts = materialize(bucket_counts.where(F.col("count") > 1))
    collisions = materialize_and_release(
        bucket_counts, lookup_join(item_buckets, bucket_counts, "bucket", "inner")
    )

    is_oversized = F.col("count") > bucket_items
    small_buckets = collisions.where(~is_oversized).groupBy("bucket")
    candidates = explode_pairs(
        small_buckets.agg(F.sort_array(F.collect_list("item")).alias("items")), "items"
    ).select("a", "b")
    if not collisions.where(is_oversized).isEmpty():
        oversized_members = semi_join(
            memberships,
            collisions.where(is_oversized).select("item").distinct(),
            "item",
        )
        candidates = candidates.union(
            _prefix_filter_candidates(oversized_members, sizes, threshold)
        )

    size_filter = _meets_threshold(
        F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), threshold
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        count_shared_groups(
            add_pair_sizes(candidates.distinct(), sizes).where(size_filter), memberships
        )
        .where(_meets_threshold(F.col("shared"), union_size, threshold))
        .select("a", "b", "shared", (F.col("shared") / union_size).alias("similarity"))
    )
