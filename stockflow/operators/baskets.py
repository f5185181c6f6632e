"""Exact item co-occurrence counts for baskets of any size.

Regular baskets are expanded into pairs directly, which bounds the fan-out per row. Bulk baskets
are never fully expanded: they are only probed for existing candidate pairs, and a lossless filter
finds the few candidates that occur only in bulk baskets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.functions.sets import set_fingerprint
from stockflow.operators.joins import semi_join, lookup_join, anti_join
from stockflow.operators.pairs import (
    count_shared_groups,
    pairs_sharing_group,
    explode_pairs,
    tiled_join,
    add_pair_sizes,
)
from stockflow.operators.ranking import top_k_per_key
from stockflow.operators.sizing import tasks_for
from stockflow.operators.unions import union_by_name
from stockflow.sources.scratch import materialize, materialize_and_release

# Baskets with more rows than this are treated as bulk baskets.
MAX_REGULAR_BASKET_ROWS = 256


@dataclass(frozen=True)
class Baskets:
    """Item baskets, split by size into regular (``ordinary``) and ``bulk`` baskets."""

    ordinary: DataFrame  # columns: group, items (sorted array)
    bulk: DataFrame | None  # columns: group, item, group_rows

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        max_regular_rows: int = MAX_REGULAR_BASKET_ROWS,
    ) -> "Baskets":
        """Collect the distinct items of each basket. Neither column may contain nulls."""
        basket_items = df.select(*alias_columns(group=basket_col, item=item_col))
        sizes = basket_items.groupBy("group").agg(
            *alias_columns(group_rows=F.count("*"))
        )
        bulk_sizes = materialize(sizes.where(F.col("group_rows") > max_regular_rows))
        bulk = None
        if not bulk_sizes.isEmpty():
            bulk = materialize(
                lookup_join(basket_items, bulk_sizes, "group", "inner").distinct()
            )
            basket_items = anti_join(basket_items, bulk_sizes, "group")
        regular = basket_items.groupBy("group").agg(
            *alias_columns(items=F.sort_array(F.collect_set("item")))
        )
        return cls(materialize(regular), bulk)

    def count(self) -> int:
        n_bulk = (
            0 if self.bulk is None else self.bulk.select("group").distinct().count()
        )
        return self.ordinary.count() + n_bulk

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with its ``size``, the number of baskets containing it."""
        items = self.ordinary.select(F.explode("items").alias("item"))
        if self.bulk is not None:
            items = items.union(self.bulk.select("item"))
        return items.groupBy("item").agg(*alias_columns(size=F.count("*")))

    def pair_counts(self, min_count: int, best: int | None = None) -> DataFrame:
        """Return pairs ``a < b`` that co-occur in at least ``min_count`` baskets, with ``count``.

        If ``best`` is set, a pair may be pruned when both of its items have that many
        higher-ranked partners, ordered by descending count and then ascending id.
        """
        is_frequent = F.col("count") >= min_count
        if self.bulk is None:
            return self._ordinary_counts().where(is_frequent)
        item_stats = materialize(
            self.bulk.groupBy("item").agg(
                *alias_columns(size=F.count("*"), baskets=set_fingerprint("group"))
            )
        )
        bulk_candidates = materialize(
            self._bulk_candidates(item_stats, min_count, best)
        )
        regular_counts = materialize_and_release(
            bulk_candidates, self._ordinary_counts(bulk_candidates)
        )
        may_be_frequent = F.col("count") + F.least("size_a", "size_b") >= min_count
        bulk_counts = count_shared_groups(
            add_pair_sizes(regular_counts, item_stats).where(may_be_frequent), self.bulk
        )
        total_counts = bulk_counts.select(
            "a", "b", *alias_columns(count=F.col("count") + F.col("shared"))
        )
        frequent = regular_counts.unionByName(total_counts).where(is_frequent)
        return frequent.groupBy("a", "b").agg(*alias_columns(count=F.max("count")))

    def _ordinary_counts(self, candidates: DataFrame | None = None) -> DataFrame:
        """Count the regular baskets containing each pair, including ``candidates`` with count 0.

        Most pairs occur once, so both aggregations are sized by the number of pairs. The first
        pre-aggregates within a bucket of baskets, which reduces a hot pair to one row per bucket.
        """
        size = F.size("items").cast("long")
        n_pairs = (
            self.ordinary.agg(coalesce_zero(F.sum(size * (size - 1)))).first()[0] // 2
        )
        n_candidates = 0 if candidates is None else candidates.count()
        n_partitions = tasks_for(self.ordinary.sparkSession, n_pairs + n_candidates)
        bucket = F.pmod(F.xxhash64("group"), F.lit(n_partitions)).cast("int")
        bucketed = self.ordinary.select("items", bucket.alias("lot")).repartitionById(
            n_partitions, "lot"
        )
        counts = (
            explode_pairs(bucketed, "items")
            .groupBy("lot", "a", "b")
            .count()
            .drop("lot")
        )
        if candidates is not None:
            counts = counts.unionByName(candidates.withColumn("count", F.lit(0)))
        return (
            counts.repartition(n_partitions, "a", "b")
            .groupBy("a", "b")
            .agg(*sum_columns("count"))
        )

    def _bulk_candidates(
        self, item_stats: DataFrame, min_count: int, best: int | None
    ) -> DataFrame:
        """Return the pairs that could reach ``min_count`` from bulk baskets alone.

        Such a pair must also co-occur outside either item's ``min_count - 1`` largest baskets, so
        those are skipped (prefix filtering). Among items with identical sets of bulk baskets,
        only the lowest ids can be among any item's top partners.
        """
        prefixes = self.bulk
        if min_count > 1:
            size_order = [F.desc("group_rows"), "group"]
            largest_baskets = top_k_per_key(
                self.bulk, ["item"], size_order, min_count - 1, "rank"
            )
            prefixes = anti_join(self.bulk, largest_baskets, ["group", "item"])
        if best is None:
            return pairs_sharing_group(prefixes, prefixes)
        lowest_ids = top_k_per_key(item_stats, ["baskets"], ["item"], best + 1, "rank")
        return pairs_sharing_group(prefixes, semi_join(prefixes, lowest_ids, "item"))

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return all sorted sets of two or more ``items`` found in at least ``min_count`` baskets.

        Itemsets grow by one item per iteration. Each basket is projected to a frequent prefix
        (``stem``) and its items that are frequent extensions of that prefix (``tail``). Identical
        projections are merged.
        """
        pairs = materialize(self.pair_counts(min_count))
        itemsets = [pairs.select(F.array("a", "b").alias("items"), "count")]
        projected = merged = self._project_on_items(pairs)
        while True:
            extendable = projected.where(F.size("tail") > 1)
            merged = materialize_and_release(
                merged, extendable.groupBy("stem", "tail").agg(*sum_columns("count"))
            )
            if merged.isEmpty():
                return union_by_name(*itemsets)
            extended = merged.select(
                "*", F.posexplode("tail").alias("index", "item")
            ).select(
                F.array_append("stem", F.col("item")).alias("stem"),
                F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
                "count",
            )
            frequent = materialize(
                extended.withColumn("item", F.explode("tail"))
                .groupBy("stem", "item")
                .agg(*sum_columns("count"))
                .where(F.col("count") >= min_count)
            )
            itemset = F.sort_array(F.array_append("stem", F.col("item")))
            itemsets.append(frequent.select(itemset.alias("items"), "count"))
            extensions = frequent.groupBy("stem").agg(
                *alias_columns(frequent=F.collect_list("item"))
            )
            projected = lookup_join(extended, extensions, "stem", "inner").withColumn(
                "tail", F.array_intersect("tail", "frequent")
            )

    def _project_on_items(self, pairs: DataFrame) -> DataFrame:
        """Return one row per basket and source item, with the targets of its frequent pairs there.

        Each pair is directed away from the item with fewer frequent partners. This bounds the tail
        length by sqrt(2 * number of frequent pairs), even for a basket containing every item.
        """
        endpoints = pairs.select(F.explode(F.array("a", "b")).alias("item"))
        a_is_source = F.col("size_a") <= F.col("size_b")
        directed = add_pair_sizes(
            pairs, endpoints.groupBy("item").agg(*alias_columns(size=F.count("*")))
        ).select(
            "a",
            "b",
            F.when(a_is_source, F.col("a")).otherwise(F.col("b")).alias("start"),
            F.when(a_is_source, F.col("b")).otherwise(F.col("a")).alias("item"),
        )
        directed = materialize(directed)
        matches = lookup_join(
            explode_pairs(self.ordinary, "items"), directed, ["a", "b"], "inner"
        )
        if self.bulk is not None:
            candidates = tiled_join(
                self.bulk.select("group", *alias_columns(start="item")),
                directed,
                "start",
            )
            matches = matches.unionByName(
                semi_join(candidates, self.bulk, ["group", "item"])
            )
        tails = matches.groupBy("group", "start").agg(
            *alias_columns(tail=F.sort_array(F.collect_list("item")))
        )
        return tails.select(
            *alias_columns(stem=F.array("start"), tail="tail", count=F.lit(1))
        )
