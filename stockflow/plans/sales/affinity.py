"""Product affinity: market basket analysis and item similarity based on shared buyers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.baskets import Baskets
from stockflow.operators.joins import join_with_match_flag
from stockflow.operators.pairs import add_pair_sizes
from stockflow.operators.ranking import top_k_per_key
from stockflow.operators.similarity import find_similar_items
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.tables import read_table


def find_top_co_purchases(
    baskets: Baskets, top_k: int = 5, min_support: int = 3
) -> DataFrame:
    """Return the ``top_k`` most frequent co-purchases per item, with their confidence and lift."""
    pairs = baskets.pair_counts(min_support, best=top_k)
    directed_pairs = F.array(F.struct("a", "b"), F.struct(*alias_columns(a="b", b="a")))
    top_pairs = top_k_per_key(
        pairs.select("count", F.inline(directed_pairs)),
        ["a"],
        [F.desc("count"), "b"],
        top_k,
        "rank",
    )
    confidence = F.col("count") / F.col("size_a")
    return add_pair_sizes(top_pairs, baskets.item_counts()).select(
        *alias_columns(
            goods_id="a",
            partner_rank="rank",
            partner_id="b",
            n_together="count",
            confidence=confidence,
            lift=confidence * baskets.count() / F.col("size_b"),
        )
    )


def find_frequent_itemsets(baskets: Baskets, min_support: int = 20) -> DataFrame:
    """Find itemsets that occur in at least ``min_support`` orders.

    ``maximal`` flags itemsets that have no frequent superset.
    """
    itemsets = baskets.frequent_sets(min_support)
    immediate_subsets = F.transform("items", lambda item: F.array_remove("items", item))
    subsets = (
        itemsets.where(F.size("items") > 2)
        .select(F.explode(immediate_subsets).alias("items"))
        .distinct()
    )
    return join_with_match_flag(itemsets, subsets, "items", "contained").select(
        *alias_columns(
            goods_ids="items",
            n_goods=F.size("items"),
            n_orders="count",
            maximal=~F.col("contained"),
        )
    )


def _read_baskets(spark: SparkSession, input_dir: str) -> Baskets:
    return Baskets.of(read_table(spark, input_dir, ORDER_LINES), "order_id", "goods_id")


def goods_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each item's five most frequent co-purchases, for storage co-location and cross-selling."""
    return find_top_co_purchases(_read_baskets(spark, input_dir))


def frequent_baskets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for packing as kits."""
    return find_frequent_itemsets(_read_baskets(spark, input_dir))


def approx_similar_goods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of items with 5+ buyers each whose buyer sets have Jaccard similarity >= 0.4."""
    lines = read_table(spark, input_dir, ORDER_LINES)
    pairs = find_similar_items(
        lines, "goods_id", "client_id", Fraction(2, 5), min_size=5
    )
    return pairs.toDF("goods_a", "goods_b", "n_shared", "similarity")
