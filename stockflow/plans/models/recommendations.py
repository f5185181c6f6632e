"""Recommend goods that a client has not purchased yet.

An item's score is its recent popularity multiplied by the client's affinity for its category. Items
therefore rank the same for every client within a category, and also across all categories the
client has never purchased from. Candidates can thus be limited to the top unpurchased items of a
few best-seller lists, which avoids scoring each client against the full catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide
from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.functions.dates import to_day
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.ranking import top_k_per_key
from stockflow.operators.sequences import Sequences, next_non_null, running_count
from stockflow.sources.schemas import GOODS, ORDER_LINES, PERSONS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

# Half-life of a purchase's contribution to item popularity.
HALF_LIFE_DAYS = 180
# Number of purchased items at which a client's own preferences weigh as much as the global prior.
PRIOR_ITEMS = 15
# Popularity is fixed-point (thousandths of a buyer), so that sums do not depend on row order.
BUYER_WEIGHT = 1_000

ALL_GOODS = "all"


def _ranking_list_keys() -> Column:
    """Return the keys of an item's two ranking lists: its category list and the global list."""
    return F.array(F.concat_ws(":", F.lit("category"), "category"), F.lit(ALL_GOODS))


def rank_best_sellers(purchases: DataFrame, goods: DataFrame) -> DataFrame:
    """Return each item's ``popularity`` and rank (``place``) in its category and global lists."""
    recency_weight = F.ceil(BUYER_WEIGHT * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS))
    item_popularity = purchases.groupBy("goods_id").agg(
        *alias_columns(popularity=F.sum(recency_weight))
    )
    list_entries = materialize(
        goods.join(item_popularity, "goods_id", "left").select(
            "goods_id",
            F.explode(_ranking_list_keys()).alias("shelf"),
            *alias_columns(
                popularity=coalesce_zero("popularity"),
                best_first=-coalesce_zero("popularity"),
            ),
        )
    )
    ordered = Sequences.of(list_entries, ["shelf"], ["best_first", "goods_id"])
    return ordered.scan(place=running_count()).rows.drop("best_first")


def find_first_free_ranks(purchased_ranks: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` ranks missing from ``purchased_ranks`` for each client and list."""
    scanned = Sequences.of(purchased_ranks, ["client_id", "shelf"], ["place"]).scan(
        n_taken=running_count(), next_taken=next_non_null("place")
    )

    def rank_range(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

    # Within a gap, rank r is the (r - n_taken)-th free rank, so stop at n_taken + k.
    gap_end = F.least(F.col("next_taken") - 1, F.col("n_taken") + k)
    leading_gap_end = F.when(
        F.col("n_taken") == 1, F.least(F.col("place") - 1, F.lit(k))
    )
    free_ranks = F.concat(
        rank_range(F.lit(1), leading_gap_end), rank_range(F.col("place") + 1, gap_end)
    )
    return scanned.rows.select(
        "client_id", "shelf", F.explode(free_ranks).alias("place")
    )


def suggest_goods(
    persons: DataFrame,
    goods: DataFrame,
    order_lines: DataFrame,
    cutoff: date,
    suggestions: int,
) -> DataFrame:
    """Return each buyer's top-scoring unpurchased items, based on purchases before the cutoff."""
    history = (
        order_lines.where(to_day("ts") < F.lit(cutoff))
        .groupBy("client_id", "goods_id")
        .agg(*alias_columns(age=F.datediff(F.lit(cutoff), to_day(F.max("ts")))))
    )
    purchases = materialize(
        semi_join(semi_join(history, persons, "client_id"), goods, "goods_id")
    )
    rankings = materialize(rank_best_sellers(purchases, goods))
    purchased_ranks = purchases.join(rankings, "goods_id").select(
        "client_id", "shelf", "place"
    )

    list_totals = rankings.groupBy("shelf").agg(
        *alias_columns(shelf_popularity=F.sum("popularity"))
    )
    total_popularity = (
        list_totals.where(F.col("shelf") == ALL_GOODS)
        .select("shelf_popularity")
        .scalar()
    )
    affinities = (
        purchased_ranks.where(F.col("shelf") != ALL_GOODS)
        .groupBy("client_id", "shelf")
        .count()
    )
    affinity = safe_divide(
        "count", safe_divide("shelf_popularity", total_popularity) * PRIOR_ITEMS
    )
    affinities = lookup_join(affinities, list_totals, "shelf").select(
        "client_id", "shelf", affinity.alias("taste")
    )

    candidates = lookup_join(
        find_first_free_ranks(purchased_ranks, suggestions),
        rankings,
        ["shelf", "place"],
        "inner",
    )
    scores = (
        lookup_join(candidates, affinities, ["client_id", "shelf"])
        .groupBy("client_id", "goods_id")
        .agg(
            *alias_columns(
                score=F.max(
                    F.col("popularity") / BUYER_WEIGHT * (1 + coalesce_zero("taste"))
                )
            )
        )
    )
    top_items = top_k_per_key(
        scores,
        ["client_id"],
        [F.desc("score"), "goods_id"],
        suggestions,
        "suggestion_rank",
    )
    return top_items.select("client_id", "suggestion_rank", "goods_id", "score")


def recommend_goods(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = date(2024, 10, 1),
    suggestions: int = 10,
) -> DataFrame:
    """Recommend unpurchased goods to each client, based on the purchase history of all clients."""
    tables = read_tables(spark, input_dir, PERSONS, GOODS, ORDER_LINES)
    return suggest_goods(*tables, cutoff, suggestions)
