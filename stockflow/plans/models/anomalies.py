"""Rank requested orders by anomaly score to catch data entry errors before booking.

Each signal is a z-score relative to the booked order history:

* ``quantity``: the order's most anomalous item quantity, compared with that item's history;
* ``value``: the order total at list prices, compared with the client's history;
* ``breadth``: the number of distinct items, compared with the client's history;
* ``novelty``: the number of items new to the client, given how often they buy new items.

Only positive deviations count, since an error that makes an order too small does little harm.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.operators.joins import lookup_join, join_with_match_flag
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.schemas import GOODS, ORDER_LINES, ORDER_REQUESTS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

SIGNALS = ("quantity", "value", "breadth", "novelty")
# Number of pseudo-observations used to shrink sparse histories toward the global statistics.
PRIOR_WEIGHT = 5
# Variance floor on the log scale, so that small deviations from a constant history are tolerated.
MIN_VARIANCE = 0.05


def _with_z_scores(
    df: DataFrame, history: DataFrame, key: str, **measures: str
) -> DataFrame:
    """Add the z-score of each log-transformed measure relative to the history for its key."""
    logs = {
        name: F.log1p(F.greatest(source, F.lit(0))) for name, source in measures.items()
    }
    moments = [
        F.struct(*alias_columns(mean=F.avg(x), square=F.avg(x * x)))
        for x in logs.values()
    ]
    global_moments = history.agg(*moments).first()
    key_moments = history.groupBy(key).agg(
        *alias_columns(n_cases=F.count("*"), **dict(zip(logs, moments)))
    )

    weight = coalesce_zero("n_cases") / (coalesce_zero("n_cases") + PRIOR_WEIGHT)
    z_scores = {}
    for (name, log), prior in zip(logs.items(), global_moments):
        mean = weight * coalesce_zero(f"{name}.mean") + (1 - weight) * F.lit(prior.mean)
        mean_square = weight * coalesce_zero(f"{name}.square") + (1 - weight) * F.lit(
            prior.square
        )
        z_scores[name] = (log - mean) / F.sqrt(
            F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
        )
    return lookup_join(df, key_moments, key).withColumns(z_scores).drop("n_cases")


def _build_order_items(lines: DataFrame, goods: DataFrame) -> DataFrame:
    items = (
        lines.where(F.isnotnull("order_id"))
        .withColumn("qty", F.greatest("qty", F.lit(0)))
        .groupBy("order_id", "goods_id")
        .agg(*sum_columns("qty"), *alias_columns(client_id=F.min("client_id")))
    )
    return lookup_join(items, goods.select("goods_id", "unit_price"), "goods_id")


def _aggregate_orders(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    base_aggs = alias_columns(
        client_id=F.min("client_id"),
        n_items=F.count("goods_id"),
        total=money_sum(line_amount()),
    )
    return items.groupBy("order_id").agg(*base_aggs, *extra_aggs)


def rank_anomalous_orders(
    requests: DataFrame, order_lines: DataFrame, goods: DataFrame
) -> DataFrame:
    """Return one row per requested order with its signals, combined ``score`` and rank.

    ``main_signal`` is the strongest signal and ``suspect_goods_id`` is the item that produced the
    quantity signal. Unknown clients and goods fall back to the global statistics.
    """
    past_items = materialize(_build_order_items(order_lines, goods))
    past_orders = materialize(_aggregate_orders(past_items))
    purchase_counts = past_items.groupBy("client_id", "goods_id").count()
    new_item_rates = purchase_counts.groupBy("client_id").agg(
        *alias_columns(
            new_share=(F.count_if(F.col("count") == 1) + 1) / (F.sum("count") + 2)
        )
    )

    items = _with_z_scores(
        _build_order_items(requests, goods), past_items, "goods_id", quantity="qty"
    )
    orders = _aggregate_orders(
        join_with_match_flag(
            items, purchase_counts.drop("count"), ["client_id", "goods_id"], "familiar"
        ),
        F.max("quantity").alias("quantity"),
        F.max(F.struct("quantity", "goods_id"))["goods_id"].alias("suspect_goods_id"),
        F.count_if(F.isnotnull("goods_id") & ~F.col("familiar")).alias("n_new"),
    )
    orders = _with_z_scores(
        orders, past_orders, "client_id", value="total", breadth="n_items"
    )
    # New-item counts are overdispersed relative to a binomial, so add an extra variance term.
    expected = F.col("n_items") * F.col("new_share")
    variance = expected * (1 - F.col("new_share")) + MIN_VARIANCE * F.pow("n_items", 2)
    novelty = F.try_divide(F.col("n_new") - expected, F.sqrt(variance))
    order_signals = lookup_join(orders, new_item_rates, "client_id").withColumn(
        "novelty", novelty
    )

    strongest = F.greatest(
        *[F.struct(*alias_columns(z=name, signal=F.lit(name))) for name in SIGNALS]
    )
    scored = materialize(
        order_signals.withColumns(
            {name: F.round(F.greatest(name, F.lit(0.0)), 4) for name in SIGNALS}
        )
        .withColumn(
            "score", F.round(F.sqrt(sum(F.pow(name, 2) for name in SIGNALS)), 4)
        )
        .withColumn("highest_first", -F.col("score"))
    )
    ranked = Sequences.of(scored, [], ["highest_first", "order_id"])
    return ranked.scan(review_rank=running_count()).rows.select(
        "order_id",
        "client_id",
        "review_rank",
        "score",
        F.when(F.col("score") > 0, strongest["signal"]).alias("main_signal"),
        F.when(F.col("quantity") > 0, F.col("suspect_goods_id")).alias(
            "suspect_goods_id"
        ),
        "n_items",
        "total",
        *[F.col(name).alias(f"{name}_z") for name in SIGNALS],
    )


def score_unusual_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank requested orders by anomaly score relative to their client and item history."""
    return rank_anomalous_orders(
        *read_tables(spark, input_dir, ORDER_REQUESTS, ORDER_LINES, GOODS)
    )
