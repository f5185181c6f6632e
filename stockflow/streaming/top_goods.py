"""Top goods by demand over a sliding one-week window, computed directly from the order queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import semi_join, anti_join
from stockflow.operators.ranking import first_per_key, top_k_per_key
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import (
    DATE,
    INT,
    LONG,
    ORDER_MESSAGES,
    Table,
    by_day,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, Write, append, collect_partitions
from stockflow.streaming.known_keys import KnownKeys
from stockflow.streaming.orders import explode_messages


def _get_latest_ranking(rankings: DataFrame) -> DataFrame:
    """Return the latest row per window and rank: the one with most units, as demand only grows."""
    return first_per_key(
        rankings, ["first_day", "goods_rank"], [F.desc("units"), "goods_id"]
    )


_DEMAND_FIELDS = dict(goods_id=LONG, units=LONG, n_orders=LONG)
_RANKING_SCHEMA = schema(first_day=DATE, goods_rank=INT, **_DEMAND_FIELDS)
COUNTED_ORDERS = Table("demand_orders", schema(order_id=LONG))
# The demand increments of each micro-batch, per day and item.
DAILY_DEMAND = Table("daily_demand", schema(day=DATE, **_DEMAND_FIELDS), by_day("day"))
TOP_GOODS = Table("top_goods", _RANKING_SCHEMA, fold=_get_latest_ranking)


def aggregate_daily_demand(orders: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``n_orders`` per day and item. Expects one message per order."""
    return (
        explode_messages(orders)
        .where(F.isnotnull("goods_id") & (F.col("qty") > 0))
        .groupBy(*alias_columns(day=to_day("ts")), "goods_id")
        .agg(*alias_columns(units=F.sum("qty"), n_orders=F.count_distinct("order_id")))
    )


def rank_windows(
    demand: DataFrame, first_days: DataFrame, window_days: int, top: int
) -> DataFrame:
    """Return the top goods by units for each window that starts on one of the given days."""
    window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
    windows = semi_join(
        demand.withColumn("first_day", F.explode(window_starts)),
        first_days,
        "first_day",
    )
    totals = windows.groupBy("first_day", "goods_id").agg(
        *sum_columns("units", "n_orders")
    )
    return top_k_per_key(
        totals, ["first_day"], [F.desc("units"), "goods_id"], top, "goods_rank"
    )


def _get_surrounding_days(
    demand: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    days = F.sequence(F.date_sub("day", days_before), F.date_add("day", days_after))
    return demand.select(F.explode(days).alias("day")).distinct()


def start_top_goods(
    messages: DataFrame,
    store: TableStore,
    every: str | None = None,
    window_days: int = 7,
    top: int = 10,
) -> StreamingQuery:
    """Count the first message of each order, and re-rank only the windows that a batch affects."""

    def build_writes(batch: DataFrame, counted_ids: DataFrame) -> list[Write]:
        first_messages = first_per_key(batch, ["order_id"], ["message_id"])
        new_orders = materialize(
            anti_join(first_messages, counted_ids.toDF("order_id"), "order_id")
        )
        new_demand = materialize(aggregate_daily_demand(new_orders))
        margin_days = window_days - 1

        partitions = collect_partitions(
            DAILY_DEMAND, _get_surrounding_days(new_demand, margin_days, margin_days)
        )
        demand = store.read(DAILY_DEMAND, partitions).unionByName(new_demand)
        first_days = _get_surrounding_days(new_demand, margin_days, 0).toDF("first_day")
        return [
            append(COUNTED_ORDERS, new_orders),
            append(DAILY_DEMAND, new_demand),
            append(TOP_GOODS, rank_windows(demand, first_days, window_days, top)),
        ]

    known_order_ids = KnownKeys(
        store, TOP_GOODS.name, F.col("order_id"), [COUNTED_ORDERS]
    )
    return known_order_ids.start(
        messages.dropna(subset=["order_id", "ts"]), build_writes, every
    )


def stream_top_goods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order queue and return the top ten goods by demand per sliding one-week window."""
    store = TableStore(spark, output_dir)
    replay = Replay(store, TOP_GOODS.name, input_dir, [ORDER_MESSAGES], "message_id")
    replay.run(lambda messages: start_top_goods(messages, store))
    return store.read(TOP_GOODS)
