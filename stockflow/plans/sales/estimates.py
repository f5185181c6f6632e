"""Approximate metrics from mergeable sketches, which avoid sorts and shuffle only small summaries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import (
    MICROS_PER_DAY,
    to_day,
    micros_between,
    month_start,
)
from stockflow.operators.calendar import fill_gaps
from stockflow.operators.joins import lookup_join
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock.ledger import volume_of
from stockflow.sources.schemas import (
    CLIENT_REQUESTS,
    GOODS,
    ORDER_LINES,
    ORDER_MESSAGES,
    ORDER_REQUESTS,
    RECEIPTS,
)
from stockflow.sources.tables import read_table, read_tables

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

TIMED_FEEDS = (RECEIPTS, ORDER_LINES, ORDER_REQUESTS, ORDER_MESSAGES, CLIENT_REQUESTS)


def _percentiles(col_name: str, percents: Sequence[int]) -> list[Column]:
    """Return aggregates named ``<col_name>_p<percent>``, all computed from a single sketch."""
    values = F.percentile_approx(
        col_name, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        values[index].alias(f"{col_name}_p{percent}")
        for index, percent in enumerate(percents)
    ]


def _with_rolling_distinct_count(days: DataFrame, length: int) -> DataFrame:
    """Add a rolling ``length``-day distinct client count to a daily series with no gaps.

    The series is split into blocks of ``length`` days, so each window is a suffix of one block plus
    a prefix of the next. This takes three sketch merges per day regardless of the window length.
    """
    block_window = Window.partitionBy(F.floor(F.col("days_in") / length))
    merged = days.withColumns(
        {
            "head": F.hll_union_agg("sketch", True).over(block_window.orderBy("day")),
            "tail": F.hll_union_agg("sketch", True).over(
                block_window.orderBy(F.desc("day"))
            ),
        }
    )
    suffix_sketch = F.lag("tail", length - 1).over(Window.orderBy("day"))
    client_count = F.hll_sketch_estimate(
        F.hll_union("head", F.coalesce(suffix_sketch, "head"), True)
    )
    return merged.withColumn(f"clients_{length}d", client_count).drop("head", "tail")


def estimate_active_clients(
    order_lines: DataFrame, window_lengths: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Return each day's line count and the estimated distinct buyers in each trailing window."""
    sketches = order_lines.groupBy(*alias_columns(day=to_day("ts"))).agg(
        *alias_columns(
            n_lines=F.count("*"), sketch=F.hll_sketch_agg("client_id", SKETCH_BITS)
        )
    )
    daily = fill_gaps(sketches, flows=["n_lines"])
    daily = daily.withColumn("sketch", F.when(F.col("n_lines") > 0, F.col("sketch")))
    daily = daily.withColumn("days_in", F.row_number().over(Window.orderBy("day")) - 1)
    return reduce(_with_rolling_distinct_count, window_lengths, daily).drop(
        "sketch", "days_in"
    )


def estimate_order_size_quantiles(
    order_lines: DataFrame, goods: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order total and order volume per month."""
    orders = (
        lookup_join(order_lines, goods.select("goods_id", "unit_volume"), "goods_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                month=month_start(F.min("ts")),
                total=money_sum(line_amount()),
                volume=F.sum(volume_of("qty")),
            )
        )
    )
    return orders.groupBy("month").agg(
        *alias_columns(n_orders=F.count("*")),
        *_percentiles("total", (50, 90, 99)),
        *_percentiles("volume", (50, 90, 99)),
    )


def estimate_arrival_delays(feeds: dict[str, DataFrame]) -> DataFrame:
    """Profile each feed's delay from ``ts`` to ``arrived_at`` in microseconds, ignoring nulls."""
    profiles = [
        df.select(*alias_columns(delay=micros_between("ts", "arrived_at"))).agg(
            *alias_columns(
                feed=F.lit(name),
                n_rows=F.count("delay"),
                n_over_3_days=F.count_if(F.col("delay") > 3 * MICROS_PER_DAY),
                max_delay=F.max("delay"),
            ),
            *_percentiles("delay", (50, 95, 99)),
        )
        for name, df in feeds.items()
    ]
    return union_by_name(*profiles)


def approx_active_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the active clients over the trailing day, month and year for every day."""
    return estimate_active_clients(read_table(spark, input_dir, ORDER_LINES))


def approx_order_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order value and volume per month."""
    return estimate_order_size_quantiles(
        *read_tables(spark, input_dir, ORDER_LINES, GOODS)
    )


def approx_arrival_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how late rows arrive in each feed, to help choose streaming watermark delays."""
    return estimate_arrival_delays(
        {feed.name: read_table(spark, input_dir, feed) for feed in TIMED_FEEDS}
    )
