"""Simulate a year under alternative restocking policies to compare storage load and lost sales.

Lost sales make each day's stock depend on the previous day, so days are processed sequentially.
Items are independent, so each task vectorizes the simulation across all items in a batch.
"""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import lookup_join
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import GOODS, ORDER_LINES
from stockflow.sources.tables import read_tables

# Length of the trailing window used to estimate an item's demand rate.
HISTORY_DAYS = 91
METRIC_COLUMNS = ("bought_units", "served_units", "lost_units", "units", "volume")


def replay_demand(
    order_lines: DataFrame,
    goods: DataFrame,
    year: int,
    cover_days: Sequence[int],
    lead_days: int,
) -> DataFrame:
    """Return ``METRIC_COLUMNS`` summed over all items, per day of the year and ``cover_days`` value.

    An item's target stock is its recent daily demand times the days of cover, rounded up, and it
    starts the year at that target. Every Monday it is reordered up to the target, counting stock in
    transit, and the purchase arrives ``lead_days`` later. Demand that exceeds the stock is lost.
    """
    if lead_days < 1:
        raise ValueError("the lead time must be at least a day")
    start_date = date(year, 1, 1)
    cover_values = sorted(set(cover_days))
    num_days = (date(year + 1, 1, 1) - start_date).days
    history_days = HISTORY_DAYS
    metric_names = METRIC_COLUMNS

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sales = batch["sales"].flatten()
            item_indices = batch["sales"].value_parent_indices().to_numpy()
            demand = np.zeros((history_days + num_days, len(batch)), np.int64)
            demand[history_days + sales.field("offset").to_numpy(), item_indices] = (
                sales.field("qty").to_numpy()
            )
            trailing_demand = demand[:history_days].sum(axis=0)
            unit_volumes = batch["unit_volume"].to_numpy()
            stock, in_transit, totals = None, {}, []
            for day, daily_demand in enumerate(demand[history_days:]):
                target = -(-np.outer(cover_values, trailing_demand) // history_days)
                stock = (stock if day else target) + in_transit.pop(day, 0)
                bought = np.zeros_like(stock)
                if (start_date.weekday() + day) % 7 == 0:
                    bought = np.maximum(target - stock - sum(in_transit.values()), 0)
                    in_transit[day + lead_days] = bought
                served = np.minimum(stock, daily_demand)
                stock -= served
                trailing_demand += daily_demand - demand[day]
                metrics = (
                    bought,
                    served,
                    daily_demand - served,
                    stock,
                    stock * unit_volumes,
                )
                totals.append(
                    [cover_values, [day] * len(cover_values), *np.sum(metrics, axis=2)]
                )
            yield pa.record_batch(
                list(np.hstack(totals)), ["cover", "offset", *metric_names]
            )

    day_offset = F.datediff(to_day("ts"), F.lit(start_date))
    sold_lines = order_lines.where(
        (F.col("qty") > 0) & day_offset.between(-history_days, num_days - 1)
    )
    daily_sales = sold_lines.groupBy("goods_id", day_offset.alias("offset")).agg(
        *sum_columns("qty")
    )
    sales_series = daily_sales.groupBy("goods_id").agg(
        F.collect_list(F.struct("offset", "qty")).alias("sales")
    )
    volume_lookup = goods.select(
        "goods_id", *alias_columns(unit_volume=coalesce_zero("unit_volume"))
    )
    output_schema = ", ".join(
        f"{name} bigint" for name in ("cover", "offset", *METRIC_COLUMNS)
    )
    batch_totals = lookup_join(
        sales_series, volume_lookup, "goods_id", "inner"
    ).mapInArrow(simulate_batches, output_schema)

    calendar = goods.sparkSession.range(num_days).toDF("offset")
    group_keys = alias_columns(
        cover_days=F.col("cover").cast("int"),
        day=F.date_add(F.lit(start_date), F.col("offset").cast("int")),
    )
    padded_totals = union_by_name(
        batch_totals, calendar.withColumn("cover", F.explode(F.lit(cover_values)))
    )
    return padded_totals.groupBy(*group_keys).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in METRIC_COLUMNS]
    )


def simulate_restocking(
    spark: SparkSession,
    input_dir: str,
    year: int = 2024,
    cover_days: Sequence[int] = (21, 35, 56),
    lead_days: int = 14,
) -> DataFrame:
    """Replay a year's demand under restocking policies with different days of cover."""
    order_lines, goods = read_tables(spark, input_dir, ORDER_LINES, GOODS)
    return replay_demand(order_lines, goods, year, cover_days, lead_days)
