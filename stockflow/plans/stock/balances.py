"""Reports based on current item balances: reorder list, dead stock and audit sample."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, safe_divide, to_wide_decimal
from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day, day_start
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.plans.stock import ledger
from stockflow.sources.scratch import materialize


def compute_item_balances(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Return the stock level, stock value and movement timestamps of each item with a movement.

    Entries are aggregated per item before the catalogue join, so only totals are shuffled.
    """
    totals = (
        ledger_entries.where(ledger.is_complete())
        .groupBy("goods_id")
        .agg(
            *alias_columns(
                units=F.sum("units_delta"),
                units_sold=F.sum(ledger.units_out()),
                first_moved_at=F.min("ts"),
                last_moved_at=F.max("ts"),
                last_sold_at=F.max(F.when(ledger.is_sale(), F.col("ts"))),
            )
        )
    )
    enriched = totals.join(
        goods.select("goods_id", "unit_volume", "unit_price"), "goods_id"
    )
    return enriched.withColumns(
        {"volume": ledger.volume_of("units"), "list_value": line_amount("units")}
    )


def last_movement_day(balances: DataFrame) -> Column:
    """Return the latest movement date across all items, which reports use as their as-of date."""
    return balances.agg(to_day(F.max("last_moved_at"))).scalar()


def find_idle_items(balances: DataFrame, min_idle_days: int = 180) -> DataFrame:
    """Return in-stock items with no sales for at least ``min_idle_days``.

    Items that have never sold are measured from their first movement.
    """
    idle_since = to_day(F.coalesce("last_sold_at", "first_moved_at"))
    return (
        balances.withColumn(
            "idle_days", F.datediff(last_movement_day(balances), idle_since)
        )
        .where((F.col("units") > 0) & (F.col("idle_days") >= min_idle_days))
        .select(
            "goods_id", "units", "volume", "list_value", "last_sold_at", "idle_days"
        )
    )


def find_items_to_reorder(
    ledger_entries: DataFrame,
    goods: DataFrame,
    history_days: int = 91,
    lead_time_days: int = 14,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Return items below their reorder point: expected lead time demand plus safety stock.

    Demand is measured over the last ``history_days``, including days without sales. The safety
    stock is ``safety_factor`` standard deviations of the demand over the lead time.
    """
    balances = materialize(compute_item_balances(ledger_entries, goods))
    history_start = day_start(F.date_sub(last_movement_day(balances), history_days - 1))
    demand = (
        ledger_entries.where(ledger.is_complete() & (F.col("kind") == "sale"))
        .where(F.col("ts") >= history_start)
        .groupBy("goods_id", to_day("ts"))
        .agg(*alias_columns(sold=F.sum("qty")))
        .groupBy("goods_id")
        .agg(
            *alias_columns(
                total=to_wide_decimal(F.sum("sold")),
                squares=F.sum(to_wide_decimal("sold") * F.col("sold")),
            )
        )
    )
    mean = safe_divide("total", F.lit(history_days))
    variance = safe_divide(
        F.col("squares") * history_days - F.col("total") * F.col("total"),
        F.lit(history_days * (history_days - 1)),
    )
    safety_stock = safety_factor * F.sqrt(variance) * math.sqrt(lead_time_days)
    metrics = alias_columns(
        mean_daily=mean,
        reorder_point=lead_time_days * mean + safety_stock,
        days_of_cover=F.greatest("units", F.lit(0)) / mean,
    )
    items_with_demand = balances.join(demand, "goods_id").select(
        "goods_id", "units", *metrics
    )
    return items_with_demand.where(F.col("units") < F.col("reorder_point"))


def draw_audit_sample(balances: DataFrame, num_points: int = 200) -> DataFrame:
    """Sample items in proportion to their stock value, using monetary unit sampling.

    The cumulative value in ``goods_id`` order is split into ``num_points`` equal intervals. An item
    is selected once per interval midpoint in its value range, so the sample is deterministic.
    """
    item_values = balances.where(F.col("list_value") > 0).select(
        "goods_id",
        *alias_columns(
            stock_value="list_value", cents=to_wide_decimal(F.col("list_value") * 100)
        )
    )
    total_cents = item_values.agg(F.sum("cents")).scalar()

    def count_points_up_to(cents: Column) -> Column:
        return F.call_function(
            "div", cents * (2 * num_points) + F.col("total"), F.col("total") * 2
        )

    points_in_range = count_points_up_to(F.col("end")) - count_points_up_to(
        F.col("end") - F.col("cents")
    )
    return (
        Sequences.of(item_values, [], ["goods_id"])
        .scan(end=running_sum("cents"))
        .rows.withColumn("total", total_cents)
        .select(
            "goods_id", "stock_value", points_in_range.cast("int").alias("n_points")
        )
        .where(F.col("n_points") > 0)
    )


def dead_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return in-stock items that have not sold for at least 180 days."""
    return find_idle_items(
        materialize(compute_item_balances(*ledger.read_entries(spark, input_dir)))
    )


def reorder_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the items to reorder, based on current stock and recent demand."""
    return find_items_to_reorder(*ledger.read_entries(spark, input_dir))


def sample_goods_for_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic audit sample of items for a physical stock count."""
    return draw_audit_sample(
        materialize(compute_item_balances(*ledger.read_entries(spark, input_dir)))
    )
