"""Assortment analysis: the Pareto front of goods by revenue, turnover and storage usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.amounts import (
    line_amount,
    money_sum,
    safe_divide,
    ratio_sort_key,
    to_wide_decimal,
)
from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import to_day
from stockflow.operators.calendar import compute_running_totals
from stockflow.operators.skyline import compute_skyline
from stockflow.plans.stock import ledger
from stockflow.plans.stock.history import ITEM_KEY
from stockflow.sources.scratch import materialize, materialize_and_release


def compute_item_metrics(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Materialize ``revenue``, units ``sold`` and ``unit_days`` for each item with movements.

    ``unit_days`` is the sum of positive daily closing balances up to the warehouse's last
    movement. Each balance is weighted by its duration, so days without movements need no rows.
    """
    flow_aggs = alias_columns(
        level=F.sum("units_delta"), sold=F.sum(ledger.units_out())
    )
    daily = materialize(
        ledger_entries.where(ledger.is_complete())
        .groupBy("goods_id", *alias_columns(day=to_day("ts")))
        .agg(*flow_aggs, *alias_columns(revenue=money_sum(line_amount())))
        .join(goods.select("goods_id", "unit_volume"), "goods_id")
    )
    next_day = F.lead("day").over(Window.partitionBy(*ITEM_KEY).orderBy("day"))
    valid_to = F.coalesce("next_day", F.date_add(daily.agg(F.max("day")).scalar(), 1))
    unit_days = to_wide_decimal(F.greatest("level", F.lit(0))) * F.datediff(
        valid_to, "day"
    )
    balances = compute_running_totals(daily, ["level"], "day", ITEM_KEY).withColumn(
        "next_day", next_day
    )
    by_item = balances.withColumn("unit_days", unit_days).groupBy(
        "goods_id", "unit_volume"
    )
    total_aggs = *sum_columns("sold", "unit_days"), *alias_columns(
        revenue=money_sum("revenue")
    )
    return materialize_and_release(daily, by_item.agg(*total_aggs))


def find_pareto_optimal_goods(item_metrics: DataFrame) -> DataFrame:
    """Return the goods with the Pareto-optimal mix of high revenue, high turnover and low storage.

    Only goods with positive sales and storage usage are considered. Turnover is compared as an
    exact fraction. ``volume_days`` is null if it overflows a bigint.
    """
    volume_days = F.col("unit_days") * F.col("unit_volume")
    candidates = item_metrics.where((F.col("sold") > 0) & (volume_days > 0))
    pareto_front = compute_skyline(
        candidates, ["revenue", ratio_sort_key("sold", "unit_days"), -volume_days]
    )
    metric_cols = alias_columns(
        daily_turns=safe_divide("sold", "unit_days"),
        volume_days=volume_days.try_cast("bigint"),
    )
    return pareto_front.select("goods_id", "revenue", *metric_cols)


def unbeaten_goods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the goods that no other item dominates on revenue, turnover and storage usage."""
    return find_pareto_optimal_goods(
        compute_item_metrics(*ledger.read_entries(spark, input_dir))
    )
