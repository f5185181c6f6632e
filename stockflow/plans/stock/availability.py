"""Stockout duration per item and price period, to separate availability from price effects on sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import micros_between, duration_to_micros
from stockflow.operators.episodes import find_level_episodes
from stockflow.operators.intervals import overlap_join
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.sequences import Sequences, next_non_null, previous_non_null
from stockflow.plans.stock import ledger
from stockflow.plans.stock.history import ITEM_KEY
from stockflow.sources.scratch import materialize, release


def build_price_periods(events: DataFrame) -> DataFrame:
    """Build each item's maximal ``[start, end)`` intervals with a constant ``unit_price``.

    The last interval of each item is open-ended and has a null ``end``.
    """
    price_changes = (
        Sequences.of(events.where(F.isnotnull("unit_price")), ITEM_KEY, ["ts"])
        .scan(price_before=previous_non_null("unit_price"))
        .where(~F.col("unit_price").eqNullSafe(F.col("price_before")))
        .scan(until=next_non_null("ts"))
    )
    return price_changes.rows.select(
        "goods_id", *alias_columns(start="ts", end="until"), "unit_price"
    )


def compute_stockouts_by_price(
    ledger_entries: DataFrame, goods: DataFrame
) -> DataFrame:
    """Count the stockouts that overlap each price period and sum the overlapping hours.

    An item's price is that of its latest sale, and it is out of stock at a level of 0 or less.
    Open intervals end at the warehouse's last movement, and zero-length periods are dropped.
    """
    last_sale_price = F.max_by(
        "unit_price", F.when(ledger.is_sale(), F.struct("ref_id", "line_no"))
    )
    grouped = ledger_entries.where(ledger.is_complete()).groupBy("goods_id", "ts")
    events = grouped.agg(
        *sum_columns("units_delta"), *alias_columns(unit_price=last_sale_price)
    )
    events = materialize(semi_join(events, goods, "goods_id"))
    end = F.coalesce("end", events.agg(F.max("ts")).scalar())

    periods = build_price_periods(events).withColumn("end", end)
    periods = materialize(periods.where(F.col("start") < F.col("end")))
    stockouts = find_level_episodes(
        events, ITEM_KEY, "units_delta", holds=lambda units: units <= 0
    )
    stockouts = stockouts.toDF("goods_id", "start", "end").withColumn("end", end)
    overlaps = overlap_join(periods, stockouts, ITEM_KEY)
    release(events)

    hours = F.sum(micros_between("start", "end")) / duration_to_micros(
        timedelta(hours=1)
    )
    by_period = overlaps.groupBy("goods_id", *alias_columns(valid_from="left.start"))
    stockout_stats = by_period.agg(
        *alias_columns(n_stockouts=F.count("*"), hours_out=hours)
    )
    periods = periods.withColumnsRenamed({"start": "valid_from", "end": "valid_to"})
    return lookup_join(periods, stockout_stats, [*ITEM_KEY, "valid_from"]).fillna(
        0, ["n_stockouts", "hours_out"]
    )


def stockouts_by_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how long each item was out of stock during each of its price periods."""
    return compute_stockouts_by_price(*ledger.read_entries(spark, input_dir))
