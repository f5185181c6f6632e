"""Stock level history per item, with point-in-time lookups and reports derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide, to_wide_decimal
from stockflow.functions.columns import alias_columns, sum_where, sum_columns
from stockflow.functions.dates import (
    MICROS_PER_DAY,
    to_day,
    micros_between,
    day_start,
    month_start,
)
from stockflow.operators.calendar import compute_running_totals, fill_gaps
from stockflow.operators.episodes import find_level_episodes
from stockflow.operators.sequences import Sequences, next_non_null, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import STOCK_PROBES
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_table

ITEM_KEY = ["goods_id"]
# Stock levels depend only on ts. The tiebreakers let a skewed timestamp be split across partitions.
MOVEMENT_ORDER = ["ts", "ref_id", "line_no"]


def build_level_intervals(movements: DataFrame) -> DataFrame:
    """Return each item's ``units`` over ``[valid_from, valid_to)``; the open interval is current."""
    levels = Sequences.of(movements, ITEM_KEY, MOVEMENT_ORDER).scan(
        units=running_sum("units_delta"), valid_to=next_non_null("ts")
    )
    last_per_timestamp = levels.rows.where(~F.col("valid_to").eqNullSafe(F.col("ts")))
    return last_per_timestamp.select(
        "goods_id", *alias_columns(valid_from="ts"), "valid_to", "units"
    )


def with_book_units(lookups: DataFrame, movements: DataFrame, id_col: str) -> Sequences:
    """Add ``book_units`` to each lookup row: the stock of its ``goods_id`` as of its ``ts``.

    This as-of join unions the lookups with the movements and sorts them after movements with the
    same timestamp, which avoids joining each lookup to an item's full history.
    """
    deltas = movements.select("goods_id", *MOVEMENT_ORDER, "units_delta")
    timeline = union_by_name(deltas, lookups)
    return (
        Sequences.of(timeline, ITEM_KEY, ["ts", id_col, "ref_id", "line_no"])
        .scan(book_units=running_sum("units_delta"))
        .where(F.isnotnull(id_col))
    )


def get_stock_at_probes(probes: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the stock at each probe: 0 before an item's first movement, null if the probe is incomplete."""
    units = F.when(F.isnotnull("goods_id") & F.isnotnull("ts"), F.col("book_units"))
    probe_levels = with_book_units(probes, movements, "probe_id").rows
    return probe_levels.select("probe_id", "goods_id", "ts", units.alias("units"))


def find_stockouts(movements: DataFrame) -> DataFrame:
    """Return one row per item and continuous out-of-stock period, with the demand in that period."""
    totals_per_timestamp = movements.groupBy("goods_id", "ts").agg(
        *sum_columns("units_delta"),
        *alias_columns(units_sold=F.sum(ledger.units_out()))
    )
    return find_level_episodes(
        totals_per_timestamp,
        keys=ITEM_KEY,
        delta="units_delta",
        holds=lambda units: units <= 0,
        lowest_units=F.min("level"),
        units_ordered=sum_where(F.isnotnull("level"), "units_sold"),
    )


def compute_monthly_balances(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Compute monthly opening balance, receipts, sales and closing balance from each item's first month."""
    flow_aggs = alias_columns(
        units_in=F.sum(ledger.units_in()), units_out=F.sum(ledger.units_out())
    )
    monthly_totals = materialize(
        ledger_entries.where(ledger.is_complete())
        .groupBy("goods_id", *alias_columns(month=month_start("ts")))
        .agg(*flow_aggs)
        .join(goods, "goods_id", "left_semi")
    )
    net_units = F.col("units_in") - F.col("units_out")
    closing_balances = compute_running_totals(
        monthly_totals.withColumn("closing_units", net_units),
        ["closing_units"],
        "month",
        ITEM_KEY,
    )
    last_month = monthly_totals.agg(F.max("month")).scalar()
    gap_filled = fill_gaps(
        closing_balances, "month", ITEM_KEY, last_month, flows=["units_in", "units_out"]
    )
    opening_units = alias_columns(opening_units=F.col("closing_units") - net_units)
    return gap_filled.select(
        "goods_id", "month", *opening_units, "units_in", "units_out", "closing_units"
    )


def compute_yearly_turnover(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Compute time-weighted mean stock on hand, volume-days and inventory turns per item and year.

    Stock on hand is the stock level, floored at 0 while the item is oversold. Its integral over a
    year is the closing stock times the year's length, minus each change times the time from the
    start of the year to that change.
    """
    on_hand = F.greatest(F.col("level"), F.lit(0))
    on_hand_before = F.greatest(F.col("level") - F.col("units_delta"), F.lit(0))
    elapsed_micros = micros_between(day_start("year"), "ts")
    yearly_totals = materialize(
        Sequences.of(
            ledger_entries.where(ledger.is_complete()), ITEM_KEY, MOVEMENT_ORDER
        )
        .scan(level=running_sum("units_delta"))
        .rows.withColumn("year", F.trunc(to_day("ts"), "year"))
        .groupBy("goods_id", "year")
        .agg(
            F.sum(ledger.units_out()).alias("units_sold"),
            F.sum(on_hand - on_hand_before).alias("closing"),
            F.sum(to_wide_decimal(on_hand - on_hand_before) * elapsed_micros).alias(
                "area_before"
            ),
        )
        .join(goods.select("goods_id", "unit_volume"), "goods_id")
    )
    closing_balances = compute_running_totals(
        yearly_totals, ["closing"], "year", ITEM_KEY
    )
    last_year = yearly_totals.agg(F.max("year")).scalar()
    gap_filled = fill_gaps(
        closing_balances,
        "year",
        ITEM_KEY,
        last_year,
        flows=["units_sold", "area_before"],
    )

    days_in_year = F.datediff(F.add_months("year", 12), "year")
    micros_in_year = days_in_year.cast("bigint") * MICROS_PER_DAY
    mean_units = safe_divide(
        to_wide_decimal("closing") * micros_in_year - F.col("area_before"),
        micros_in_year,
    )
    return gap_filled.withColumn("mean_units", mean_units).select(
        "goods_id",
        F.year("year").alias("year"),
        "units_sold",
        "mean_units",
        (ledger.volume_of("mean_units") * days_in_year).alias("volume_days"),
        safe_divide("units_sold", "mean_units").alias("turns"),
    )


def stock_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each item's stock level as a series of validity intervals."""
    return build_level_intervals(ledger.read_movements(spark, input_dir))


def stock_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the point-in-time stock level for each probe's item and timestamp."""
    probes = read_table(spark, input_dir, STOCK_PROBES)
    return get_stock_at_probes(probes, ledger.read_movements(spark, input_dir))


def stockout_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every period in which an item was out of stock."""
    return find_stockouts(ledger.read_movements(spark, input_dir))


def monthly_stock_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly stock balances, receipts and sales for every item."""
    return compute_monthly_balances(*ledger.read_entries(spark, input_dir))


def stock_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report storage usage and inventory turnover per item and year."""
    return compute_yearly_turnover(*ledger.read_entries(spark, input_dir))
