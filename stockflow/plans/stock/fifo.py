"""FIFO allocation of sold units to receipts, and aging of the remaining stock.

An item's received units and its sold units are each numbered from 0 in chronological order. Every
receipt and sale line then covers a range of unit offsets, so they can be matched with a sorted
merge instead of a many-to-many join of sale lines and receipts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    coalesce_zero,
    sum_columns,
)
from stockflow.functions.dates import to_day
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, last_non_null, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.plans.stock.balances import compute_item_balances, last_movement_day
from stockflow.sources.scratch import materialize

# Age bands for stock on hand, mapped to their maximum age in days (inclusive).
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365, "366+": None}


def with_unit_ranges(movements: DataFrame) -> DataFrame:
    """Add each movement's ``[start, end)`` range in its item's cumulative received or sold units."""
    sequences = Sequences.of(
        movements, ["goods_id", "kind"], ["ts", "ref_id", "line_no"]
    )
    return sequences.scan(end=running_sum("qty")).rows.withColumn(
        "start", F.col("end") - F.col("qty")
    )


def match_sales_to_receipts(movements: DataFrame, *sale_columns: str) -> DataFrame:
    """Return one row per overlapping sale line and receipt, with the allocated units and cost.

    Units sold in excess of total receipts get an extra row with a null receipt and cost.
    ``sale_columns`` are passed through from the sale line.
    """
    is_sale = F.col("kind") == "sale"
    unit_ranges = materialize(
        with_unit_ranges(movements).select(
            "goods_id",
            "kind",
            "start",
            "end",
            "ref_id",
            "line_no",
            "unit_cost",
            *sale_columns,
        )
    )
    # An overlap starts wherever a sale or receipt range starts, so pair each row with the latest
    # row of the other kind. If both start at the same offset, the first yields an empty overlap.
    paired = Sequences.of(unit_ranges, ["goods_id"], ["start", "kind"]).scan(
        sale=last_non_null(
            F.when(is_sale, F.struct("ref_id", "line_no", "end", *sale_columns))
        ),
        receipt=last_non_null(F.when(~is_sale, F.struct("ref_id", "unit_cost", "end"))),
    )
    matched = paired.rows.select(
        *alias_columns(
            order_id="sale.ref_id", line_no="sale.line_no", receipt_id="receipt.ref_id"
        ),
        "goods_id",
        (
            F.least(coalesce_zero("sale.end"), coalesce_zero("receipt.end"))
            - F.col("start")
        ).alias("units"),
        "receipt.unit_cost",
        *[f"sale.{name}" for name in sale_columns],
    )

    received_totals = (
        unit_ranges.where(~is_sale)
        .groupBy("goods_id")
        .agg(*alias_columns(received=F.max("end")))
    )
    oversold_units = F.col("end") - F.greatest("start", "received")
    unmatched = lookup_join(
        unit_ranges.where(is_sale), received_totals, "goods_id"
    ).select(
        *alias_columns(order_id="ref_id", units=oversold_units),
        "line_no",
        "goods_id",
        *sale_columns,
    )
    allocations = union_by_name(matched, unmatched).where(F.col("units") > 0)
    return allocations.withColumn("cost", line_amount("units", "unit_cost")).drop(
        "unit_cost"
    )


def compute_order_readiness(movements: DataFrame) -> DataFrame:
    """Compute when each order could ship in full; ``ready_at`` is null if receipts never cover it.

    A line is covered by the receipt that supplies its last unit. It is late if that receipt is
    later than the line or does not exist.
    """
    is_sale = F.col("kind") == "sale"
    unit_offset = F.when(is_sale, F.col("end") - 1).otherwise(F.col("start"))
    boundaries = materialize(
        with_unit_ranges(movements).select(
            "goods_id", "kind", "ref_id", "ts", "end", unit_offset.alias("unit")
        )
    )
    covered_at = F.when(
        F.col("receipt.end") >= F.col("end"), F.greatest("ts", "receipt.ts")
    )
    sale_lines = (
        Sequences.of(boundaries, ["goods_id"], ["unit", "kind"])
        .scan(receipt=last_non_null(F.when(~is_sale, F.struct("ts", "end"))))
        .rows.where(is_sale)
        .withColumn("covered_at", covered_at)
    )
    return sale_lines.groupBy(*alias_columns(order_id="ref_id")).agg(
        *alias_columns(
            n_lines=F.count("*"),
            n_late_lines=F.count_if(~F.col("covered_at").eqNullSafe(F.col("ts"))),
            ordered_at=F.min("ts"),
            ready_at=F.when(F.every(F.isnotnull("covered_at")), F.max("covered_at")),
        )
    )


def compute_stock_aging(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Aggregate the remaining units, volume and cost of each item's receipts by age band."""
    balances = materialize(compute_item_balances(ledger_entries, goods))
    in_stock = balances.where(F.col("units") > 0).select(
        "goods_id", "units_sold", "unit_volume"
    )
    receipts = ledger_entries.where(ledger.is_complete() & (F.col("kind") == "receipt"))
    age_band = first_matching_label(
        **{
            label: F.lit(True) if max_age is None else F.col("age") <= max_age
            for label, max_age in AGE_BANDS.items()
        }
    )
    return (
        lookup_join(with_unit_ranges(receipts), in_stock, "goods_id", "inner")
        .where(F.col("end") > F.col("units_sold"))
        .withColumn("units", F.least("qty", F.col("end") - F.col("units_sold")))
        .withColumn("age", F.datediff(last_movement_day(balances), to_day("ts")))
        .groupBy("goods_id", age_band.alias("age_band"))
        .agg(
            *sum_columns("units"),
            F.sum(ledger.volume_of("units")).alias("volume"),
            F.min("ts").alias("oldest_at"),
            money_sum(line_amount("units", "unit_cost")).alias("cost"),
        )
    )


def fifo_cost_of_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each sale line to receipts in FIFO order and compute its cost."""
    return match_sales_to_receipts(ledger.read_movements(spark, input_dir))


def backorder_waits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return when each booked order could ship in full, based on actual receipts."""
    return compute_order_readiness(ledger.read_movements(spark, input_dir))


def stock_aging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the units, volume and cost of stock on hand by item and age band."""
    return compute_stock_aging(*ledger.read_entries(spark, input_dir))
