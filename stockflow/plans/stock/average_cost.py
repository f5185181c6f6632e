"""Inventory valuation at moving average cost.

Each receipt updates the average to ``keep * average + add``, where ``keep`` is the existing units'
share of the new stock and ``add`` is the received units' share times their unit cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.operators.recurrences import linear_recurrence
from stockflow.operators.sequences import Sequences, running_count, running_sum
from stockflow.plans.stock import ledger
from stockflow.sources.scratch import materialize


def compute_average_costs(movements: DataFrame) -> DataFrame:
    """Return each receipt with the units on hand before it and the item's average cost after it.

    Receipts sort before sales with the same timestamp. A receipt with a null cost leaves the
    average unchanged. The average is null until the item's first receipt with a cost.
    """
    events = movements.select(
        "goods_id",
        "ts",
        "ref_id",
        "line_no",
        *alias_columns(
            is_sale=ledger.is_sale(),
            qty="units_delta",
            cost=F.col("unit_cost").cast("double"),
        ),
    )
    receipts = materialize(
        Sequences.of(events, ["goods_id"], ["ts", "is_sale", "ref_id", "line_no"])
        .scan(level=running_sum("qty"), n_costed=running_count(F.isnotnull("cost")))
        .rows.where(~F.col("is_sale"))
        .withColumnRenamed("ref_id", "receipt_id")
        .withColumn("units_before", F.greatest(F.col("level") - F.col("qty"), F.lit(0)))
    )

    existing_units = F.when(F.col("n_costed") > 1, F.col("units_before")).otherwise(0)
    total_units = existing_units + F.col("qty")
    with_average = linear_recurrence(
        Sequences.of(receipts, ["goods_id"], ["ts", "receipt_id"]),
        keep=F.when(F.isnull("cost"), 1.0).otherwise(existing_units / total_units),
        add=coalesce_zero(F.col("cost") * (F.col("qty") / total_units)),
        result="average",
    )
    average_cost = F.when(F.col("n_costed") > 0, F.col("average")).alias("average_cost")
    return with_average.select("receipt_id", "goods_id", "units_before", average_cost)


def moving_average_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Value stock at moving average cost, recalculated at every receipt."""
    return compute_average_costs(ledger.read_movements(spark, input_dir))
