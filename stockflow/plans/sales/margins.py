"""Gross margin on sales, based on the FIFO purchase cost of each unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import alias_columns, sum_where, sum_columns
from stockflow.functions.dates import month_start
from stockflow.operators.joins import lookup_join
from stockflow.plans.stock import ledger
from stockflow.plans.stock.fifo import match_sales_to_receipts
from stockflow.sources.tables import read_tables


def compute_monthly_margins(
    receipts: DataFrame, order_lines: DataFrame, goods: DataFrame
) -> DataFrame:
    """Compute revenue, FIFO cost and margin by month and category.

    Units with no matching receipt, or whose receipt has no cost, are counted as ``uncosted_units``
    and excluded from the margin so that they are not reported as pure profit.
    """
    movements = ledger.build_movements(ledger.entries(receipts, order_lines), goods)
    with_month = movements.withColumn("month", month_start("ts"))
    matched_sales = match_sales_to_receipts(with_month, "month", "unit_price")
    return (
        lookup_join(matched_sales, goods.select("goods_id", "category"), "goods_id")
        .groupBy("month", "category")
        .agg(
            *sum_columns("units"),
            *alias_columns(
                uncosted_units=sum_where(F.isnull("cost"), "units"),
                revenue=money_sum(line_amount("units")),
                cost=money_sum("cost"),
                margin=money_sum(line_amount("units") - F.col("cost")),
            ),
        )
    )


def gross_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue less the cost of goods sold by month and category."""
    return compute_monthly_margins(
        *read_tables(spark, input_dir, *ledger.LEDGER_SOURCES)
    )
