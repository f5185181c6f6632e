"""Standing order candidates: the client-item pairs with the highest unit sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import month_start
from stockflow.operators.heavy_hitters import top_k_per_span
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.scratch import materialize, release
from stockflow.sources.tables import read_table

PAIR_KEY = ["client_id", "goods_id"]


def find_top_client_item_pairs(order_lines: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` client-item pairs by units for every range bounded by months with sales."""
    grouped = order_lines.where(F.col("qty") > 0).groupBy(
        *alias_columns(period=month_start("ts")), *PAIR_KEY
    )
    monthly = materialize(grouped.agg(*alias_columns(amount=F.sum("qty"))))
    ranked = top_k_per_span(monthly, PAIR_KEY, top)
    release(monthly)
    return ranked.toDF("first_month", "last_month", "pair_rank", *PAIR_KEY, "units")


def top_client_goods(spark: SparkSession, input_dir: str, top: int = 20) -> DataFrame:
    """Report the top client-item pairs by units sold for every range of months."""
    return find_top_client_item_pairs(read_table(spark, input_dir, ORDER_LINES), top)
