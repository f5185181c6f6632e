"""List price history. Only updates that set a price are used; deletes are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import alias_columns, sum_where, sum_columns
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import (
    Sequences,
    next_non_null,
    last_non_null,
    previous_non_null,
    running_count,
)
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock.ledger import is_complete
from stockflow.sources.schemas import GOODS, GOODS_UPDATES, ORDER_REQUESTS
from stockflow.sources.tables import read_tables


def get_price_changes(updates: DataFrame) -> DataFrame:
    """Return the ``unit_price`` set for each item and ``ts``, breaking ties by highest update id."""
    return (
        updates.where(F.col("kind") == "set")
        .dropna(subset=["goods_id", "ts", "unit_price"])
        .groupBy("goods_id", "ts")
        .agg(*alias_columns(unit_price=F.max_by("unit_price", "update_id")))
    )


def build_price_intervals(goods: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 price intervals ``[valid_from, valid_to)``; null bounds are open-ended."""
    prices = union_by_name(
        get_price_changes(updates), goods.select("goods_id", "unit_price")
    )
    versions = (
        Sequences.of(prices, ["goods_id"], ["ts"])
        .scan(price_before=previous_non_null("unit_price"))
        .where(~F.col("unit_price").eqNullSafe(F.col("price_before")))
        .scan(version_no=running_count(), valid_to=next_non_null("ts"))
    )
    return versions.rows.select(
        "goods_id",
        F.col("version_no").cast("int"),
        "unit_price",
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


def compute_totals_at_order_time(
    requests: DataFrame, goods: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each order's total at the prices as of order time and at the stored prices."""
    requested_items = (
        requests.where(F.isnotnull("order_id") & is_complete())
        .groupBy("goods_id", "ts", "order_id")
        .agg(*sum_columns("qty"), *alias_columns(n_rows=F.count("*")))
    )
    # Price changes have a null order id, so they sort before requests with the same timestamp.
    price_changes = get_price_changes(updates).withColumnRenamed(
        "unit_price", "new_price"
    )
    timeline = union_by_name(requested_items, price_changes)
    priced_items = (
        Sequences.of(timeline, ["goods_id"], ["ts", "order_id"])
        .scan(changed_price=last_non_null("new_price"))
        .rows.where(F.isnotnull("order_id"))
    )
    effective_price = F.coalesce("changed_price", "unit_price")
    return (
        lookup_join(priced_items, goods, "goods_id", "inner")
        .groupBy("order_id")
        .agg(
            *sum_columns("n_rows"),
            sum_where(effective_price != F.col("unit_price"), "n_rows").alias(
                "n_repriced"
            ),
            money_sum(line_amount()).alias("catalogue_total"),
            money_sum(line_amount("qty", effective_price)).alias("as_of_total"),
        )
    )


def price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each item's list price history as validity intervals."""
    return build_price_intervals(*read_tables(spark, input_dir, GOODS, GOODS_UPDATES))


def price_requests_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total each requested order at its point-in-time prices and at the stored catalogue prices."""
    tables = read_tables(spark, input_dir, ORDER_REQUESTS, GOODS, GOODS_UPDATES)
    return compute_totals_at_order_time(*tables)
