"""Flag orders for review: likely duplicates and resubmissions with different contents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    coalesce_zero,
    sum_columns,
)
from stockflow.functions.sets import set_fingerprint
from stockflow.operators.joins import semi_join
from stockflow.operators.sequences import Sequences, last_non_null, previous_non_null
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import ORDER_LINES, ORDER_REQUESTS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_table, read_tables


def fingerprint_orders(order_lines: DataFrame) -> DataFrame:
    """Return each order's total, ``contents`` fingerprint, and first line's client and timestamp.

    Two orders have the same fingerprint if they contain the same total quantity of every item.
    """
    header_cols = ("client_id", "ts")
    items = order_lines.groupBy("order_id", "goods_id").agg(
        *sum_columns("qty"),
        *alias_columns(total=money_sum(line_amount()), line_no=F.min("line_no")),
        *[F.min_by(name, "line_no").alias(name) for name in header_cols],
    )
    return items.groupBy("order_id").agg(
        *alias_columns(
            total=money_sum("total"), contents=set_fingerprint("goods_id", "qty")
        ),
        *[F.min_by(name, "line_no").alias(name) for name in header_cols],
    )


def find_duplicate_orders(
    order_lines: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders placed within ``max_gap`` after an identical order from the same client.

    ``original_id`` identifies the first order in each chain of duplicates.
    """
    orders = materialize(fingerprint_orders(order_lines))
    is_original = F.isnull("earlier_ts") | (F.col("ts") > F.col("earlier_ts") + max_gap)
    return (
        Sequences.of(orders, ["client_id", "contents"], ["ts", "order_id"])
        .scan(earlier_ts=previous_non_null("ts"))
        .scan(original_id=last_non_null(F.when(is_original, F.col("order_id"))))
        .rows.where(~is_original)
        .select("order_id", "original_id", "client_id", "ts", "total")
    )


def diff_booked_orders(requests: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return items whose total quantity differs between a booked order and a request with its ID."""
    booked = semi_join(order_lines, requests.select("order_id").distinct(), "order_id")
    booked = booked.groupBy("order_id", "goods_id").agg(
        *alias_columns(booked_qty=F.sum(coalesce_zero("qty")))
    )
    booked = materialize(booked)
    requested = semi_join(
        requests, booked.select("order_id").distinct(), "order_id"
    ).select("order_id", "goods_id", *alias_columns(requested_qty=coalesce_zero("qty")))
    change_type = first_matching_label(
        added=F.isnull("booked_qty"),
        dropped=F.isnull("requested_qty"),
        changed=F.col("booked_qty") != F.col("requested_qty"),
    )
    return (
        union_by_name(booked, requested)
        .where(F.isnotnull("goods_id"))
        .groupBy("order_id", "goods_id")
        .agg(*sum_columns("booked_qty", "requested_qty"))
        .withColumn("difference", change_type)
        .where(F.isnotnull("difference"))
    )


def double_submitted_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders that were probably booked twice under different IDs."""
    return find_duplicate_orders(read_table(spark, input_dir, ORDER_LINES))


def resubmitted_order_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how resubmitted requests, which booking skips, differ from the booked orders."""
    return diff_booked_orders(
        *read_tables(spark, input_dir, ORDER_REQUESTS, ORDER_LINES)
    )
