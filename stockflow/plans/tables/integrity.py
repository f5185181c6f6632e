"""Count violations of the uniqueness, foreign key and value constraints that Parquet does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, is_null_or_non_positive
from stockflow.operators.joins import join_with_match_flag
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import (
    GOODS,
    ORDER_LINES,
    ORDER_REQUESTS,
    PERSONS,
    RECEIPTS,
)
from stockflow.sources.tables import read_tables


def count_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    """Count the rows matching each rule's violation condition in one pass, returning a row per rule."""
    counts = rows.agg(
        *[F.count_if(condition).alias(name) for name, condition in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule_name", "violations")


def count_duplicate_keys(
    rows: DataFrame, key_columns: list[str], rule_name: str
) -> DataFrame:
    """Count the key values that appear in more than one row."""
    return count_violations(
        rows.groupBy(key_columns).count(), **{rule_name: F.col("count") > 1}
    )


def build_integrity_report(
    persons: DataFrame,
    goods: DataFrame,
    receipts: DataFrame,
    order_lines: DataFrame,
    order_requests: DataFrame,
) -> DataFrame:
    """Return the ``violations`` count for each of the warehouse's fifteen rules, including zeros."""

    def join_goods(rows: DataFrame) -> DataFrame:
        return join_with_match_flag(
            rows, goods.select("goods_id"), "goods_id", "listed"
        )

    def join_clients(rows: DataFrame) -> DataFrame:
        clients = persons.select("client_id", "registered_at")
        return join_with_match_flag(rows, clients, "client_id", "registered")

    def has_conflicting_values(column_name: str) -> Column:
        return F.min(column_name) != F.max(column_name)

    has_sequential_line_numbers = (
        (F.min("line_no") == 1)
        & (F.max("line_no") == F.count("*"))
        & (F.count_distinct("line_no") == F.count("*"))
    )
    orders = order_lines.groupBy("order_id").agg(
        *alias_columns(
            conflict=has_conflicting_values("client_id") | has_conflicting_values("ts"),
            numbered=has_sequential_line_numbers,
        )
    )
    violation_counts = [
        count_duplicate_keys(receipts, ["receipt_id"], "receipt_id_repeated"),
        count_duplicate_keys(
            order_lines, ["order_id", "goods_id"], "line_item_repeated"
        ),
        count_violations(
            orders,
            line_header_conflict=F.col("conflict"),
            line_numbers_broken=~F.col("numbered"),
        ),
        count_violations(
            join_clients(join_goods(order_lines)),
            line_client_unknown=~F.col("registered"),
            line_goods_unknown=~F.col("listed"),
            line_qty_bad=is_null_or_non_positive("qty"),
            line_before_registration=F.col("ts") < F.col("registered_at"),
        ),
        count_violations(
            join_clients(join_goods(order_requests)),
            request_client_unknown=~F.col("registered"),
            request_goods_unknown=~F.col("listed"),
            request_qty_bad=is_null_or_non_positive("qty"),
        ),
        count_violations(
            join_goods(receipts),
            receipt_goods_unknown=~F.col("listed"),
            receipt_qty_bad=is_null_or_non_positive("qty"),
            receipt_ts_missing=F.isnull("ts"),
        ),
        count_violations(
            goods, goods_volume_bad=is_null_or_non_positive("unit_volume")
        ),
    ]
    return union_by_name(*violation_counts)


def check_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the violations of every uniqueness, foreign key and value constraint."""
    tables = read_tables(
        spark, input_dir, PERSONS, GOODS, RECEIPTS, ORDER_LINES, ORDER_REQUESTS
    )
    return build_integrity_report(*tables)
