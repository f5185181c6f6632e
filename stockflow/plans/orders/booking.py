"""Order booking: validate and price requests, then store them as complete orders.

One invalid row rejects the entire order. Stock is not checked here; see ``allocation`` for that.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import MONEY_TYPE, line_amount, money_sum
from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    is_null_or_non_positive,
    sum_columns,
)
from stockflow.operators.joins import (
    semi_join,
    lookup_join,
    join_with_match_flag,
    anti_join,
)
from stockflow.operators.sequences import Sequences, running_count
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import (
    GOODS,
    LONG,
    ORDER_LINES,
    ORDER_REQUESTS,
    PERSONS,
    STRING,
    TIME,
    Table,
    by_month,
    schema,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, Write, append
from stockflow.sources.tables import get_batch_name, read_tables

ORDER_HEADERS = Table(
    "order_headers",
    schema(
        order_id=LONG,
        client_id=LONG,
        ts=TIME,
        n_lines=LONG,
        units=LONG,
        total=MONEY_TYPE,
    ),
    by_month("ts"),
)
# Lines booked here are appended to the stored order lines with an extra amount column.
PRICED_LINES = ORDER_LINES.extended(amount=MONEY_TYPE)
SALE_MOVEMENTS = Table("sale_movements", ledger.MOVEMENTS.schema)
REJECTED_ORDERS = Table(
    "rejected_orders", schema(order_id=LONG, n_rows=LONG, reject_reason=STRING)
)


def _has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    partly_null = F.count(col_name).between(1, F.count("*") - 1)
    return partly_null | ~F.min(col_name).eqNullSafe(F.max(col_name))


def check_orders(
    requests: DataFrame, persons: DataFrame, goods: DataFrame, attempt: str = "order_id"
) -> DataFrame:
    """Return one row per order with its header, ``n_rows`` and ``reject_reason`` (null if valid).

    ``attempt`` is the column that groups rows for validation. For feeds that may redeliver an
    order, pass the message id column.
    """
    flagged_requests = join_with_match_flag(
        requests, goods.select("goods_id"), "goods_id", "listed"
    )
    orders = flagged_requests.groupBy(*dict.fromkeys([attempt, "order_id"])).agg(
        *alias_columns(
            n_rows=F.count("*"),
            broken=F.some(F.isnull("ts"))
            | _has_multiple_values("ts")
            | _has_multiple_values("client_id"),
            all_listed=F.every("listed"),
            any_bad_qty=F.some(is_null_or_non_positive("qty")),
            client_id=F.min("client_id"),
            ts=F.min("ts"),
            arrived_at=F.max("arrived_at"),
        )
    )
    reject_reason = first_matching_label(
        bad_header=F.isnull("order_id") | F.col("broken"),
        unknown_client=~F.col("registered"),
        unknown_goods=~F.col("all_listed"),
        bad_qty=F.col("any_bad_qty"),
    )
    return (
        join_with_match_flag(
            orders, persons.select("client_id"), "client_id", "registered"
        )
        .withColumn("reject_reason", reject_reason)
        .drop("broken", "registered", "all_listed", "any_bad_qty")
    )


def build_priced_lines(requests: DataFrame, goods: DataFrame) -> DataFrame:
    """Build one line per order and known item at list price, numbered from 1 by ``goods_id``."""
    items = (
        requests.where(F.isnotnull("order_id") & (F.col("qty") > 0))
        .groupBy("order_id", "goods_id")
        .agg(*sum_columns("qty"))
    )
    priced = lookup_join(
        items, goods.select("goods_id", "unit_price"), "goods_id", "inner"
    )
    numbered = Sequences.of(priced, ["order_id"], ["goods_id"]).scan(
        line_no=running_count()
    )
    return numbered.rows.select(
        "order_id",
        F.col("line_no").cast("int"),
        "goods_id",
        "qty",
        "unit_price",
        line_amount().alias("amount"),
    )


def order_total_aggregates() -> list[Column]:
    """Return the aggregates that compute an order header's totals from its priced lines."""
    return alias_columns(
        n_lines=F.count("*"), units=F.sum("qty"), total=money_sum("amount")
    )


def find_booked_ids(
    store: TableStore, order_lines: DataFrame, among: DataFrame
) -> DataFrame:
    """Return the order ids in ``among`` that already exist in ``order_lines`` or the store.

    The history is the probe side of the join, so a small batch is checked without shuffling it.
    """
    tables = order_lines, store.read(ORDER_LINES), store.read(ORDER_HEADERS)
    history = union_by_name(*[table.select("order_id") for table in tables])
    return semi_join(
        history, among.select("order_id").distinct(), "order_id"
    ).distinct()


def build_booking_lines(
    requests: DataFrame, accepted: DataFrame, goods: DataFrame
) -> DataFrame:
    """Materialize the priced lines of the accepted orders, joined to their header columns."""
    headers = accepted.select("order_id", "client_id", "ts", "arrived_at")
    return materialize(
        lookup_join(build_priced_lines(requests, goods), headers, "order_id", "inner")
    )


def build_booking_writes(lines: DataFrame, goods: DataFrame) -> list[Write]:
    """Build the writes that append order headers, priced lines and sale movements."""
    return [
        append(
            ORDER_HEADERS,
            lines.groupBy("order_id", "client_id", "ts").agg(*order_total_aggregates()),
        ),
        append(PRICED_LINES, lines),
        append(
            SALE_MOVEMENTS, ledger.build_movements(ledger.to_sale_entries(lines), goods)
        ),
    ]


@scratch_scope()
def book_orders(
    store: TableStore,
    batch: str,
    requests: DataFrame,
    persons: DataFrame,
    goods: DataFrame,
    order_lines: DataFrame,
) -> None:
    """Book or reject all requested orders that are not yet booked, in a single commit."""
    if store.has_batch(batch):
        return
    booked_ids = find_booked_ids(store, order_lines, among=requests)
    checked_orders = materialize(
        anti_join(check_orders(requests, persons, goods), booked_ids, "order_id")
    )
    lines = build_booking_lines(
        requests, checked_orders.where(F.isnull("reject_reason")), goods
    )
    rejections = store.append_unseen(
        REJECTED_ORDERS, checked_orders.where(F.isnotnull("reject_reason"))
    )
    store.commit(batch, *build_booking_writes(lines, goods), rejections)


def validate_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one validation result per requested order, without booking anything."""
    checked_orders = check_orders(
        *read_tables(spark, input_dir, ORDER_REQUESTS, PERSONS, GOODS)
    )
    return checked_orders.select(REJECTED_ORDERS.columns)


def price_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price the requested order lines at list prices, merging duplicate items within an order."""
    return build_priced_lines(*read_tables(spark, input_dir, ORDER_REQUESTS, GOODS))


def create_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book valid requests as orders, record the rejected ones, and return the new headers."""
    tables = read_tables(spark, input_dir, ORDER_REQUESTS, PERSONS, GOODS, ORDER_LINES)
    store = TableStore(spark, output_dir)
    batch = get_batch_name(spark, "orders", input_dir, ORDER_REQUESTS)
    book_orders(store, batch, *tables)
    return store.written_by(ORDER_HEADERS, batch)
