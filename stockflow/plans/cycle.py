"""End-to-end warehouse pipeline: clients, deliveries, orders, then the warehouse load.

Each stage is committed to the store as one atomic batch, so an interrupted run can be restarted:
completed stages are skipped, and an incomplete stage leaves no partial results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import money_sum
from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.functions.dates import to_day
from stockflow.operators.calendar import compute_running_totals
from stockflow.operators.unions import union_by_name
from stockflow.plans.clients.registration import (
    CLIENT_REGISTRY,
    register_clients,
    get_requests_batch_name,
)
from stockflow.plans.load.state import (
    STORE_STATE,
    compute_net_changes,
    rebuild_state,
    build_state_write,
)
from stockflow.plans.orders.booking import ORDER_HEADERS, SALE_MOVEMENTS, book_orders
from stockflow.plans.stock import ledger
from stockflow.plans.stock.deliveries import DELIVERY_LOG, take_in_deliveries
from stockflow.sources.schemas import (
    CLIENT_REQUESTS,
    DELIVERY_LINES,
    ORDER_LINES,
    ORDER_REQUESTS,
    PERSONS,
    RECEIPTS,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import get_batch_name, read_tables

INITIAL_STATE_BATCH = "opening:store_state"


@scratch_scope()
def post_movements(store: TableStore, goods: DataFrame) -> None:
    """Incrementally apply unposted delivery and order batches to the stored state.

    Each state write records how many of the store's batches it covers; a state built from another
    folder covers none. This therefore also catches up after an interrupted cycle or standalone
    job runs. Rows that are not valid movements are quarantined.
    """
    all_batches = store.batches()
    unposted_batches = set(all_batches[store.batches_covered(STORE_STATE) :])
    delivery_batches = unposted_batches.intersection(store.batches(DELIVERY_LOG))
    order_batches = unposted_batches.intersection(store.batches(SALE_MOVEMENTS))
    if delivery_batches or order_batches:
        receipts = store.written_by(RECEIPTS, *delivery_batches)
        receipt_movements = ledger.build_movements(
            ledger.to_receipt_entries(receipts), goods
        )
        movements = union_by_name(
            receipt_movements, store.written_by(SALE_MOVEMENTS, *order_batches)
        )
        rejected = ledger.get_rejected_entries(
            receipts, store.written_by(ORDER_LINES, *order_batches), goods
        )
        store.commit(
            f"posting:{len(all_batches)}",
            build_state_write(store, materialize(compute_net_changes(movements))),
            append(ledger.REJECTED_MOVEMENTS, rejected),
            covers=len(all_batches),
        )


def build_daily_summary(
    clients: DataFrame, receipts: DataFrame, order_headers: DataFrame, state: DataFrame
) -> DataFrame:
    """Return counts, revenue and closing load for each day with a new client, receipt or order."""
    events = [
        clients.select("request_id", *alias_columns(ts="registered_at")),
        receipts.select("ts", "receipt_id"),
        order_headers.select("ts", "order_id", "total"),
        state.select("ts", "units_delta", "volume_delta"),
    ]
    daily_totals = (
        union_by_name(*events)
        .where(F.isnotnull("ts"))
        .groupBy(*alias_columns(day=to_day("ts")))
        .agg(
            *alias_columns(
                new_clients=F.count("request_id"),
                new_receipts=F.count("receipt_id"),
                new_orders=F.count("order_id"),
                revenue=money_sum("total"),
                units=coalesce_zero(F.sum("units_delta")),
                volume=coalesce_zero(F.sum("volume_delta")),
            )
        )
    )
    is_active = F.greatest("new_clients", "new_receipts", "new_orders") > 0
    return compute_running_totals(daily_totals, ["units", "volume"]).where(is_active)


def run_warehouse_cycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register clients, ingest deliveries, book orders, update the load and return a daily summary."""
    receipts, order_lines, goods = read_tables(spark, input_dir, *ledger.LEDGER_SOURCES)
    persons, client_requests, delivery_lines, order_requests = read_tables(
        spark, input_dir, PERSONS, CLIENT_REQUESTS, DELIVERY_LINES, ORDER_REQUESTS
    )
    client_batch = get_requests_batch_name(spark, input_dir)
    delivery_batch = get_batch_name(spark, "deliveries", input_dir, DELIVERY_LINES)
    order_batch = get_batch_name(spark, "orders", input_dir, ORDER_REQUESTS)

    store = TableStore(spark, output_dir)
    register_clients(store, client_batch, client_requests, persons)
    take_in_deliveries(store, delivery_batch, delivery_lines, goods, receipts)
    book_orders(
        store,
        order_batch,
        order_requests,
        store.read(CLIENT_REGISTRY),
        goods,
        order_lines,
    )
    if not store.has_table(STORE_STATE):
        rebuild_state(store, INITIAL_STATE_BATCH, receipts, order_lines, goods)
    post_movements(store, goods)

    return build_daily_summary(
        store.written_by(CLIENT_REGISTRY, client_batch),
        store.written_by(RECEIPTS, delivery_batch),
        store.written_by(ORDER_HEADERS, order_batch),
        store.read(STORE_STATE),
    )
