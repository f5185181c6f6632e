"""Tests that streams converge to the batch result regardless of arrival order or restarts."""

import random

import pytest

from stockflow.definitions import definition
from stockflow.jobs import JOBS
from stockflow.plans.clients.erasure import erase_clients
from stockflow.plans.clients.registration import CLIENT_REGISTRY, init_registry
from stockflow.plans.orders.booking import ORDER_HEADERS, PRICED_LINES
from stockflow.sources.schemas import (
    CLIENT_REQUESTS,
    GOODS,
    ORDER_LINES,
    ORDER_MESSAGES,
    PERSONS,
    RECEIPTS,
)
from stockflow.sources.store import TableStore
from stockflow.sources.tables import read_table, read_tables
from stockflow.streaming import cross_dock, load, orders, sessions, stock
from stockflow.streaming.clients import start_client_intake
from stockflow.streaming.sessions import stored_sessions
from stockflow.streaming.stock import STOCK_LEVELS
from tests.support.example import EXAMPLE_TABLES
from tests.support.feeds import FileStreamSource, make_table_reader
from tests.support.tables import (
    assert_same_rows,
    parse_ts,
    collect_sorted,
    query,
    read_table_rows,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def receipts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, RECEIPTS)


@pytest.fixture
def sales(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, ORDER_LINES)


@pytest.mark.parametrize(
    "name",
    [
        "store_state",
        "stream_stock_levels",
        "stream_order_sessions",
        "stream_cross_dock",
    ],
)
def test_handles_out_of_order_and_duplicate_rows(
    spark, awkward, output, receipts, sales, name
):
    store = TableStore(spark, output)
    goods_df = read_table(spark, awkward, GOODS)
    streams = (receipts.stream, sales.stream)
    read_result, start_query, inputs = {
        "store_state": (load.live_state, load.start_store_state, (*streams, goods_df)),
        "stream_stock_levels": (
            make_table_reader(STOCK_LEVELS),
            stock.start_stock_levels,
            (*streams, goods_df),
        ),
        "stream_order_sessions": (
            stored_sessions,
            sessions.start_order_sessions,
            streams[1:],
        ),
        "stream_cross_dock": (
            make_table_reader(cross_dock.DOCK_MATCHES),
            cross_dock.start_cross_dock,
            streams,
        ),
    }[name]
    tables = read_table_rows(awkward, "receipts", "order_lines")
    for rows in tables.values():
        random.Random(8).shuffle(rows)
    for batch_index in range(3):
        receipts.deliver(tables["receipts"][batch_index::3])
        sales.deliver(tables["order_lines"][batch_index::3])
        start_query(*inputs, store).awaitTermination()
    assert_same_rows(read_result(store), query(awkward, definition(name)))


def test_late_row_merges_sessions_across_month_boundary(spark, output, sales):
    store = TableStore(spark, output)
    streaming_query = sessions.start_order_sessions(
        sales.stream, store, every="100 milliseconds"
    )
    try:
        sales.deliver(
            [(1, 1, 9, "01-31 22:00", 1, 1, 1), (2, 1, 9, "02-01 02:00", 1, 2, 1)]
        )
        streaming_query.processAllAvailable()
        assert stored_sessions(store).count() == 2
        sales.deliver([(3, 1, 9, "02-01 00:00", 1, 4, 1)])
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    merged_session = (9, parse_ts("01-31 22:00"), parse_ts("02-01 02:00"), 3, 7, 7)
    assert collect_sorted(stored_sessions(store)) == [merged_session]


def test_workload_stream_evicts_state_for_closed_days(
    spark, warehouse, output, receipts, sales
):
    store = TableStore(spark, output)
    goods_df = read_table(spark, warehouse(**EXAMPLE_TABLES), GOODS)
    before_cutoff = "01-04 23:59:59.999999"
    at_cutoff = "01-05 00:00"
    january_rows = [
        (1, "01-01", 1, 1, None, before_cutoff),
        (2, "01-01", 1, 2, None, at_cutoff),
    ]
    future_dated_rows = [(3, "12-24", 1, 4, None, "01-05 00:00")]
    for rows in (january_rows + future_dated_rows, [(4, "02-01", 1, 8)]):
        receipts.deliver(rows)
        streaming_query = load.start_workload(
            receipts.stream, sales.stream, goods_df, store
        )
        streaming_query.awaitTermination()
    assert collect_sorted(store.read(load.DAILY_WORKLOAD), "units_in") == [
        (1,),
        (4,),
        (8,),
    ]
    assert streaming_query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_later_message_books_previously_rejected_order(spark, warehouse, output):
    messages = [
        (1, 500, 1, "03-01", [(1, 0)]),
        (2, 100, 1, "03-01", [(1, 1)]),
        (3, 500, 1, "03-02", [(2, 1), (1, 1), (1, 1)]),
        (4, 501, 1, "03-02", [(1, 1), None]),
        (5, 500, 1, None, []),
    ]
    log_df = orders.stream_create_orders(
        spark, warehouse(**EXAMPLE_TABLES, order_messages=messages), output
    )
    statuses = [row[2] for row in collect_sorted(log_df)]
    assert statuses == ["bad_qty", "repeat", "booked", "unknown_goods", "repeat"]
    store = TableStore(spark, output)
    assert collect_sorted(store.read(ORDER_HEADERS)) == [
        (500, 1, parse_ts("03-02"), 2, 3, 23)
    ]
    assert collect_sorted(store.read(PRICED_LINES), "line_no", "amount") == [
        (1, 3),
        (2, 20),
    ]
    rejected_rows = collect_sorted(
        store.read(ORDER_MESSAGES.quarantine), "message_id", "reject_reason"
    )
    assert rejected_rows == [(1, "bad_qty"), (4, "unknown_goods")]


def test_streams_deduplicate_against_interleaved_batch_job_writes(
    spark, warehouse, tmp_path
):
    input_dir = warehouse(**EXAMPLE_TABLES)
    output = str(tmp_path / "stored")
    requests, messages = (
        FileStreamSource(spark, tmp_path, table)
        for table in (CLIENT_REQUESTS, ORDER_MESSAGES)
    )
    static_dfs = read_tables(spark, input_dir, PERSONS, GOODS, ORDER_LINES)

    def run_streams(request_rows, message_rows):
        store = TableStore(spark, output)
        init_registry(store, static_dfs[0])
        requests.deliver(request_rows)
        messages.deliver(message_rows)
        start_client_intake(requests.stream, store).awaitTermination()
        orders.start_order_intake(
            messages.stream, store, *static_dfs
        ).awaitTermination()
        return store

    run_streams([(1, "01-01", "Cy")], [(1, 500, 1, "03-01", [(1, 1)])])
    JOBS["add_clients"](spark, input_dir, output)
    JOBS["create_orders"](spark, input_dir, output)
    store = run_streams(
        [(20, None, "bo chen"), (21, None, "Di")], [(2, 203, 1, "03-01", [(1, 1)])]
    )
    clients = collect_sorted(store.read(CLIENT_REGISTRY), "client_id", "request_id")
    assert clients == [(1, None), (2, 1), (3, 14), (4, 11), (5, 21)]
    assert collect_sorted(store.read(ORDER_HEADERS), "order_id") == [(203,), (500,)]


def test_running_stream_deduplicates_across_batches_and_allows_reusing_erased_names(
    spark, tmp_path, output
):
    requests = FileStreamSource(spark, tmp_path, CLIENT_REQUESTS)
    store = TableStore(spark, output)
    streaming_query = start_client_intake(
        requests.stream, store, every="100 milliseconds"
    )

    def process_requests(*rows):
        requests.deliver([(request_id, None, name) for request_id, name in rows])
        streaming_query.processAllAvailable()

    try:
        process_requests((1, "Cy"), (2, "Di"), (3, None))
        process_requests((3, None), (4, "cy"))
        erase_clients(store, spark.range(1, 2).toDF("client_id"))
        process_requests((3, None), (5, "CY"), (6, "DI"))
    finally:
        streaming_query.stop()
    assert collect_sorted(store.read(CLIENT_REGISTRY), "client_id", "name") == [
        (1, ""),
        (2, "Di"),
        (3, "CY"),
    ]
    assert store.read(CLIENT_REQUESTS.quarantine).count() == 1


def test_rejects_second_replay_with_different_input_files(
    spark, empty, awkward, output
):
    sessions.stream_order_sessions(spark, empty, output)
    with pytest.raises(ValueError, match="replay of other files"):
        sessions.stream_order_sessions(spark, awkward, output)
