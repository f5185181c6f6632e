"""Tests that streaming I/O scales with the micro-batch size rather than the stored history."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockflow.definitions import definition
from stockflow.plans.clients.registration import CLIENT_REGISTRY
from stockflow.sources.schemas import GOODS, ORDER_LINES, PERSONS
from stockflow.sources.store import TableStore
from stockflow.sources.tables import read_tables
from stockflow.streaming import (
    clients,
    cross_dock,
    load,
    orders,
    sessions,
    stock,
    top_goods,
)
from stockflow.streaming.top_goods import COUNTED_ORDERS
from tests.support.events import finished_tasks
from tests.support.feeds import FileStreamSource, make_table_reader
from tests.support.tables import (
    TABLES,
    assert_same_rows,
    parse_ts,
    query,
    read_table_rows,
)

MOVEMENT_TABLES = ["receipts", "order_lines"]
# Stream name -> (streaming source names, static tables, start function, result reader).
MOVEMENT_STREAMS = {
    "store_state": (MOVEMENT_TABLES, [GOODS], load.start_store_state, load.live_state),
    "stream_stock_levels": (
        MOVEMENT_TABLES,
        [GOODS],
        stock.start_stock_levels,
        make_table_reader(stock.STOCK_LEVELS),
    ),
    "stream_stockout_alerts": (
        MOVEMENT_TABLES,
        [GOODS],
        stock.start_stockout_alerts,
        make_table_reader(stock.ALERTS),
    ),
    "stream_order_sessions": (
        ["order_lines"],
        [],
        sessions.start_order_sessions,
        sessions.stored_sessions,
    ),
    "stream_cross_dock": (
        MOVEMENT_TABLES,
        [],
        cross_dock.start_cross_dock,
        make_table_reader(cross_dock.DOCK_MATCHES),
    ),
}


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


@pytest.mark.parametrize("name", MOVEMENT_STREAMS)
def test_small_batch_with_late_row_has_bounded_writes(
    spark, medium, warehouse, tmp_path, name
):
    source_names, static_tables, start_query, read_result = MOVEMENT_STREAMS[name]
    history = read_table_rows(medium, "goods", *MOVEMENT_TABLES)
    _, _, client_id, late_ts, goods_id, *_ = min(
        r for r in history["order_lines"] if r[3] > parse_ts("09-01")
    )
    event_times = [
        late_ts,
        *(parse_ts("12-31 20:00") + timedelta(minutes=n) for n in range(9)),
    ]
    arrival_ts = "2026-01-01"
    batch = {
        "receipts": [
            (-n, ts, goods_id, 5, 1, arrival_ts) for n, ts in enumerate(event_times, 1)
        ],
        "order_lines": [
            (-1, n, client_id, ts, goods_id, 1, 1, arrival_ts)
            for n, ts in enumerate(event_times)
        ],
    }
    sources = [
        FileStreamSource(spark, tmp_path, TABLES[table_name])
        for table_name in source_names
    ]
    store = TableStore(spark, str(tmp_path / "stored"))
    row_counts = []
    for rows_by_table in (history, batch):
        for source in sources:
            source.deliver(rows_by_table[source.table.name])
        inputs = *[source.stream for source in sources], *read_tables(
            spark, medium, *static_tables
        )
        start_query(*inputs, store).awaitTermination()
        row_counts.append(count_stored_rows(store.root.path))

    # The "store_state" stream also writes a row for each of the 122 days since the late row,
    # and rewrites that row's day.
    assert 0 < row_counts[1] - row_counts[0] <= (200 if name == "store_state" else 40)
    combined_dir = warehouse(
        **history
        | {
            table_name: history[table_name] + batch[table_name]
            for table_name in MOVEMENT_TABLES
        }
    )
    assert_same_rows(read_result(store), query(combined_dir, definition(name)))


def test_live_state_since_filter_prunes_partitions(spark, output, capsys):
    store = TableStore(spark, output)
    schema = "ts timestamp_ntz, units_delta long, volume_delta long"
    changes_df = spark.createDataFrame(
        [(parse_ts("01-30"), 1, 2), (parse_ts("02-02"), 3, 4)], schema
    )
    store.commit("both days", *load.build_live_state_writes(store, changes_df))
    february_df = load.live_state(store, since=date(2024, 2, 1))
    february_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-02-01", capsys.readouterr().out
    )
    assert_same_rows(february_df, [(parse_ts("02-02"), 3, 4, 4, 6)])


def client_requests(numbers):
    return [(n, "01-01", None if n % 7 == 0 else f"Client {n}") for n in numbers]


def order_messages(numbers):
    return [
        (n, n, 1, parse_ts("01-01") + timedelta(seconds=10 * n), [(n % 2, 1)])
        for n in numbers
    ]


@pytest.mark.parametrize("name", ["clients", "orders", "top_goods"])
def test_records_read_per_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, name
):
    input_dir = warehouse(
        persons=[(1, "Ann")], goods=[(n, "bolt", None, 1, 1) for n in (0, 1)]
    )
    static_dfs = read_tables(spark, input_dir, PERSONS, GOODS, ORDER_LINES)
    make_rows, start_query, lookup_dfs, target_table = {
        "clients": (client_requests, clients.start_client_intake, [], CLIENT_REGISTRY),
        "orders": (order_messages, orders.start_order_intake, static_dfs, ORDER_LINES),
        "top_goods": (order_messages, top_goods.start_top_goods, [], COUNTED_ORDERS),
    }[name]
    records_read = []
    for history_size in (5_000, 50_000):
        (root := tmp_path / str(history_size)).mkdir()
        source = FileStreamSource(spark, root, TABLES[make_rows.__name__])
        store = TableStore(spark, str(root / "stored"))
        source.deliver(make_rows(range(history_size)))
        start_query(source.stream, store, *lookup_dfs).awaitTermination()
        initial_count = store.read(target_table).count()
        # The history is loaded into Spark's state store on the next query start.
        start_query(source.stream, store, *lookup_dfs).awaitTermination()
        existing_ids, new_ids = (
            random.Random(0).sample(range(offset, offset + history_size), 5_000)
            for offset in (0, 10**6)
        )
        source.deliver(make_rows(existing_ids + new_ids))
        with finished_tasks(spark, root / "log") as tasks:
            start_query(source.stream, store, *lookup_dfs).awaitTermination()
        records_read.append(
            sum(task["Input Metrics"]["Records Read"] for task in tasks)
        )
        accepted_ids = [n for n in new_ids if name != "clients" or n % 7]
        assert store.read(target_table).count() == initial_count + len(accepted_ids)
    assert 0 < records_read[1] < 1.1 * records_read[0]
