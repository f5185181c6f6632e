"""Tests that deadline streams fire exactly once, with microsecond precision, then evict state.

Each batch restarts the query, so any pending state must survive a restart.
"""

from datetime import timedelta

from pyspark.sql import functions as F

from stockflow.definitions import definition
from stockflow.sources.schemas import (
    DELIVERY_LINES,
    GOODS,
    ORDER_MESSAGES,
    PERSONS,
    RECEIPTS,
    STOCK_COUNTS,
)
from stockflow.sources.store import TableStore
from stockflow.sources.tables import read_table, read_tables
from stockflow.streaming.deadlines import prune_resolved_events
from stockflow.streaming.lulls import DOCK_HOURS, start_delivery_lulls
from stockflow.streaming.repairs import (
    UNREPAIRED_ORDERS,
    start_message_validation,
    start_repair_monitor,
)
from stockflow.streaming.shelves import (
    UNFILLED_SHELVES,
    build_refill_intervals,
    start_unfilled_shelves,
)
from tests.support.example import EXAMPLE_TABLES
from tests.support.failures import get_file_mtimes
from tests.support.feeds import FileStreamSource
from tests.support.tables import assert_same_rows, parse_ts, collect_sorted, query

VALID, INVALID = [(1, 1)], [(1, 0)]


def count_state_rows(streaming_query):
    streaming_query.awaitTermination()
    return sum(
        operator.numRowsTotal
        for operator in streaming_query.lastProgress.stateOperators
    )


def test_timer_fires_when_any_message_arrives_after_deadline(
    spark, warehouse, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, ORDER_MESSAGES)
    store = TableStore(spark, output)
    static_dfs = read_tables(spark, warehouse(**EXAMPLE_TABLES), PERSONS, GOODS)

    def run_batch(*messages):
        source.deliver(
            [
                (n, order_id, 1, "03-01", lines, arrived_at)
                for n, order_id, lines, arrived_at in messages
            ]
        )
        start_message_validation(source.stream, store, *static_dfs).awaitTermination()
        n_state_rows = count_state_rows(start_repair_monitor(store))
        return [
            row[0] for row in collect_sorted(store.read(UNREPAIRED_ORDERS))
        ], n_state_rows

    # The session time zone switches to daylight saving time between these two timestamps.
    sent_at = "03-30 12:00:00.000500"
    deadline = "03-31 12:00:00.000500"
    large_id = 2**62 + 1
    initial_messages = [
        (1, 7, INVALID, sent_at),
        (2, large_id, INVALID, sent_at),
        (3, None, VALID, sent_at),
    ]
    assert run_batch(*initial_messages, (4, 8, VALID, sent_at)) == ([], 4)
    assert run_batch(
        (5, 8, INVALID, sent_at),
        (6, 7, VALID, deadline),
        (7, large_id, INVALID, deadline),
    ) == ([], 3)
    assert run_batch((8, large_id, VALID, "03-31 12:00:00.000501")) == ([2, 3], 1)
    assert collect_sorted(store.read(UNREPAIRED_ORDERS)) == [
        (2, large_id, 1, "bad_qty", parse_ts(deadline)),
        (3, None, 1, "bad_header", parse_ts(deadline)),
    ]


def test_deadline_expiring_within_batch_needs_no_timer(
    spark, warehouse, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, ORDER_MESSAGES)
    store = TableStore(spark, output)
    static_dfs = read_tables(spark, warehouse(**EXAMPLE_TABLES), PERSONS, GOODS)
    overdue_messages = [
        (n, n if n % 2 else None, INVALID, "03-02") for n in range(1, 41)
    ]
    messages = [(0, 0, VALID, "03-01"), *overdue_messages, (41, 41, INVALID, "03-09")]
    source.deliver(
        [
            (n, order_id, 1, "03-01", lines, arrived_at)
            for n, order_id, lines, arrived_at in messages
        ]
    )
    start_message_validation(source.stream, store, *static_dfs).awaitTermination()
    streaming_query = start_repair_monitor(store)
    streaming_query.awaitTermination()
    assert [row[0] for row in collect_sorted(store.read(UNREPAIRED_ORDERS))] == list(
        range(1, 41)
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in streaming_query.recentProgress
        )
        <= 2
    )


def test_hot_key_events_are_pruned_before_reaching_state(spark):
    payload_col = F.when(F.col("id") > 2_000, F.col("id").cast("string"))
    events_df = (
        spark.range(6_000)
        .select(F.lit("hot"), "id", payload_col)
        .toDF("key", "at", "question")
    )
    key_counts_df = (
        prune_resolved_events(events_df, timedelta(microseconds=10))
        .groupBy("key")
        .count()
    )
    assert key_counts_df.agg(F.max("count"), F.sum("count")).first() == (
        1 + 11,
        1 + 3_999,
    )


def test_empty_shelf_is_reported_after_grace_period(spark, tmp_path, output):
    counts_source, receipts_source = (
        FileStreamSource(spark, tmp_path, table) for table in (STOCK_COUNTS, RECEIPTS)
    )
    store = TableStore(spark, output)

    def run_batch(*rows):
        receipts_source.deliver(
            [
                (0, ts, goods_id, qty, None, arrived_at)
                for goods_id, ts, qty, arrived_at in rows
            ]
        )
        n_state_rows = count_state_rows(
            start_unfilled_shelves(counts_source.stream, receipts_source.stream, store)
        )
        return [
            row[0] for row in collect_sorted(store.read(UNFILLED_SHELVES))
        ], n_state_rows

    # The last count is far in the future and must not advance the watermark.
    counts_source.deliver(
        [
            *((goods_id, goods_id, "03-01", 0) for goods_id in range(1, 7)),
            (7, 7, "05-01", 0),
        ]
    )
    early_arrival = (1, "03-02", 1, "01-05")
    at_count_time = (2, "03-01", 1, "03-01")
    after_deadline = (3, "03-08 00:00:00.000001", 1, "03-08")
    zero_qty = (4, "03-02", 0, "03-11")
    assert run_batch(early_arrival, at_count_time, after_deadline, zero_qty)[0] == []
    at_deadline = (5, "03-08", 1, "03-11")
    after_grace_period = (6, "03-02", 1, "03-11 00:00:00.000001")
    assert run_batch(at_deadline, after_grace_period)[0] == [2, 3, 4, 6]
    # The only remaining state is the latest arrival marker, one row per shard.
    assert run_batch((None, None, 1, "06-01")) == ([2, 3, 4, 6, 7], 4)


def test_hot_item_receipts_are_merged_into_few_intervals(spark, warehouse):
    rows = [
        (n, parse_ts("01-01") + timedelta(minutes=5 * n), 1, 1) for n in range(4_000)
    ]
    receipts_df = read_table(spark, warehouse(receipts=rows), RECEIPTS)
    assert (
        build_refill_intervals(
            receipts_df, timedelta(days=7), timedelta(days=3)
        ).count()
        <= 4
    )


def test_hourly_windows_close_once_even_across_long_gaps(
    spark, warehouse, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, DELIVERY_LINES)
    store = TableStore(spark, output)
    lines, mtimes = [], {}
    batches = [
        ["03-24 09:30"] * 8 + ["03-31 08:00"] * 96,
        ["03-31 08:59:59.999999", "03-31 09:00"],
        ["04-20 00:00"],
    ]
    for arrival_times in batches:
        rows = [
            (len(lines) + n, "dock.csv", None, arrived_at)
            for n, arrived_at in enumerate(arrival_times)
        ]
        lines += rows
        source.deliver(rows)
        n_state_rows = count_state_rows(start_delivery_lulls(source.stream, store))
        expected = query(
            warehouse(delivery_lines=lines), definition("stream_delivery_lulls")
        )
        assert_same_rows(store.read(DOCK_HOURS), expected)
        previous_mtimes = mtimes
        mtimes = get_file_mtimes(f"{output}/{DOCK_HOURS.name}/month=2024-03-01")
        assert previous_mtimes.items() <= mtimes.items() and n_state_rows <= 26
    assert n_state_rows == 1
    assert collect_sorted(store.read(DOCK_HOURS).where("lull")) == [
        (parse_ts("03-31 09:00"), 1, 97, 8, True)
    ]
