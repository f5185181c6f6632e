"""Tests that receipts are joined to sales across days and batches, with few scans per batch."""

from datetime import timedelta

import pytest

from stockflow.definitions import definition
from stockflow.sources.schemas import ORDER_LINES, RECEIPTS
from stockflow.sources.store import TableStore
from stockflow.streaming.cross_dock import DOCK_MATCHES, start_cross_dock
from tests.support.events import finished_tasks
from tests.support.feeds import FileStreamSource
from tests.support.tables import assert_same_rows, parse_ts, query


@pytest.fixture
def dock(spark, tmp_path, output):
    """Provide a function that runs a batch of receipts and order lines and returns all matches."""
    sources = [
        FileStreamSource(spark, tmp_path, table) for table in (RECEIPTS, ORDER_LINES)
    ]
    store = TableStore(spark, output)

    def run_batch(*batch):
        for source, rows in zip(sources, batch):
            source.deliver(rows)
        start_cross_dock(
            *[source.stream for source in sources], store
        ).awaitTermination()
        return store.read(DOCK_MATCHES)

    return run_batch


def build_order_lines(*rows):
    return [
        (order_id, 1, 1, ts, goods_id, qty, 1) for order_id, ts, goods_id, qty in rows
    ]


def test_matches_across_midnight_despite_duplicates_and_nulls(dock, warehouse):
    evening_receipt = (1, "03-01 22:00", 1, 50)
    midnight_cutoff_receipt = (2, "03-01 20:00", 1, 1)
    incomplete_receipts = [
        (3, None, 1, 1),
        (4, "03-01 22:00", None, 1),
        (5, "03-01 22:00", 1, None),
    ]
    batches = [
        (
            [evening_receipt, evening_receipt, *incomplete_receipts],
            build_order_lines((1, "03-02 02:00", 1, 1), (2, "03-02", 1, 2)),
        ),
        (
            [evening_receipt, midnight_cutoff_receipt],
            build_order_lines(
                (3, "03-01 22:00", 1, 4),
                (3, "03-01 22:00", 1, 4),
                (4, "03-02 02:00:00.000001", 1, 8),
                (5, "03-01 23:00", None, 16),
            ),
        ),
    ]
    receipts, lines = [], []
    for batch in batches:
        receipts = receipts + batch[0]
        lines = lines + batch[1]
        cumulative_dir = warehouse(receipts=receipts, order_lines=lines)
        assert_same_rows(
            dock(*batch), query(cumulative_dir, definition("stream_cross_dock"))
        )


def test_hot_key_batch_has_bounded_scan_count(spark, dock, tmp_path):
    batch_size, scan_counts = 3_000, []
    for start in (parse_ts("01-01"), parse_ts("07-01")):
        timestamps = [start + timedelta(hours=n) for n in range(batch_size)]
        batch = [(start.month, start, 1, 1)], build_order_lines(
            *[(n, ts, 1, 1) for n, ts in enumerate(timestamps)]
        )
        with finished_tasks(spark, tmp_path / f"log-{start.month}") as tasks:
            matches_df = dock(*batch)
        scan_counts.append(
            sum(task["Input Metrics"]["Records Read"] for task in tasks) / batch_size
        )
    # One scan each for the source read, emptiness check, sampling, matching and write.
    # The second batch adds one more to find the relevant days.
    assert scan_counts[0] < 5.5 and scan_counts[1] < 6.5
    assert_same_rows(
        matches_df, [(n, 1, 5, 5, parse_ts(f"0{n}-01"), 1) for n in (1, 7)]
    )
