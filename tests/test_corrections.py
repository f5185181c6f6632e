"""Tests that corrections are atomic per order, idempotent and consistent with a state rebuild."""

from stockflow.definitions import definition
from stockflow.plans.load.state import STORE_STATE
from stockflow.plans.orders.booking import ORDER_HEADERS, PRICED_LINES, create_orders
from stockflow.plans.orders.corrections import (
    REJECTED_CORRECTIONS,
    REPLACED_LINES,
    correct_orders,
)
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.store import TableStore
from tests.support.example import EXAMPLE_TABLES
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import assert_same_rows, parse_ts, collect_sorted, query


def test_lines_archive_and_state_are_consistent_after_restart(spark, warehouse, output):
    # The second line of order 104 is the only movement in April.
    booked_lines = [
        (104, 2, 1, "03-01", 1, 1, "1.25"),
        (104, 3, 2, "04-01", 1, 1, "9.00"),
    ]
    corrections = [
        (100, 1, 3),
        (100, 1, 1),
        (100, 2, 1),
        (103, 404, 1),
        (104, 2, 1),
        (104, 1, 3),
    ]
    requests = [
        (order_id, None, None, goods_id, qty)
        for order_id, goods_id, qty in [*corrections, (999, 1, 1)]
    ]
    tables = EXAMPLE_TABLES | {
        "order_lines": EXAMPLE_TABLES["order_lines"] + booked_lines,
        "order_requests": requests,
    }
    input_dir = warehouse(**tables)
    with stopped_at_commit(3):
        correct_orders(spark, input_dir, output)
    expected_report = [
        (100, "unchanged", 2, 5, 26, 32),
        (103, "rejected", 1, 8, 12, 16),
        (104, "corrected", 2, 4, 23.75, 0),
    ]
    assert collect_sorted(correct_orders(spark, input_dir, output)) == expected_report

    store = TableStore(spark, output)
    mtimes = get_file_mtimes(output)
    expected_lines = query(input_dir, definition("corrected_order_lines"))
    assert_same_rows(store.read(ORDER_LINES), expected_lines)
    expected_state = query(
        warehouse(**tables | {"order_lines": expected_lines}), definition("store_state")
    )
    assert_same_rows(store.read(STORE_STATE), expected_state)
    assert collect_sorted(store.read(REPLACED_LINES), "order_id", "line_no") == [
        (104, 2),
        (104, 3),
    ]
    assert collect_sorted(store.read(REJECTED_CORRECTIONS), "reject_reason") == [
        ("unknown_goods",)
    ]
    assert collect_sorted(correct_orders(spark, input_dir, output)) == expected_report
    assert get_file_mtimes(output) == mtimes


def test_correction_updates_header_of_booked_order(spark, warehouse, output):
    create_orders(spark, warehouse(**EXAMPLE_TABLES), output)
    correct_orders(
        spark,
        warehouse(**EXAMPLE_TABLES | {"order_requests": [(203, 1, None, 2, 2)]}),
        output,
    )
    store = TableStore(spark, output)
    assert collect_sorted(store.read(ORDER_HEADERS)) == [
        (203, 1, parse_ts("03-01 12:00"), 1, 2, 40)
    ]
    assert collect_sorted(store.read(PRICED_LINES), "amount") == [(40,)]
    assert collect_sorted(store.read(STORE_STATE))[-1] == (
        parse_ts("03-01 12:00"),
        -2,
        -20,
        -2,
        -4,
    )
