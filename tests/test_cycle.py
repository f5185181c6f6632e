"""Tests that the warehouse cycle recovers from a failure at any commit and runs incrementally."""

from datetime import date

import pytest

from stockflow.jobs import JOBS
from stockflow.plans.clients.registration import CLIENT_REGISTRY, add_clients
from stockflow.plans.cycle import run_warehouse_cycle
from stockflow.plans.load.state import STORE_STATE, build_store_state
from stockflow.plans.orders.booking import ORDER_HEADERS, PRICED_LINES, create_orders
from stockflow.plans.stock.ledger import REJECTED_MOVEMENTS
from stockflow.plans.tables.loading import load_tables
from stockflow.sources.store import TableStore
from tests.support.example import EXAMPLE_TABLES
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import parse_ts, collect_sorted

NUM_STAGES = 6
EXPECTED_SUMMARY = [
    (date(2024, 1, 1), 2, 0, 0, 0, 0, 0),
    (date(2024, 1, 31), 0, 1, 0, 0, 13, 42),
    (date(2024, 3, 1), 0, 0, 1, 26, 0, 8),
    (date(2024, 3, 2), 0, 0, 1, 1.5, -1, 6),
]
EXPECTED_STOCK_LEVELS = [
    (parse_ts("01-30 08:00"), 13),
    (parse_ts("01-30 12:00"), 8),
    (parse_ts("01-31 08:00"), 13),
    (parse_ts("02-02 09:00"), 5),
    (parse_ts("03-01 12:00"), 0),
    (parse_ts("03-02 09:00"), -1),
]


def test_recovers_from_failure_in_every_stage(spark, warehouse, output):
    input_dir = warehouse(**EXAMPLE_TABLES)
    for completed_stages in range(NUM_STAGES):
        with stopped_at_commit(2 if completed_stages else 1):
            run_warehouse_cycle(spark, input_dir, output)
        assert len(TableStore(spark, output).batches()) == completed_stages

    assert (
        collect_sorted(run_warehouse_cycle(spark, input_dir, output))
        == EXPECTED_SUMMARY
    )
    store = TableStore(spark, output)
    assert len(store.batches()) == NUM_STAGES
    assert collect_sorted(store.read(CLIENT_REGISTRY), "client_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(store.read(ORDER_HEADERS), "order_id", "client_id") == [
        (203, 1),
        (204, 3),
    ]
    assert (
        collect_sorted(store.read(STORE_STATE), "ts", "units") == EXPECTED_STOCK_LEVELS
    )


def test_state_is_consistent_across_incremental_cycles_and_rebuilds(
    spark, warehouse, output
):
    def read_stock_levels():
        return collect_sorted(
            TableStore(spark, output).read(STORE_STATE), "ts", "units"
        )

    first_day_dir = warehouse(**EXAMPLE_TABLES)
    load_tables(spark, first_day_dir, output)
    assert (
        collect_sorted(run_warehouse_cycle(spark, first_day_dir, output))
        == EXPECTED_SUMMARY
    )
    build_store_state(spark, output, output)
    assert read_stock_levels() == EXPECTED_STOCK_LEVELS

    requests = [*EXAMPLE_TABLES["order_requests"], (300, 2, "03-03 09:00", 2, 1)]
    second_day_dir = warehouse(**EXAMPLE_TABLES | {"order_requests": requests})
    summary_df = run_warehouse_cycle(spark, second_day_dir, output)
    assert collect_sorted(summary_df) == [(date(2024, 3, 3), 0, 0, 1, 20, -2, -4)]
    assert read_stock_levels() == [
        *EXPECTED_STOCK_LEVELS,
        (parse_ts("03-03 09:00"), -2),
    ]


@pytest.mark.parametrize(
    "jobs",
    [
        ("create_orders", "load_deliveries", "build_store_state"),
        ("run_warehouse_cycle", "update_store"),
    ],
)
def test_state_built_from_input_includes_previously_booked_rows(
    spark, warehouse, output, jobs
):
    input_dir = warehouse(**EXAMPLE_TABLES)
    for job in ("load_tables", *jobs, "run_warehouse_cycle"):
        JOBS[job](spark, input_dir, output)
    state_df = TableStore(spark, output).read(STORE_STATE)
    assert collect_sorted(state_df, "ts", "units")[:5] == EXPECTED_STOCK_LEVELS[:5]
    assert collect_sorted(state_df) == collect_sorted(build_store_state(spark, output))


@pytest.mark.parametrize("job", ["load_tables", "write_table"])
def test_rejects_load_that_would_overwrite_booked_rows(spark, warehouse, output, job):
    def add_clients_and_orders():
        add_clients(spark, warehouse(**EXAMPLE_TABLES), output)
        create_orders(spark, warehouse(**EXAMPLE_TABLES), output)

    add_clients_and_orders()
    mtimes = get_file_mtimes(output)
    with pytest.raises(ValueError, match="would lose"):
        JOBS[job](spark, warehouse(**EXAMPLE_TABLES), output)
    assert get_file_mtimes(output) == mtimes
    add_clients_and_orders()
    store = TableStore(spark, output)
    assert collect_sorted(store.read(CLIENT_REGISTRY), "client_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(store.read(ORDER_HEADERS), "order_id") == [(203,)]
    assert collect_sorted(store.read(PRICED_LINES), "order_id", "line_no") == [
        (203, 1),
        (203, 2),
    ]


def test_delivery_with_volume_overflow_is_quarantined(spark, warehouse, output):
    # A synthetic data entry error at the dock.
    overflow_line = (
        6,
        "dock1.csv",
        "900;2024-02-01 08:00:00;2;999999999999999999;1.00",
    )
    input_dir = warehouse(
        **EXAMPLE_TABLES
        | {"delivery_lines": [*EXAMPLE_TABLES["delivery_lines"], overflow_line]}
    )
    run_warehouse_cycle(spark, input_dir, output).collect()
    store = TableStore(spark, output)
    assert (
        collect_sorted(store.read(STORE_STATE), "ts", "units") == EXPECTED_STOCK_LEVELS
    )
    rejected_rows = collect_sorted(
        store.read(REJECTED_MOVEMENTS), "ref_id", "reject_reason"
    )
    assert rejected_rows[-1] == (900, "volume_overflow")
