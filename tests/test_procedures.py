"""Test the output and idempotency of table-writing jobs against a hand-computed example."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockflow.jobs import JOBS, writes_tables
from stockflow.plans.catalogue.updates import merge_goods_updates
from stockflow.plans.clients import duplicates, registration
from stockflow.plans.load.daily import daily_load
from stockflow.plans.load.state import STORE_STATE, build_store_state, update_store
from stockflow.plans.orders import booking
from stockflow.plans.stock import ledger
from stockflow.plans.stock.deliveries import load_deliveries
from stockflow.plans.tables.loading import load_tables
from stockflow.plans.tables.monthly import write_table
from stockflow.sources import schemas
from stockflow.sources.store import TableStore
from stockflow.sources.tables import SchemaError
from tests.support.example import EXAMPLE_TABLES
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    parse_ts,
    collect_sorted,
    read_table_rows,
)

BAD_RECEIPTS = [(7, "missing_ts"), (8, "unknown_goods"), (9, "bad_qty")]


@pytest.fixture
def example(warehouse):
    return warehouse(**EXAMPLE_TABLES)


@pytest.fixture
def stored(spark, output):
    return lambda table, *columns: collect_sorted(
        TableStore(spark, output).read(table), *columns
    )


@pytest.mark.parametrize(
    "job",
    [name for name, job in JOBS.items() if writes_tables(job) and "stream" not in name],
)
def test_rerun_returns_same_result_without_writing(spark, example, output, job):
    first_result = collect_sorted(JOBS[job](spark, example, output))
    mtimes = get_file_mtimes(output)
    assert collect_sorted(JOBS[job](spark, example, output)) == first_result
    assert get_file_mtimes(output) == mtimes


def test_loaded_tables_are_queryable_and_invalid_rows_are_quarantined(
    spark, example, output, stored
):
    assert ("receipts", 6, 1, 3, 2, 13) in collect_sorted(
        load_tables(spark, example, output)
    )
    assert (
        stored(schemas.RECEIPTS.quarantine, "receipt_id", "reject_reason")
        == BAD_RECEIPTS
    )
    assert [row[2] for row in collect_sorted(daily_load(spark, output))] == [
        32,
        32,
        32,
        16,
    ]


@pytest.mark.parametrize("job", ["load_tables", "run_warehouse_cycle"])
def test_missing_column_raises_before_any_write(spark, example, output, job):
    lines = create_arrow_table(
        "order_lines", EXAMPLE_TABLES["order_lines"]
    ).drop_columns("qty")
    pq.write_table(lines, f"{example}/order_lines.parquet")
    with pytest.raises(SchemaError, match="qty"):
        JOBS[job](spark, example, output)
    assert not Path(output).exists()


def test_add_clients_is_idempotent_and_stores_contact_details(
    spark, warehouse, output, stored
):
    with stopped_at_commit(2):
        registration.add_clients(spark, warehouse(**EXAMPLE_TABLES), output)
    for _ in ("restart", "the same requests in other files"):
        registration.add_clients(spark, warehouse(**EXAMPLE_TABLES), output)
        assert stored(registration.CLIENT_REGISTRY) == [
            (1, "Ann Lee", None, "+999 1", parse_ts("01-01"), None),
            (2, "Bo Chen", None, None, parse_ts("01-01 09:00"), 14),
            (
                3,
                "Иван Петров",
                "ivan@post.example",
                "+999 3",
                parse_ts("01-01 09:05"),
                11,
            ),
        ]
        rejected = stored(
            schemas.CLIENT_REQUESTS.quarantine, "request_id", "reject_reason"
        )
        assert rejected == [(13, "missing_name")]


@pytest.mark.parametrize(
    ("key_columns", "requests"),
    [
        (["name"], [11, 14]),
        (["name", "phone"], [10, 11, 14]),
        (["name", "email"], [11, 12, 14]),
    ],
)
def test_new_clients_are_deduplicated_by_key_columns(
    spark, example, key_columns, requests
):
    new_clients_df = registration.new_clients(spark, example, key_columns)
    assert [
        request_id for (request_id,) in collect_sorted(new_clients_df, "request_id")
    ] == requests


def test_rerun_with_composite_key_adds_clients_with_same_name(spark, example, output):
    assert registration.add_clients(spark, example, output).count() == 3
    registry = registration.add_clients(spark, example, output, ["name", "phone"])
    assert collect_sorted(registry, "client_id", "request_id")[3:] == [(4, 10)]


def test_unknown_key_column_raises(spark, example):
    with pytest.raises(ValueError, match="key columns"):
        registration.new_clients(spark, example, ["shoe_size"])


def test_create_orders_is_atomic_and_idempotent(spark, warehouse, output, stored):
    with stopped_at_commit(1):
        booking.create_orders(spark, warehouse(**EXAMPLE_TABLES), output)
    assert stored(booking.PRICED_LINES) == []
    for _ in ("restart", "the same requests in other files"):
        booking.create_orders(spark, warehouse(**EXAMPLE_TABLES), output)
        assert stored(booking.ORDER_HEADERS) == [
            (203, 1, parse_ts("03-01 12:00"), 2, 5, 26)
        ]
        lines = stored(booking.PRICED_LINES, "line_no", "goods_id", "qty", "amount")
        assert lines == [(1, 1, 4, 6), (2, 2, 1, 20)]
        movements = stored(booking.SALE_MOVEMENTS, "units_delta", "volume_delta")
        assert movements == [(-4, -8), (-1, -10)]
        assert stored(booking.REJECTED_ORDERS, "order_id", "reject_reason") == [
            (201, "unknown_client"),
            (202, "bad_qty"),
            (204, "unknown_client"),
            (205, "unknown_goods"),
            (206, "bad_header"),
        ]


def test_load_deliveries_is_idempotent_and_quarantines_malformed_lines(
    spark, warehouse, output, stored
):
    first_result = load_deliveries(spark, warehouse(**EXAMPLE_TABLES), output)
    statuses = [row[1] for row in collect_sorted(first_result)]
    assert statuses == ["skipped", "loaded", "repeat", "repeat", "malformed"]
    rerun_result = load_deliveries(spark, warehouse(**EXAMPLE_TABLES), output)
    assert collect_sorted(rerun_result)[1][1] == "repeat"
    assert stored(schemas.RECEIPTS) == [
        (3, parse_ts("01-31 08:00"), 1, 5, Decimal("1.10"), parse_ts("01-01"))
    ]
    rejected = stored(schemas.DELIVERY_LINES.quarantine)
    assert rejected == [
        (*EXAMPLE_TABLES["delivery_lines"][4], parse_ts("01-01"), "malformed")
    ]


def test_every_distinct_row_is_in_ledger_or_quarantine(spark, example, output, stored):
    assert ledger.stock_movements(spark, example, output).count() == 5
    assert stored(ledger.REJECTED_MOVEMENTS, "ref_id", "reject_reason") == BAD_RECEIPTS


def test_rebuild_overwrites_entire_state_table(
    spark, warehouse, example, output, stored
):
    assert collect_sorted(build_store_state(spark, example, output)) == [
        (parse_ts("01-30 08:00"), 13, 50, 13, 50),
        (parse_ts("01-30 12:00"), -5, -18, 8, 32),
        (parse_ts("02-02 09:00"), -8, -16, 0, 16),
    ]
    assert stored(ledger.REJECTED_MOVEMENTS, "ref_id", "reject_reason") == BAD_RECEIPTS
    build_store_state(spark, warehouse(**EXAMPLE_TABLES | {"order_lines": []}), output)
    assert TableStore(spark, output).partitions(STORE_STATE) == ["2024-01-01"]
    assert build_store_state(spark, example, output).count() == 3


def test_update_recomputes_later_balances_without_rewriting_earlier_partitions(
    spark, warehouse, output
):
    late_receipts = [
        (20, "02-01 08:00", 1, 5, None, "10-05"),
        (21, "02-02 09:00", 1, 8, None, "12-05"),
    ]
    input_dir = warehouse(
        **EXAMPLE_TABLES | {"receipts": EXAMPLE_TABLES["receipts"] + late_receipts}
    )
    with stopped_at_commit(2):
        update_store(spark, input_dir, output)
    january_mtimes = get_file_mtimes(f"{output}/store_state/month=2024-01-01")
    with stopped_at_commit(1, recorded=True):
        update_store(spark, input_dir, output)
    assert collect_sorted(update_store(spark, input_dir, output)) == [
        (parse_ts("01-30 08:00"), 13, 50, 13, 50, "same"),
        (parse_ts("01-30 12:00"), -5, -18, 8, 32, "same"),
        (parse_ts("02-01 08:00"), 5, 10, 13, 42, "new"),
        (parse_ts("02-02 09:00"), 0, 0, 13, 42, "revised"),
    ]
    assert get_file_mtimes(f"{output}/store_state/month=2024-01-01") == january_mtimes


def test_interrupted_partition_overwrite_loses_no_rows(
    spark, warehouse, output, stored
):
    arrivals = [
        ("01-05", "01-05"),
        ("06-30", "06-30"),
        ("06-30", "07-01"),
        ("06-01", "10-01"),
    ]
    lines = [
        (n, 1, 1, ts, 1, 1, 1, arrived) for n, (ts, arrived) in enumerate(arrivals)
    ]
    input_dir = warehouse(order_lines=lines)
    with stopped_at_commit(3):
        write_table(spark, input_dir, output)
    assert stored(schemas.ORDER_LINES, "order_id") == [(0,), (1,), (2,)]
    january_mtimes = get_file_mtimes(f"{output}/order_lines/month=2024-01-01")

    write_table(spark, input_dir, output)
    expected = read_table_rows(input_dir, "order_lines")["order_lines"]
    assert_same_rows(TableStore(spark, output).read(schemas.ORDER_LINES), expected)
    assert get_file_mtimes(f"{output}/order_lines/month=2024-01-01") == january_mtimes


def test_late_catalogue_updates_are_applied_in_event_time_order(
    spark, warehouse, output, stored
):
    def merge_updates(*updates):
        input_dir = warehouse(goods=EXAMPLE_TABLES["goods"], goods_updates=updates)
        return collect_sorted(merge_goods_updates(spark, input_dir, output))

    new_price = (5, 1, "05-01", "set", None, None, None, 2)
    unknown_kind = (6, 2, "05-01", "drop")
    with stopped_at_commit(2):
        merge_updates(new_price, unknown_kind)
    assert stored(schemas.GOODS, "name") == [("bolt",), ("crate",)]
    assert merge_updates(new_price, unknown_kind)[0] == (
        1,
        "bolt",
        "fasteners",
        2,
        2,
        parse_ts("05-01"),
    )

    late_updates = [
        (7, 1, "03-01", "delete"),
        (8, 1, "04-01", "set", "screw", None, None, 9),
    ]
    assert merge_updates(*late_updates, new_price, unknown_kind) == [
        (1, "screw", None, None, 2, parse_ts("05-01")),
        (2, "crate", None, 10, 20, None),
    ]
    rejected = stored(schemas.GOODS_UPDATES.quarantine, "update_id", "reject_reason")
    assert rejected == [(6, "unknown_kind")]


def test_client_merge_remaps_orders_to_master_ids_and_preserves_unknown_ids(
    spark, warehouse, output, stored
):
    # Synthetic clients: 5 and 7 share an email address; 7 and 3 share a phone number.
    persons = [
        (5, "A", "a@x.test", "000"),
        (7, "B", " A@x.test", "1-2"),
        (3, "C", "", "12"),
    ]
    persons += [(4, "A", "", "000"), (6, "D", "12", None)]
    lines = [
        (order_id, 1, client, "01-01", 1, 1, 1)
        for order_id, client in enumerate([5, 7, 4, 404])
    ]
    duplicates.merge_duplicate_clients(
        spark, warehouse(persons=persons, order_lines=lines), output
    )
    assert stored(duplicates.CLIENT_MASTERS) == [(3, 3), (4, 4), (5, 3), (6, 6), (7, 3)]
    merged = stored(duplicates.MERGED_ORDER_LINES, "order_id", "client_id")
    assert merged == [(0, 3), (1, 3), (2, 4), (3, 404)]
