"""Test compaction, year-end close, client erasure and invoice export for lost or duplicate rows."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from stockflow.plans.clients.erasure import (
    ERASED_CLIENTS,
    IncompleteErasureError,
    erase_dormant_clients,
)
from stockflow.plans.clients.registration import add_clients
from stockflow.plans.orders.booking import PRICED_LINES, create_orders
from stockflow.plans.orders.invoices import export_invoices
from stockflow.plans.stock.closing import ARCHIVE, OPEN_LEDGER, close_ledger, close_year
from stockflow.plans.tables.compaction import compact_tables, compact_files
from stockflow.plans.tables.monthly import write_table
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import read_table
from tests.support.example import EXAMPLE_TABLES
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import (
    assert_same_rows,
    parse_ts,
    collect_sorted,
    read_table_rows,
)

ARRIVALS = [
    ("01-05", "01-05"),
    ("02-01", "02-01"),
    ("02-02", "04-01"),
    ("02-03", "2025-01-01"),
]
LINES = [
    (n, 1, 1, ts, 1, 2, "1.50", arrived) for n, (ts, arrived) in enumerate(ARRIVALS)
]
EXPECTED_MONTHLY_TOTALS = [
    (date(2024, 1, 1), 1, 1, 2, 3, 1),
    (date(2024, 2, 1), 3, 3, 6, 9, 1),
]


def test_compacts_only_partitions_with_too_many_files(spark, warehouse, output):
    store = TableStore(spark, output)
    lines = read_table(spark, warehouse(order_lines=LINES), ORDER_LINES)
    for predicate in ("order_id < 2", "order_id >= 2"):
        store.commit(predicate, append(ORDER_LINES, lines.where(predicate)))
    compact_files(store, ORDER_LINES)
    retired = store.retired_folders(ORDER_LINES)
    assert len(retired) == 2 and all("month=2024-02-01/" in path for path in retired)


@pytest.mark.parametrize("commit", [2, 4, 5])
def test_interrupted_compaction_leaves_no_orphan_files(
    spark, warehouse, output, commit
):
    input_dir = warehouse(order_lines=LINES)
    with stopped_at_commit(commit):
        compact_tables(spark, input_dir, output)
    assert (
        collect_sorted(compact_tables(spark, input_dir, output))
        == EXPECTED_MONTHLY_TOTALS
    )
    mtimes = get_file_mtimes(output)
    assert sum(path.suffix == ".parquet" for path in mtimes) == 2
    assert (
        collect_sorted(compact_tables(spark, input_dir, output))
        == EXPECTED_MONTHLY_TOTALS
    )
    assert get_file_mtimes(output) == mtimes


def test_compaction_warns_about_and_counts_files_from_previous_input(
    spark, warehouse, output
):
    compact_tables(spark, warehouse(order_lines=LINES[:1]), output)
    with pytest.warns(UserWarning, match="month=2024-01-01/write="):
        monthly_totals = compact_tables(spark, warehouse(order_lines=LINES), output)
    assert collect_sorted(monthly_totals, "n_rows", "n_files") == [(2, 2), (3, 1)]


def test_compaction_preserves_columns_added_by_other_jobs(spark, warehouse, output):
    for order_id in (300, 301, 302):
        requests = [(order_id, 1, "03-01", 2, 1)]
        create_orders(
            spark, warehouse(**EXAMPLE_TABLES | {"order_requests": requests}), output
        )
    store = TableStore(spark, output)
    compact_files(store, ORDER_LINES, file_rows=2)
    assert len(store.read(ORDER_LINES).inputFiles()) <= 2
    assert collect_sorted(store.read(PRICED_LINES), "amount") == [(20,)] * 3


def test_plain_parquet_read_returns_each_row_once(spark, awkward, output):
    write_table(spark, awkward, output)
    actual = spark.read.parquet(f"{output}/order_lines").select(ORDER_LINES.columns)
    assert_same_rows(actual, read_table_rows(awkward, "order_lines")["order_lines"])


def test_opening_balances_include_late_rows_after_restart(spark, warehouse, output):
    on_time = (20, "2023-12-31 23:59", 1, 5, None, "01-07 23:59")
    late = (21, "2023-06-01", 1, 2, None, "01-08")
    input_dir = warehouse(
        **EXAMPLE_TABLES | {"receipts": [*EXAMPLE_TABLES["receipts"], on_time, late]}
    )
    with stopped_at_commit(2):
        close_year(spark, input_dir, output)
    with stopped_at_commit(3, recorded=True):
        close_year(spark, input_dir, output)
    assert collect_sorted(close_year(spark, input_dir, output)) == [
        (1, 7, 2, 2, 3, 5),
        (2, 0, 0, 0, 2, 2),
    ]

    store = TableStore(spark, output)
    archive_mtimes = get_file_mtimes(f"{output}/{ARCHIVE.name}")
    close_ledger(store, "a third time", 2023)
    assert get_file_mtimes(f"{output}/{ARCHIVE.name}") == archive_mtimes
    assert store.partitions(OPEN_LEDGER) == ["2024-01-01", "2024-02-01"]


@pytest.mark.parametrize("commit", [2, 3])
def test_erasure_removes_pii_from_all_files_after_restart(
    spark, warehouse, output, commit
):
    # Synthetic clients: 1 is dormant, 2 placed an order on the first day, 3 has no timestamp.
    dormant = (1, "Gone", "gone@post.example", "1", "2020-01-01")
    persons = [dormant, (2, "B", None, "2", "2020-01-01"), (3, "C")]
    input_dir = warehouse(persons=persons, order_requests=[(None, 2, "01-01")])
    with stopped_at_commit(commit):
        erase_dormant_clients(spark, input_dir, output)
    assert collect_sorted(erase_dormant_clients(spark, input_dir, output)) == [
        (1, "", None, None, parse_ts("2020-01-01"), parse_ts("2020-01-01"), True),
        (2, "B", None, "2", parse_ts("2020-01-01"), parse_ts("01-01"), False),
        (3, "C", None, None, None, None, False),
    ]
    files = map(str, Path(output).rglob("persons/*/*.parquet"))
    assert set(collect_sorted(spark.read.parquet(*files), "name")) == {
        ("",),
        ("B",),
        ("C",),
    }

    rerun_result = erase_dormant_clients(spark, input_dir, output, date(2019, 1, 1))
    assert collect_sorted(rerun_result, "name")[0] == ("",)
    assert collect_sorted(TableStore(spark, output).read(ERASED_CLIENTS)) == [(1,)]


def test_erasure_fails_while_pii_from_previous_run_remains(spark, warehouse, output):
    # A synthetic request that arrives years late.
    input_dir = warehouse(
        persons=[(1, "A")], client_requests=[(1, "2022-01-01", "Late Old")]
    )
    erase_dormant_clients(spark, input_dir, output)
    add_clients(spark, input_dir, output)
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            erase_dormant_clients(spark, input_dir, output)
    (pii_dir,) = exc_info.value.folders
    shutil.rmtree(pii_dir)
    registry = erase_dormant_clients(spark, input_dir, output)
    assert collect_sorted(registry, "client_id", "name", "erased") == [
        (1, "A", False),
        (2, "", True),
    ]


def test_invoice_export_nests_lines_and_detects_missing_partition(
    spark, warehouse, output
):
    input_dir = warehouse(**EXAMPLE_TABLES)
    assert collect_sorted(export_invoices(spark, input_dir, output)) == [
        (100, 2024, 1, parse_ts("01-30 12:00"), 1, "Ann Lee", ["bolt", "crate"], 26),
        (103, 2024, 2, parse_ts("02-02 09:00"), 1, "Ann Lee", ["bolt"], 12),
    ]
    (february_file,) = Path(output).glob("export-*/invoices/month=2024-02-01/*.json")
    expected_line = {
        "line_no": 1,
        "goods_id": 1,
        "name": "bolt",
        "qty": 8,
        "unit_price": 1.5,
    }
    assert json.loads(february_file.read_text())["lines"] == [expected_line]
    february_file.unlink()
    with pytest.raises(ValueError, match="manifest in 2024-02"):
        export_invoices(spark, input_dir, output)
