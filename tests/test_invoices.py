"""Test that invoice exports match their manifest on edge cases and limit scans of the orders."""

from datetime import timedelta

import pytest

from stockflow.plans.orders.invoices import (
    validate_export,
    export_invoices,
    write_export,
)
from stockflow.sources.files import Location
from stockflow.sources.schemas import GOODS, ORDER_LINES, PERSONS
from stockflow.sources.tables import read_tables
from tests.support.events import finished_tasks
from tests.support.tables import parse_ts, collect_sorted


def test_manifest_does_not_recompute_invoice_numbers(
    spark, warehouse, output, tmp_path
):
    n_rows = 3_000
    lines = [
        (n, 1, 1, parse_ts("01-01") + timedelta(minutes=n), 1, 1, 1)
        for n in range(n_rows)
    ]
    tables = read_tables(
        spark, warehouse(order_lines=lines), ORDER_LINES, PERSONS, GOODS
    )
    export_location = Location(spark, output)
    with finished_tasks(spark, tmp_path / "log") as tasks:
        write_export(export_location, *tables)
    # Six scans: headers, nested lines, sampling, partition sizes, numbering and the manifest.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) / n_rows < 6.5
    validate_export(export_location)


def test_manifest_includes_duplicate_and_unknown_clients(spark, warehouse, output):
    lines = [(n, 1, client, "01-05", 1, 2, 3) for n, client in enumerate([1, 2, None])]
    input_dir = warehouse(order_lines=[*lines, lines[1]], persons=[(1, "A"), (1, "A")])
    invoices = export_invoices(spark, input_dir, output)
    assert collect_sorted(
        invoices, "order_id", "invoice_no", "client_name", "total"
    ) == [
        (0, 1, "A", 6),
        (0, 1, "A", 6),
        (1, 2, None, 12),
        (2, 3, None, 6),
    ]


def test_export_fails_on_null_order_id(spark, warehouse, output):
    input_dir = warehouse(
        order_lines=[(order_id, 1, 1, "01-05", 1, 2, 3) for order_id in (1, None)]
    )
    with pytest.raises(ValueError, match="manifest in 2024-01"):
        export_invoices(spark, input_dir, output)
