"""Tests for the audit log: type preservation, schema evolution and catalogue replay."""

from decimal import Decimal

from stockflow.definitions import definition
from stockflow.functions.dates import timestamp_literal
from stockflow.plans.catalogue.change_log import (
    CHANGE_LOG,
    goods_change_log,
    get_values_as_of,
)
from stockflow.sources.schemas import GOODS
from stockflow.sources.store import TableStore
from stockflow.sources.tables import read_table
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import assert_same_rows, parse_ts, collect_sorted, query


def test_handles_schema_evolution_restart_and_incremental_updates(
    spark, warehouse, output
):
    goods = [(1, "7", None, 7, "0.50")]
    march_ts = parse_ts("2025-03-31")
    may_ts = parse_ts("2025-05-01")
    updates = [
        (1, 1, march_ts, "set", "7", None, 8, 1200),
        (2, 1, may_ts, "set", "7 ", "null"),
    ]
    input_dir = warehouse(goods=goods, goods_updates=updates * 2)
    with stopped_at_commit(2):
        goods_change_log(spark, input_dir, output)
    march_partition = f"{output}/{CHANGE_LOG.name}/month=2025-03-01"
    mtimes = get_file_mtimes(march_partition)
    assert collect_sorted(goods_change_log(spark, input_dir, output)) == [
        (1, "unit_price", 1, march_ts, "0.50", "1200.00", None),
        (1, "unit_volume", 1, march_ts, "7", "8", None),
        (2, "category", 1, may_ts, None, "null", may_ts),
        (2, "name", 1, may_ts, "7", "7 ", may_ts),
    ]
    assert get_file_mtimes(march_partition) == mtimes
    (stored_row,) = spark.read.parquet(march_partition).collect()
    assert "arrived_at" not in stored_row
    types = {
        field: type(change.old.toPython())
        for field, change in stored_row.changes.items()
    }
    assert types == {"unit_volume": int, "unit_price": Decimal}

    next_input_dir = warehouse(
        goods=goods, goods_updates=[updates[1], (3, 1, "2025-06-01", "delete")]
    )
    log_rows = collect_sorted(
        goods_change_log(spark, next_input_dir, output),
        "update_id",
        "old_value",
        "new_value",
    )
    assert log_rows[4:] == [
        (3, old_value, None) for old_value in ("1200.00", "7 ", "8", "null")
    ]


def test_replayed_log_matches_merged_catalogue(spark, awkward, output):
    goods_change_log(spark, awkward, output)
    goods_df = read_table(spark, awkward, GOODS)
    log_df = TableStore(spark, output).read(CHANGE_LOG)
    replayed_df = get_values_as_of(goods_df, log_df, timestamp_literal("2030-01-01"))
    merged_rows = [row[:5] for row in query(awkward, definition("merge_goods_updates"))]
    assert_same_rows(
        replayed_df.dropna(thresh=2),
        [row for row in merged_rows if row.count(None) < 4],
    )


def test_backdated_update_recomputes_later_changes(spark, warehouse, output):
    goods = [(1, "bolt", None, 7, 5)]
    rename_update = (2, 1, "2025-05-02", "set", "nut", None, None, 5)
    goods_change_log(
        spark, warehouse(goods=goods, goods_updates=[rename_update]), output
    )
    backdated_update = (1, 1, "2025-05-01", "set", None, None, None, 9)
    late_input_dir = warehouse(goods=goods, goods_updates=[backdated_update])
    changes_df = goods_change_log(spark, late_input_dir, output)
    assert collect_sorted(changes_df, "update_id", "old_value", "new_value") == [
        (1, "5.00", "9.00"),
        (2, "9.00", "5.00"),
        (2, "bolt", "nut"),
    ]
    log_df = TableStore(spark, output).read(CHANGE_LOG)
    replayed_df = get_values_as_of(
        read_table(spark, late_input_dir, GOODS),
        log_df,
        timestamp_literal("2030-01-01"),
    )
    assert collect_sorted(replayed_df) == [(1, "nut", None, 7, 5)]
