"""Year-end close: archive a year's ledger movements and roll them up into opening balances."""

from dataclasses import replace as changed

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.functions.dates import to_day
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import LONG, Table, schema
from stockflow.sources.store import TableStore, append, replace, replace_partitions
from stockflow.sources.tables import get_batch_name, read_tables

OPEN_LEDGER = changed(ledger.MOVEMENTS, name="open_movements")
ARCHIVE = changed(ledger.MOVEMENTS, name="archived_movements")
OPENING_BALANCES = Table("opening_balances", schema(goods_id=LONG, opening_units=LONG))


def close_ledger(store: TableStore, batch: str, year: int) -> None:
    """Atomically archive the open ledger's partitions through ``year`` and carry balances forward.

    Only those partitions and the balances are read, so closing again for late-arriving rows is
    cheap. If there are none, no table changes.
    """
    months = [
        month for month in store.partitions(OPEN_LEDGER) if month < f"{year + 1:04d}"
    ]
    if not months:
        store.commit(batch)
        return
    closed_movements = store.read(OPEN_LEDGER, months)
    carried_forward = closed_movements.select(
        "goods_id", *alias_columns(opening_units="units_delta")
    )
    balances = union_by_name(store.read(OPENING_BALANCES), carried_forward).groupBy(
        "goods_id"
    )
    store.commit(
        batch,
        append(ARCHIVE, closed_movements),
        replace_partitions(OPEN_LEDGER, closed_movements.limit(0), emptied=months),
        replace(OPENING_BALANCES, balances.agg(*sum_columns("opening_units"))),
    )


def close_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    grace_days: int = 7,
) -> DataFrame:
    """Close a ledger year, ingest late-arriving rows, close it again and return a per-item summary.

    The first close includes the rows that arrived up to ``grace_days`` after year end.
    """
    receipts, order_lines, goods = read_tables(spark, input_dir, *ledger.LEDGER_SOURCES)
    movements = ledger.build_movements(ledger.entries(receipts, order_lines), goods)
    is_on_time = to_day("arrived_at") < F.date_add(
        F.lit(f"{year + 1:04d}-01-01"), grace_days
    )
    store = TableStore(spark, output_dir)
    batch_name = get_batch_name(
        spark, f"close[{year},{grace_days}]", input_dir, *ledger.LEDGER_SOURCES
    )
    run_name = store.rebuild_name(OPEN_LEDGER, batch_name)
    store.commit(
        f"{run_name}/open",
        replace(OPEN_LEDGER, movements.where(is_on_time)),
        replace(
            ledger.REJECTED_MOVEMENTS,
            ledger.get_rejected_entries(receipts, order_lines, goods),
        ),
        *[
            replace(table, store.read(table).limit(0))
            for table in (ARCHIVE, OPENING_BALANCES)
        ],
    )
    close_ledger(store, f"{run_name}/close", year)
    store.commit(f"{run_name}/late", append(OPEN_LEDGER, movements.where(~is_on_time)))
    close_ledger(store, f"{run_name}/reclose", year)

    def select_metrics(df: DataFrame, **metrics: Column | str) -> DataFrame:
        return df.select("goods_id", *alias_columns(**metrics))

    metric_rows = union_by_name(
        select_metrics(
            store.read(OPENING_BALANCES),
            opening_units="opening_units",
            units="opening_units",
        ),
        select_metrics(
            store.written_by(ARCHIVE, f"{run_name}/reclose"), late_units="units_delta"
        ),
        select_metrics(store.read(ARCHIVE), n_archived=F.lit(1)),
        select_metrics(store.read(OPEN_LEDGER), n_live=F.lit(1), units="units_delta"),
    )
    metric_names = "opening_units", "late_units", "n_archived", "n_live", "units"
    return metric_rows.groupBy("goods_id").agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in metric_names]
    )
