"""Maintain warehouse load and workload tables from streams of receipts and sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import sum_columns
from stockflow.functions.dates import to_day, month_start
from stockflow.operators.calendar import compute_running_totals
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.plans.load.state import (
    DELTA_COLUMNS,
    LEVEL_COLUMNS,
    STORE_STATE,
    compute_net_changes,
)
from stockflow.plans.load.workload import compute_daily_workload
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import DATE, LONG, Table, by_day, by_month, schema
from stockflow.sources.scratch import materialize
from stockflow.sources.store import (
    TableStore,
    Write,
    collect_partitions,
    replace_partitions,
)
from stockflow.streaming.movements import build_entry_stream, replay_movements
from stockflow.streaming.sink import start_store_sink

DAILY_WORKLOAD = Table(
    "daily_workload",
    schema(day=DATE, n_movements=LONG, units_in=LONG, units_out=LONG),
    by_month("day"),
)
# The live state is split into intraday running totals starting from 0 and daily opening levels,
# so a late movement rewrites only its own day plus one row for each later day.
INTRADAY_LOAD = Table(
    "load_within_days", STORE_STATE.extended(day=DATE).schema, by_day("ts")
)
DAILY_LOAD = Table(
    "load_by_day",
    schema(day=DATE, **dict.fromkeys(DELTA_COLUMNS + LEVEL_COLUMNS, LONG)),
    by_month("day"),
)


def build_live_state_writes(store: TableStore, changes: DataFrame) -> list[Write]:
    """Build the writes that merge materialized, possibly backdated net changes into live state."""
    dated_changes = changes.withColumn("day", to_day("ts"))
    if not (affected_days := collect_partitions(INTRADAY_LOAD, dated_changes)):
        return []
    intraday_deltas = (
        union_by_name(store.read(INTRADAY_LOAD, affected_days), dated_changes)
        .groupBy("day", "ts")
        .agg(*sum_columns(*DELTA_COLUMNS))
    )
    intraday_levels = Sequences.of(intraday_deltas, ["day"], ["ts"]).scan(
        units=running_sum("units_delta"), volume=running_sum("volume_delta")
    )

    deltas = {level: F.col(delta) for level, delta in zip(LEVEL_COLUMNS, DELTA_COLUMNS)}
    daily_deltas = (
        union_by_name(store.read(DAILY_LOAD), dated_changes)
        .groupBy("day")
        .agg(*sum_columns(*DELTA_COLUMNS))
    )
    closing_levels = compute_running_totals(
        daily_deltas.withColumns(deltas), LEVEL_COLUMNS
    )
    opening_levels = closing_levels.withColumns(
        {level: F.col(level) - deltas[level] for level in LEVEL_COLUMNS}
    )
    return [
        replace_partitions(INTRADAY_LOAD, intraday_levels.rows),
        replace_partitions(
            DAILY_LOAD,
            opening_levels.where(
                opening_levels.day >= month_start(F.lit(min(affected_days)))
            ),
        ),
    ]


def live_state(store: TableStore, since: date | None = None) -> DataFrame:
    """Return the stream's current ``STORE_STATE`` rows, pruning partitions before ``since``."""
    intraday_levels = store.scan(INTRADAY_LOAD).where(
        F.col("day") >= since if since else F.lit(True)
    )
    opening_levels = store.read(DAILY_LOAD).select(
        "day", F.struct(*LEVEL_COLUMNS).alias("opening")
    )
    levels = {level: F.col(level) + F.col("opening")[level] for level in LEVEL_COLUMNS}
    return (
        lookup_join(intraday_levels, opening_levels, "day")
        .withColumns(levels)
        .select(STORE_STATE.columns)
    )


def start_store_state(
    receipts: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the live state, recomputing levels after backdated movements.

    No watermark is used, because dropping one late movement would corrupt every later level.
    """

    def build_writes(entries: DataFrame) -> list[Write]:
        return build_live_state_writes(
            store,
            materialize(compute_net_changes(ledger.build_movements(entries, goods))),
        )

    stream = build_entry_stream(receipts, order_lines).select(
        "goods_id", "ts", "qty", "units_delta"
    )
    return start_store_sink(stream, store, STORE_STATE.name, build_writes, every)


def start_workload(
    receipts: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
    store: TableStore,
    every: str | None = None,
    grace_days: int = 3,
) -> StreamingQuery:
    """Maintain daily workload, dropping rows that arrive ``grace_days`` or more after the day ends.

    Lateness is determined per row from ``arrived_at``, so it does not depend on batch boundaries.
    Totals are kept only in the stored table, where closed months are never read or written again.
    """

    def aggregate_by_item(entries: DataFrame) -> DataFrame:
        return compute_daily_workload(entries, "goods_id")

    def build_writes(item_workload: DataFrame) -> list[Write]:
        increments = semi_join(item_workload, goods, "goods_id").drop("goods_id")
        stored_totals = store.read(
            DAILY_WORKLOAD, collect_partitions(DAILY_WORKLOAD, increments)
        )
        totals = (
            stored_totals.unionByName(increments)
            .groupBy("day")
            .agg(*sum_columns(*DAILY_WORKLOAD.columns[1:]))
        )
        return [replace_partitions(DAILY_WORKLOAD, totals)]

    is_on_time = F.datediff(to_day("arrived_at"), to_day("ts")) <= grace_days
    stream = build_entry_stream(
        receipts, order_lines, remember=f"{grace_days + 1} days"
    ).where(is_on_time)
    return start_store_sink(
        stream,
        store,
        DAILY_WORKLOAD.name,
        build_writes,
        every,
        condense=aggregate_by_item,
    )


def stream_store_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all receipts and sales, and return the resulting warehouse load time series."""
    store = replay_movements(
        spark, input_dir, output_dir, STORE_STATE.name, start_store_state
    )
    return live_state(store)


def stream_workload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream daily movement and unit totals, finalizing each day three days after it ends."""
    store = replay_movements(
        spark, input_dir, output_dir, DAILY_WORKLOAD.name, start_workload
    )
    return store.read(DAILY_WORKLOAD)
