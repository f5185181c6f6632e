"""Live stock levels per item, and alerts when an item is oversold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    coalesce_zero,
    sum_columns,
)
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.ranking import make_max_per_key_reducer
from stockflow.operators.sequences import (
    Sequences,
    next_non_null,
    previous_non_null,
    running_sum,
)
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import LONG, STRING, TIME, Table, schema
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, Write, append
from stockflow.streaming.movements import build_entry_stream, replay_movements
from stockflow.streaming.sink import start_store_sink

_LEVEL_SCHEMA = schema(
    goods_id=LONG,
    units=LONG,
    volume=LONG,
    n_movements=LONG,
    last_received_at=TIME,
    last_sold_at=TIME,
)
STOCK_LEVELS = Table(
    "stock_levels",
    _LEVEL_SCHEMA,
    fold=make_max_per_key_reducer("goods_id", "n_movements"),
)
ALERTS = Table(
    "stockout_alerts", schema(goods_id=LONG, arrived_at=TIME, alert=STRING, units=LONG)
)
ALERT_STATUS = Table(
    "stockout_status",
    schema(goods_id=LONG, units=LONG, alert=STRING, version=LONG),
    fold=make_max_per_key_reducer("goods_id", "version"),
)


def start_stock_levels(
    receipts: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate movements per item in Spark's state, and upsert the items each batch changed."""

    def build_writes(updated_totals: DataFrame) -> list[Write]:
        levels = updated_totals.join(goods, "goods_id").withColumn(
            "volume", ledger.volume_of("units")
        )
        return [append(STOCK_LEVELS, levels)]

    aggregates = alias_columns(
        units=F.sum("units_delta"),
        n_movements=F.count("*"),
        last_received_at=F.max(F.when(~ledger.is_sale(), F.col("ts"))),
        last_sold_at=F.max(F.when(ledger.is_sale(), F.col("ts"))),
    )
    stream = (
        build_entry_stream(receipts, order_lines).groupBy("goods_id").agg(*aggregates)
    )
    return start_store_sink(
        stream, store, STOCK_LEVELS.name, build_writes, every, "update"
    )


def net_arrivals(entries: DataFrame) -> DataFrame:
    """Return the net stock change per item and ``arrived_at``."""
    return entries.groupBy("goods_id", "arrived_at").agg(*sum_columns("units_delta"))


def compute_alert_transitions(
    arrivals: DataFrame, status: DataFrame, recovered_units: int
) -> DataFrame:
    """Return each item's ``units`` and ``alert`` at every alert transition and at its last arrival.

    The alert is raised below 0 units and cleared at ``recovered_units`` or more. In between, the
    previous state holds (hysteresis). This is computed as a window function, so a hot item does
    not have to be processed in a single task.
    """
    initial_state = status.select(
        "goods_id", *alias_columns(opening_units="units", opening_alert="alert")
    )
    signal = first_matching_label(
        raised=F.col("units") < 0, cleared=F.col("units") >= recovered_units
    )
    return (
        Sequences.of(
            lookup_join(arrivals, initial_state, "goods_id"),
            ["goods_id"],
            ["arrived_at"],
        )
        .scan(
            moved=running_sum("units_delta"), next_arrival=next_non_null("arrived_at")
        )
        .with_columns(units=coalesce_zero("opening_units") + F.col("moved"))
        .scan(last_signal=previous_non_null(signal))
        .with_columns(
            alert_before=F.coalesce("last_signal", "opening_alert", F.lit("cleared"))
        )
        .with_columns(
            alert=F.coalesce(signal, "alert_before"),
            flips=signal != F.col("alert_before"),
            is_last=F.isnull("next_arrival"),
        )
        .where(F.col("flips") | F.col("is_last"))
        .rows.select(*ALERTS.columns, "flips", "is_last")
    )


def start_stockout_alerts(
    receipts: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
    store: TableStore,
    every: str | None = None,
    recovered_units: int = 10,
) -> StreamingQuery:
    """Log alert transitions, in the same commit as the resulting stock levels and alert states.

    Both feeds must come in ``arrived_at`` order, with rows of equal arrival time in the same batch.
    This is also why receipt ids only need to stay in the deduplication state for a day.
    """

    def build_writes(arrivals: DataFrame) -> list[Write]:
        goods_ids = arrivals.select("goods_id").distinct()
        status = semi_join(store.read(ALERT_STATUS), goods_ids, "goods_id")
        all_transitions = compute_alert_transitions(arrivals, status, recovered_units)
        transitions = materialize(semi_join(all_transitions, goods, "goods_id"))
        latest_status = transitions.where("is_last").withColumn(
            "version", F.lit(len(store.batches()))
        )
        return [
            append(ALERTS, transitions.where("flips")),
            append(ALERT_STATUS, latest_status),
        ]

    stream = build_entry_stream(receipts, order_lines, remember="1 day")
    return start_store_sink(
        stream, store, ALERTS.name, build_writes, every, condense=net_arrivals
    )


def stream_stock_levels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all receipts and sales into a live table of current stock, and return it."""
    store = replay_movements(
        spark, input_dir, output_dir, STOCK_LEVELS.name, start_stock_levels
    )
    return store.read(STOCK_LEVELS)


def stream_stockout_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an item is oversold, clear it once it has recovered; return the log."""
    store = replay_movements(
        spark, input_dir, output_dir, ALERTS.name, start_stockout_alerts
    )
    return store.read(ALERTS)
