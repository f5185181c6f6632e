"""Match receipts to the sales just after them to find goods that could ship without being shelved.

A stream-stream join would pair every receipt of a hot item with each of its order lines, and would
have to drop late rows to bound its state. Instead, both sides are stored. Each micro-batch uses
running totals to recompute only the receipts it could affect, and writes those that changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import to_day, days_in_range
from stockflow.operators.joins import semi_join
from stockflow.operators.ranking import make_max_per_key_reducer
from stockflow.operators.sequences import (
    Sequences,
    next_non_null,
    running_count,
    running_sum,
)
from stockflow.plans.stock import ledger
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import (
    DATE,
    LONG,
    ORDER_LINES,
    RECEIPTS,
    TIME,
    Table,
    by_day,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, Write, append, collect_partitions
from stockflow.streaming.movements import build_entry_stream
from stockflow.streaming.sink import start_store_sink

# Receipts and sales; sales have a null ``receipt_id``.
_EVENT_SCHEMA = schema(
    day=DATE, goods_id=LONG, ts=TIME, receipt_id=LONG, qty=LONG, n_rows=LONG
)
_MATCH_SCHEMA = schema(
    receipt_id=LONG,
    goods_id=LONG,
    n_lines=LONG,
    units_ordered=LONG,
    first_sold_at=TIME,
    direct_units=LONG,
)
DOCK_EVENTS = Table("dock_events", _EVENT_SCHEMA, by_day("day"))
DOCK_MATCHES = Table(
    "cross_dock_matches",
    _MATCH_SCHEMA,
    fold=make_max_per_key_reducer("receipt_id", "n_lines"),
)


def dock_events(entries: DataFrame) -> DataFrame:
    """Return one event per receipt and one per item and sale time, with ``n_rows`` and ``day``."""
    receipt_id = F.when(~ledger.is_sale(), F.col("ref_id")).alias("receipt_id")
    grouped = entries.groupBy("goods_id", "ts", receipt_id)
    events = grouped.agg(*sum_columns("qty"), *alias_columns(n_rows=F.count("*")))
    return events.withColumn("day", to_day("ts"))


def match_receipts(events: DataFrame, within: timedelta) -> DataFrame:
    """Return sales totals for each receipt whose item sold between ``ts`` and ``ts + within``.

    Each receipt emits a boundary marker before and after those sales. The difference between the
    running totals at the two boundaries is the total for the interval. A receipt is returned only
    if it or one of its matching sales is flagged ``is_new``.

    Running totals are partitioned by item and day, because a key too large for one task costs an
    extra pass over the events. An interval that crosses midnight emits both markers on each day.
    """

    def make_marker(timestamp: Column, side: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(side).alias("side"))

    ts, is_sale = F.col("ts"), F.isnull("receipt_id")
    markers = F.when(is_sale, F.array(make_marker(ts, 0))).otherwise(
        F.array(make_marker(ts, -1), make_marker(ts + within, 1))
    )
    days = F.when(is_sale, F.array(to_day(ts))).otherwise(
        days_in_range(ts, ts + within)
    )
    timeline = events.withColumn("day", F.explode(days)).select("*", F.inline(markers))
    running_totals = Sequences.of(
        timeline, ["goods_id", "day"], ["at", "side", "receipt_id"]
    ).scan(
        lines_so_far=running_sum(F.when(is_sale, F.col("n_rows"))),
        units_so_far=running_sum(F.when(is_sale, F.col("qty"))),
        news_so_far=running_count(is_sale & F.col("is_new")),
        next_sale=next_non_null(F.when(is_sale, ts)),
    )
    interval_aggs = alias_columns(
        n_lines=F.sum(F.col("side") * F.col("lines_so_far")),
        units_ordered=F.sum(F.col("side") * F.col("units_so_far")),
        n_new=F.sum(F.col("side") * F.col("news_so_far")),
        first_sold_at=F.min("next_sale"),
    )
    return (
        running_totals.rows.where(~is_sale)
        .groupBy("receipt_id", "goods_id", "qty", "is_new")
        .agg(*interval_aggs)
        .where((F.col("n_lines") > 0) & (F.col("is_new") | (F.col("n_new") > 0)))
        .withColumn("direct_units", F.least("units_ordered", "qty"))
        .select(_MATCH_SCHEMA.names)
    )


def get_nearby_events(
    store: TableStore, new_events: DataFrame, within: timedelta
) -> DataFrame:
    """Return the new events plus stored events for the same items on days up to ``within`` away.

    This range covers every receipt that a new event can affect, and all sales matching it.
    ``new_events`` should be materialized; the result then is too, without copying them again.
    """
    events = new_events.withColumn("is_new", F.lit(True))
    if not (stored_days := store.partitions(DOCK_EVENTS)):
        return events
    days = F.explode(days_in_range(F.col("ts") - within, F.col("ts") + within))
    lookup_keys = new_events.select("goods_id", days.alias("day")).where(
        F.col("day").isin(stored_days)
    )
    lookup_keys = materialize(lookup_keys.distinct())
    stored_events = store.read(
        DOCK_EVENTS, collect_partitions(DOCK_EVENTS, lookup_keys)
    )
    stored_events = materialize(
        semi_join(stored_events, lookup_keys, ["goods_id", "day"])
    )
    return events.unionByName(stored_events.withColumn("is_new", F.lit(False)))


def start_cross_dock(
    receipts: DataFrame,
    order_lines: DataFrame,
    store: TableStore,
    every: str | None = None,
    within: timedelta = timedelta(hours=4),
) -> StreamingQuery:
    """Keep each receipt's match totals up to date, regardless of arrival order or lateness."""

    def build_writes(events: DataFrame) -> list[Write]:
        updated_matches = match_receipts(
            get_nearby_events(store, events, within), within
        )
        return [append(DOCK_EVENTS, events), append(DOCK_MATCHES, updated_matches)]

    stream = build_entry_stream(receipts, order_lines)
    job = DOCK_MATCHES.name
    return start_store_sink(
        stream, store, job, build_writes, every, condense=dock_events
    )


def stream_cross_dock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream receipts and sales, and return the receipts whose item sold within four hours."""
    store = TableStore(spark, output_dir)
    replay = Replay(
        store, DOCK_MATCHES.name, input_dir, [RECEIPTS, ORDER_LINES], "arrived_at"
    )
    replay.run(
        lambda receipts, order_lines: start_cross_dock(receipts, order_lines, store)
    )
    return store.read(DOCK_MATCHES)
