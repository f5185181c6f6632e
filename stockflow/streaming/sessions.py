"""Sessionization of each client's orders, so that orders placed close together ship as one.

Spark's built-in session windows need a watermark, which would drop late rows, and they process all
of a client's rows in one task. Here the stored sessions serve as the state instead: each micro-batch
is merged with its clients' sessions on the days it could affect, and only the changes are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.amounts import MONEY_TYPE, line_amount, money_sum
from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import to_day, days_in_range
from stockflow.operators.episodes import merge_spans
from stockflow.operators.joins import semi_join
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import (
    DATE,
    LONG,
    ORDER_LINES,
    TIME,
    Table,
    by_day,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, Write, append, collect_partitions
from stockflow.streaming.sink import start_store_sink

_SESSION_FIELDS = dict(
    client_id=LONG,
    started_at=TIME,
    last_at=TIME,
    n_lines=LONG,
    units=LONG,
    amount=MONEY_TYPE,
)


def _collapse_signed_rows(signed: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    return (
        signed.groupBy(signed.drop("sign").columns)
        .agg(*sum_columns("sign"))
        .where(F.col("sign") != 0)
    )


# A session is stored in every day partition it spans. A row with sign -1 retracts it.
SESSIONS = Table(
    "order_sessions",
    schema(day=DATE, **_SESSION_FIELDS, sign=LONG),
    by_day("day"),
    _collapse_signed_rows,
)


def ordering_moments(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines into one zero-length session per client and timestamp."""
    return order_lines.groupBy(
        "client_id", *alias_columns(started_at="ts", last_at="ts")
    ).agg(
        *alias_columns(
            n_lines=F.count("*"), units=F.sum("qty"), amount=money_sum(line_amount())
        )
    )


def stored_sessions(store: TableStore) -> DataFrame:
    """Return the current sessions, excluding those that were merged into another."""
    return (
        store.read(SESSIONS)
        .where(F.col("day") == to_day("started_at"))
        .select(*_SESSION_FIELDS)
    )


def build_session_write(
    store: TableStore, new_sessions: DataFrame, gap: timedelta
) -> Write:
    """Build the write that merges new sessions into the stored ones."""
    days = F.explode(days_in_range(F.col("started_at") - gap, F.col("last_at") + gap))
    affected_days = new_sessions.select("client_id", days.alias("day"))
    stored = store.read(SESSIONS, collect_partitions(SESSIONS, affected_days))
    candidates = semi_join(stored, affected_days.distinct(), ["client_id", "day"])
    candidates = materialize(candidates.select(*_SESSION_FIELDS).distinct())
    aggregates = sum_columns("n_lines", "units", "amount")
    merged = merge_spans(
        new_sessions.unionByName(candidates), ["client_id"], gap, *aggregates
    )
    signed = merged.withColumn("sign", F.lit(1)).unionByName(
        candidates.withColumn("sign", F.lit(-1))
    )
    session_days = F.explode(days_in_range("started_at", "last_at"))
    return append(
        SESSIONS, _collapse_signed_rows(signed).withColumn("day", session_days)
    )


def start_order_sessions(
    order_lines: DataFrame,
    store: TableStore,
    every: str | None = None,
    gap: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Update the stored sessions incrementally. A late row may merge two sessions into one."""

    def build_writes(new_sessions: DataFrame) -> list[Write]:
        return [build_session_write(store, new_sessions, gap)]

    return start_store_sink(
        order_lines,
        store,
        SESSIONS.name,
        build_writes,
        every,
        condense=ordering_moments,
    )


def stream_order_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order lines and return each client's sessions, with gaps of at most two hours."""
    store = TableStore(spark, output_dir)
    replay = Replay(store, SESSIONS.name, input_dir, [ORDER_LINES], "arrived_at")
    replay.run(lambda order_lines: start_order_sessions(order_lines, store))
    return stored_sessions(store)
