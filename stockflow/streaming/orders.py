"""Continuous order booking from a queue in which each message is a complete order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.amounts import MONEY_TYPE
from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import semi_join, lookup_join, join_with_match_flag
from stockflow.plans.orders import booking
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import (
    GOODS,
    LONG,
    ORDER_LINES,
    ORDER_MESSAGES,
    PERSONS,
    STRING,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, Write, append
from stockflow.sources.tables import read_tables
from stockflow.streaming.known_keys import KnownKeys

JOB = "order_intake"

MESSAGE_LOG = Table(
    "message_log",
    schema(
        message_id=LONG,
        order_id=LONG,
        status=STRING,
        n_lines=LONG,
        units=LONG,
        total=MONEY_TYPE,
    ),
)


def explode_messages(messages: DataFrame) -> DataFrame:
    """Return one request row per line; a message without lines yields one row with a null item."""
    return messages.select("*", F.inline_outer("lines")).drop("lines")


def validate_messages(
    messages: DataFrame, persons: DataFrame, goods: DataFrame, booked_ids: DataFrame
) -> DataFrame:
    """Assign each message a ``status``: ``repeat``, a rejection reason, or ``booked``.

    The first valid message for an order books it, and every later one is marked as a repeat.
    """
    validated = materialize(
        booking.check_orders(
            explode_messages(messages), persons, goods, attempt="message_id"
        )
    )
    first_valid = (
        validated.where(F.isnull("reject_reason"))
        .groupBy("order_id")
        .agg(*alias_columns(first_acceptable=F.min("message_id")))
    )
    is_repeat = F.col("booked_before") | (
        F.col("message_id") > F.col("first_acceptable")
    )
    status = F.coalesce(F.when(is_repeat, "repeat"), "reject_reason", F.lit("booked"))
    flagged = join_with_match_flag(
        lookup_join(validated, first_valid, "order_id"),
        booked_ids,
        "order_id",
        "booked_before",
    )
    return flagged.withColumn("status", status).drop("reject_reason")


def start_order_intake(
    messages: DataFrame,
    store: TableStore,
    persons: DataFrame,
    goods: DataFrame,
    order_lines: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Book each order at most once, quarantine rejected messages, and log every message's status.

    The ids in ``order_lines`` and in the stored orders are loaded into Spark's state once, so a
    micro-batch does not have to scan the history.
    """

    def build_writes(batch: DataFrame, booked_ids: DataFrame) -> list[Write]:
        validated = materialize(
            validate_messages(batch, persons, goods, booked_ids.toDF("order_id"))
        )
        accepted = validated.where(F.col("status") == "booked")
        requests = explode_messages(semi_join(batch, accepted, "message_id"))
        lines = booking.build_booking_lines(requests, accepted, goods)
        totals = lines.groupBy("order_id").agg(*booking.order_total_aggregates())
        message_log = lookup_join(
            validated,
            totals.withColumn("status", F.lit("booked")),
            ["order_id", "status"],
        )
        reject_reasons = validated.where(
            ~F.col("status").isin("booked", "repeat")
        ).select("message_id", *alias_columns(reject_reason="status"))
        return [
            *booking.build_booking_writes(lines, goods),
            append(ORDER_MESSAGES.quarantine, batch.join(reject_reasons, "message_id")),
            append(MESSAGE_LOG, message_log),
        ]

    known_order_ids = KnownKeys(
        store, JOB, F.col("order_id"), [ORDER_LINES], [order_lines]
    )
    return known_order_ids.start(messages, build_writes, every)


def stream_create_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order queue into booked orders and return the status of each message."""
    static_tables = read_tables(spark, input_dir, PERSONS, GOODS, ORDER_LINES)
    store = TableStore(spark, output_dir)
    replay = Replay(store, JOB, input_dir, [ORDER_MESSAGES], "message_id")
    replay.run(lambda messages: start_order_intake(messages, store, *static_tables))
    return store.read(MESSAGE_LOG)
