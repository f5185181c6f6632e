"""Detection of invalid order messages that are not corrected within a day.

Two queries are chained. The first applies the booking validation to each micro-batch, where
adaptive query execution can split joins skewed by item or client, and publishes the results to the
second. The second tracks pending deadlines in Spark's state, with one timer per order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import epoch_micros
from stockflow.plans.orders.booking import check_orders
from stockflow.sources.files import Location
from stockflow.sources.replay import Replay, publish_to_feed, read_feed
from stockflow.sources.schemas import (
    GOODS,
    LONG,
    ORDER_MESSAGES,
    PERSONS,
    STRING,
    TIME,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import read_tables
from stockflow.streaming.deadlines import (
    DEADLINE_EVENTS,
    detect_timeouts,
    prune_resolved_events,
)
from stockflow.streaming.orders import explode_messages
from stockflow.streaming.sink import start_foreach_batch, start_store_sink

UNREPAIRED_ORDERS = Table(
    "unrepaired_orders",
    schema(message_id=LONG, order_id=LONG, client_id=LONG, reason=STRING, due_at=TIME),
)
REPAIR_TIMEOUT = timedelta(hours=24)


def build_repair_events(
    messages: DataFrame, persons: DataFrame, goods: DataFrame, timeout: timedelta
) -> DataFrame:
    """Convert messages to deadline events keyed by order.

    An invalid message opens a deadline and carries its alert as JSON in ``question``. A valid
    message has a null ``question`` and resolves the order's pending deadlines.
    """
    validated = check_orders(
        explode_messages(messages), persons, goods, attempt="message_id"
    )
    details = alias_columns(
        reason="reject_reason", due_at=(F.col("arrived_at") + timeout).cast(STRING)
    )
    alert_json = F.to_json(F.struct("message_id", "order_id", "client_id", *details))
    event_columns = alias_columns(
        key=F.col("order_id").cast(STRING),
        at=epoch_micros("arrived_at"),
        question=F.when(F.isnotnull("reject_reason"), alert_json),
    )
    return validated.select(*event_columns)


def _validation_feed_path(store: TableStore) -> Location:
    return store.root / f"_feeds/{UNREPAIRED_ORDERS.name}/verdicts"


def start_message_validation(
    messages: DataFrame,
    store: TableStore,
    persons: DataFrame,
    goods: DataFrame,
    every: str | None = None,
    timeout: timedelta = REPAIR_TIMEOUT,
) -> StreamingQuery:
    """Validate messages for ``start_repair_monitor``. They must come in ``arrived_at`` order."""

    def publish_events(batch: DataFrame, batch_id: int) -> None:
        events = materialize(build_repair_events(batch, persons, goods, timeout))
        publish_to_feed(
            prune_resolved_events(events, timeout),
            _validation_feed_path(store),
            str(batch_id),
        )

    return start_foreach_batch(messages, store, "message_checks", publish_events, every)


def start_repair_monitor(
    store: TableStore, every: str | None = None, timeout: timedelta = REPAIR_TIMEOUT
) -> StreamingQuery:
    """Log each invalid message whose deadline passes without a valid message for its order."""
    _validation_feed_path(store).make_folder()
    overdue = detect_timeouts(
        read_feed(store.spark, _validation_feed_path(store).path, DEADLINE_EVENTS),
        timeout,
    )
    alerts = overdue.select(
        *alias_columns(flag=F.from_json("question", UNREPAIRED_ORDERS.schema))
    ).select("flag.*")
    job_name = UNREPAIRED_ORDERS.name
    return start_store_sink(
        alerts, store, job_name, lambda batch: [append(UNREPAIRED_ORDERS, batch)], every
    )


def stream_unrepaired_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order queue and return the invalid messages not corrected within a day."""
    static_tables = read_tables(spark, input_dir, PERSONS, GOODS)
    store = TableStore(spark, output_dir)

    def validate_then_monitor(messages: DataFrame) -> StreamingQuery:
        start_message_validation(messages, store, *static_tables).awaitTermination()
        return start_repair_monitor(store)

    replay = Replay(
        store, UNREPAIRED_ORDERS.name, input_dir, [ORDER_MESSAGES], "arrived_at"
    )
    replay.run(validate_then_monitor, has_deadlines=True)
    return store.read(UNREPAIRED_ORDERS)
