"""Receipts and sales as one stream of ledger entries, shared by the stock and load streams."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import GOODS, ORDER_LINES, RECEIPTS
from stockflow.sources.store import TableStore
from stockflow.sources.tables import read_table


def _deduplicate_within_batches(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts by ``receipt_id`` within each Arrow batch.

    Unlike a batch query, a stream drops duplicates only after the shuffle. Without this step, a
    receipt that a faulty producer keeps resending would overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["receipt_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return receipts.mapInArrow(deduplicate, receipts.schema)


def build_entry_stream(
    receipts: DataFrame, order_lines: DataFrame, remember: str | None = None
) -> DataFrame:
    """Union the complete entries of both streams, deduplicating receipts across micro-batches.

    By default, Spark's state store retains receipt ids indefinitely, so no row is dropped as late.
    For feeds ordered by ``arrived_at``, ``remember`` (such as ``"3 days"``) sets a watermark delay
    that evicts older ids; this is safe because a duplicate has its original's arrival time. The
    watermark never uses ``ts``, as one row dated far in the future would make all others late.

    The catalogue join runs per micro-batch rather than here, so that adaptive query execution can
    still split it when an item is skewed.
    """
    receipts = _deduplicate_within_batches(receipts.where(ledger.is_complete()))
    if remember:
        with_event_time = receipts.withColumn(
            "clock", F.col("arrived_at").cast("timestamp")
        )
        deduplicated = with_event_time.withWatermark("clock", remember).dropDuplicates(
            ["receipt_id", "clock"]
        )
    else:
        deduplicated = receipts.dropDuplicates(["receipt_id"])
    sales = ledger.to_sale_entries(order_lines.where(ledger.is_complete()))
    return union_by_name(ledger.to_receipt_entries(deduplicated), sales)


def replay_movements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    job_name: str,
    start_query: Callable[
        [DataFrame, DataFrame, DataFrame, TableStore], StreamingQuery
    ],
) -> TableStore:
    """Replay receipts and order lines in arrival order into a job that also takes the goods table."""
    goods = read_table(spark, input_dir, GOODS)
    store = TableStore(spark, output_dir)
    replay = Replay(store, job_name, input_dir, [RECEIPTS, ORDER_LINES], "arrived_at")
    replay.run(
        lambda receipts, order_lines: start_query(receipts, order_lines, goods, store)
    )
    return store
