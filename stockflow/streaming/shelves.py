"""Detection of shelves that were counted as empty and not refilled by a receipt in time.

This is a watermarked stream-stream outer join. A stock count is buffered in Spark's state until its
deadline, the latest time at which a matching receipt may arrive, and is emitted unmatched once the
receipts' arrival time passes that deadline. A receipt is represented by the interval of deadlines
it would meet, and is evicted once no buffered or future count can fall within that interval.
"""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.functions.dates import epoch_micros, duration_to_micros
from stockflow.plans.stock.ledger import is_complete
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import LONG, RECEIPTS, STOCK_COUNTS, TIME, Table, schema
from stockflow.sources.store import TableStore, append
from stockflow.streaming.clock import (
    TIME_SCALE,
    with_watermark_from,
    to_scaled_event_time,
)
from stockflow.streaming.sink import start_store_sink

UNFILLED_SHELVES = Table(
    "unfilled_shelves", schema(count_id=LONG, goods_id=LONG, ts=TIME, due_at=TIME)
)


def build_refill_intervals(
    receipts: DataFrame, refill_window: timedelta, grace_period: timedelta
) -> DataFrame:
    """Return the deadline intervals ``[opens, closes)`` each item's receipts meet, in microseconds.

    Overlapping intervals are merged within each Arrow batch, staying shorter than twice
    ``refill_window``, so that a count for a hot item joins a few intervals rather than all its
    receipts. Each Arrow batch also emits an empty interval at its latest arrival time, so that the
    watermark advances even if no receipt is usable.
    """
    window_micros = duration_to_micros(refill_window)

    def merge_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            intervals = pdf[pdf["opens"] < pdf["closes"]].sort_values(
                ["goods_id", "opens"]
            )
            bucket_keys = [intervals["goods_id"], intervals["opens"] // window_micros]
            max_end = intervals["closes"].groupby(bucket_keys).cummax()
            prev_max_end = max_end.groupby(bucket_keys).shift(fill_value=-(2**62))
            overlap_groups = intervals.groupby(
                (intervals["opens"] > prev_max_end).cumsum().to_numpy()
            )
            yield overlap_groups.agg(
                {"goods_id": "first", "opens": "min", "closes": "max"}
            )
            latest_arrival = pdf["arrived"].nlargest(1)
            yield pd.DataFrame(
                {
                    "goods_id": latest_arrival,
                    "opens": latest_arrival,
                    "closes": latest_arrival,
                }
            )

    arrived = epoch_micros("arrived_at")
    earliest_deadline = epoch_micros("ts") + duration_to_micros(grace_period)
    interval_columns = alias_columns(
        goods_id=coalesce_zero("goods_id"),
        opens=F.greatest(earliest_deadline, arrived),
        closes=F.when(is_complete(), earliest_deadline + window_micros).otherwise(
            arrived
        ),
        arrived=arrived,
    )
    return receipts.select(*interval_columns).mapInPandas(
        merge_intervals, "goods_id long, opens long, closes long"
    )


def find_unfilled_counts(
    counts: DataFrame,
    receipts: DataFrame,
    refill_window: timedelta,
    grace_period: timedelta,
    num_salts: int,
) -> DataFrame:
    """Return a stream of the zero-stock counts not followed by a receipt within ``refill_window``.

    A receipt may arrive up to ``grace_period`` after the window ends. The join is salted: an item's
    counts are spread over ``num_salts`` buckets, and its intervals are replicated to each of them.
    """
    deadline = epoch_micros("ts") + duration_to_micros(refill_window + grace_period)
    count_columns = alias_columns(
        due_at=F.col("ts") + refill_window,
        deadline=deadline,
        clock=to_scaled_event_time(deadline),
        lane=F.pmod(F.hash("count_id"), F.lit(num_salts)),
    )
    empty_counts = counts.where(F.col("units") == 0).dropna(subset=["goods_id", "ts"])
    empty_counts = empty_counts.select("count_id", "goods_id", "ts", *count_columns)

    # Add a microsecond so that an interval exactly at the watermark is not dropped as late.
    refill_columns = alias_columns(
        refilled="goods_id",
        refill_clock=to_scaled_event_time("opens") + timedelta(microseconds=1),
        refill_lane=F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))),
    )
    refills = build_refill_intervals(receipts, refill_window, grace_period).select(
        "opens", "closes", *refill_columns
    )
    refills = refills.withWatermark("refill_clock", "0 seconds")
    join_conditions = [
        F.col("goods_id") == F.col("refilled"),
        F.col("lane") == F.col("refill_lane"),
        F.col("opens") <= F.col("deadline"),
        F.col("deadline") < F.col("closes"),
        # Implied by the two conditions above, but Spark needs these bounds to evict join state.
        F.col("refill_clock")
        < F.col("clock") + timedelta(microseconds=TIME_SCALE // 2),
        F.col("refill_clock") > F.col("clock") - 2 * refill_window * TIME_SCALE,
    ]
    joined = with_watermark_from(
        empty_counts, receipts, epoch_micros("arrived_at")
    ).join(refills, join_conditions, "left_outer")
    return joined.where(F.isnull("refilled")).select(UNFILLED_SHELVES.columns)


def start_unfilled_shelves(
    counts: DataFrame,
    receipts: DataFrame,
    store: TableStore,
    every: str | None = None,
    refill_window: timedelta = timedelta(days=7),
    grace_period: timedelta = timedelta(hours=72),
    num_salts: int = 4,
) -> StreamingQuery:
    """Log each zero-stock count that is not refilled, exactly once and without retractions.

    Receipts must come in ``arrived_at`` order, and a count must arrive before the receipts reach
    its deadline. ``refill_window``, ``grace_period`` and ``num_salts`` must stay the same across
    restarts.
    """
    unfilled = find_unfilled_counts(
        counts, receipts, refill_window, grace_period, num_salts
    )
    job_name = UNFILLED_SHELVES.name
    return start_store_sink(
        unfilled,
        store,
        job_name,
        lambda batch: [append(UNFILLED_SHELVES, batch)],
        every,
    )


def stream_unfilled_shelves(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream counts and receipts, and return the empty shelves not refilled within a week."""
    store = TableStore(spark, output_dir)
    replay = Replay(
        store,
        UNFILLED_SHELVES.name,
        input_dir,
        [STOCK_COUNTS, RECEIPTS],
        ["ts", "arrived_at"],
    )
    replay.run(
        lambda *streams: start_unfilled_shelves(*streams, store), has_deadlines=True
    )
    return store.read(UNFILLED_SHELVES)
