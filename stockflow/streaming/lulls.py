"""Detect hours with unusually few delivery lines in the dock feed.

Two windowed aggregations are chained in append mode: lines are counted per hour, and the closed
hours are summed over a one-day sliding window. Spark's state therefore holds about a day of hourly
counts. Empty windows are never emitted, so the sink fills in the missing hours. It also looks up
the previous week's counts from the hours it has already stored.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns, sum_where
from stockflow.functions.dates import EPOCH, epoch_micros, timestamp_literal
from stockflow.operators.unions import union_by_name
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import (
    BOOLEAN,
    DELIVERY_LINES,
    LONG,
    TIME,
    Table,
    by_month,
    schema,
)
from stockflow.sources.store import (
    TableStore,
    Write,
    append,
    collect_partitions,
    replace,
)
from stockflow.streaming.sink import start_store_sink

DOCK_HOURS = Table(
    "dock_hours",
    schema(
        hour_start=TIME,
        n_lines=LONG,
        day_before_lines=LONG,
        week_ago_lines=LONG,
        lull=BOOLEAN,
    ),
    by_month("hour_start"),
)
# The hour of the latest arrival. In this module, ``hour`` is the number of hours since the epoch.
OPEN_HOUR = Table("open_dock_hour", schema(hour=LONG))


def _epoch_hour(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3600)


def count_closed_windows(arrivals: DataFrame) -> DataFrame:
    """Emit each closed ``hour`` once with its own and prior-24-hour line counts, unless both are 0."""
    watermarked = arrivals.withWatermark("clock", "0 seconds")
    hourly = watermarked.groupBy(F.window("clock", "1 hour").alias("slot")).count()
    sliding_window = F.window("slot", "25 hours", "1 hour")
    windowed = hourly.select(
        "count", *alias_columns(span=sliding_window, of_hour=_epoch_hour("slot.start"))
    )
    last_hour = _epoch_hour("span.end") - 1
    is_last_hour = F.col("of_hour") == last_hour
    line_counts = alias_columns(
        n_lines=sum_where(is_last_hour, "count"),
        day_before_lines=sum_where(~is_last_hour, "count"),
    )
    return (
        windowed.groupBy("span")
        .agg(*line_counts)
        .withColumn("hour", last_hour)
        .drop("span")
    )


def flag_lull_hours(
    store: TableStore, windows: DataFrame, hours: range, factor: int
) -> DataFrame:
    """Build ``DOCK_HOURS`` rows for ``hours`` following the stored ones, including empty hours."""
    hour_start = timestamp_literal(EPOCH) + F.make_dt_interval(
        hours=F.col("hour").cast("int")
    )
    calendar = store.spark.range(hours.start, hours.stop).toDF("hour")
    calendar = calendar.select(
        "*",
        *alias_columns(hour_start=hour_start, week_ago=hour_start - timedelta(weeks=1))
    )
    hourly_counts = calendar.join(windows, "hour", "left")

    months = collect_partitions(
        DOCK_HOURS, calendar.select(*alias_columns(hour_start="week_ago"))
    )
    history = union_by_name(
        store.read(DOCK_HOURS, months), windows.withColumn("hour_start", hour_start)
    )
    history = history.select(
        *alias_columns(week_ago="hour_start", week_ago_lines="n_lines")
    )
    scaled_count = F.col("n_lines") * factor
    is_lull = (scaled_count * 24 < F.col("day_before_lines")) & (
        scaled_count < F.col("week_ago_lines")
    )
    return (
        hourly_counts.join(history, "week_ago", "left")
        .fillna(0)
        .withColumn("lull", is_lull)
    )


def start_delivery_lulls(
    lines: DataFrame, store: TableStore, every: str | None = None, factor: int = 4
) -> StreamingQuery:
    """Write each hour once, as soon as a line from a later hour has arrived.

    An hour is a lull if both the mean of the previous 24 hours and the count for the same hour a
    week earlier exceed ``factor`` times its line count. Lines must arrive in ``arrived_at`` order.
    """

    def build_writes(batch_df: DataFrame) -> list[Write]:
        is_window = F.isnotnull("n_lines")
        # Spark closes windows using the watermark from earlier batches, i.e. the stored open hour.
        combined = union_by_name(
            batch_df, store.read(OPEN_HOUR).withColumn("was_open", F.col("hour"))
        )
        bounds = (
            F.min(F.when(is_window, F.col("hour"))),
            F.max("was_open"),
            F.max("hour"),
        )
        first_closed_hour, previous_open_hour, current_open_hour = combined.agg(
            *bounds
        ).first()
        writes = []
        if first_closed_hour is not None:
            hours = range(first_closed_hour, previous_open_hour)
            windows = batch_df.where(is_window)
            writes.append(
                append(DOCK_HOURS, flag_lull_hours(store, windows, hours, factor))
            )
        if current_open_hour != previous_open_hour:
            writes.append(
                replace(OPEN_HOUR, batch_df.agg(*alias_columns(hour=F.max("hour"))))
            )
        return writes

    arrivals = lines.select(
        *alias_columns(clock=F.timestamp_micros(epoch_micros("arrived_at")))
    )
    stream = union_by_name(
        count_closed_windows(arrivals),
        arrivals.select(*alias_columns(hour=_epoch_hour("clock"))),
    )
    return start_store_sink(
        stream,
        store,
        DOCK_HOURS.name,
        build_writes,
        every,
        condense=lambda df: df.distinct(),
    )


def stream_delivery_lulls(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream delivery lines and return every closed hour, flagging those with unusually few lines."""
    store = TableStore(spark, output_dir)
    replay = Replay(store, DOCK_HOURS.name, input_dir, [DELIVERY_LINES], "arrived_at")
    replay.run(lambda lines: start_delivery_lulls(lines, store), has_deadlines=True)
    return store.read(DOCK_HOURS)
