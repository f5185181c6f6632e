"""Scaled event time for streams whose deadlines need microsecond precision.

Spark's watermarks and timers have millisecond resolution, so these streams scale event time by
1000: one scaled millisecond represents one real microsecond. The supported range is the years 1970
to 2258, and values outside it are clamped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.unions import union_by_name

TIME_SCALE = 1000

_MAX_MICROS = 9_100 * 10**12


def to_scaled_event_time(micros: Column | str) -> Column:
    """Convert epoch microseconds to scaled event time."""
    return F.timestamp_millis(F.least(F.greatest(micros, F.lit(1)), F.lit(_MAX_MICROS)))


def with_watermark_from(
    df: DataFrame, source_df: DataFrame, micros: Column | str
) -> DataFrame:
    """Apply a watermark to ``df`` that follows the maximum ``micros`` in ``source_df``.

    The event-time column is ``clock``, which is null if ``df`` lacks it. Unlike with a regular
    watermark, it can hold far-future values such as deadlines without advancing the watermark.
    """
    heartbeats = source_df.select(
        to_scaled_event_time(micros).alias("clock")
    ).withWatermark("clock", "0 seconds")
    # Drop all heartbeats. The filter references ``clock``, so Spark applies it after the watermark.
    heartbeats = heartbeats.where(F.unix_micros("clock") < 0)
    # The other heartbeat columns must not be null literals. In a micro-batch where ``df`` is empty,
    # Spark would constant-fold them into a downstream join condition and drop the other side's rows.
    filler = F.from_json(F.col("clock").cast("string"), df.drop("clock").schema)
    return union_by_name(
        heartbeats.withColumn("filler", filler).select("clock", "filler.*"), df
    )
