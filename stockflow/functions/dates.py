"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

Values are never cast to timezone-aware timestamps, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import to_column

EPOCH = "1970-01-01"
MICROS_PER_DAY = 86_400_000_000


def to_day(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(ts).cast("date")


def days_in_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(F.unix_date(to_day(start)), F.unix_date(to_day(end)))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))


def month_start(ts: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(ts), "month")


def day_start(day: Column | str) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return to_column(day).cast("timestamp_ntz")


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO string such as ``2024-10-01`` or ``2024-10-01 08:30``."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), ts)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates or timestamps."""
    start, end = to_day(start), to_day(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
