"""Convert daily, monthly or yearly deltas into a gap-free series of running totals.

The windows contain one row per key and period, so their size is bounded by the number of periods.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Period = Literal["day", "month", "year"]


def compute_running_totals(
    deltas: DataFrame,
    measures: Sequence[str],
    period: str = "day",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace each measure with its running total. Requires one row per key and period."""
    window = Window.partitionBy(*keys).orderBy(period)
    return deltas.withColumns({name: F.sum(name).over(window) for name in measures})


def fill_gaps(
    df: DataFrame,
    period: Period = "day",
    keys: Sequence[str] = (),
    until: Column | None = None,
    flows: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill missing periods per key, extending each key's last row through ``until``.

    The column named by ``period`` holds the first day of the period. In added rows, the ``flows``
    columns are 0 and all other values are carried forward.
    """
    step = F.expr(f"INTERVAL 1 {period}")
    next_start = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    fill_end = F.coalesce(
        F.col("_next") - step, F.col(period) if until is None else until
    )
    filled = df.withColumn("_next", next_start).withColumn(
        "_period", F.explode(F.sequence(period, fill_end.cast("date"), step))
    )
    is_original = F.col("_period") == F.col(period)
    flow_cols = {name: F.when(is_original, F.col(name)).otherwise(0) for name in flows}
    return filled.withColumns({**flow_cols, period: F.col("_period")}).drop(
        "_next", "_period"
    )
