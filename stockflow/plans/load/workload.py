"""Warehouse workload: movement counts and units handled, both inbound and outbound."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.ranking import first_per_key
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.plans.stock import ledger


def compute_daily_workload(movements: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the movement count and units received and sold by day and any extra ``keys``."""
    return movements.groupBy(*alias_columns(day=to_day("ts")), *keys).agg(
        *alias_columns(
            n_movements=F.count("*"),
            units_in=F.sum(ledger.units_in()),
            units_out=F.sum(ledger.units_out()),
        )
    )


def find_busiest_windows(movements: DataFrame, duration: timedelta) -> DataFrame:
    """Return each day's busiest sliding window by units handled, ending at one of its movements.

    A movement enters the window at its timestamp and exits ``duration`` later, so window totals are
    running sums regardless of how many movements a window holds. Ties go to the earliest window.
    """
    totals_by_ts = movements.groupBy("ts").agg(
        *alias_columns(units=F.sum("qty"), n=F.count("*"))
    )
    enter_event = F.struct(*alias_columns(window_end="ts", sign=F.lit(1)))
    exit_event = F.struct(
        *alias_columns(window_end=F.col("ts") + duration, sign=F.lit(-1))
    )
    events = totals_by_ts.select(
        "units", "n", F.inline(F.array(enter_event, exit_event))
    )
    windows = (
        Sequences.of(events, [], ["window_end", "sign"])
        .scan(
            units_handled=running_sum(F.col("sign") * F.col("units")),
            n_movements=running_sum(F.col("sign") * F.col("n")),
        )
        .rows.where(F.col("sign") == 1)
        .select(
            *alias_columns(day=to_day("window_end")),
            "window_end",
            "units_handled",
            "n_movements"
        )
    )
    return first_per_key(windows, ["day"], [F.desc("units_handled"), "window_end"])


def daily_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each day's movement count and units received and sold."""
    return compute_daily_workload(ledger.read_movements(spark, input_dir))


def busiest_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each day's busiest one-hour sliding window, for staff planning."""
    return find_busiest_windows(
        ledger.read_movements(spark, input_dir), timedelta(hours=1)
    )
