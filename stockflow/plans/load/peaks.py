"""Peak load analysis: overload episodes, monthly volume statistics and stock at the peak."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide, to_wide_decimal
from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.functions.dates import micros_between, day_start, month_start
from stockflow.operators.calendar import fill_gaps
from stockflow.operators.episodes import find_level_episodes
from stockflow.operators.sequences import (
    Sequences,
    next_non_null,
    running_count,
    running_sum,
)
from stockflow.plans.load.state import compute_net_changes, store_state
from stockflow.plans.stock import ledger
from stockflow.plans.stock.balances import compute_item_balances
from stockflow.sources.schemas import STORAGE_BAYS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_table


def get_current_capacity(bays: DataFrame) -> int:
    """Return the total capacity of the bays still in service."""
    return (
        bays.where(F.isnull("closed_on"))
        .agg(coalesce_zero(F.sum("capacity")))
        .first()[0]
    )


def find_overloads(changes: DataFrame, capacity: int) -> DataFrame:
    """Return one row per run of consecutive timestamps at which volume exceeded ``capacity``."""
    peak_sort_key = F.when(F.isnotnull("level"), F.struct(-F.col("level"), "ts"))
    return find_level_episodes(
        compute_net_changes(changes),
        keys=[],
        delta="volume_delta",
        holds=lambda volume: volume > capacity,
        n_instants=F.count("level"),
        peak_volume=F.max("level"),
        peak_at=F.min(peak_sort_key)["ts"],
    )


def compute_monthly_volume_stats(changes: DataFrame) -> DataFrame:
    """Return each month's min and max volume and its time-weighted mean and 95th percentile."""
    month_micros = micros_between(
        day_start("month"), day_start(F.add_months("month", 1))
    )

    # Insert a zero delta at the start of each month to carry the previous load forward.
    deltas = materialize(changes.groupBy("ts").agg(*sum_columns("volume_delta")))
    months = fill_gaps(
        deltas.select(*alias_columns(month=month_start("ts"))).distinct(), "month"
    )
    month_starts = months.select(
        *alias_columns(ts=day_start("month"), volume_delta=F.lit(0))
    )
    padded_deltas = (
        deltas.unionByName(month_starts).groupBy("ts").agg(*sum_columns("volume_delta"))
    )
    intervals = Sequences.of(padded_deltas, [], ["ts"]).scan(
        volume=running_sum("volume_delta"), until=next_non_null("ts")
    )
    interval_end = F.coalesce("until", day_start(F.add_months(month_start("ts"), 1)))
    durations = materialize(
        intervals.rows.select(
            "ts",
            "volume",
            *alias_columns(
                month=month_start("ts"), micros=micros_between("ts", interval_end)
            )
        )
    )

    cumulative_durations = Sequences.of(durations, ["month"], ["volume", "ts"]).scan(
        below=running_sum("micros")
    )
    return cumulative_durations.rows.groupBy("month").agg(
        *alias_columns(
            min_volume=F.min("volume"),
            max_volume=F.max("volume"),
            peak_at=F.min(F.struct(-F.col("volume"), "ts"))["ts"],
            mean_volume=safe_divide(
                F.sum(to_wide_decimal("volume") * F.col("micros")), month_micros
            ),
            p95_volume=F.min(
                F.when(F.col("below") * 100 >= month_micros * 95, F.col("volume"))
            ),
        )
    )


def rank_items_at_peak(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Rank by volume the items in stock when total volume first reached its maximum."""
    state = store_state(ledger.build_movements(ledger_entries, goods))
    peak_row = (
        state.orderBy(F.desc("volume"), "ts").select(F.col("ts").cast("string")).first()
    )
    peak_at = F.lit(peak_row and peak_row[0]).cast("timestamp_ntz")

    in_stock = materialize(
        compute_item_balances(ledger_entries.where(F.col("ts") <= peak_at), goods)
        .where(F.col("units") > 0)
        .select(
            "goods_id",
            "units",
            "volume",
            *alias_columns(largest_first=-F.col("volume"))
        )
    )
    ranked = Sequences.of(in_stock, [], ["largest_first", "goods_id"]).scan(
        volume_rank=running_count(), volume_so_far=running_sum("volume")
    )
    cumulative_share = safe_divide(
        "volume_so_far", in_stock.agg(F.sum("volume")).scalar()
    )
    return ranked.rows.select(
        "goods_id",
        peak_at.alias("peak_at"),
        "units",
        "volume",
        "volume_rank",
        cumulative_share.alias("cumulative_share"),
    )


def overload_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the periods in which the load exceeded the current capacity."""
    capacity = get_current_capacity(read_table(spark, input_dir, STORAGE_BAYS))
    return find_overloads(ledger.read_movements(spark, input_dir), capacity)


def monthly_load_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly load statistics for capacity planning."""
    return compute_monthly_volume_stats(ledger.read_movements(spark, input_dir))


def peak_load_makeup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the warehouse's peak load broken down by item."""
    return rank_items_at_peak(*ledger.read_entries(spark, input_dir))
