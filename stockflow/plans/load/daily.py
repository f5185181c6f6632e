"""Daily reports of the warehouse's closing load.

Each report covers every day from the first movement to the last, including days without movements.
Movements are aggregated by day before sorting, so window functions only run over daily rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide
from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.functions.dates import to_day
from stockflow.operators.calendar import compute_running_totals, fill_gaps
from stockflow.operators.joins import lookup_join
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import STORAGE_BAYS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_table


def compute_closing_load(changes: DataFrame) -> DataFrame:
    """Return each day's closing ``units`` and ``volume``, from movements or the store state."""
    daily_deltas = changes.groupBy(*alias_columns(day=to_day("ts"))).agg(
        *alias_columns(units=F.sum("units_delta"), volume=F.sum("volume_delta"))
    )
    return fill_gaps(compute_running_totals(daily_deltas, ["units", "volume"]))


def compare_with_capacity(closing_load: DataFrame, bays: DataFrame) -> DataFrame:
    """Compare each day's ``volume`` with the capacity of the bays in service on that day."""
    valid_bays = bays.where(
        F.isnull("closed_on") | (F.col("closed_on") > F.col("opened_on"))
    )
    open_event = F.struct(*alias_columns(day="opened_on", capacity="capacity"))
    close_event = F.struct(*alias_columns(day="closed_on", capacity=-F.col("capacity")))
    capacity_deltas = valid_bays.select(
        F.inline(F.array(open_event, close_event))
    ).where(F.isnotnull("day"))
    daily_totals = (
        union_by_name(capacity_deltas, closing_load.select("day", "volume"))
        .groupBy("day")
        .agg(
            *alias_columns(
                volume=F.max("volume"), capacity=coalesce_zero(F.sum("capacity"))
            )
        )
    )
    utilisation_cols = alias_columns(
        utilisation=safe_divide("volume", "capacity"),
        over_capacity=F.col("volume") > F.col("capacity"),
    )
    return (
        compute_running_totals(daily_totals, ["capacity"])
        .where(F.isnotnull("volume"))
        .select("*", *utilisation_cols)
    )


def compute_shelf_load(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Return each day's closing physical stock, with the oversold backlog reported separately.

    An item's contribution to each metric changes only on days when it has movements. Accumulating
    those deltas avoids generating a row for every item on every day.
    """

    def build_item_metrics(level: Column) -> dict[str, Column]:
        on_hand = F.greatest(level, F.lit(0))
        return {
            "n_stocked": (level > 0).cast("int"),
            "units": on_hand,
            "volume": on_hand * coalesce_zero("unit_volume"),
            "n_short": (level < 0).cast("int"),
            "backlog_units": on_hand - level,
        }

    item_deltas = (
        ledger_entries.where(ledger.is_complete())
        .groupBy("goods_id", *alias_columns(day=to_day("ts")))
        .agg(*alias_columns(change=F.sum("units_delta"), level=F.sum("units_delta")))
    )
    levels = compute_running_totals(item_deltas, ["level"], keys=["goods_id"]).join(
        goods, "goods_id"
    )
    after = build_item_metrics(F.col("level"))
    before = build_item_metrics(F.col("level") - F.col("change"))
    daily_deltas = levels.groupBy("day").agg(
        *[F.sum(after[name] - before[name]).alias(name) for name in after]
    )
    return fill_gaps(compute_running_totals(daily_deltas, list(after)))


def compute_load_by_category(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Return each category's daily closing load and its share of that day's total volume."""
    valid_entries = lookup_join(
        ledger_entries.where(ledger.is_complete()), goods, "goods_id", "inner"
    )
    changes = materialize(
        valid_entries.groupBy("category", *alias_columns(day=to_day("ts"))).agg(
            *alias_columns(
                units=F.sum("units_delta"),
                volume=F.sum(ledger.volume_of("units_delta")),
            )
        )
    )
    first_day, last_day = (
        F.lit(day) for day in changes.agg(F.min("day"), F.max("day")).first()
    )
    seed_cols = alias_columns(
        day=first_day.cast("date"), units=F.lit(0), volume=F.lit(0)
    )
    seeded_changes = (
        changes.unionByName(changes.select("category", *seed_cols))
        .groupBy("category", "day")
        .agg(*sum_columns("units", "volume"))
    )
    levels = compute_running_totals(
        seeded_changes, ["units", "volume"], keys=["category"]
    )
    total_volume = compute_running_totals(
        changes.groupBy("day").agg(*alias_columns(whole=F.sum("volume"))), ["whole"]
    )
    return (
        fill_gaps(levels, keys=["category"], until=last_day)
        .join(fill_gaps(total_volume), "day")
        .select(
            "day",
            "category",
            "units",
            "volume",
            *alias_columns(volume_share=safe_divide("volume", "whole"))
        )
    )


def compare_known_and_final_load(movements: DataFrame) -> DataFrame:
    """Compare each day's load as known at end of day with its final load, including late data.

    A movement counts toward the final load from its event date, and toward the known load from
    the later of its event date and arrival date. Between those dates it is pending.
    """
    date_cols = alias_columns(
        happened=to_day("ts"), known=to_day(F.greatest("ts", "arrived_at"))
    )
    aggregated = movements.groupBy(*date_cols).agg(
        *alias_columns(
            volume=F.sum("volume_delta"), n=F.count("*"), arrived_at=F.max("arrived_at")
        )
    )
    events = aggregated.select(
        "*", F.posexplode(F.array("happened", "known")).alias("side", "day")
    )
    is_event_date = F.col("side") == 0
    daily_deltas = events.groupBy("day").agg(
        *alias_columns(
            known_volume=F.sum(F.when(is_event_date, 0).otherwise(F.col("volume"))),
            final_volume=F.sum(F.when(is_event_date, F.col("volume")).otherwise(0)),
            n_pending=F.sum(F.when(is_event_date, F.col("n")).otherwise(-F.col("n"))),
            settled_at=F.max(F.when(is_event_date, F.col("arrived_at"))),
        )
    )
    last_day = F.max(F.when(F.isnotnull("settled_at"), F.col("day"))).over(
        Window.partitionBy()
    )
    levels = compute_running_totals(
        daily_deltas, ["known_volume", "final_volume", "n_pending"]
    ).withColumns(
        {
            "last_day": last_day,
            "settled_at": F.max("settled_at").over(Window.orderBy("day")),
        }
    )
    return fill_gaps(levels.where(F.col("day") <= F.col("last_day")).drop("last_day"))


def daily_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each day's closing load in units and volume."""
    return compute_closing_load(ledger.read_movements(spark, input_dir))


def utilisation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each day's closing volume as a share of the storage capacity in service."""
    bays = read_table(spark, input_dir, STORAGE_BAYS)
    return compare_with_capacity(daily_load(spark, input_dir), bays)


def physical_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the daily physical load, with oversold items clamped to zero, and the backlog."""
    return compute_shelf_load(*ledger.read_entries(spark, input_dir))


def daily_load_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the daily closing load by goods category."""
    return compute_load_by_category(*ledger.read_entries(spark, input_dir))


def load_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each day's load after the day closed."""
    return compare_known_and_final_load(ledger.read_movements(spark, input_dir))
