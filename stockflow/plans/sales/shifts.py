"""Change point detection for sustained level shifts in each item's demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.change_points import LevelShifts
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.tables import read_table

# Items are hashed into chunks that average about this many order lines and are processed together.
LINES_PER_CHUNK = 1 << 15


def detect_change_points(
    order_lines: DataFrame, min_days: int, strictness: float
) -> DataFrame:
    """Split each item's daily unit sales into segments with a constant mean.

    Each series runs from the item's first sale to the last sale of any item. Lines are
    pre-aggregated by day, so even the best-selling item has only one value per day. A higher
    ``strictness`` requires larger shifts; see ``LevelShifts`` for the definition of ``cost``.
    """
    if min_days < 1:
        raise ValueError("min_days must be positive")
    sales = order_lines.where(F.col("qty") > 0).withColumn(
        "step", F.unix_date(to_day("ts"))
    )
    last_day, n_lines = sales.agg(F.max("step"), F.count("*")).first()
    daily = sales.groupBy(*alias_columns(series="goods_id"), "step").agg(
        *alias_columns(value=F.sum("qty"))
    )
    by_item = daily.groupBy("series").agg(
        *alias_columns(days=F.collect_list(F.struct("step", "value")))
    )
    chunk_id = F.pmod(F.xxhash64("series"), F.lit(n_lines // LINES_PER_CHUNK + 1))
    series = by_item.select(
        "series", *alias_columns(step="days.step", value="days.value", lot=chunk_id)
    )
    udtf_args = map(F.lit, (last_day or 0, min_days, strictness))
    output_cols = alias_columns(
        goods_id="series",
        first_day=F.date_from_unix_date("first_step"),
        n_days="n_steps",
        cost="cost",
        shift_days=F.transform("shifts", lambda step: F.date_from_unix_date(step)),
        mean_units="means",
    )
    return LevelShifts(series.asTable().partitionBy("lot"), *udtf_args).select(
        *output_cols
    )


def demand_shifts(
    spark: SparkSession, input_dir: str, min_days: int = 28, strictness: float = 3.0
) -> DataFrame:
    """Find the days on which each item's demand had a sustained level shift."""
    return detect_change_points(
        read_table(spark, input_dir, ORDER_LINES), min_days, strictness
    )
