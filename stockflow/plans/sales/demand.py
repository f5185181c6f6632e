"""Per-item demand analysis: spike detection and price elasticity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide, to_wide_decimal
from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.tables import read_table


def find_demand_spikes(
    order_lines: DataFrame,
    baseline_days: int = 28,
    min_active_days: int = 7,
    z_threshold: int = 4,
) -> DataFrame:
    """Find days when an item sold more than ``z_threshold`` standard deviations above its baseline.

    The baseline is the preceding ``baseline_days`` days, including days without sales. The
    comparison is cross-multiplied into integer arithmetic so rounding cannot affect the result.
    """
    daily = (
        order_lines.where(F.col("qty") > 0)
        .groupBy("goods_id", *alias_columns(day=to_day("ts")))
        .agg(*alias_columns(units=F.sum("qty")))
    )
    item_window = Window.partitionBy("goods_id").orderBy(F.unix_date("day"))
    baseline_window = item_window.rangeBetween(-baseline_days, -1)
    with_baseline = daily.select(
        "*",
        F.count("*").over(baseline_window).cast("int").alias("active_days"),
        to_wide_decimal(F.sum("units").over(baseline_window)).alias("total"),
        F.sum(to_wide_decimal("units") * F.col("units"))
        .over(baseline_window)
        .alias("squares"),
    )
    scaled_deviation = to_wide_decimal("units") * baseline_days - F.col("total")
    scaled_variance = F.col("squares") * baseline_days - F.col("total") * F.col("total")
    mean = safe_divide("total", F.lit(baseline_days))
    return (
        with_baseline.where(F.col("active_days") >= min_active_days)
        .where(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select("goods_id", "day", "units", "active_days", mean.alias("baseline_mean"))
    )


def fit_elasticities(order_lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each item where both vary."""
    log_qty = F.log("qty")
    log_price = F.log("unit_price")
    has_variance = (F.min("qty") < F.max("qty")) & (
        F.min("unit_price") < F.max("unit_price")
    )
    return (
        order_lines.where((F.col("qty") > 0) & (F.col("unit_price") > 0))
        .groupBy("goods_id")
        .agg(
            *alias_columns(
                n_lines=F.count("*"),
                elasticity=F.regr_slope(log_qty, log_price),
                intercept=F.regr_intercept(log_qty, log_price),
                varies=has_variance,
            )
        )
        .where((F.col("n_lines") >= min_lines) & F.col("varies"))
        .drop("varies")
    )


def demand_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days when an item's sales spiked above its trailing four-week baseline."""
    return find_demand_spikes(read_table(spark, input_dir, ORDER_LINES))


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each item's price elasticity from its order line quantities."""
    return fit_elasticities(read_table(spark, input_dir, ORDER_LINES))
