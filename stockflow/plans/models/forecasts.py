"""Item demand and warehouse load forecasts, reported alongside actuals."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide
from stockflow.functions.columns import alias_columns, coalesce_zero, sum_where
from stockflow.functions.dates import to_day
from stockflow.operators.joins import lookup_join
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import GOODS, ORDER_LINES
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

WEEKS_PER_YEAR = 52
DAYS_PER_YEAR = 365.25

# Half-life, in weeks, of the exponential weighting applied to sales.
DEMAND_HALF_LIFE = 6
# Minimum number of weeks over which a new item's sales rate is averaged.
MIN_WEEKS_ON_SALE = 4
# A category's seasonal factor gets 50% weight when this many of its items had sales a year ago.
SEASON_PRIOR_ITEMS = 20

# Time constants, in days, of the two exponential decays that model the opening stock transient.
SETTLING_DAYS = (14, 56)
LOAD_ORIGINS = tuple(date(2024, month, 1) for month in range(7, 13))


def forecast_weekly_demand(
    order_lines: DataFrame, goods: DataFrame, origin: date, weeks: int
) -> DataFrame:
    """Forecast each item's weekly units starting at ``origin``, using only earlier sales.

    The forecast is the item's exponentially weighted sales rate multiplied by its category's
    seasonal factor from the same period last year. It is damped for items with intermittent demand,
    whose typical weekly sales are below their mean.
    """
    decay = 0.5 ** (1 / DEMAND_HALF_LIFE)
    week, units = F.col("week"), F.col("units")

    def ewma(value: Column, end: int) -> Column:
        """Aggregate a weekly value into its exponentially weighted mean before week ``end``."""
        weeks_on_sale = F.greatest(
            end - F.min(F.when(week < end, week)), F.lit(MIN_WEEKS_ON_SALE)
        )
        weighted_sum = sum_where(week < end, value * F.pow(decay, end - 1 - week))
        return weighted_sum * (1 - decay) / (1 - F.pow(decay, weeks_on_sale))

    # The same weeks last year, padded by one week on each side and limited to before the origin.
    prior_year_weeks = range(-WEEKS_PER_YEAR - 1, min(weeks + 1 - WEEKS_PER_YEAR, 0))
    sales_stats = (
        order_lines.where(F.col("qty") > 0)
        .groupBy(
            "goods_id",
            *alias_columns(week=F.floor(F.datediff(to_day("ts"), F.lit(origin)) / 7))
        )
        .agg(*alias_columns(units=F.sum("qty")))
        .groupBy("goods_id")
        .agg(
            *alias_columns(
                rate=ewma(units, 0),
                regularity=ewma(F.lit(1), 0),
                rate_then=ewma(units, -WEEKS_PER_YEAR),
                sequel_then=sum_where(week.isin(*prior_year_weeks), units)
                / len(prior_year_weeks),
                actuals=F.array(
                    *[sum_where(week == offset, units) for offset in range(weeks)]
                ),
            )
        )
    )
    item_categories = goods.select(
        "goods_id", F.coalesce("category", F.lit("")).alias("category")
    )
    items = materialize(item_categories.join(sales_stats, "goods_id", "left"))

    prior_year_items = items.where(F.col("rate_then") > 0)
    weight = F.count("*") / (F.count("*") + SEASON_PRIOR_ITEMS)
    seasonal_aggs = alias_columns(
        change=safe_divide(F.sum("sequel_then"), F.sum("rate_then")), belief=weight
    )

    def shrink_toward(prior: Column) -> Column:
        return (
            coalesce_zero(F.col("belief") * F.col("change"))
            + (1 - coalesce_zero("belief")) * prior
        )

    global_factor = (
        prior_year_items.agg(*seasonal_aggs).select(shrink_toward(F.lit(1.0))).scalar()
    )
    forecast = coalesce_zero(
        F.col("rate") * F.sqrt("regularity") * shrink_toward(global_factor)
    )
    return (
        lookup_join(
            items, prior_year_items.groupBy("category").agg(*seasonal_aggs), "category"
        )
        .withColumn("forecast_units", F.round(forecast, 4))
        .withColumn("ahead", F.explode(F.lit(list(range(weeks)))))
        .select(
            "goods_id",
            F.date_add(F.lit(origin), F.col("ahead") * 7).alias("week_start"),
            coalesce_zero(F.get("actuals", "ahead")).alias("actual_units"),
            "forecast_units",
        )
    )


def forecast_daily_load(
    movements: DataFrame, origins: Sequence[date], days: int
) -> DataFrame:
    """Forecast the daily closing volume from each origin, using only earlier movements.

    Daily net change is regressed on the opening balance and its decay, plus weekly and yearly
    seasonality. Predicted changes are accumulated from the last known volume. Each model is fitted
    on one row per calendar day.
    """
    settling_days = SETTLING_DAYS
    days_per_year = DAYS_PER_YEAR

    def fit_and_forecast(series: pd.DataFrame) -> pd.DataFrame:
        origin = series["origin"].iloc[0]
        offsets = np.arange(series["offset"].min(), days)
        net = (
            series.groupby("offset")["net"]
            .sum()
            .reindex(offsets, fill_value=0)
            .to_numpy()
        )
        is_future = offsets >= 0
        age = offsets - offsets[0]
        angle = 2 * np.pi * offsets / days_per_year

        # Ridge penalties keep long-term effects from overfitting a short history.
        penalised_terms = [
            (1e-6, age == 0),
            *[(0.01, np.exp(-age / time_constant)) for time_constant in settling_days],
            *[(1, offsets % 7 == weekday) for weekday in range(7)],
            *[(10, basis_fn(angle)) for basis_fn in (np.sin, np.cos)],
        ]
        penalties, features = zip(*penalised_terms)
        features = np.column_stack(features)
        gram = features[~is_future].T @ features[~is_future] + np.diag(penalties)
        weights = np.linalg.solve(gram, features[~is_future].T @ net[~is_future])
        return pd.DataFrame(
            {
                "origin": origin,
                "day": [origin + timedelta(offset) for offset in range(days)],
                "actual_volume": net.cumsum()[is_future],
                "forecast_volume": net[~is_future].sum()
                + (features[is_future] @ weights).cumsum(),
            }
        )

    origin = F.explode(F.lit(list(origins))).alias("origin")
    daily_net = movements.groupBy(*alias_columns(day=to_day("ts"))).agg(
        *alias_columns(net=F.sum("volume_delta"))
    )
    series = daily_net.select("*", origin).select(
        "origin", *alias_columns(offset=F.datediff("day", "origin")), "net"
    )
    origin_rows = movements.sparkSession.range(1).select(
        origin, *alias_columns(offset=F.lit(0), net=F.lit(0))
    )
    output_schema = (
        "origin date, day date, actual_volume bigint, forecast_volume double"
    )
    return (
        series.unionByName(origin_rows)
        .groupBy("origin")
        .applyInPandas(fit_and_forecast, output_schema)
    )


def forecast_demand(
    spark: SparkSession,
    input_dir: str,
    origin: date = date(2024, 12, 2),
    weeks: int = 4,
) -> DataFrame:
    """Forecast each item's weekly demand starting at ``origin``, alongside actual sales."""
    return forecast_weekly_demand(
        *read_tables(spark, input_dir, ORDER_LINES, GOODS), origin, weeks
    )


def forecast_load(
    spark: SparkSession,
    input_dir: str,
    origins: Sequence[date] = LOAD_ORIGINS,
    days: int = 28,
) -> DataFrame:
    """Forecast the daily load four weeks ahead from several origins, alongside the actual load."""
    return forecast_daily_load(ledger.read_movements(spark, input_dir), origins, days)
