"""Revenue rollups by month and category, and ABC/XYZ classification of goods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import (
    MONEY_TYPE,
    line_amount,
    money_sum,
    safe_divide,
    to_wide_decimal,
)
from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    coalesce_zero,
    sum_columns,
)
from stockflow.functions.dates import month_start, month_diff
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import GOODS, ORDER_LINES
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

# Rollup grains, indexed by the cube's grouping ID.
GRAINS = ["month_category", "month", "category", "total"]


def roll_up_sales(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Aggregate distinct orders and buyers, units and revenue by month and category, with subtotals."""
    sales = lookup_join(
        order_lines, goods.select("goods_id", "category"), "goods_id"
    ).withColumns(
        {"month": month_start("ts"), "units": F.col("qty"), "revenue": line_amount()}
    )
    grain = F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain")

    # Two distinct counts in one cube would expand every line into twelve rows. Use a separate cube
    # for each count instead, over rows pre-aggregated at the finest grain.
    order_cube = (
        sales.select("month", "category", "order_id")
        .distinct()
        .cube("month", "category")
        .agg(grain, *alias_columns(n_orders=F.count_distinct("order_id")))
    )
    client_cube = (
        sales.groupBy("month", "category", "client_id")
        .agg(*sum_columns("units", "revenue"))
        .cube("month", "category")
        .agg(
            grain,
            *alias_columns(n_clients=F.count_distinct("client_id")),
            *sum_columns("units", "revenue")
        )
    )
    return (
        union_by_name(order_cube, client_cube)
        .groupBy("grain", "month", "category")
        .agg(
            *sum_columns("n_orders", "n_clients", "units"),
            *alias_columns(revenue=money_sum("revenue"))
        )
    )


def classify_goods(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Assign each item an ABC class by revenue and an XYZ class by monthly demand variability.

    A items make up the first 80% of revenue and B items the next 15%. The coefficient of
    ``variation`` is at most 0.5 for X items and 1 for Y items. All thresholds use exact arithmetic.
    """
    item_sales = (
        order_lines.where(F.col("qty") > 0)
        .groupBy("goods_id", *alias_columns(month=month_start("ts")))
        .agg(*sum_columns("qty"), *alias_columns(revenue=money_sum(line_amount())))
        .groupBy("goods_id")
        .agg(
            *alias_columns(
                revenue=money_sum("revenue"),
                units=to_wide_decimal(F.sum("qty")),
                squares=F.sum(to_wide_decimal("qty") * F.col("qty")),
                first_month=F.min("month"),
                last_month=F.max("month"),
            )
        )
    )
    items = materialize(
        goods.select("goods_id")
        .join(item_sales, "goods_id", "left")
        .withColumn("revenue", coalesce_zero("revenue").cast(MONEY_TYPE))
        .withColumn("best_first", -F.col("revenue"))
    )
    total_revenue, n_months = items.agg(
        money_sum("revenue"),
        coalesce_zero(month_diff(F.min("first_month"), F.max("last_month")) + 1),
    ).first()

    ranked = Sequences.of(items, [], ["best_first", "goods_id"]).scan(
        up_to=running_sum("revenue")
    )
    scaled_prior_revenue = (F.col("up_to") - F.col("revenue")) * 100
    scaled_variance = F.col("squares") * n_months - F.col("units") * F.col("units")
    units_squared = F.col("units") * F.col("units")
    class_cols = alias_columns(
        abc=first_matching_label(
            A=scaled_prior_revenue < F.lit(total_revenue) * 80,
            B=scaled_prior_revenue < F.lit(total_revenue) * 95,
            C=F.lit(True),
        ),
        variation=F.sqrt(safe_divide(scaled_variance, units_squared)),
        xyz=first_matching_label(
            X=scaled_variance * 4 <= units_squared,
            Y=scaled_variance <= units_squared,
            Z=scaled_variance > units_squared,
        ),
    )
    return ranked.rows.select("goods_id", "revenue", *class_cols)


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report orders, buyers, units and revenue by month and category, with all subtotals."""
    return roll_up_sales(*read_tables(spark, input_dir, ORDER_LINES, GOODS))


def abc_xyz_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify every item by revenue share (ABC) and demand variability (XYZ)."""
    return classify_goods(*read_tables(spark, input_dir, ORDER_LINES, GOODS))
