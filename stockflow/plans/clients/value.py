"""Client value analytics: RFM scores and monthly cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import MONEY_TYPE, line_amount, money_sum, safe_divide
from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.functions.dates import to_day, month_start, month_diff
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.sources.schemas import ORDER_LINES, PERSONS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

RFM_BUCKETS = 5


def aggregate_purchases(order_lines: DataFrame) -> DataFrame:
    """Return each buyer's ``n_orders``, ``units``, ``spend`` and ``last_day`` of purchase."""
    return order_lines.groupBy("client_id").agg(
        *alias_columns(
            n_orders=F.count_distinct("order_id"),
            units=F.sum("qty"),
            spend=money_sum(line_amount()),
            last_day=to_day(F.max("ts")),
        )
    )


def score_clients(persons: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Score registered buyers from 1 to 5 on recency, frequency and spend (RFM).

    A score is the client's quintile, based on the number of buyers ranked strictly lower, so ties
    get the same score. Only the quintile thresholds are collected and applied to the clients,
    which avoids joining three rankings.
    """
    buyers = materialize(aggregate_purchases(order_lines))
    registered_buyers = buyers.join(persons, "client_id", "left_semi")
    metrics = {
        "recency_score": F.unix_date("last_day"),
        "frequency_score": F.col("n_orders"),
        "spend_score": F.col("spend"),
    }
    value_counts = materialize(
        registered_buyers.select(*alias_columns(**metrics))
        .unpivot([], list(metrics), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    n_buyers = (
        value_counts.where(F.col("measure") == "spend_score")
        .agg(F.sum("count"))
        .scalar()
    )
    n_lower = F.col("up_to") - F.col("count")
    thresholds = (
        Sequences.of(value_counts, ["measure"], ["value"])
        .scan(up_to=running_sum("count"))
        .rows.withColumn(
            "grade", F.call_function("div", n_lower * RFM_BUCKETS, n_buyers) + 1
        )
        .groupBy("measure", "grade")
        .agg(F.min("value"))
        .collect()
    )
    scores = {metric: F.lit(None).cast("int") for metric in metrics}
    for metric, score, threshold in thresholds:
        scores[metric] = F.greatest(
            scores[metric], F.when(metrics[metric] >= threshold, score)
        )

    as_of_date = buyers.agg(F.max("last_day")).scalar()
    return persons.join(buyers, "client_id", "left").select(
        "client_id",
        coalesce_zero("n_orders").alias("n_orders"),
        coalesce_zero("spend").cast(MONEY_TYPE).alias("spend"),
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        *alias_columns(**scores),
    )


def compute_cohort_activity(persons: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each cohort's buyers and revenue per observed month, from its registration month on."""
    client_cohort_months = persons.select(
        "client_id", *alias_columns(cohort_month=month_start("registered_at"))
    ).dropna()
    purchases = materialize(
        order_lines.groupBy("client_id", *alias_columns(month=month_start("ts"))).agg(
            *alias_columns(revenue=money_sum(line_amount()))
        )
    )
    activity = (
        purchases.join(client_cohort_months, "client_id")
        .groupBy("cohort_month", "month")
        .agg(*alias_columns(n_buyers=F.count("*"), revenue=money_sum("revenue")))
    )
    observed_months = F.sequence(
        F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")
    )
    cohort_spine = (
        client_cohort_months.groupBy("cohort_month")
        .agg(*alias_columns(cohort_size=F.count("*")))
        .withColumn("months", purchases.agg(observed_months).scalar())
        .withColumn("month", F.explode("months"))
        .where(F.col("month") >= F.col("cohort_month"))
    )
    return cohort_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        month_diff("cohort_month", "month").alias("months_since"),
        "cohort_size",
        coalesce_zero("n_buyers").alias("n_buyers"),
        coalesce_zero("revenue").cast(MONEY_TYPE).alias("revenue"),
        safe_divide(coalesce_zero("n_buyers"), "cohort_size").alias("buyer_share"),
    )


def client_value_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every registered client on purchase recency, frequency and spend."""
    return score_clients(*read_tables(spark, input_dir, PERSONS, ORDER_LINES))


def client_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly buyer retention for each registration cohort."""
    return compute_cohort_activity(*read_tables(spark, input_dir, PERSONS, ORDER_LINES))
