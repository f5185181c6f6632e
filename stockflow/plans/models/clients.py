"""Client behaviour models: segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, sum_where
from stockflow.functions.dates import to_day
from stockflow.plans.clients.value import aggregate_purchases
from stockflow.sources.schemas import ORDER_LINES, PERSONS
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

SEGMENT_FEATURES = ("recency_days", "n_orders", "units")
SEED = 7


def segment_buyers(
    persons: DataFrame, order_lines: DataFrame, n_segments: int = 5
) -> DataFrame:
    """Cluster registered buyers by k-means on their standardised log recency, orders and units.

    Segments are numbered in descending order of purchase frequency.
    """
    totals = aggregate_purchases(order_lines.where(F.col("qty") > 0)).drop("spend")
    buyers = materialize(totals.join(persons, "client_id", "left_semi"))
    as_of_date = F.lit(buyers.agg(F.max("last_day")).first()[0])
    buyers = buyers.withColumn("recency_days", F.datediff(as_of_date, "last_day"))
    buyers = buyers.select("client_id", *SEGMENT_FEATURES)

    logs = [F.log1p(feature) for feature in SEGMENT_FEATURES]
    moments = buyers.agg(
        *[F.struct(F.avg(log), F.stddev_pop(log)) for log in logs]
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", F.lit(1))
    scaled = [
        (log - mean) / (stddev or 1) for log, (mean, stddev) in zip(logs, moments)
    ]
    features = array_to_vector(F.array(*scaled))

    points = materialize(buyers.groupBy(*SEGMENT_FEATURES).count()).withColumn(
        "features", features
    )
    k = min(n_segments, points.count())
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=0.01, weightCol="count").fit(points)
    frequency = [
        centroid[SEGMENT_FEATURES.index("n_orders")]
        for centroid in model.clusterCenters()
    ]
    by_frequency = sorted(
        range(len(frequency)), key=lambda cluster: -frequency[cluster]
    )
    segment = F.array_position(F.lit(by_frequency), F.col("prediction")).cast("int")
    assigned = model.transform(buyers.withColumn("features", features))
    return assigned.select(*buyers.columns, segment.alias("segment"))


def build_client_snapshots(
    persons: DataFrame,
    order_lines: DataFrame,
    cutoff: date,
    months: int,
    months_back: list[int],
) -> DataFrame:
    """Build each buyer's point-in-time features and label at ``months_back`` before the cutoff."""
    orders = order_lines.groupBy("client_id", "order_id").agg(
        *alias_columns(days=F.collect_set(to_day("ts")))
    )
    snapshot_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    horizon_end = F.add_months(F.lit(cutoff), months - F.col("months_back"))
    snapshot_orders = orders.withColumn(
        "months_back", F.explode(F.lit(months_back))
    ).withColumns(
        {
            "age": F.datediff(snapshot_date, F.array_min("days")),
            "follows": F.exists(
                "days", lambda day: (day >= snapshot_date) & (day < horizon_end)
            ),
        }
    )
    is_past = F.col("age") > 0
    snapshots = snapshot_orders.groupBy("client_id", "months_back").agg(
        *alias_columns(
            past_orders=F.count_if(is_past),
            recent_orders=sum_where(is_past, F.pow(0.5, F.col("age") / 90)),
            days_since_last=F.min(F.when(is_past, F.col("age"))),
            days_since_first=F.max("age"),
            bought_again=F.some("follows"),
        )
    )
    return snapshots.where(F.col("past_orders") > 0).join(
        persons, "client_id", "left_semi"
    )


def predict_repeat_purchases(
    persons: DataFrame, order_lines: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Return each buyer's purchase ``probability`` and outcome for the months after the cutoff.

    A logistic regression is trained on two earlier snapshots whose labels are known at the cutoff:
    the most recent such snapshot, and the one a year earlier, which captures seasonality.
    """
    months_back = sorted({0, months, max(months, 12)})
    snapshots = materialize(
        build_client_snapshots(persons, order_lines, cutoff, months, months_back)
    )
    history_cols = (
        "past_orders",
        "recent_orders",
        "days_since_last",
        "days_since_first",
    )
    same_season = (F.col("months_back") % 12 == 0).cast("double")
    features = array_to_vector(F.array(*map(F.log1p, history_cols), same_season))
    labelled = snapshots.withColumns(
        {"features": features, "label": F.col("bought_again").cast("double")}
    )
    training_df = labelled.where(F.col("months_back") > 0)
    scoring_df = labelled.where(F.col("months_back") == 0)

    n_samples, n_positive = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < n_positive < n_samples:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1 / n_samples
        ).fit(training_df)
        scored = model.transform(scoring_df)
    else:
        scored = scoring_df.withColumn(
            "prediction", F.lit((n_positive + 1) / (n_samples + 2))
        )
    probability = F.round("prediction", 6).alias("probability")
    return scored.select("client_id", "past_orders", "bought_again", probability)


def segment_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster clients with purchases into five segments by purchasing behaviour."""
    return segment_buyers(*read_tables(spark, input_dir, PERSONS, ORDER_LINES))


def predict_repeat_purchase(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Estimate each client's repeat purchase probability to identify churn risk."""
    persons, order_lines = read_tables(spark, input_dir, PERSONS, ORDER_LINES)
    return predict_repeat_purchases(persons, order_lines, cutoff, months)
