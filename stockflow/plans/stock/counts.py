"""Physical stock counts and their reconciliation against book stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount
from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.operators.joins import lookup_join
from stockflow.operators.ranking import first_per_key
from stockflow.operators.sequences import previous_non_null
from stockflow.plans.stock import ledger
from stockflow.plans.stock.history import with_book_units
from stockflow.sources.schemas import STOCK_COUNTS
from stockflow.sources.tables import read_table


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep counts that have an item and a timestamp and did not fail (null or negative units)."""
    return counts.where(
        F.isnotnull("goods_id") & F.isnotnull("ts") & (F.col("units") >= 0)
    )


def get_latest_counted_stock(counts: DataFrame) -> DataFrame:
    """Return each item's ``stock`` from its latest valid count."""
    latest_counts = first_per_key(
        filter_valid_counts(counts), ["goods_id"], [F.desc("ts"), F.desc("count_id")]
    )
    return latest_counts.select("goods_id", *alias_columns(stock="units"))


def reconcile_counts(
    counts: DataFrame, ledger_entries: DataFrame, goods: DataFrame
) -> DataFrame:
    """Compare each count of a catalogue item with its book stock.

    A recount (same item and timestamp, higher ``count_id``) supersedes the earlier count.
    ``variance_units`` is the cumulative difference, ``drift_units`` is the change in variance
    since the item's previous count, and ``drift_value`` is that change valued at list price.
    """
    deduplicated_counts = (
        filter_valid_counts(counts)
        .groupBy("goods_id", "ts")
        .agg(
            *alias_columns(
                count_id=F.max("count_id"), found=F.max_by("units", "count_id")
            )
        )
    )
    variances = (
        with_book_units(
            deduplicated_counts, ledger_entries.where(ledger.is_complete()), "count_id"
        )
        .with_columns(variance_units=F.col("found") - F.col("book_units"))
        .scan(variance_before=previous_non_null("variance_units"))
        .with_columns(
            drift_units=F.col("variance_units") - coalesce_zero("variance_before")
        )
    )
    return lookup_join(variances.rows, goods, "goods_id", "inner").select(
        "count_id",
        "goods_id",
        "ts",
        "book_units",
        "variance_units",
        "drift_units",
        line_amount("drift_units").alias("drift_value"),
    )


def count_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile physical counts with book stock and report the drift between counts."""
    counts = read_table(spark, input_dir, STOCK_COUNTS)
    return reconcile_counts(counts, *ledger.read_entries(spark, input_dir))
