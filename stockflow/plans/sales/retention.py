"""Quarter-over-quarter buyer retention, churn and category overlap, estimated with Theta sketches.

Unlike the HyperLogLog sketches in ``estimates``, Theta sketches support intersection and
difference. The order lines are therefore scanned once, no client-category pairs are built, and the
sketches can be persisted and merged incrementally with those of later lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import lookup_join
from stockflow.operators.pairs import tiled_join
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import GOODS, ORDER_LINES
from stockflow.sources.scratch import materialize
from stockflow.sources.tables import read_tables

# A sketch retains 2**14 hashes and is exact up to that many buyers. Above that, an estimate of t
# clients out of a union of size u has a standard error of about sqrt(t * u) / 128.
THETA_BITS = 14


def build_buyer_sketches(
    order_lines: DataFrame, goods: DataFrame, lg_nom_entries: int = THETA_BITS
) -> DataFrame:
    """Build a ``buyers`` sketch per quarter and category; unknown goods have a null category."""
    sales = lookup_join(order_lines, goods.select("goods_id", "category"), "goods_id")
    grouped = sales.groupBy(
        *alias_columns(quarter=F.trunc(to_day("ts"), "quarter")), "category"
    )
    return grouped.agg(
        *alias_columns(buyers=F.theta_sketch_agg("client_id", lg_nom_entries))
    )


def merge_sketches(*sketches: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Union sketches per quarter and category. Overlapping inputs are not double-counted."""
    grouped = union_by_name(*sketches).groupBy("quarter", "category")
    return grouped.agg(*alias_columns(buyers=F.theta_union_agg("buyers", bits)))


def estimate_buyer_flows(sketches: DataFrame) -> DataFrame:
    """Estimate how many of a category's buyers do and do not buy from each category next quarter."""
    current_quarter = sketches.select(
        "quarter", *alias_columns(from_category="category", before="buyers")
    )
    next_quarter_cols = alias_columns(
        quarter=F.add_months("quarter", -3), to_category="category", after="buyers"
    )
    estimates = alias_columns(
        n_shared=F.theta_sketch_estimate(F.theta_intersection("before", "after")),
        n_lost=F.theta_sketch_estimate(F.theta_difference("before", "after")),
    )
    pairs = tiled_join(current_quarter, sketches.select(*next_quarter_cols), "quarter")
    return pairs.select("quarter", "from_category", "to_category", *estimates)


def approx_buyer_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quarter-over-quarter buyer retention, churn and overlap for each category."""
    sketches = build_buyer_sketches(*read_tables(spark, input_dir, ORDER_LINES, GOODS))
    return estimate_buyer_flows(materialize(sketches))
