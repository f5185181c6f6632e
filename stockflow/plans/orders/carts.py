"""Assign each day's orders, unsplit, to picking carts using first-fit decreasing bin packing.

Packing runs on a daily histogram of order volumes and repeats each load pattern while enough orders
remain. The size of a day's task is therefore bounded by the cart volume rather than the number of
orders. Individual orders are then mapped to slots in the resulting patterns.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, last_non_null, running_count
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import GOODS, ORDER_LINES
from stockflow.sources.scratch import materialize, materialize_and_release
from stockflow.sources.tables import read_tables


def compute_order_volumes(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Return the ``day`` and ``volume`` of each order, treating unknown item volumes as zero."""
    volumes = goods.select("goods_id", "unit_volume")
    lines = lookup_join(order_lines.where(F.col("qty") > 0), volumes, "goods_id")
    volume = F.sum(F.col("qty") * F.greatest("unit_volume", F.lit(0)))
    return lines.groupBy("order_id").agg(
        *alias_columns(day=to_day(F.min("ts")), volume=volume)
    )


def _plan_cart_loads(size_counts: DataFrame, cart_volume: int) -> DataFrame:
    """Build each day's load plan from its order counts by size.

    Each row assigns orders of one ``size``, starting at position ``place``, to consecutive carts
    from ``first_cart``, with ``per_cart`` orders on each.
    """

    def pack_day(histogram: pa.Table) -> pa.Table:
        counts = dict(
            zip(histogram["size"].to_pylist(), histogram["count"].to_pylist())
        )
        remaining = dict(counts)
        pending_sizes = sorted(counts)
        cart_no = 1
        rows = []
        while pending_sizes:
            pattern, free_volume, index = {}, cart_volume, len(pending_sizes)
            if pending_sizes[-1] > cart_volume:
                pattern, free_volume = {pending_sizes[-1]: 1}, -1
            while (
                index := bisect_right(pending_sizes, free_volume, hi=index) - 1
            ) >= 0:
                size = pending_sizes[index]
                pattern[size] = (
                    min(remaining[size], free_volume // size)
                    if size
                    else remaining[size]
                )
                free_volume -= size * pattern[size]
            n_carts = min(
                remaining[size] // per_cart for size, per_cart in pattern.items()
            )
            for size, per_cart in pattern.items():
                position = counts[size] - remaining[size] + 1
                rows.append(
                    {
                        "size": size,
                        "place": position,
                        "per_cart": per_cart,
                        "first_cart": cart_no,
                    }
                )
                remaining[size] -= per_cart * n_carts
                if not remaining[size]:
                    del pending_sizes[bisect_right(pending_sizes, size) - 1]
            cart_no += n_carts
        return pa.Table.from_pylist(rows).append_column(
            "day", pa.repeat(histogram["day"][0], len(rows))
        )

    output_schema = (
        "size bigint, place bigint, per_cart bigint, first_cart bigint, day date"
    )
    return size_counts.groupBy("day").applyInArrow(pack_day, output_schema)


def assign_carts(orders: DataFrame, cart_volume: int) -> DataFrame:
    """Add ``cart_no``, numbered from 1 within each day. An oversized order gets its own cart."""
    sized = materialize(
        orders.withColumn("size", F.least("volume", F.lit(cart_volume + 1)))
    )
    group_keys = ["day", "size"]
    numbered = (
        Sequences.of(sized, group_keys, ["order_id"]).scan(place=running_count()).rows
    )
    combined = materialize_and_release(
        sized,
        union_by_name(
            numbered, _plan_cart_loads(sized.groupBy(group_keys).count(), cart_volume)
        ),
    )
    load_plan = F.when(
        F.isnotnull("per_cart"), F.struct("place", "per_cart", "first_cart")
    )
    forward_filled = (
        Sequences.of(combined, group_keys, ["place", "order_id"])
        .scan(loading=last_non_null(load_plan))
        .rows
    )
    cart_no = F.expr(
        "loading.first_cart + (place - loading.place) DIV loading.per_cart"
    )
    assigned = forward_filled.where(F.isnull("per_cart")).withColumn(
        "cart_no", cart_no.cast("int")
    )
    return assigned.select(*orders.columns, "cart_no")


def plan_picking_carts(
    spark: SparkSession, input_dir: str, cart_volume: int = 1_000_000
) -> DataFrame:
    """Assign each day's booked orders, unsplit, to a near-minimal number of picking carts."""
    orders = compute_order_volumes(*read_tables(spark, input_dir, ORDER_LINES, GOODS))
    return assign_carts(orders, cart_volume)
