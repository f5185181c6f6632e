"""Allocate counted stock to requested orders in FIFO order."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.operators.components import connected_components, relabel
from stockflow.operators.joins import (
    semi_join,
    lookup_join,
    join_with_match_flag,
    anti_join,
)
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock.counts import get_latest_counted_stock
from stockflow.plans.stock.ledger import is_complete
from stockflow.sources.schemas import ORDER_REQUESTS, STOCK_COUNTS
from stockflow.sources.scratch import materialize, release, materialize_and_release
from stockflow.sources.tables import read_tables

QUEUE_ORDER = ["ts", "order_id"]
# A parallel pass has stalled if it resolves less than this fraction of the initially pending lines.
MIN_PROGRESS = 0.02
# Maximum lines per connected component to process sequentially before parallel passes resume.
MAX_SEQUENTIAL_ROWS = 50_000


def build_demand_lines(requests: DataFrame) -> DataFrame:
    """Return one line per order and item, with the summed ``qty`` and the earliest ``ts``."""
    valid_requests = requests.where(F.isnotnull("order_id") & is_complete())
    return valid_requests.groupBy("order_id", "goods_id").agg(
        *sum_columns("qty"), *alias_columns(ts=F.min("ts"))
    )


def allocate_lines(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each line's ``filled`` quantity in FIFO order, allowing partial fills."""
    cumulative = (
        Sequences.of(lines, ["goods_id"], QUEUE_ORDER)
        .scan(claimed=running_sum("qty"))
        .rows
    )
    available = coalesce_zero("stock") - (F.col("claimed") - F.col("qty"))
    filled = F.least("qty", F.greatest(available, F.lit(0))).alias("filled")
    return lookup_join(cumulative, stock, "goods_id").select(
        "order_id", "goods_id", "qty", filled
    )


def _drop_infeasible_orders(lines: DataFrame) -> DataFrame:
    """Drop orders with a line that exceeds the stock remaining after earlier accepted orders."""
    infeasible_ids = (
        lines.where(F.col("qty") > F.col("left")).select("order_id").distinct()
    )
    return anti_join(lines, infeasible_ids, "order_id")


def _check_worst_case_fit(lines: DataFrame, group_key: str) -> DataFrame:
    """Flag whether stock covers each order's or item's lines if all pending orders are accepted."""
    cumulative = (
        Sequences.of(lines, ["goods_id"], QUEUE_ORDER)
        .scan(claimed=running_sum("qty"))
        .rows
    )
    return cumulative.groupBy(group_key).agg(
        *alias_columns(fits=F.every(F.col("claimed") <= F.col("left")))
    )


def _get_contended_lines(lines: DataFrame) -> DataFrame:
    """Return the lines for goods that may run out, labelled by connected component (``circle``).

    Components share no orders or goods, so they can be allocated independently.
    """
    contended_goods = _check_worst_case_fit(lines, "goods_id").where(~F.col("fits"))
    lines = materialize(semi_join(lines, contended_goods, "goods_id"))
    min_goods_ids = lines.groupBy("order_id").agg(*alias_columns(a=F.min("goods_id")))
    edges = lookup_join(lines, min_goods_ids, "order_id").select(
        "a", *alias_columns(b="goods_id")
    )
    components = connected_components(edges)
    contended_lines = materialize(
        relabel(lines.withColumn("circle", F.col("goods_id")), "circle", components)
    )
    release(lines, components)
    return contended_lines


def _refused_in_turn(lines: DataFrame) -> DataFrame:
    """Allocate sequentially within each component and return the rejected order ids.

    Separate components are processed in parallel.
    """

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rejected_ids = []
        for _, component_rows in groupby(rows, key=itemgetter(0)):
            allocated: Counter[int] = Counter()
            for order_id, order_rows in groupby(component_rows, key=itemgetter(1)):
                demand = [line[2:] for line in order_rows]
                if all(
                    allocated[goods_id] + qty <= available
                    for goods_id, qty, available in demand
                ):
                    allocated.update({goods_id: qty for goods_id, qty, _ in demand})
                else:
                    rejected_ids.append(order_id)
        yield pa.record_batch({"order_id": pa.array(rejected_ids, pa.int64())})

    sorted_lines = lines.repartition("circle").sortWithinPartitions(
        "circle", *QUEUE_ORDER
    )
    demand = sorted_lines.select("circle", "order_id", "goods_id", "qty", "left")
    return demand.mapInArrow(allocate_partition, "order_id bigint")


def _deduct_accepted(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Flag the ``accepted`` orders and deduct their quantities from ``left`` on later lines."""
    accepted_qty = F.when(F.col("accepted"), F.col("qty")).otherwise(0)
    flagged = join_with_match_flag(lines, accepted, "order_id", "accepted")
    cumulative = (
        Sequences.of(flagged, ["goods_id"], QUEUE_ORDER)
        .scan(taken=running_sum(accepted_qty))
        .rows
    )
    return cumulative.withColumn(
        "left", F.col("left") - F.col("taken") + accepted_qty
    ).drop("taken")


def _allocate_queue_heads(
    lines: DataFrame, max_sequential_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Allocate each component's first orders sequentially; return accepted ids and pending lines.

    Orders never depend on later ones, so truncating a component at ``max_sequential_rows`` lines
    gives exact results. An order that exceeds the limit on its own is resolved by the next parallel
    pass.
    """
    contended_lines = _get_contended_lines(lines)
    line_counts = contended_lines.groupBy("circle", *QUEUE_ORDER).count()
    cumulative = (
        Sequences.of(line_counts, ["circle"], QUEUE_ORDER)
        .scan(n_lines=running_sum("count"))
        .rows
    )
    deferred = materialize(
        cumulative.where(F.col("n_lines") > max_sequential_rows).select("order_id")
    )
    rejected = _refused_in_turn(anti_join(contended_lines, deferred, "order_id"))
    order_ids = lines.select("order_id").distinct()
    accepted = materialize_and_release(
        contended_lines, anti_join(order_ids, deferred.union(rejected), "order_id")
    )
    if deferred.isEmpty():
        release(deferred)
        return accepted, lines.limit(0)
    deferred_lines = semi_join(
        _deduct_accepted(lines, accepted), deferred, "order_id"
    ).drop("accepted")
    return accepted, materialize_and_release(
        deferred, _drop_infeasible_orders(deferred_lines)
    )


def _resolve_accepted_orders(
    demand: DataFrame, min_progress: float, max_sequential_rows: int
) -> DataFrame:
    """Return the ids of all accepted orders.

    Each decision depends on earlier ones, but most follow from stock bounds alone. Each parallel
    pass accepts or rejects every order whose outcome is independent of the pending orders, which
    tightens the bounds for the rest. When progress stalls, such as on a dependency chain, a bounded
    prefix of each connected component is processed sequentially.
    """
    accepted = []
    lines = materialize(_drop_infeasible_orders(demand))
    n_pending = lines.count()
    stall_threshold = min_progress * n_pending
    while n_pending:
        accepted.append(
            materialize(
                _check_worst_case_fit(lines, "order_id").where("fits").drop("fits")
            )
        )
        unresolved = (
            _deduct_accepted(lines, accepted[-1])
            .where(~F.col("accepted"))
            .drop("accepted")
        )
        lines = materialize_and_release(lines, _drop_infeasible_orders(unresolved))
        n_previous, n_pending = n_pending, lines.count()
        if n_pending and n_previous - n_pending < stall_threshold:
            newly_accepted, remaining = _allocate_queue_heads(
                lines, max_sequential_rows
            )
            accepted.append(newly_accepted)
            release(lines)
            lines, n_pending = remaining, remaining.count()
    all_accepted = materialize_and_release(
        lines, union_by_name(lines.select("order_id"), *accepted)
    )
    release(*accepted)
    return all_accepted


def allocate_whole_orders(
    lines: DataFrame,
    stock: DataFrame,
    min_progress: float = MIN_PROGRESS,
    max_sequential_rows: int = MAX_SEQUENTIAL_ROWS,
) -> DataFrame:
    """Allocate orders all-or-nothing, with the same result as sequential FIFO processing.

    A rejected order consumes no stock and reports the lowest ``goods_id`` with insufficient stock.
    """
    order_times = lines.groupBy("order_id").agg(*alias_columns(ts=F.min("ts")))
    demand = materialize(
        lookup_join(
            lookup_join(lines.drop("ts"), order_times, "order_id"), stock, "goods_id"
        ).select(
            *QUEUE_ORDER, "goods_id", "qty", *alias_columns(left=coalesce_zero("stock"))
        )
    )
    short_goods_id = F.min(F.when(F.col("qty") > F.col("left"), F.col("goods_id")))
    return (
        _deduct_accepted(
            demand, _resolve_accepted_orders(demand, min_progress, max_sequential_rows)
        )
        .groupBy("order_id")
        .agg(
            *alias_columns(
                units=F.sum("qty"),
                accepted=F.every("accepted"),
                short_goods_id=short_goods_id,
            )
        )
    )


def _read_demand_and_stock(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests, counts = read_tables(spark, input_dir, ORDER_REQUESTS, STOCK_COUNTS)
    return build_demand_lines(requests), get_latest_counted_stock(counts)


def allocate_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate the counted stock to the requested lines, allowing partial fills."""
    return allocate_lines(*_read_demand_and_stock(spark, input_dir))


def gate_orders_on_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accept each requested order only if the remaining counted stock covers it in full."""
    return allocate_whole_orders(*_read_demand_and_stock(spark, input_dir))
