"""Apply resubmitted order requests as corrections to booked orders.

A correction replaces an order's contents but keeps its original client and timestamp. The order
lines, their archive, the correction statuses and the updated load are committed atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount
from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    is_null_or_non_positive,
    coalesce_zero,
)
from stockflow.operators.joins import semi_join, lookup_join, anti_join
from stockflow.operators.sequences import Sequences, last_non_null, running_count
from stockflow.operators.unions import union_by_name
from stockflow.plans.cycle import INITIAL_STATE_BATCH, post_movements
from stockflow.plans.load.state import (
    DELTA_COLUMNS,
    STORE_STATE,
    compute_net_changes,
    rebuild_state,
    build_state_write,
)
from stockflow.plans.orders.booking import (
    ORDER_HEADERS,
    PRICED_LINES,
    order_total_aggregates,
)
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import (
    LONG,
    ORDER_LINES,
    ORDER_REQUESTS,
    RECEIPTS,
    STRING,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import (
    TableStore,
    Write,
    append,
    collect_partitions,
    replace_partitions,
)
from stockflow.sources.tables import get_batch_name, read_tables, seed_table

CORRECTIONS = Table("order_corrections", schema(order_id=LONG, status=STRING))
REJECTED_CORRECTIONS = Table("rejected_corrections", ORDER_REQUESTS.quarantine.schema)
REPLACED_LINES = Table("replaced_order_lines", ORDER_LINES.schema)


def compare_items(
    requests: DataFrame, booked_lines: DataFrame, goods: DataFrame
) -> DataFrame:
    """Return the requested ``qty``, ``booked_qty`` and applicable price per order and item."""
    requested_lines = requests.select("order_id", "goods_id", "qty", "arrived_at")
    booked_cols = alias_columns(
        booked_qty="qty", header=F.struct("line_no", "client_id", "ts")
    )
    combined = union_by_name(
        requested_lines.withColumn("bad_qty", is_null_or_non_positive("qty")),
        booked_lines.select(
            "order_id", "goods_id", "line_no", "unit_price", *booked_cols
        ),
    )
    items = combined.groupBy("order_id", "goods_id").agg(
        *alias_columns(
            qty=F.sum("qty"),
            bad_qty=F.some("bad_qty"),
            arrived_at=F.max("arrived_at"),
            booked_qty=F.sum("booked_qty"),
            booked_price=F.min_by("unit_price", "line_no"),
            header=F.min("header"),
        )
    )
    priced = lookup_join(
        items,
        goods.select("goods_id", *alias_columns(list_price="unit_price")),
        "goods_id",
    )
    return priced.withColumn("unit_price", F.coalesce("booked_price", "list_price"))


def validate_corrections(items: DataFrame) -> DataFrame:
    """Return each order's ``status``, ``reject_reason`` and the ``header`` of its first line."""
    is_requested = F.isnotnull("bad_qty")
    reason = first_matching_label(
        unknown_goods=F.some(is_requested & F.isnull("list_price")),
        bad_qty=F.some("bad_qty"),
    )
    status = first_matching_label(
        rejected=F.isnotnull(reason),
        unchanged=F.every(F.col("qty").eqNullSafe(F.col("booked_qty"))),
        corrected=F.lit(True),
    )
    header_aggs = alias_columns(header=F.min("header"), arrived_at=F.max("arrived_at"))
    return items.groupBy("order_id").agg(
        *alias_columns(status=status, reject_reason=reason), *header_aggs
    )


def build_corrected_lines(items: DataFrame, corrected_orders: DataFrame) -> DataFrame:
    """Build one line per requested item of each corrected order, numbered from 1 by ``goods_id``."""
    requested = items.where(F.isnotnull("qty")).select(
        "order_id", "goods_id", "qty", "unit_price"
    )
    headers = corrected_orders.select(
        "order_id", "header.client_id", "header.ts", "arrived_at"
    )
    lines = lookup_join(requested, headers, "order_id", "inner")
    numbered = (
        Sequences.of(lines, ["order_id"], ["goods_id"]).scan(place=running_count()).rows
    )
    priced = numbered.withColumns(
        {"line_no": F.col("place").cast("int"), "amount": line_amount()}
    )
    return priced.select(PRICED_LINES.columns)


def _build_load_correction_write(
    store: TableStore,
    old_movements: DataFrame,
    new_movements: DataFrame,
    final_movements: DataFrame,
) -> Write:
    """Build the write that replaces ``old_movements`` with ``new_movements`` in the stored load.

    The row for an affected timestamp is deleted if ``final_movements`` has no movement at that time.
    """
    reversals = old_movements.withColumns(
        {delta: -F.col(delta) for delta in DELTA_COLUMNS}
    )
    changes = materialize(compute_net_changes(union_by_name(new_movements, reversals)))
    active_timestamps = semi_join(
        final_movements.select("ts"), changes, "ts"
    ).distinct()
    obsolete_rows = anti_join(changes, active_timestamps, "ts").withColumns(
        dict.fromkeys(DELTA_COLUMNS, F.lit(0))
    )
    state = anti_join(
        build_state_write(store, changes).rows, obsolete_rows, ["ts", *DELTA_COLUMNS]
    )
    return replace_partitions(
        STORE_STATE, state, collect_partitions(STORE_STATE, changes)
    )


@scratch_scope()
def apply_corrections(
    store: TableStore,
    batch: str,
    requests: DataFrame,
    receipts: DataFrame,
    goods: DataFrame,
) -> None:
    """Idempotently apply a batch of corrections, ignoring requests that match no stored order.

    Only month partitions with replaced lines are rewritten, plus the load from the earliest onward.
    """
    if store.has_batch(batch):
        return
    requested_ids = requests.select("order_id").distinct()
    booked_lines = materialize(
        semi_join(store.read(ORDER_LINES), requested_ids, "order_id")
    )
    requests = semi_join(
        requests, booked_lines.select("order_id").distinct(), "order_id"
    )
    items = materialize(compare_items(requests, booked_lines, goods))
    statuses = materialize(validate_corrections(items))
    corrected_orders = statuses.where(F.col("status") == "corrected")
    old_lines = semi_join(booked_lines, corrected_orders, "order_id")
    new_lines = materialize(build_corrected_lines(items, corrected_orders))
    months = collect_partitions(ORDER_LINES, old_lines)

    def build_replacement_write(table: Table, rows: DataFrame) -> Write:
        unchanged_rows = anti_join(
            store.read(table, months), corrected_orders, "order_id"
        )
        return replace_partitions(table, unchanged_rows.unionByName(rows), months)

    lines_write = build_replacement_write(PRICED_LINES, new_lines)
    receipt_entries = ledger.to_receipt_entries(
        union_by_name(receipts, store.read(RECEIPTS))
    )
    final_entries = union_by_name(
        receipt_entries, ledger.to_sale_entries(lines_write.rows)
    )
    entries = (
        ledger.to_sale_entries(old_lines),
        ledger.to_sale_entries(new_lines),
        final_entries,
    )
    reject_reasons = statuses.select("order_id", "reject_reason").dropna()
    writes = [
        lines_write,
        append(REPLACED_LINES, old_lines),
        append(CORRECTIONS, statuses),
        append(
            REJECTED_CORRECTIONS,
            lookup_join(requests, reject_reasons, "order_id", "inner"),
        ),
        _build_load_correction_write(
            store, *[ledger.build_movements(rows, goods) for rows in entries]
        ),
    ]
    if store.has_table(ORDER_HEADERS):
        headers = new_lines.groupBy("order_id", "client_id", "ts").agg(
            *order_total_aggregates()
        )
        headers = semi_join(headers, store.read(ORDER_HEADERS, months), "order_id")
        writes.append(build_replacement_write(ORDER_HEADERS, headers))
    store.commit(batch, *writes, covers=store.batches_covered(STORE_STATE))


def build_correction_report(
    statuses: DataFrame, order_lines: DataFrame, state: DataFrame
) -> DataFrame:
    """Enrich each status with order totals and ``store_volume`` as of the order's earliest ``ts``."""
    lines = semi_join(order_lines, statuses, "order_id").withColumn(
        "amount", line_amount()
    )
    totals = lines.groupBy("order_id").agg(
        *order_total_aggregates(), *alias_columns(ts=F.min("ts"))
    )
    orders = materialize(statuses.join(totals, "order_id"))
    timeline = Sequences.of(
        union_by_name(state.select("ts", "volume"), orders), [], ["ts", "order_id"]
    )
    with_volume = timeline.scan(level=last_non_null("volume")).rows.where(
        F.isnotnull("order_id")
    )
    return with_volume.select(
        *orders.drop("ts").columns, *alias_columns(store_volume=coalesce_zero("level"))
    )


def correct_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply resubmitted requests as corrections to the stored orders and update the stored load.

    If the store has no order lines or load yet, they are first seeded from the input.
    """
    tables = ORDER_REQUESTS, *ledger.LEDGER_SOURCES
    requests, receipts, order_lines, goods = read_tables(spark, input_dir, *tables)
    store = TableStore(spark, output_dir)
    seed_table(store, ORDER_LINES, order_lines)
    if not store.has_table(STORE_STATE):
        rebuild_state(store, INITIAL_STATE_BATCH, receipts, order_lines, goods)
    post_movements(store, goods)
    batch = get_batch_name(spark, "corrections", input_dir, ORDER_REQUESTS)
    apply_corrections(store, batch, requests, receipts, goods)
    statuses = store.written_by(CORRECTIONS, batch)
    return build_correction_report(
        statuses, store.read(ORDER_LINES), store.read(STORE_STATE)
    )
