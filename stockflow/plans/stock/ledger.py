"""The signed stock ledger, from which all stock and load metrics are derived.

A receipt adds its quantity and a booked order line subtracts its quantity. An entry is a
*movement* if it has a timestamp, a positive quantity and an item that is in the catalogue.
Duplicate receipts count once. Stock starts at 0 and may become negative.

A row whose volume overflows a bigint is treated as a data error. ``build_movements`` drops it, and
reports that aggregate an item's units before looking up its volume show that volume as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    is_null_or_non_positive,
    coalesce_zero,
)
from stockflow.operators.joins import lookup_join, join_with_match_flag
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import (
    GOODS,
    INT,
    LONG,
    ORDER_LINES,
    RECEIPTS,
    STRING,
    TIME,
    Table,
    by_month,
    schema,
)
from stockflow.sources.store import TableStore, replace
from stockflow.sources.tables import get_batch_name, read_tables

LEDGER_SOURCES = (RECEIPTS, ORDER_LINES, GOODS)

_ENTRY_FIELDS = dict(kind=STRING, ref_id=LONG, line_no=INT, goods_id=LONG, ts=TIME)
MOVEMENTS = Table(
    "movements",
    schema(**_ENTRY_FIELDS, units_delta=LONG, volume_delta=LONG),
    by_month("ts"),
)
REJECTED_MOVEMENTS = Table(
    "rejected_movements", schema(**_ENTRY_FIELDS, qty=LONG, reject_reason=STRING)
)


def to_receipt_entries(receipts: DataFrame) -> DataFrame:
    """Convert receipts to unvalidated ledger entries. The caller is responsible for deduplication."""
    entry_columns = alias_columns(
        kind=F.lit("receipt"), ref_id="receipt_id", line_no=F.lit(0), units_delta="qty"
    )
    return receipts.select(
        *entry_columns, "goods_id", "ts", "qty", "unit_cost", "arrived_at"
    )


def to_sale_entries(order_lines: DataFrame) -> DataFrame:
    """Convert order lines to unvalidated ledger entries."""
    entry_columns = alias_columns(
        kind=F.lit("sale"), ref_id="order_id", units_delta=-F.col("qty")
    )
    passthrough_columns = "line_no", "goods_id", "ts", "qty", "unit_price", "arrived_at"
    return order_lines.select(*entry_columns, *passthrough_columns)


def entries(receipts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Union deduplicated receipts and all order lines into one schema, without validating them."""
    return union_by_name(
        to_receipt_entries(receipts.distinct()), to_sale_entries(order_lines)
    )


def is_complete() -> Column:
    """Check whether a row has a timestamp, an item and a positive quantity."""
    return F.isnotnull("ts") & F.isnotnull("goods_id") & (F.col("qty") > 0)


def is_sale() -> Column:
    return F.col("units_delta") < 0


def units_in() -> Column:
    """Return a movement's inbound units, or 0 for a sale."""
    return F.greatest(F.col("units_delta"), F.lit(0))


def units_out() -> Column:
    """Return a movement's outbound units, or 0 for a receipt."""
    return F.greatest(-F.col("units_delta"), F.lit(0))


def volume_of(units_col: str) -> Column:
    """Return the total volume of ``units_col``: 0 if ``unit_volume`` is null, null on overflow."""
    return F.try_multiply(units_col, coalesce_zero("unit_volume"))


def build_movements(ledger_entries: DataFrame, goods: DataFrame) -> DataFrame:
    """Return the valid entries with the item's ``unit_volume`` and the signed ``volume_delta``."""
    unit_volumes = goods.select("goods_id", "unit_volume")
    matched = lookup_join(
        ledger_entries.where(is_complete()), unit_volumes, "goods_id", "inner"
    )
    with_volume = matched.withColumn("volume_delta", volume_of("units_delta"))
    return with_volume.where(F.isnotnull("volume_delta"))


def with_reject_reason(
    df: DataFrame, goods: DataFrame, **extra_reasons: Column
) -> DataFrame:
    """Add a ``reject_reason`` to receipts, order lines or entries; it is null for valid rows."""
    reason = first_matching_label(
        missing_ts=F.isnull("ts"),
        unknown_goods=~F.col("listed"),
        bad_qty=is_null_or_non_positive("qty"),
        **extra_reasons,
    )
    flagged = join_with_match_flag(
        df, goods.select("goods_id", "unit_volume"), "goods_id", "listed"
    )
    return flagged.withColumn("reject_reason", reason).drop("listed", "unit_volume")


def get_rejected_entries(
    receipts: DataFrame, order_lines: DataFrame, goods: DataFrame
) -> DataFrame:
    """Return the distinct entries that fail validation, with their ``reject_reason``."""
    raw_entries = union_by_name(
        to_receipt_entries(receipts), to_sale_entries(order_lines)
    )
    validated = with_reject_reason(
        raw_entries, goods, volume_overflow=F.isnull(volume_of("units_delta"))
    )
    return validated.where(F.isnotnull("reject_reason")).distinct()


def read_entries(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the unvalidated ledger entries and the goods catalogue from ``input_dir``."""
    receipts, order_lines, goods = read_tables(spark, input_dir, *LEDGER_SOURCES)
    return entries(receipts, order_lines), goods


def read_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all movements from the source tables in ``input_dir``."""
    return build_movements(*read_entries(spark, input_dir))


def stock_movements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger partitioned by month, quarantine invalid rows and return the ledger."""
    receipts, order_lines, goods = read_tables(spark, input_dir, *LEDGER_SOURCES)
    store = TableStore(spark, output_dir)
    store.commit(
        store.rebuild_name(
            MOVEMENTS, get_batch_name(spark, "ledger", input_dir, *LEDGER_SOURCES)
        ),
        replace(MOVEMENTS, build_movements(entries(receipts, order_lines), goods)),
        replace(REJECTED_MOVEMENTS, get_rejected_entries(receipts, order_lines, goods)),
    )
    return store.read(MOVEMENTS)
