"""Delivery ingestion: parse raw text lines from the docks and load each receipt exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import PRICE_TYPE
from stockflow.functions.columns import first_matching_label, alias_columns
from stockflow.operators.joins import lookup_join, join_with_match_flag
from stockflow.sources.schemas import (
    DELIVERY_LINES,
    GOODS,
    LONG,
    RECEIPTS,
    STRING,
    TIME,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import get_batch_name, read_tables

# The fields of a line, in order, and their accepted formats. Patterns end in \z because $ would
# also match before a trailing newline.
FIELDS = ("receipt_id", "ts", "goods_id", "qty", "unit_cost")
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
COST_PATTERN = r"^[0-9]{1,16}[.,][0-9]{2}\z"
ISO_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
DOTTED_TIME_PATTERN = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"

ERROR_STATUSES = ("malformed", "unknown_goods", "bad_qty")

DELIVERY_LOG = Table(
    "delivery_log",
    schema(
        line_id=LONG,
        status=STRING,
        receipt_id=LONG,
        ts=TIME,
        goods_id=LONG,
        qty=LONG,
        unit_cost=PRICE_TYPE,
    ),
)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(LONG))


def _parse_timestamp(text: Column) -> Column:
    iso_text = F.regexp_replace(text, DOTTED_TIME_PATTERN, "$3-$2-$1 $4:00")
    return F.when(iso_text.rlike(ISO_TIME_PATTERN), iso_text.try_cast(TIME))


def _parse_cost(text: Column) -> Column:
    return F.when(
        text.rlike(COST_PATTERN), F.translate(text, ",", ".").try_cast(PRICE_TYPE)
    )


def parse_lines(delivery_lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields, or set ``status`` to ``skipped`` (blank, header) or ``malformed``."""
    raw_fields = {
        name: F.trim(F.get("_fields", index)) for index, name in enumerate(FIELDS)
    }
    parsed_fields = {
        "receipt_id": _parse_integer(raw_fields["receipt_id"]),
        "ts": _parse_timestamp(raw_fields["ts"]),
        "goods_id": _parse_integer(raw_fields["goods_id"]),
        "qty": _parse_integer(raw_fields["qty"]),
        "unit_cost": _parse_cost(raw_fields["unit_cost"]),
    }
    is_well_formed = (
        (F.size("_fields") == len(FIELDS))
        & F.isnotnull("receipt_id")
        & F.isnotnull("ts")
        & F.isnotnull("goods_id")
        & F.isnotnull("qty")
        & (F.isnotnull("unit_cost") | (raw_fields["unit_cost"] == ""))
    )
    is_blank = F.isnull("raw_line") | (F.trim("raw_line") == "")
    status = first_matching_label(
        skipped=is_blank | (raw_fields["receipt_id"] == FIELDS[0]),
        malformed=~is_well_formed,
    )
    return (
        delivery_lines.withColumn("_fields", F.split("raw_line", ";"))
        .withColumns(parsed_fields)
        .withColumn("status", status)
        .withColumns({name: F.when(F.isnull("status"), F.col(name)) for name in FIELDS})
        .drop("_fields")
    )


def validate_lines(
    delivery_lines: DataFrame, goods: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Parse the lines and assign each a ``status``; a new receipt's first valid line is ``loaded``."""
    error_status = first_matching_label(
        unknown_goods=~F.col("listed"), bad_qty=F.col("qty") < 1
    )
    validated = materialize(
        join_with_match_flag(
            parse_lines(delivery_lines), goods.select("goods_id"), "goods_id", "listed"
        )
        .withColumn("status", F.coalesce("status", error_status))
        .drop("listed")
    )
    first_lines = (
        validated.where(F.isnull("status"))
        .groupBy("receipt_id")
        .agg(*alias_columns(first_line=F.min("line_id")))
        .join(receipts.select("receipt_id").distinct(), "receipt_id", "left_anti")
    )
    dedup_status = first_matching_label(
        loaded=F.col("line_id") == F.col("first_line"), repeat=F.lit(True)
    )
    with_first_line = lookup_join(validated, first_lines, "receipt_id")
    return with_first_line.withColumn(
        "status", F.coalesce("status", dedup_status)
    ).drop("first_line")


@scratch_scope()
def take_in_deliveries(
    store: TableStore,
    batch: str,
    delivery_lines: DataFrame,
    goods: DataFrame,
    receipts: DataFrame,
) -> None:
    """Append receipts not yet in ``receipts`` or the store, quarantine invalid lines and log all lines."""
    if store.has_batch(batch):
        return
    existing_ids = receipts.select("receipt_id").union(
        store.read(RECEIPTS).select("receipt_id")
    )
    validated = materialize(validate_lines(delivery_lines, goods, existing_ids))
    new_receipts = validated.where(F.col("status") == "loaded")
    rejected = validated.where(F.col("status").isin(*ERROR_STATUSES))
    rejected = rejected.withColumnRenamed("status", "reject_reason")
    store.commit(
        batch,
        append(RECEIPTS, new_receipts),
        store.append_unseen(DELIVERY_LINES.quarantine, rejected),
        append(DELIVERY_LOG, validated),
    )


def load_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivery lines as receipts, quarantine invalid ones and return each line's status."""
    tables = read_tables(spark, input_dir, DELIVERY_LINES, GOODS, RECEIPTS)
    store = TableStore(spark, output_dir)
    batch = get_batch_name(spark, "deliveries", input_dir, DELIVERY_LINES)
    take_in_deliveries(store, batch, *tables)
    return store.written_by(DELIVERY_LOG, batch)
