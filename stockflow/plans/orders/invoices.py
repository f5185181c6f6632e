"""Export booked orders to accounting as numbered JSON invoices with control totals.

An export directory contains ``invoices`` (JSON Lines, partitioned by month) and a ``manifest``.
It is written to a hidden staging directory, validated, and only then renamed to its final path.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stockflow.functions.amounts import MONEY_TYPE, PRICE_TYPE, line_amount, money_sum
from stockflow.functions.columns import alias_columns, sum_columns
from stockflow.functions.dates import to_day, month_start
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.files import Location
from stockflow.sources.schemas import (
    DATE,
    GOODS,
    INT,
    LONG,
    ORDER_LINES,
    PERSONS,
    STRING,
    TIME,
    schema,
)
from stockflow.sources.scratch import materialize, new_scratch_path, scratch_scope
from stockflow.sources.tables import get_batch_name, read_tables

LINE_SCHEMA = schema(
    line_no=INT, goods_id=LONG, name=STRING, qty=LONG, unit_price=PRICE_TYPE
)
HEADER_FIELDS = dict(
    order_id=LONG,
    year=INT,
    invoice_no=LONG,
    ts=TIME,
    client_id=LONG,
    client_name=STRING,
)
INVOICE_SCHEMA = schema(
    **HEADER_FIELDS, lines=ArrayType(LINE_SCHEMA), total=MONEY_TYPE, month=DATE
)
MANIFEST_SCHEMA = schema(month=DATE, n_invoices=LONG, n_lines=LONG, total=MONEY_TYPE)
# Preserve microseconds; Spark's default format truncates timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def compute_order_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking the client and timestamp from its first line."""
    header_aggs = {name: F.min_by(name, "line_no") for name in ("client_id", "ts")}
    aggregates = alias_columns(
        **header_aggs, n_lines=F.count("*"), total=money_sum(line_amount())
    )
    orders = order_lines.groupBy("order_id").agg(*aggregates)
    return orders.withColumns(
        {"year": F.year(to_day("ts")), "month": month_start("ts")}
    )


def _with_client_name(orders: DataFrame, persons: DataFrame) -> DataFrame:
    return lookup_join(
        orders,
        persons.select("client_id", *alias_columns(client_name="name")),
        "client_id",
    )


def build_invoice_headers(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Add a per-year invoice number and the client name to the output of ``compute_order_totals``."""
    orders_by_year = Sequences.of(orders, ["year"], ["ts", "order_id"])
    return _with_client_name(
        orders_by_year.scan(invoice_no=running_count()).rows, persons
    )


def _nest_lines(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    lines = lookup_join(
        order_lines, goods.select("goods_id", "name"), "goods_id"
    ).groupBy("order_id")
    return lines.agg(
        F.sort_array(F.collect_list(F.struct(*LINE_SCHEMA.names))).alias("lines")
    )


def _compute_control_totals(invoices: DataFrame) -> DataFrame:
    aggregates = (
        *alias_columns(n_invoices=F.count("*")),
        *sum_columns("n_lines"),
        *alias_columns(total=money_sum("total")),
    )
    return invoices.groupBy("month").agg(*aggregates)


def read_invoices(export: Location) -> DataFrame:
    """Read the invoices from an export directory."""
    reader = export.spark.read.schema(INVOICE_SCHEMA).options(
        **JSON_OPTIONS, mode="FAILFAST"
    )
    return reader.json((export / "invoices").path)


def validate_export(export: Location) -> None:
    """Raise ``ValueError`` unless the invoice lines reconcile with the manifest for every month."""
    amounts = F.transform(
        "lines", lambda line: line_amount(line["qty"], line["unit_price"])
    )
    total = F.aggregate(
        amounts, F.lit(0).cast(MONEY_TYPE), lambda acc, x: (acc + x).cast(MONEY_TYPE)
    )
    invoices = read_invoices(export).withColumns(
        {"n_lines": F.size("lines"), "total": total}
    )
    manifest = export.spark.read.schema(MANIFEST_SCHEMA).json(
        (export / "manifest").path
    )
    if mismatches := set(_compute_control_totals(invoices).collect()) ^ set(
        manifest.collect()
    ):
        months = ", ".join(sorted({f"{row.month:%Y-%m}" for row in mismatches}))
        raise ValueError(
            f"the invoices in {export.path} differ from their manifest in {months}"
        )


@scratch_scope()
def write_export(
    export: Location, order_lines: DataFrame, persons: DataFrame, goods: DataFrame
) -> None:
    """Write the invoices for all orders and their manifest to a new directory."""
    orders = materialize(compute_order_totals(order_lines))
    headers = build_invoice_headers(orders, persons)
    invoices = headers.join(_nest_lines(order_lines, goods), "order_id").select(
        INVOICE_SCHEMA.names
    )
    writer = invoices.hint("rebalance", "month").write.partitionBy("month")
    writer.options(**JSON_OPTIONS).json((export / "invoices").path)
    # Control totals skip invoice numbering but keep the join, as duplicate clients duplicate invoices.
    _compute_control_totals(_with_client_name(orders, persons)).write.json(
        (export / "manifest").path
    )


def export_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every booked order as an invoice and return the invoices read back from the export.

    The export name is derived from the input files, so a rerun only revalidates the existing export.
    """
    tables = ORDER_LINES, PERSONS, GOODS
    sources = read_tables(spark, input_dir, *tables)
    root = Location(spark, output_dir or new_scratch_path(spark, "exports"))
    export = root / get_batch_name(spark, "export", input_dir, *tables).replace(
        ":", "-"
    )
    if export.exists():
        validate_export(export)
    else:
        staging_dir = root / f"_draft-{uuid4().hex}"
        write_export(staging_dir, *sources)
        validate_export(staging_dir)
        staging_dir.rename(export)
    return read_invoices(export).select(
        *HEADER_FIELDS, *alias_columns(goods_names="lines.name"), "total"
    )
