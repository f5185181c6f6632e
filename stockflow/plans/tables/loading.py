"""Load the warehouse's stored tables from its source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock.ledger import with_reject_reason
from stockflow.sources.schemas import (
    GOODS,
    LONG,
    ORDER_LINES,
    PERSONS,
    RECEIPTS,
    STRING,
    Table,
    schema,
)
from stockflow.sources.store import TableStore, replace
from stockflow.sources.tables import get_batch_name, check_replaceable, read_tables

DIMENSION_TABLES = (PERSONS, GOODS)
FACT_TABLES = (RECEIPTS, ORDER_LINES)

LOAD_AUDIT = Table("load_audit", schema(table_name=STRING, rows_read=LONG, copies=LONG))


def load_sources(
    store: TableStore, batch_name: str, sources: dict[Table, DataFrame]
) -> None:
    """Overwrite the four stored tables with their deduplicated source rows, in one commit.

    Receipts and order lines that are not valid stock movements are quarantined with a reject reason.
    If other jobs have written rows to these tables, the load fails before it writes anything.
    """
    if store.has_batch(batch_name):
        return
    check_replaceable(store, *sources)
    writes = [replace(table, sources[table].distinct()) for table in DIMENSION_TABLES]
    for table in FACT_TABLES:
        validated_df = with_reject_reason(sources[table], sources[GOODS]).distinct()
        writes.append(replace(table, validated_df.where(F.isnull("reject_reason"))))
        writes.append(
            replace(table.quarantine, validated_df.where(F.isnotnull("reject_reason")))
        )
    audits = [_audit_source(table, df) for table, df in sources.items()]
    store.commit(batch_name, *writes, replace(LOAD_AUDIT, union_by_name(*audits)))


def _audit_source(table: Table, source_df: DataFrame) -> DataFrame:
    """Count a source's total and duplicate rows, independently of what is stored."""
    row_counts = source_df.groupBy(table.columns).count()
    occurrences = F.col("count")
    return _aggregate_table_metrics(
        table,
        row_counts,
        rows_read=coalesce_zero(F.sum(occurrences)),
        copies=coalesce_zero(F.sum(occurrences - 1)),
    )


def _aggregate_table_metrics(
    table: Table, df: DataFrame, **aggregates: Column
) -> DataFrame:
    return df.agg(*alias_columns(table_name=F.lit(table.name), **aggregates))


def build_load_report(store: TableStore, batch_name: str) -> DataFrame:
    """Report, per table, how many rows a load read and how many were stored or quarantined."""

    def read_batch(table: Table) -> DataFrame:
        return store.written_by(table, batch_name)

    metrics = union_by_name(
        read_batch(LOAD_AUDIT),
        *[
            _aggregate_table_metrics(t, read_batch(t), loaded=F.count("*"))
            for t in DIMENSION_TABLES
        ],
        *[
            _aggregate_table_metrics(
                t, read_batch(t), loaded=F.count("*"), units=coalesce_zero(F.sum("qty"))
            )
            for t in FACT_TABLES
        ],
        *[
            _aggregate_table_metrics(t, read_batch(t.quarantine), rejected=F.count("*"))
            for t in FACT_TABLES
        ],
    )
    report = metrics.groupBy("table_name").agg(
        *sum_columns("rows_read", "copies", "loaded", "units"),
        *alias_columns(rejected=coalesce_zero(F.sum("rejected"))),
    )
    return report.select(
        "table_name", "rows_read", "copies", "rejected", "loaded", "units"
    )


def load_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load persons, goods, receipts and order lines into stored tables and report on each."""
    tables = (*DIMENSION_TABLES, *FACT_TABLES)
    sources = dict(zip(tables, read_tables(spark, input_dir, *tables)))
    store = TableStore(spark, output_dir)
    batch_name = store.rebuild_name(
        LOAD_AUDIT, get_batch_name(spark, "load", input_dir, *tables)
    )
    load_sources(store, batch_name, sources)
    return build_load_report(store, batch_name)
