"""Compact the small files of stored tables and vacuum the files they replace."""

from dataclasses import replace as changed
from warnings import warn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.sources.schemas import DATE, ORDER_LINES, Table
from stockflow.sources.store import (
    MERGE_BATCH_PREFIX,
    NULL_PARTITION,
    TableStore,
    Write,
    append,
    replace,
)
from stockflow.sources.tables import get_batch_name, read_table

MAX_ROWS_PER_FILE = 250_000
ORDER_HISTORY = changed(ORDER_LINES, name="order_history")


def compact_files(
    store: TableStore, table: Table, file_rows: int = MAX_ROWS_PER_FILE
) -> None:
    """Rewrite, in one commit, each partition that has more files than its row count requires.

    An unpartitioned table is treated as a single partition. Columns added by other jobs are
    preserved, and change records appended by a stream are merged into the current rows.
    """
    df = store.scan(table)
    partition = (
        table.partitioning.value() if table.partitioning else F.lit(None)
    ).cast("string")
    partition = F.coalesce(partition, F.lit(NULL_PARTITION)).alias("month")
    rows_per_file = (
        df.select(partition, F.input_file_name().alias("file"))
        .groupBy("month", "file")
        .count()
    )
    file_counts = alias_columns(
        needed=F.ceil(F.sum("count") / file_rows), found=F.count("*")
    )
    fragmented_partitions = (
        rows_per_file.groupBy("month")
        .agg(*file_counts)
        .where(F.col("found") > F.col("needed"))
    )
    target_counts = dict(fragmented_partitions.select("month", "needed").collect())
    if not target_counts:
        return

    merged_schema = (
        store.spark.read.option("mergeSchema", True).parquet(*df.inputFiles()).schema
    )
    table = table.extended(
        **{f.name: f.dataType for f in merged_schema if f.name not in table.columns}
    )
    df = store.read(table, target_counts if table.partitioning else None)
    num_files = F.map_from_arrays(
        F.lit(list(target_counts)), F.lit(list(target_counts.values()))
    )[partition]
    repartitioned_df = df.repartition(
        sum(target_counts.values()), partition, F.pmod(F.hash(*df.columns), num_files)
    )
    mode = "replace_partitions" if table.partitioning else "replace"
    write = Write(table, repartitioned_df, mode, dealt=True)
    store.commit(
        f"{MERGE_BATCH_PREFIX}{len(store.batches())}",
        write,
        covers=store.batches_covered(table),
    )


def vacuum_table(store: TableStore, table: Table) -> list[str]:
    """Delete superseded folders written by this run. Warn about and return other unused folders."""
    store.remove_retired(table)
    if unused_folders := store.unused_folders(table):
        warn(
            f"earlier runs left unused folders for you to remove: {' '.join(unused_folders)}",
            stacklevel=2,
        )
    return unused_folders


def _arrival_quarter() -> Column:
    return F.trunc(to_day("arrived_at"), "quarter")


def _write_by_quarter(store: TableStore, run_name: str, lines: DataFrame) -> None:
    for index, (quarter_start,) in enumerate(
        sorted(lines.select(_arrival_quarter()).distinct().collect())
    ):
        write_fn = append if index else replace
        store.commit(
            f"{run_name}/{quarter_start}",
            write_fn(ORDER_HISTORY, lines.where(_arrival_quarter() == quarter_start)),
        )
    compact_files(store, ORDER_HISTORY)
    store.remove_retired(ORDER_HISTORY)


def compact_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order history by arrival quarter, compact its files, and summarize each month.

    A new table is built in staging and published with a single rename, so an interrupted run leaves
    no orphan files in it. Metrics are always computed from all files in the table's folder. After a
    run on different input, they therefore include that run's output until its owner deletes the
    folders listed in the warning.
    """
    lines = read_table(spark, input_dir, ORDER_LINES)
    store = TableStore(spark, output_dir)
    run_name = get_batch_name(spark, "quarter", input_dir, ORDER_LINES)
    table_dir = store.root / ORDER_HISTORY.name
    origin_marker = f"{ORDER_HISTORY.name}/_origin"
    if not table_dir.exists():
        with store.staging() as staging_store:
            _write_by_quarter(staging_store, run_name, lines)
            (staging_store.root / origin_marker).write_text(run_name)
            (staging_store.root / ORDER_HISTORY.name).rename(table_dir)
    if (store.root / origin_marker).exists() and not store.has_table(ORDER_HISTORY):
        store.adopt((store.root / origin_marker).read_text(), ORDER_HISTORY)
    if not store.has_batch(run_name):
        _write_by_quarter(store, run_name, lines)
    vacuum_table(store, ORDER_HISTORY)

    stored_df = spark.read.schema(ORDER_HISTORY.extended(month=DATE).schema).parquet(
        table_dir.path
    )
    file_metrics = (
        stored_df.withColumn("file", F.input_file_name())
        .groupBy("month", "file")
        .agg(
            *alias_columns(
                quarters=F.collect_set(_arrival_quarter()),
                n_rows=F.count("*"),
                units=F.sum("qty"),
                amount=money_sum(line_amount()),
            )
        )
    )
    aggregates = alias_columns(
        n_appends=F.size(F.array_distinct(F.flatten(F.collect_set("quarters")))).cast(
            "bigint"
        ),
        n_rows=F.sum("n_rows"),
        units=F.sum("units"),
        amount=money_sum("amount"),
        n_files=F.count("*"),
    )
    return file_metrics.groupBy("month").agg(*aggregates)
