"""Store the order history as a table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import line_amount, money_sum
from stockflow.functions.columns import first_matching_label, alias_columns
from stockflow.functions.dates import timestamp_literal
from stockflow.sources.schemas import ORDER_LINES, Table
from stockflow.sources.store import (
    TableStore,
    Write,
    append,
    collect_partitions,
    replace,
    replace_partitions,
)
from stockflow.sources.tables import get_batch_name, check_replaceable, read_table


def append_by_partition_rewrite(
    store: TableStore, table: Table, new_df: DataFrame
) -> Write:
    """Append rows by rewriting the affected partitions, which also compacts their small files."""
    existing_df = store.read(table, collect_partitions(table, new_df))
    return replace_partitions(table, existing_df.unionByName(new_df))


def write_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    append_from: str = "2024-07-01",
    replace_from: str = "2024-10-01",
) -> DataFrame:
    """Write the order history in three steps by arrival time, and summarize each stored month.

    The earliest arrivals create the table, those from ``append_from`` on are appended, and those
    from ``replace_from`` on rewrite only their own month partitions. Files that this run wrote and
    then superseded are deleted. Fails if other jobs have written orders to the table.
    """
    lines = read_table(spark, input_dir, ORDER_LINES)
    write_step = first_matching_label(
        create=F.col("arrived_at") < timestamp_literal(append_from),
        append=F.col("arrived_at") < timestamp_literal(replace_from),
        replace=F.lit(True),
    )
    store = TableStore(spark, output_dir)
    batch_name = get_batch_name(
        spark, f"history[{append_from},{replace_from}]", input_dir, ORDER_LINES
    )
    run_name = store.rebuild_name(ORDER_LINES, batch_name)
    check_replaceable(store, ORDER_LINES)
    store.commit(
        f"{run_name}/create", replace(ORDER_LINES, lines.where(write_step == "create"))
    )
    store.commit(
        f"{run_name}/append", append(ORDER_LINES, lines.where(write_step == "append"))
    )
    store.commit(
        f"{run_name}/replace",
        append_by_partition_rewrite(
            store, ORDER_LINES, lines.where(write_step == "replace")
        ),
    )
    store.remove_retired(ORDER_LINES)

    aggregates = alias_columns(
        n_rows=F.count("*"),
        units=F.sum("qty"),
        amount=money_sum(line_amount()),
        arrived_at=F.max("arrived_at"),
    )
    monthly_metrics = store.scan(ORDER_LINES).groupBy("month").agg(*aggregates)
    return monthly_metrics.withColumn("last_write", write_step).drop("arrived_at")
