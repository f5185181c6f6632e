"""Helpers for running vectorized Python functions over a DataFrame in bounded-size chunks.

The supplied functions take Arrow tables and return their result as columns in schema order.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.llm.arrays import ArrowColumn, split_by_weight

Columns = Sequence[ArrowColumn | np.ndarray | Sequence]

# Small enough for the arrays derived from a chunk of text to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and default to single-threaded tokenizers."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a serializable function that builds an Arrow table with ``schema`` from columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_column(
        values: ArrowColumn | np.ndarray | Sequence, data_type: pa.DataType
    ) -> ArrowColumn:
        return (
            values.cast(data_type)
            if isinstance(values, ArrowColumn)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.table(
        list(map(cast_column, columns, arrow_schema.types)), schema=arrow_schema
    )


def rows_to_columns(rows: list[tuple], num_columns: int) -> Columns:
    """Transpose rows into columns, returning ``num_columns`` empty columns if there are no rows."""
    return list(zip(*rows)) or [[]] * num_columns


def iter_chunks(table: pa.Table) -> Iterator[pa.Table]:
    """Split a table into row slices with about ``CHUNK_BYTES`` of string and binary data each."""
    row_sizes = np.ones(table.num_rows, np.int64)
    for column in table.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (table[row_slice] for row_slice in split_by_weight(row_sizes, CHUNK_BYTES))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.Table]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a function to each partition's chunk iterator. It may yield any number of results."""
    configure_workers(df.sparkSession)
    make_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in iter_chunks(pa.table(batch))
        ):
            yield from make_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each chunk of rows. Chunks are never empty."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def sum_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.Table]], np.ndarray], size: int
) -> np.ndarray:
    """Sum one vector of length ``size`` per partition, collecting only the total to the driver."""

    def compute_sparse_vector(chunks: Iterator[pa.Table]) -> Iterator[Columns]:
        vector = func(chunks)
        indices = np.flatnonzero(vector)
        yield indices, vector[indices].astype(np.float64)

    partials_df = map_partitions(df, compute_sparse_vector, "cell bigint, value double")
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
