"""Read input tables and validate them against their declared schemas."""

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import run_concurrently
from stockflow.sources.files import Location
from stockflow.sources.schemas import Table
from stockflow.sources.store import MERGE_BATCH_PREFIX, TableStore, append

# Name prefixes of batches that only copy rows, either from a source or within the store.
_COPY_BATCH_PREFIXES = ("opening:", "load:", "history[", MERGE_BATCH_PREFIX)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _path(input_dir: str, table: Table) -> str:
    return f"{input_dir}/{table.name}.parquet"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a DataFrame to the table's schema, dropping any extra columns."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table.name} lacks the columns {', '.join(missing)}")
    try:
        return df.to(table.schema)
    except AnalysisException as error:
        raise SchemaError(
            f"{table.name} does not fit its declared types: {error}"
        ) from error


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, which may be a file or a directory.

    ``input_dir`` may also be another job's output directory, in which case the stored table is read.
    """
    path = _path(input_dir, table)
    if not Location(spark, path).exists():
        store = TableStore(spark, input_dir)
        if not store.has_table(table):
            raise FileNotFoundError(f"{input_dir} has no table {table.name}")
        return store.read(table)
    return conform_to_schema(spark.read.parquet(path), table)


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, validating every schema before any processing starts."""
    return run_concurrently(
        spark, lambda table: read_table(spark, input_dir, table), tables
    )


def get_batch_name(
    spark: SparkSession, job: str, input_dir: str, *tables: Table
) -> str:
    """Return a batch name that is stable across reruns and changes when the input files do."""
    stored_tables = [
        table
        for table in tables
        if not Location(spark, _path(input_dir, table)).exists()
    ]
    versions: list[object] = [
        TableStore(spark, input_dir).batches(table) for table in stored_tables
    ]
    if paths := [
        _path(input_dir, table) for table in tables if table not in stored_tables
    ]:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        versions += files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    return f"{job}:{sha256(repr(versions).encode()).hexdigest()[:16]}"


def seed_table(store: TableStore, table: Table, df: DataFrame) -> None:
    """Write a table's initial contents, unless the table already exists in the store."""
    if not store.has_table(table):
        store.commit(f"opening:{table.name}", append(table, df))


def check_replaceable(store: TableStore, *tables: Table) -> None:
    """Raise if any table has rows written by a job, which could not be reloaded from a source."""
    for table in tables:
        job_batches = [
            batch
            for batch in store.batches(table)
            if not batch.startswith(_COPY_BATCH_PREFIXES)
        ]
        if job_batches:
            raise ValueError(
                f"replacing {table.name} in {store.root.path} would lose what {job_batches[0]} booked; "
                "load into a new folder"
            )
