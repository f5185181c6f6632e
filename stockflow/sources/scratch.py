"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stockflow-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/stockflow-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once, into Parquet files kept until the scratch scope or application ends.

    This truncates lineage like a checkpoint, and also gives downstream reads column pruning and
    accurate size statistics for join planning. The result is bound to ``spark``, which defaults to
    the session of ``df``.
    """
    spark = spark or df.sparkSession
    folder = TemporaryFolder(spark, new_scratch_path(spark, "scratch"))
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    df.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that won't be read again; ignore other DataFrames."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize a loop's next iteration, then release the iteration it was computed from."""
    materialized_df = materialize(df)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release everything materialized inside this block or decorated function when it exits."""
    scope_folders: list[TemporaryFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()
