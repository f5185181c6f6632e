"""Top-k selection per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Keep each key's first ``k`` rows in the given order, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Keep each key's first row in the given order."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def make_max_per_key_reducer(
    key: str, version_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a table reducer that keeps each key's latest row.

    The latest row has the highest ``version_col``, which must increase monotonically.
    """
    return lambda df: first_per_key(df, [key], [F.desc(version_col)])
