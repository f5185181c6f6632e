"""Joins from a large, possibly skewed table to a lookup table with one row per key.

No broadcast hints are used: Spark broadcasts the lookup table only if its measured size is small.
Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions
across many tasks.

However, AQE does not split a skewed partition if an adjacent aggregation or window shares the
join's partitioning. These joins therefore compare keys with null-safe equality (``<=>``), which
gives each join its own shuffle that AQE can always split. Null keys still never match.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key."""
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_not_null = reduce(and_, [F.col(key).isNotNull() for key in keys])
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = df.join(
        lookup_df.where(keys_not_null).withColumnsRenamed(aliases), conditions, how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, lookup_df: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows whose join key is in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows whose join key is null or not in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(on), on, "left_anti")


def join_with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], flag_col: str
) -> DataFrame:
    """Left join ``lookup_df`` and add ``flag_col``, a non-null boolean that marks matched rows."""
    joined = lookup_join(df, lookup_df.withColumn(flag_col, F.lit(True)), on)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())
