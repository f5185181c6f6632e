"""Pair generation within groups, with bounded output per row and per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.sources.scratch import materialize

TILE = 256


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array of bounded length into one row per pair ``a < b``."""
    exploded = df.select("*", F.posexplode(array_col).alias("_index", "a"))
    remaining = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return exploded.withColumn("b", F.explode(remaining)).drop("_index", array_col)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is read twice.

    Adaptive query execution splits skewed partitions by input size, not output size. This join
    salts each key into tiles of about ``TILE`` distinct rows per side, spread across the cluster.
    """

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / TILE).alias(count_col))

    tile_counts = count_tiles(left, "_rows").join(count_tiles(right, "_columns"), key)
    hot_keys = materialize(tile_counts.where(F.greatest("_rows", "_columns") > 1))

    def add_salt(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_counts = lookup_join(df, hot_keys, key).fillna(
            1, [hash_axis, replicate_axis]
        )
        return with_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), hash_axis).alias(f"_of{hash_axis}"),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                f"_of{replicate_axis}"
            ),
        )

    salt_cols = ["_of_rows", "_of_columns"]
    salted_right = add_salt(right, "_columns", "_rows").hint("shuffle_merge")
    return (
        add_salt(left, "_rows", "_columns")
        .join(salted_right, [key, *salt_cols])
        .drop(*salt_cols)
    )


def pairs_sharing_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs ``a < b`` of a left and a right ``item`` that share a ``group``.

    Intended for inputs that have already been pruned by an exact filter.
    """
    left = left.select("group", *alias_columns(x="item"))
    right = right.select("group", *alias_columns(y="item"))
    joined = tiled_join(left, right, "group")
    ordered_pair = alias_columns(a=F.least("x", "y"), b=F.greatest("x", "y"))
    return joined.where(F.col("x") != F.col("y")).select(*ordered_pair).distinct()


def add_pair_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``size_a`` and ``size_b`` from ``(item, size)``, dropping pairs that lack either."""
    for side in ("a", "b"):
        side_sizes = sizes.select(
            F.col("item").alias(side), F.col("size").alias(f"size_{side}")
        )
        pairs = lookup_join(pairs, side_sizes, side, "inner")
    return pairs


def count_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``shared``, the number of groups containing both items, and drop pairs with none.

    ``pairs`` must have size columns and ``memberships`` distinct ``(group, item)`` rows. Each pair
    is expanded only by its smaller item's groups, so a hot item adds no cost to its pairs.
    """
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    smaller_item = F.when(a_is_smaller, F.col("a")).otherwise(F.col("b"))
    larger_item = F.when(a_is_smaller, F.col("b")).otherwise(F.col("a"))
    keyed_pairs = materialize(pairs.withColumn("item", smaller_item))
    pair_groups = tiled_join(keyed_pairs, memberships.select("group", "item"), "item")
    shared_groups = semi_join(
        pair_groups.withColumn("item", larger_item), memberships, ["group", "item"]
    )
    return shared_groups.groupBy(pairs.columns).agg(*alias_columns(shared=F.count("*")))
