"""Helpers for batching embeddings into bounded-size, L2-normalized matrices."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import lengths_to_offsets, split_by_weight, combine_chunks
from stockflow.operators.joins import lookup_join

TILE = 512
# Tolerance for rounding error in angle bounds, in radians.
TOLERANCE = 1e-6


def normalize_rows(values: np.ndarray, rows: int) -> np.ndarray:
    """L2-normalize rows in double precision, scaling first so that squaring cannot overflow."""
    vectors = values.reshape(rows, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles in radians, clipping to [-1, 1] to absorb rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def iter_normalized_blocks(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield blocks of at most ``TILE`` rows of equal dimension, with their unit vectors."""
    dims = pc.list_value_length(table["embedding"])
    for dim in pc.unique(dims):
        same_dim = table.filter(pc.equal(dims, dim))
        for block in (
            same_dim[rows]
            for rows in split_by_weight(np.ones(same_dim.num_rows, int), TILE)
        ):
            yield block, normalize_rows(
                pc.list_flatten(block["embedding"]).to_numpy(), block.num_rows
            )


def iter_normalized_pools(
    table: pa.Table, *fields: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the unit vectors of each ``members`` list, followed by the requested fields."""
    member_lists = combine_chunks(table["members"])
    members = member_lists.flatten()
    columns = [members.field(name).to_numpy(zero_copy_only=False) for name in fields]
    values = members.field("embedding").flatten().to_numpy()
    offsets = lengths_to_offsets(members.field("embedding").value_lengths().to_numpy())
    for start, stop in pairwise(
        lengths_to_offsets(member_lists.value_lengths().to_numpy()).tolist()
    ):
        vectors = normalize_rows(values[offsets[start] : offsets[stop]], stop - start)
        yield vectors, *[column[start:stop] for column in columns]


def collect_members(rows: DataFrame, keys: list[str], *fields: str) -> DataFrame:
    """Collect each group into a ``members`` array. The caller must bound the group size."""
    members = F.collect_list(F.struct("embedding", *fields)).alias("members")
    return rows.repartition(*keys).groupBy(*keys).agg(members).select("members")


def in_tiles(rows: DataFrame, columns: DataFrame, key: str, *fields: str) -> DataFrame:
    """Group both inputs into tiles so that each row-column pair of a key is in exactly one tile.

    ``is_row`` indicates which input a member came from.
    """

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / TILE).alias(axis))

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        with_grid = lookup_join(
            df.select(key, "embedding", *fields), grid, key, "inner"
        )
        other_index = F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        tile_cols = {
            axis: F.pmod(F.xxhash64("vec_id"), axis),
            "is_row": F.lit(axis == "rows"),
        }
        return with_grid.withColumns(tile_cols).withColumn(other_axis, other_index)

    grid = count_tiles(rows, "rows").join(count_tiles(columns, "columns"), key)
    tiled = assign_tiles(rows, "rows", "columns").unionByName(
        assign_tiles(columns, "columns", "rows")
    )
    return collect_members(tiled, [key, "rows", "columns"], *fields, "is_row")
