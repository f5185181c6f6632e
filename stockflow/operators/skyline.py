"""Skyline (Pareto front) computation that avoids comparing all pairs of rows.

Sample quantiles define a grid over the criteria (Mullesgaard et al., EDBT 2014). A cell is pruned
if another non-empty cell is strictly higher on every axis. The remaining cells are split into small
blocks that each compute a local skyline, and this repeats on a new grid as long as it halves the
number of points. Finally, each block is compared only with the blocks of cells that are at least
as high on every axis.

The sample only determines the grid: any grid gives the same result.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import to_column, alias_columns
from stockflow.operators.joins import semi_join, lookup_join, anti_join
from stockflow.operators.pairs import tiled_join
from stockflow.sources.scratch import materialize, materialize_and_release

# These two limit the amount of data collected to the driver and broadcast.
MAX_CELLS = 1024
SAMPLE_SIZE = 2048
BLOCK_SIZE = 256

_POINT_COLUMN = "_point"


def _is_dominated(point: Column, candidates_col: str, axes: list[str]) -> Column:
    def dominates(candidate: Column) -> Column:
        return reduce(and_, [candidate[axis] >= point[axis] for axis in axes]) & (
            candidate != point
        )

    return F.exists(candidates_col, dominates)


def _grid_cell_id(points: DataFrame, num_bins: int) -> Column:
    """Return a point's grid cell id, encoded as one base-``num_bins`` digit per axis."""
    sample = (
        points.orderBy(F.xxhash64(_POINT_COLUMN))
        .limit(SAMPLE_SIZE)
        .select(f"{_POINT_COLUMN}.*")
        .collect()
    )
    cell_id = F.lit(0)
    for axis, values in zip(
        points.schema[_POINT_COLUMN].dataType, map(sorted, zip(*sample))
    ):
        bin_edges = [values[len(values) * i // num_bins] for i in range(1, num_bins)]
        edge_flags = [
            F.col(_POINT_COLUMN)[axis.name] >= F.lit(edge).cast(axis.dataType)
            for edge in bin_edges
        ]
        cell_id = sum((flag.cast("int") for flag in edge_flags), cell_id * num_bins)
    return cell_id


def _build_pruned_blocks(points: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return each block's local skyline, with the cells that it may dominate in ``reach``."""
    axes = points.schema[_POINT_COLUMN].dataType.names
    num_bins = min(int(MAX_CELLS ** (1 / len(axes))), 16)
    binned = points.withColumn("cell", _grid_cell_id(points, num_bins))
    cell_ids, sizes = (
        column.to_numpy() for column in binned.groupBy("cell").count().toArrow().columns
    )

    coords = cell_ids[:, None] // num_bins ** np.arange(len(axes)) % num_bins
    keep_mask = ~(coords[:, None] < coords).all(axis=2).any(axis=1)
    cell_ids, sizes, coords = cell_ids[keep_mask], sizes[keep_mask], coords[keep_mask]
    reachable_cells = pa.array(
        [cell_ids[(coords <= coord).all(axis=1)] for coord in coords],
        pa.list_(pa.int32()),
    )
    grid = pa.table(
        {"cell": cell_ids, "blocks": -(-sizes // block_size), "reach": reachable_cells}
    )
    grid = F.broadcast(points.sparkSession.createDataFrame(grid))

    block_index = F.pmod(F.xxhash64(_POINT_COLUMN, F.lit(seed)), "blocks")
    blocks = binned.join(grid, "cell").groupBy(
        "cell", *alias_columns(id=block_index * MAX_CELLS + F.col("cell"))
    )
    local_skyline = F.filter(
        "points", lambda point: ~_is_dominated(point, "points", axes)
    )
    pruned = blocks.agg(
        *alias_columns(points=F.collect_list(_POINT_COLUMN))
    ).withColumn("points", local_skyline)
    return pruned.join(grid, "cell")


def _find_cross_block_dominated(blocks: DataFrame, axes: list[str]) -> DataFrame:
    """Return the points that are dominated by a point in another block."""
    reachable_cells = blocks.select(*alias_columns(rival="id", cell=F.explode("reach")))
    pairs = tiled_join(blocks.select("id", "cell"), reachable_cells, "cell").where(
        "id != rival"
    )
    pairs = lookup_join(pairs, blocks.select("id", "points"), "id", "inner")
    pairs = lookup_join(
        pairs,
        blocks.select(*alias_columns(rival="id", rivals="points")),
        "rival",
        "inner",
    )
    dominated = F.filter("points", lambda point: _is_dominated(point, "rivals", axes))
    return pairs.select(F.explode(dominated).alias(_POINT_COLUMN)).distinct()


def compute_skyline(
    df: DataFrame, criteria: Sequence[Column | str], block: int = BLOCK_SIZE
) -> DataFrame:
    """Return the non-dominated rows: no other is at least as high on all criteria and higher on one.

    Accepts 1 to 10 criteria: numbers, dates, strings or arrays of numbers. Rows tied on all criteria
    are kept or dropped together, and rows with a null criterion are excluded. ``df`` is read twice.
    """
    if not 2 <= 2 ** len(criteria) <= MAX_CELLS:
        raise ValueError("a skyline takes 1 to 10 criteria")
    axes = {f"axis_{i}": to_column(criterion) for i, criterion in enumerate(criteria)}
    non_null_df = df.where(reduce(and_, map(F.isnotnull, axes.values())))
    keyed_df = non_null_df.withColumn(_POINT_COLUMN, F.struct(*alias_columns(**axes)))

    points = blocks = materialize(keyed_df.select(_POINT_COLUMN).distinct())
    num_points = points.count()
    for seed in count():
        blocks = materialize_and_release(
            blocks, _build_pruned_blocks(points, block, seed)
        )
        points = blocks.select(F.explode("points").alias(_POINT_COLUMN))
        prev_num_points = num_points
        num_points = points.count()
        if num_points <= block or 2 * num_points > prev_num_points:
            break
    skyline_points = anti_join(
        points, _find_cross_block_dominated(blocks, list(axes)), _POINT_COLUMN
    )
    return semi_join(keyed_df, skyline_points, _POINT_COLUMN).drop(_POINT_COLUMN)
