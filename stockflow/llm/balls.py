"""Exact range join of vectors to the balls that contain them, with pivot-based pruning.

A ball is a centre vector and an angular radius (``reach``). When there are more balls than fit in a
tile, about one in ``TILE`` is sampled as a pivot and each ball is assigned to its nearest pivot. By
the triangle inequality, a vector inside a ball is also inside the bounding ball around its pivot.
The bounding balls are searched first, recursively, and a vector is only compared with the balls
whose bounding ball contains it.

Pruning efficiency depends on the data. If the vectors are clustered or have low intrinsic dimension,
each is compared with a few tiles per level. If they are uniform in many dimensions, the bounding
balls contain almost everything and the search approaches a cross join. The result is exact either way.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.llm.tasks import Columns, map_chunks
from stockflow.llm.vectors import (
    TOLERANCE,
    TILE,
    cosines_to_angles,
    in_tiles,
    iter_normalized_pools,
)
from stockflow.operators.joins import lookup_join
from stockflow.sources.scratch import materialize, release, materialize_and_release


def _match_points_to_balls(balls: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Match each point to the balls that contain it, comparing all pairs with the same join key."""

    def find_matches(table: pa.Table) -> Columns:
        matches = []
        for vectors, ids, radii, is_ball in iter_normalized_pools(
            table, "vec_id", "reach", "is_row"
        ):
            angles = cosines_to_angles(vectors[is_ball] @ vectors[~is_ball].T)
            ball_idx, point_idx = np.nonzero(angles <= radii[is_ball, None])
            matches.append(
                (
                    ids[~is_ball][point_idx],
                    ids[is_ball][ball_idx],
                    angles[ball_idx, point_idx],
                )
            )
        return list(map(np.concatenate, zip(*matches)))

    tiles = in_tiles(
        balls, points.withColumn("reach", F.lit(0.0)), key, "vec_id", "reach"
    )
    return map_chunks(tiles, find_matches, "vec_id bigint, ball bigint, angle double")


def _assign_pivots(balls: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add each ball's nearest ``pivot`` and the ``angle`` to it."""

    def find_nearest_pivots(table: pa.Table) -> Columns:
        matches = []
        for vectors, ids, is_pivot in iter_normalized_pools(table, "vec_id", "is_row"):
            if is_pivot.any():
                cosines = vectors[is_pivot] @ vectors[~is_pivot].T
                pivot_ids = ids[is_pivot][cosines.argmax(axis=0)]
                matches.append(
                    (ids[~is_pivot], pivot_ids, cosines_to_angles(cosines.max(axis=0)))
                )
        return list(map(np.concatenate, zip(*matches))) or [[]] * 3

    tiles = in_tiles(pivots, balls, "space", "vec_id")
    candidates = map_chunks(
        tiles, find_nearest_pivots, "vec_id bigint, pivot bigint, angle double"
    )
    nearest_pivots = candidates.groupBy("vec_id").agg(
        F.min(F.struct("angle", "pivot")).alias("best")
    )
    return lookup_join(
        balls, nearest_pivots.select("vec_id", "best.*"), "vec_id", "inner"
    )


def _search_balls(balls: DataFrame, points: DataFrame, level: int) -> DataFrame:
    balls = materialize(balls.select("vec_id", "space", "embedding", "reach"))
    space_stats = balls.groupBy("space").agg(
        *alias_columns(n_balls=F.count("*"), first=F.min("vec_id"))
    )
    if space_stats.where(F.col("n_balls") > TILE).isEmpty():
        return materialize_and_release(
            balls, _match_points_to_balls(balls, points, "space")
        )

    # Always include the ball with the smallest id so that every space has at least one pivot.
    is_sampled = F.pmod(F.xxhash64("vec_id", F.lit(level)), F.lit(TILE)) == 0
    pivots = lookup_join(balls, space_stats, "space").where(
        is_sampled | (F.col("vec_id") == F.col("first"))
    )
    balls = materialize_and_release(balls, _assign_pivots(balls, pivots))
    bounding_radius = alias_columns(
        reach=F.max(F.col("angle") + F.col("reach")) + TOLERANCE
    )
    pivot_radii = balls.groupBy(*alias_columns(vec_id="pivot")).agg(*bounding_radius)
    pivot_matches = _search_balls(
        lookup_join(balls.drop("reach"), pivot_radii, "vec_id", "inner"),
        points,
        level + 1,
    )

    candidates = lookup_join(
        pivot_matches.select("vec_id", *alias_columns(pivot="ball")),
        points,
        "vec_id",
        "inner",
    )
    matches = materialize(_match_points_to_balls(balls, candidates, "pivot"))
    release(balls, pivot_matches)
    return matches


def ball_range_join(balls: DataFrame, points: DataFrame) -> DataFrame:
    """Return each point's ``vec_id`` with every containing ``ball`` and the ``angle`` to its centre.

    Both inputs need a unique ``vec_id``, a finite non-zero ``embedding``, and a ``space``. Only
    vectors in the same space are compared, and they must have the same dimension. Balls also need
    a ``reach``, the inclusive radius in radians. Other columns are ignored, and an empty input
    returns no rows. The result is materialized and must be released by the caller.
    """
    return _search_balls(balls, points.select("vec_id", "space", "embedding"), 0)
