"""Tests that pivot pruning skips most comparisons where the data allow it and never misses a pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockflow.llm import balls
from tests.support.tables import collect_sorted


def generate_unit_vectors(rng, count, dimensions):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vectors_df(spark, vectors, spaces, **extra_columns):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "space": spaces,
        "embedding": vectors.tolist(),
    }
    conflicting_columns = {
        name: F.lit("extra") for name in ("pivot", "angle", "first", "ball")
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).withColumns(
        conflicting_columns
    )


def assert_matches_brute_force(
    spark, n_balls, n_points, dimensions, max_radius, assign_spaces=np.zeros_like
):
    rng = np.random.default_rng(n_balls)
    centres, points = (
        generate_unit_vectors(rng, count, dimensions) for count in (n_balls, n_points)
    )
    ball_spaces = assign_spaces(np.arange(n_balls))
    point_spaces = assign_spaces(np.arange(n_points) % n_balls)
    radii = rng.uniform(0, max_radius, n_balls)
    is_inside = (np.arccos(points @ centres.T) <= radii) & (
        point_spaces[:, None] == ball_spaces
    )
    input_dfs = create_vectors_df(
        spark, centres, ball_spaces, reach=radii
    ), create_vectors_df(spark, points, point_spaces)
    actual = collect_sorted(balls.ball_range_join(*input_dfs), "vec_id", "ball")
    assert actual and sorted(actual) == list(
        map(tuple, np.argwhere(is_inside).tolist())
    )


def test_matches_brute_force_with_skewed_spaces_in_high_dimensions(spark, tiles_of):
    tiles_of(8)
    assert_matches_brute_force(
        spark, 150, 300, 24, 1.5, lambda ids: np.digitize(ids, [1, 6])
    )


def test_comparisons_scale_near_linearly_in_low_dimensions(
    spark, tiles_of, monkeypatch
):
    def count_comparisons(*args, in_tiles=balls.in_tiles):
        tiles = in_tiles(*args)
        n_rows = F.size(F.filter("members", lambda member: member["is_row"]))
        comparisons[-1] += tiles.agg(
            F.sum(n_rows * (F.size("members") - n_rows))
        ).first()[0]
        return tiles

    tiles_of(40)
    monkeypatch.setattr(balls, "in_tiles", count_comparisons)
    comparisons = []
    for n_balls in (300, 3_000):
        comparisons.append(0)
        assert_matches_brute_force(spark, n_balls, 3 * n_balls, 3, 2 / n_balls**0.5)
    assert comparisons[1] < 20 * comparisons[0]
    assert comparisons[1] < 0.15 * 3_000 * 9_000


def test_radius_is_inclusive_and_empty_inputs_return_no_rows(spark):
    ball = create_vectors_df(spark, np.eye(2)[:1], [0], reach=[np.pi / 2])
    points = create_vectors_df(spark, np.array([[0, 3.0], [-0.01, 1]]), [0, 0])
    assert collect_sorted(balls.ball_range_join(ball, points)) == [(0, 0, np.pi / 2)]
    assert balls.ball_range_join(ball.limit(0), points).isEmpty()
    assert balls.ball_range_join(ball, points.limit(0)).isEmpty()
