"""Tests that pruned change point detection reaches the same minimum cost as exhaustive search."""

from datetime import timedelta
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.operators.change_points import (
    LevelShifts,
    find_change_points,
    find_change_points_batch,
)
from stockflow.plans.sales.shifts import demand_shifts
from tests.support.tables import collect_sorted, query


def compute_min_cost(values, min_length, penalty):
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(values**power)) for power in (1, 2)
    )
    min_costs = np.append(-penalty, np.full(len(values), np.inf))
    for end in range(min_length, len(values) + 1):
        starts = np.arange(end - min_length + 1)
        sse = (
            prefix_squares[end]
            - prefix_squares[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        min_costs[end] = (min_costs[starts] + sse).min() + penalty
    return min(min_costs[-1], len(values) * values.var())


def assert_optimal_segmentation(values, change_points, min_length, penalty):
    segments = np.split(values, change_points)
    assert not change_points or min(map(len, segments)) >= min_length
    cost = sum(len(segment) * segment.var() for segment in segments) + penalty * len(
        change_points
    )
    assert cost == pytest.approx(
        compute_min_cost(values, min_length, penalty), rel=1e-9, abs=1e-7
    )
    return cost


def test_pruning_preserves_optimal_segmentation():
    rng = np.random.default_rng(0)
    for _ in range(300):
        levels = np.repeat(rng.integers(0, 9, 6), rng.integers(1, 25, 6))
        values = rng.poisson(levels).astype(float)
        min_length = int(rng.integers(1, 30))
        penalty = rng.choice([0, 2, 20, 200])
        assert_optimal_segmentation(
            values, find_change_points(values, min_length, penalty), min_length, penalty
        )


@pytest.mark.parametrize("min_length", [1, 7, 28])
def test_batch_search_is_optimal_for_each_series(min_length):
    rng = np.random.default_rng(min_length)
    series = [np.full(90, 3.0), np.ones(1)]
    for _ in range(60):
        levels = np.repeat(
            rng.random(5) * rng.choice([0.05, 1, 50]), rng.integers(1, 120, 5)
        )
        series.append(rng.poisson(levels).astype(float))
    penalties = [
        rng.choice([0, 1, 3]) * values.var() * log(len(values)) for values in series
    ]
    results = find_change_points_batch(series, min_length, penalties)
    for values, penalty, change_points in zip(series, penalties, results, strict=True):
        assert_optimal_segmentation(values, change_points, min_length, penalty)


def test_demand_shifts_are_optimal_for_every_item(spark, small):
    sales = query(
        small, "SELECT goods_id, ts::DATE, qty FROM order_lines WHERE qty > 0"
    )
    last_day = max(day for _, day, _ in sales)
    results = demand_shifts(spark, small).collect()
    assert sorted(row.goods_id for row in results) == sorted({row[0] for row in sales})
    assert any(row.shift_days for row in results)
    for goods_id, first_day, n_days, cost, shift_days, means in results:
        assert first_day + timedelta(n_days - 1) == last_day
        day_offsets, units = zip(
            *[((d - first_day).days, qty) for g, d, qty in sales if g == goods_id]
        )
        values, change_points = np.bincount(day_offsets, units, n_days), [
            (d - first_day).days for d in shift_days
        ]
        penalty = 3 * values.var() * log(n_days)
        assert values[0] and cost == pytest.approx(
            assert_optimal_segmentation(values, change_points, 28, penalty)
        )
        assert means == pytest.approx(
            [segment.mean() for segment in np.split(values, change_points)]
        )


def test_udtf_is_callable_from_sql(spark):
    spark.udtf.register("level_shifts", LevelShifts)
    readings_sql = """
        SELECT id % 2 AS series, id DIV 2 AS step, 4 AS value
        FROM range(20) WHERE id < 12 OR id % 2 = 1
    """
    shifts_df = spark.sql(
        f"FROM level_shifts(TABLE({readings_sql}) PARTITION BY (series), 9, 2, 1)"
    )
    assert collect_sorted(shifts_df.drop("cost")) == [
        (0, 0, 10, [6], [4, 0]),
        (1, 0, 10, [], [4]),
    ]


def test_udtf_accepts_multiple_array_series_per_partition(spark):
    rows = [
        (0, [2, 0, 1], [4, 4, 4]),
        (1, [7, 8, 9, 10], [2, 2, 2, 50]),
        (0, [3, 4, 5, 5], [4, 4, 3, 1]),
        (2, [11], [1]),
        (None, [9], [5]),
    ]
    readings_df = spark.createDataFrame(
        rows, "series long, step array<int>, value array<long>"
    )
    shifts_df = LevelShifts(
        readings_df.asTable().withSinglePartition(), *map(F.lit, (9, 2, 1))
    )
    assert collect_sorted(shifts_df.drop("cost")) == [
        (None, 9, 1, [], [5]),
        (0, 0, 10, [6], [4, 0]),
        (1, 7, 3, [], [2]),
    ]
