"""Tests that the grid-based skyline (Pareto front) matches a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from stockflow.functions.amounts import ratio_sort_key
from stockflow.operators.skyline import compute_skyline
from stockflow.plans.stock.assortment import unbeaten_goods
from tests.support.tables import assert_same_rows, collect_sorted

DISTRIBUTIONS = {
    "independent": lambda rng, x, y: rng.randrange(60),
    "opposed": lambda rng, x, y: rng.randrange(5) - x - y,
    "flat": lambda rng, x, y: 0,
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_skyline_matches_brute_force_with_ties(spark, shape):
    rng = random.Random(shape)
    xy_pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(900)]
    points = [(x, y, DISTRIBUTIONS[shape](rng, x, y)) for x, y in xy_pairs] * 2
    distinct = set(points)
    dominated = {
        p
        for p in distinct
        if any(q != p and all(map(int.__ge__, q, p)) for q in distinct)
    }
    df = spark.createDataFrame([*points, (99, 99, None)], "x int, y int, z int")
    assert_same_rows(
        compute_skyline(df, df.columns, block=8),
        [p for p in points if p not in dominated],
    )


def test_ratio_sort_key_orders_fractions_beyond_double_precision(spark):
    max_long = 2**63 - 1
    pairs = [
        (1, 3),
        (2, 6),
        (max_long - 1, max_long),
        (max_long - 2, max_long - 1),
        (max_long, 1),
        (1, max_long),
        (7, 7),
    ]
    df = spark.createDataFrame(pairs, "part long, whole long")
    sorted_rows = collect_sorted(
        df.select(ratio_sort_key("part", "whole"), "part", "whole")
    )
    assert [row[1:] for row in sorted_rows] == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )
    assert len({tuple(row[0]) for row in sorted_rows}) == len(pairs) - 1


def test_keeps_tied_goods_and_drops_goods_dominated_on_volume(spark, warehouse):
    input_dir = warehouse(
        goods=[(n, "bolt", None, volume, 1) for n, volume in enumerate([2, 2, 3, 0])],
        receipts=[(n, "01-01", n, 5) for n in range(4)],
        order_lines=[(n, 1, 1, "01-03", n, 2, "1.50") for n in range(4)],
    )
    assert_same_rows(
        unbeaten_goods(spark, input_dir), [(0, 3, 2 / 13, 26), (1, 3, 2 / 13, 26)]
    )
