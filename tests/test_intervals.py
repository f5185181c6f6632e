"""Test that the binned overlap join returns each overlapping pair once, regardless of bin size."""

import random

import pytest

from stockflow.operators.intervals import overlap_join
from stockflow.plans.stock.availability import stockouts_by_price
from tests.support.tables import assert_same_rows, parse_ts, collect_sorted


def generate_intervals(seed):
    rng = random.Random(seed)
    rows = [(1, None, 9, -1), (1, 3, None, -2)]
    for name in range(150):
        start = rng.randrange(100)
        length = rng.choice([-1, 0, 1, 1, 2, 5, 200])
        rows.append((rng.choice([1, 1, 1, 2, 3, None]), start, start + length, name))
    return rows + rows[-5:]


@pytest.mark.parametrize("starts_per_bin", [1, 16])
def test_overlap_join_handles_nested_adjacent_duplicate_and_empty_intervals(
    spark, starts_per_bin
):
    left = generate_intervals(1)
    right = generate_intervals(2)
    expected = [
        (a[0], a[3], b[3], max(a[1], b[1]), min(a[2], b[2]))
        for a in left
        for b in right
        if None not in a + b and a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    ]
    schema = "key int, start int, end int, name int"
    input_dfs = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    pairs = overlap_join(*input_dfs, ["key"], starts_per_bin)
    assert_same_rows(
        pairs.select("key", "left.name", "right.name", "start", "end"), expected
    )


def test_stockout_counts_in_every_overlapping_price_period(spark, warehouse):
    sales = [
        ("01-02", 1, 5),
        ("01-03", 1, 5),
        ("01-04", 1, 9),
        ("01-04", 1, 6),
        ("01-06", 1, 7),
    ]
    input_dir = warehouse(
        goods=[(1, "bolt", None, 1, 1)],
        receipts=[(1, "01-01", 1, 2), (2, "01-04 06:00", 1, 9), (3, "01-08", 1, 1)],
        order_lines=[
            (n, 1, 1, ts, 1, qty, price) for n, (ts, qty, price) in enumerate(sales)
        ],
    )
    assert collect_sorted(stockouts_by_price(spark, input_dir)) == [
        (1, parse_ts("01-02"), parse_ts("01-04"), 5, 1, 24),
        (1, parse_ts("01-04"), parse_ts("01-06"), 6, 1, 6),
        (1, parse_ts("01-06"), parse_ts("01-08"), 7, 0, 0),
    ]
