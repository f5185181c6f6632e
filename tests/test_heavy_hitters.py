"""Test that summary-based top-k rankings match a brute-force aggregation over every span."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from stockflow.operators.heavy_hitters import top_k_per_span
from tests.support.tables import assert_same_rows

PERIODS = [1, 2, 3, 5, 8, 13]
DISTRIBUTIONS = {
    "skewed": lambda rng, period, key: 1 + 1000 // (key + 1) + rng.randrange(3),
    "noisy": lambda rng, period, key: int(rng.paretovariate(1.5)) * rng.randrange(2),
    "tied": lambda rng, period, key: int(key > 30 or (key + period) % 3 == 0),
    # The last key is never in a single period's top nine, but ranks first over longer spans.
    "steady": lambda rng, period, key: (
        9 if key == 59 else 10 * (PERIODS[key % 6] == period)
    ),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_top_k_per_span_matches_brute_force(spark, shape):
    rng = random.Random(shape)
    rows = [
        (p, key, DISTRIBUTIONS[shape](rng, p, key))
        for p in PERIODS
        for key in range(60)
    ]
    rows, expected = [row for row in rows if row[2]], []
    for first, last in combinations_with_replacement(PERIODS, 2):
        totals = Counter()
        for period, key, amount in rows:
            totals[key] += amount * (first <= period <= last)
        top_k = sorted((+totals).items(), key=lambda total: (-total[1], total[0]))[:3]
        expected += [(first, last, rank, *total) for rank, total in enumerate(top_k, 1)]
    amounts = spark.createDataFrame(rows, "period int, key int, amount long")
    assert_same_rows(top_k_per_span(amounts, ["key"], 3, depth_factor=1), expected)
