"""Tests for exact co-purchase counts at any basket size and similarity search under client skew."""

import random
from fractions import Fraction

import pytest

from stockflow.definitions import definition
from stockflow.operators.baskets import Baskets
from stockflow.operators.pairs import TILE, pairs_sharing_group
from stockflow.operators.similarity import find_similar_items
from stockflow.plans.sales import affinity
from stockflow.sources.schemas import ORDER_LINES
from stockflow.sources.tables import read_table
from tests.support import brute_force
from tests.support.marks import slow_param
from tests.support.tables import assert_same_rows, collect_sorted, query


def build_order_lines(baskets):
    """Build order lines with one order per basket and a distinct client per order."""
    return [
        (order_id, line_no, order_id, "01-01", goods_id, 1, 1)
        for order_id, basket in enumerate(baskets)
        for line_no, goods_id in enumerate(basket, 1)
    ]


@pytest.mark.parametrize("ordinary_rows", [slow_param(0), 6])
def test_bulk_baskets_are_counted_exactly(spark, warehouse, ordinary_rows):
    rng = random.Random(2)
    random_baskets = [
        rng.choices(range(25), k=rng.choice([2, 4, 9])) for _ in range(120)
    ]
    repeated_baskets = (
        [range(20, 60)] * 3 + [range(50, 70)] * 2 + [[1, 2, 3, 4, 69]] * 6
    )
    input_dir = warehouse(
        order_lines=build_order_lines(
            [*random_baskets, *repeated_baskets, [58, 59], [68, 69]]
        )
    )
    lines_df = read_table(spark, input_dir, ORDER_LINES)
    baskets = Baskets.of(lines_df, "order_id", "goods_id", ordinary_rows)
    expected_co_purchases = query(input_dir, definition("goods_bought_together"))
    assert_same_rows(affinity.find_top_co_purchases(baskets), expected_co_purchases)
    assert_same_rows(
        affinity.find_frequent_itemsets(baskets, 7),
        brute_force.frequent_baskets(input_dir, 7),
    )


def test_very_large_baskets_avoid_pair_explosion(spark, warehouse):
    n_goods = 50_000
    input_dir = warehouse(
        order_lines=build_order_lines([range(n_goods)] * 3 + [[70, 80, 90]] * 17)
    )
    co_purchases_df = affinity.goods_bought_together(spark, input_dir)
    rows = collect_sorted(
        co_purchases_df, "goods_id", "partner_rank", "partner_id", "n_together"
    )
    assert len(rows) == 5 * n_goods
    assert [row[2:] for row in rows if row[0] == 80] == [
        (70, 20),
        (90, 20),
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    assert collect_sorted(affinity.frequent_baskets(spark, input_dir)) == [
        ([70, 80], 2, 20, False),
        ([70, 80, 90], 3, 20, True),
        ([70, 90], 2, 20, False),
        ([80, 90], 2, 20, False),
    ]


def test_tiles_cover_every_pair_of_a_large_group(spark):
    group_size = 2 * TILE + 3
    members_df = spark.range(group_size).selectExpr("7 AS `group`", "id AS item")
    assert (
        pairs_sharing_group(members_df, members_df).count()
        == group_size * (group_size - 1) // 2
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_similar_goods_have_full_precision_and_high_recall(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = set(brute_force.similar_goods(input_dir))
    actual = collect_sorted(affinity.approx_similar_goods(spark, input_dir))
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    assert set(actual) <= expected


@pytest.mark.parametrize("bucket_items", [1, 32])
def test_similar_pairs_are_found_despite_client_skew(spark, warehouse, bucket_items):
    # Every item shares two buyers with all other items, and has a Jaccard similarity of
    # exactly 0.4 with its paired item.
    similar_pairs = [[item, item + 1] for item in range(0, 300, 2)]
    singletons = [[item] for item in range(300)]
    input_dir = warehouse(
        order_lines=build_order_lines(
            [range(300)] * 2 + similar_pairs * 2 + singletons * 3
        )
    )
    lines_df = read_table(spark, input_dir, ORDER_LINES)
    similar_df = find_similar_items(
        lines_df, "goods_id", "client_id", Fraction(2, 5), bucket_items=bucket_items
    )
    actual = collect_sorted(similar_df)
    assert set(actual) <= {(a, b, 4, 0.4) for a, b in similar_pairs}
    assert len(set(actual)) == len(actual) >= 0.9 * len(similar_pairs)
