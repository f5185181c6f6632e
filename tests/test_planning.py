"""Test the invariants of bay assignment and cart packing without requiring a specific solution."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from stockflow.plans.orders.carts import plan_picking_carts
from stockflow.plans.stock import bays as placement
from stockflow.plans.stock.bays import assign_bays, place_stock
from tests.support.example import EXAMPLE_TABLES
from tests.support.tables import assert_same_rows, collect_sorted, query


def assert_valid_plan(plan, capacities):
    free_capacity = Counter(capacities)
    for _, units, volume, bay_ids, bay_units, left_over in plan:
        assert bay_ids == sorted(set(bay_ids)) and min(bay_units, default=1) >= 1
        assert sum(bay_units) + left_over == units and left_over >= 0
        free_capacity.subtract(
            {bay: placed * volume for bay, placed in zip(bay_ids, bay_units)}
        )
    assert min(free_capacity.values()) >= 0
    assert all(
        row.unit_volume > max(free_capacity.values()) for row in plan if row.left_over
    )
    assert sum(len(row.bay_ids) for row in plan) <= 2 * (len(plan) + len(free_capacity))


@pytest.mark.parametrize("largest_bay", [300, 3_000])
def test_units_are_unassigned_only_if_no_bay_has_capacity(spark, largest_bay):
    rng = random.Random(2)
    stock = [(-1, 9_000, 3)] + [
        (n, rng.randrange(1, 9), rng.randrange(1, 200)) for n in range(150)
    ]
    capacities = {n: rng.randrange(1, largest_bay) for n in range(100)}
    bays = [(bay_id, capacity, None) for bay_id, capacity in capacities.items()]
    plan = place_stock(
        spark.createDataFrame(stock, "goods_id long, units long, unit_volume long"),
        spark.createDataFrame(bays, "bay_id long, capacity long, closed_on date"),
        zone_rows=30,
    )
    assert_same_rows(plan.select("goods_id", "units", "unit_volume"), stock)
    assert_valid_plan(plan.collect(), capacities)


@pytest.mark.parametrize("n_items", [2_000, 50_000])
def test_placement_with_one_large_bay_converges_within_two_iterations(spark, n_items):
    columns = "id goods_id", "1 + id % 3 units", "1 + id % 7 unit_volume"
    stock = spark.range(n_items).selectExpr(*columns)
    capacities = dict.fromkeys(range(50), 20) | {50: 20 * n_items}
    bays = spark.createDataFrame(capacities.items(), "bay_id long, capacity long")
    with patch.object(
        placement, "_fill_zones", side_effect=placement._fill_zones
    ) as fill_zones_spy:
        plan = place_stock(stock, bays.selectExpr("*", "NULL closed_on")).collect()
    assert_valid_plan(plan, capacities)
    assert fill_zones_spy.call_count <= 2


def test_assigns_only_on_hand_stock_and_uses_only_open_bays(spark, warehouse):
    bays = [
        (1, 15, "01-01"),
        (2, 99, "01-01", "02-01"),
        (3, None, "01-01"),
        (4, 9, "01-01"),
    ]
    input_dir = warehouse(**EXAMPLE_TABLES | {"storage_bays": bays})
    assert collect_sorted(assign_bays(spark, input_dir)) == [(2, 2, 10, [1], [1], 1)]


def test_bay_assignment_is_valid_on_large_dataset(spark, large):
    bays_sql = "SELECT bay_id, capacity FROM storage_bays WHERE closed_on IS NULL AND capacity > 0"
    assert_valid_plan(assign_bays(spark, large).collect(), dict(query(large, bays_sql)))


def pack_first_fit(volumes, cart_volume):
    carts = []
    for volume in sorted(volumes, reverse=True):
        candidates = [n for n, load in enumerate(carts) if load + volume <= cart_volume]
        if candidates:
            carts[candidates[0]] += volume
        else:
            carts.append(volume)
    return carts


@pytest.mark.parametrize(
    ("tables", "cart_volume"), [("awkward", 300), ("medium", 1_000_000)]
)
def test_cart_loads_match_first_fit_decreasing(spark, request, tables, cart_volume):
    input_dir = request.getfixturevalue(tables)
    plan = plan_picking_carts(spark, input_dir, cart_volume)
    orders_sql = """
        SELECT order_id, min(ts)::DATE, sum(qty * greatest(unit_volume, 0))
        FROM order_lines LEFT JOIN goods USING (goods_id) WHERE qty > 0 GROUP BY order_id
    """
    assert_same_rows(plan.drop("cart_no"), query(input_dir, orders_sql))
    carts_by_day = defaultdict(lambda: defaultdict(list))
    for _, day, volume, cart_no in plan.collect():
        carts_by_day[day][cart_no].append(volume)
    for carts in carts_by_day.values():
        loads = [carts[number] for number in range(1, len(carts) + 1)]
        assert sorted(map(sum, loads)) == sorted(
            pack_first_fit(sum(loads, []), cart_volume)
        )
        assert all(sum(load) <= cart_volume or len(load) == 1 for load in loads)
