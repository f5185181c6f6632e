"""Tests that sequential stock allocation to orders and lines is independent of partitioning."""

import random
from datetime import timedelta

import pytest

from stockflow.plans.orders import allocation
from stockflow.plans.orders.allocation import (
    MIN_PROGRESS,
    build_demand_lines,
    allocate_whole_orders,
)
from stockflow.plans.stock.counts import get_latest_counted_stock
from stockflow.plans.stock.ledger import read_movements
from stockflow.plans.stock.refusals import (
    get_movements_from_first_shortage,
    gate_lines_on_stock,
)
from stockflow.sources.schemas import ORDER_REQUESTS, STOCK_COUNTS
from stockflow.sources.tables import read_tables
from tests.support import brute_force
from tests.support.example import EXAMPLE_TABLES
from tests.support.marks import slow_param
from tests.support.tables import assert_same_rows, parse_ts, collect_sorted


def assert_gating_matches_brute_force(spark, input_dir, *allocation_args):
    requests_df, counts_df = read_tables(spark, input_dir, ORDER_REQUESTS, STOCK_COUNTS)
    result_df = allocate_whole_orders(
        build_demand_lines(requests_df),
        get_latest_counted_stock(counts_df),
        *allocation_args,
    )
    assert_same_rows(result_df, brute_force.gate_orders_on_stock(input_dir))


@pytest.mark.parametrize("progress", [slow_param(0), MIN_PROGRESS, 1])
def test_allocation_matches_brute_force_at_any_progress_threshold(
    spark, small, progress
):
    assert_gating_matches_brute_force(spark, small, progress)


def test_allocates_chain_of_dependent_orders(spark, warehouse):
    requests = [
        (order_id, 1, "01-01", order_id + offset, 1)
        for order_id in range(300)
        for offset in (0, 1)
    ]
    counts = [(goods_id, goods_id, "01-01", 1) for goods_id in range(301)]
    input_dir = warehouse(order_requests=requests, stock_counts=counts)
    assert_gating_matches_brute_force(spark, input_dir)


def test_hot_item_lines_per_task_are_bounded(spark, warehouse, monkeypatch):
    def record_group_sizes(lines_df, original_func=allocation._refused_in_turn):
        group_sizes.extend(
            size for _, size in lines_df.groupBy("circle").count().collect()
        )
        return original_func(lines_df)

    group_sizes = []
    monkeypatch.setattr(allocation, "_refused_in_turn", record_group_sizes)
    requests = [(n, 1, "01-01", 1, 1 if n % 100 else 500) for n in range(1, 20_000)]
    input_dir = warehouse(
        order_requests=requests, stock_counts=[(1, 1, "01-01", 1_000)]
    )
    assert_gating_matches_brute_force(spark, input_dir, 0.05, 300)
    assert max(group_sizes) == 300


def test_sequential_processing_starts_at_first_shortage(spark, warehouse):
    movements_df = get_movements_from_first_shortage(
        read_movements(spark, warehouse(**EXAMPLE_TABLES))
    )
    assert collect_sorted(movements_df, "goods_id", "units_delta") == [(1, -8), (1, 6)]


def test_gates_lines_when_stock_depends_on_full_history(spark, warehouse):
    # Order quantities are multiples of ten and receipt quantities need not be, so every
    # remainder carries over to the end of the series.
    rng = random.Random(4)
    timestamps = [parse_ts("01-01") + timedelta(hours=hour) for hour in range(400)]
    input_dir = warehouse(
        goods=[(1, "pallet", None, 1, 1)],
        receipts=[
            (n, ts, 1, rng.randrange(1, 70)) for n, ts in enumerate(timestamps[::2])
        ],
        order_lines=[
            (n, 1, 1, ts, 1, rng.choice([10, 20, 30]), 1)
            for n, ts in enumerate(timestamps)
        ],
    )
    assert_same_rows(
        gate_lines_on_stock(spark, input_dir),
        brute_force.gate_lines_on_stock(input_dir),
    )
