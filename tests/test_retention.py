"""Test that Theta sketch intersections and differences stay within their error bound."""

from math import sqrt

from pyspark.sql import functions as F

from stockflow.definitions import definition
from stockflow.plans.sales.retention import (
    approx_buyer_overlap,
    estimate_buyer_flows,
    build_buyer_sketches,
    merge_sketches,
)
from tests.support.tables import assert_same_rows, collect_sorted, query


def test_buyer_overlap_is_exact_at_low_cardinality(spark, awkward):
    expected = query(awkward, definition("buyer_overlap"))
    assert_same_rows(approx_buyer_overlap(spark, awkward), expected)


def test_merged_sketches_stay_within_error_bound_at_high_cardinality(spark):
    steps = [1, 2, 3, 50]
    clients_by_day = {"2023-12-31": range(90_000), "2024-01-01": range(60_000, 120_000)}
    goods = spark.createDataFrame(
        [(n, str(n)) for n in steps], "goods_id long, category string"
    )
    sketches = []
    for day, clients in clients_by_day.items():
        lines = spark.range(clients.start, clients.stop).toDF("client_id")
        lines = lines.select(
            "*", F.lit(day).alias("ts"), F.explode(F.lit(steps)).alias("goods_id")
        )
        lines = lines.where("client_id % goods_id = 0")
        sketches += [
            build_buyer_sketches(lines.where(f"client_id % 7 {p}"), goods)
            for p in ("< 4", "> 2")
        ]

    errors = []
    for _, first, second, *estimates in collect_sorted(
        estimate_buyer_flows(merge_sketches(*sketches))
    ):
        a, b = (
            set(clients[:: int(step)])
            for clients, step in zip(clients_by_day.values(), (first, second))
        )
        for estimate, exact_count in zip(estimates, (len(a & b), len(a - b))):
            errors.append(abs(estimate - exact_count) / sqrt(exact_count * len(a | b)))
    assert len(errors) == 32 and 0 < max(errors) < 4 / 128
