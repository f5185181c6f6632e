"""Test the models against simple baselines on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from stockflow.definitions import definition
from stockflow.jobs import JOBS
from stockflow.plans.models.anomalies import score_unusual_orders
from stockflow.plans.models.clients import predict_repeat_purchase, segment_clients
from stockflow.plans.models.forecasts import forecast_demand, forecast_load
from stockflow.plans.models.recommendations import recommend_goods
from stockflow.plans.models.volumes import estimate_unit_volume
from tests.support.tables import (
    assert_same_rows,
    parse_ts,
    collect_sorted,
    query,
    read_table_rows,
)


def test_demand_forecast_beats_last_week_baseline(spark, large):
    weekly_sql = "SELECT goods_id, date_trunc('week', ts)::DATE, sum(qty) FROM order_lines GROUP BY ALL"
    units_sold = Counter(
        {(item, week): units for item, week, units in query(large, weekly_sql)}
    )
    rows = collect_sorted(forecast_demand(spark, large))
    assert len(rows) == 4 * query(large, "SELECT count(*) FROM goods")[0][0]
    assert all(
        actual == units_sold[item, week] and forecast >= 0
        for item, week, actual, forecast in rows
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - units_sold[item, date(2024, 11, 25)])
        for item, _, actual, _ in rows
    )
    assert error < 0.8 * baseline_error
    assert sum(row[3] for row in rows) == pytest.approx(
        sum(row[2] for row in rows), rel=0.2
    )


@pytest.mark.parametrize(("tables", "bar"), [("medium", 1.5), ("large", 0.5)])
def test_load_forecast_error_relative_to_naive_baseline(spark, request, tables, bar):
    input_dir = request.getfixturevalue(tables)
    closing_volumes = {
        day: volume for day, _, volume in query(input_dir, definition("daily_load"))
    }
    rows = collect_sorted(forecast_load(spark, input_dir))
    assert len(rows) == 6 * 28
    assert all(actual == closing_volumes[day] for _, day, actual, _ in rows)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - closing_volumes[origin - timedelta(1)])
        for origin, _, actual, _ in rows
    )
    assert error < bar * baseline_error


def test_repeat_purchase_model_has_high_auc_and_is_calibrated(spark, medium):
    result = predict_repeat_purchase(spark, medium)
    expected_sql = """
        SELECT client_id, count(DISTINCT order_id) FILTER (ts < '2024-10-01') AS past_orders,
               bool_or(ts >= '2024-10-01' AND ts < '2025-01-01')
        FROM order_lines SEMI JOIN persons USING (client_id) GROUP BY 1 HAVING past_orders > 0
    """
    assert_same_rows(result.drop("probability"), query(medium, expected_sql))
    labels, probabilities = map(
        np.array, zip(*collect_sorted(result, "bought_again", "probability"))
    )
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc >= 0.8
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = segment_clients(spark, input_dir)
    features_sql = """
        SELECT client_id, max(max(ts)::DATE) OVER () - max(ts)::DATE, count(DISTINCT order_id),
               sum(qty)
        FROM order_lines SEMI JOIN persons USING (client_id) WHERE qty > 0 GROUP BY 1
    """
    assert_same_rows(result.drop("segment"), query(input_dir, features_sql))
    rows = np.array(collect_sorted(result))
    points, segments = np.log1p(rows[:, 1:4]), rows[:, 4] - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(points)), segments].sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("quantities", [[1, 1, 1], [1, 1, 9]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, warehouse, quantities
):
    input_dir = warehouse(
        persons=[(client, "x") for client in range(3)],
        order_lines=[(n, 1, n, "01-01", 1, qty, 1) for n, qty in enumerate(quantities)],
    )
    assignments = set(
        collect_sorted(segment_clients(spark, input_dir), "units", "segment")
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(quantities))
    )


def split_purchases_at_cutoff(input_dir):
    """Return the items each client purchased before and after the cutoff."""
    before, after = defaultdict(set), defaultdict(set)
    sql = """
        SELECT client_id, goods_id, ts < '2024-10-01'
        FROM order_lines SEMI JOIN persons USING (client_id) SEMI JOIN goods USING (goods_id)
    """
    for client, item, is_history in query(input_dir, sql):
        (before if is_history else after)[client].add(item)
    return before, after


def get_validated_recommendations(spark, input_dir):
    history, _ = split_purchases_at_cutoff(input_dir)
    catalogue = {item for (item,) in query(input_dir, "SELECT goods_id FROM goods")}
    recommendations = defaultdict(list)
    for client, *recommendation in collect_sorted(recommend_goods(spark, input_dir)):
        recommendations[client].append(recommendation)
    assert set(recommendations) == {
        client for client, purchased in history.items() if purchased != catalogue
    }
    for client, rows in recommendations.items():
        ranks, items, scores = map(list, zip(*rows))
        assert len(set(items)) == min(10, len(catalogue) - len(history[client]))
        assert set(items) <= catalogue and history[client].isdisjoint(items)
        assert ranks == list(range(1, len(items) + 1)) and scores == sorted(
            scores, reverse=True
        )
    return {
        client: {row[1] for row in rows} for client, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large):
    history, holdout = split_purchases_at_cutoff(large)
    buyer_counts = Counter(item for items in history.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout[client].intersection(
                islice((i for i in best_sellers if i not in purchased), 10)
            )
        )
        for client, purchased in history.items()
    )
    recommendations = get_validated_recommendations(spark, large)
    assert (
        sum(len(holdout[client] & items) for client, items in recommendations.items())
        >= 1.1 * baseline_hits
    )


def test_recommends_all_unpurchased_items_when_few_remain(spark, awkward):
    assert get_validated_recommendations(spark, awkward)


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        ("forecast_demand", "12-02", "actual_units"),
        ("forecast_load", "12-01", "actual_volume"),
        ("predict_repeat_purchase", "10-01", "bought_again"),
        ("recommend_goods", "10-01", "none"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward, warehouse, job, cutoff, outcome
):
    tables = read_table_rows(awkward, "persons", "goods", "receipts", "order_lines")
    tables["order_lines"] = [
        row for row in tables["order_lines"] if row[3] < parse_ts(cutoff)
    ]
    tables["receipts"] = [
        row for row in tables["receipts"] if row[1] and row[1] < parse_ts(cutoff)
    ]
    expected = collect_sorted(JOBS[job](spark, warehouse(**tables)).drop(outcome))
    assert expected and np.isfinite([row[-1] for row in expected]).all()
    assert_same_rows(JOBS[job](spark, awkward).drop(outcome), expected)


def test_volume_estimates_are_accurate_without_target_leakage(spark, medium, warehouse):
    rows = collect_sorted(estimate_unit_volume(spark, medium))
    ratios = [estimate / volume for _, volume, measured, estimate in rows if measured]
    assert all(row[3] > 0 for row in rows)
    assert np.mean([1 / 1.5 <= ratio <= 1.5 for ratio in ratios]) >= 0.8

    first, *others = sorted(read_table_rows(medium, "goods")["goods"])
    reformatted = [(item, f" {name.upper()} ", *rest) for item, name, *rest in others]
    modified_dir = warehouse(goods=[(*first[:3], 10**9, first[4]), *reformatted])
    assert collect_sorted(estimate_unit_volume(spark, modified_dir))[0][
        3
    ] == pytest.approx(rows[0][3])


def test_rare_token_affects_volume_estimate_in_large_catalogue(spark, large, warehouse):
    goods = read_table_rows(large, "goods")["goods"]
    _, name, category, volume, price = next(row for row in goods if row[3])
    # Synthetic variants of one item, with a token that is less frequent than 600 others.
    goods += [(-n, f"{name} jumbo", category, volume * 10, price) for n in range(1, 5)]
    goods += [
        (-9, f"{name} jumbo", category, None, price),
        (-8, name, category, None, price),
    ]
    rows = collect_sorted(estimate_unit_volume(spark, warehouse(goods=goods)))
    assert rows[0][3] > 2 * rows[1][3]
    ratios = [estimate / volume for _, volume, measured, estimate in rows if measured]
    assert np.mean([1 / 1.5 <= ratio <= 1.5 for ratio in ratios]) >= 0.8


@pytest.mark.parametrize("volumes", [[None], [40], [40, 90], [40] * 4])
def test_volume_estimation_handles_few_or_no_measurements(spark, warehouse, volumes):
    volumes = volumes + [0, -1, None] * 4
    goods = [
        (n, "box" * (n % 2), None, volume, n % 3) for n, volume in enumerate(volumes)
    ]
    for item, _, _, estimate in collect_sorted(
        estimate_unit_volume(spark, warehouse(goods=goods))
    ):
        other_volumes = [v for n, v in enumerate(volumes) if n != item and v and v > 0]
        assert 10 < estimate < 400 if other_volumes else estimate is None


def test_injected_anomalies_rank_highest_for_review(spark, medium, warehouse):
    tables = read_table_rows(medium, "goods", "order_lines", "order_requests")
    # Simulate data entry errors: resubmit old order lines as new orders with 100x the quantity.
    anomalies = [
        (-n, client, ts, item, qty * 100)
        for n, (_, _, client, ts, item, qty, *_) in enumerate(
            tables["order_lines"][::1500], 1
        )
    ]
    tables["order_requests"] += anomalies
    rows = (
        score_unusual_orders(spark, warehouse(**tables))
        .orderBy("review_rank")
        .collect()
    )
    assert {row.order_id for row in rows} == {
        row[0] for row in tables["order_requests"]
    } - {None}
    assert [row.review_rank for row in rows] == list(range(1, len(rows) + 1))
    flagged = {row.order_id: row.suspect_goods_id for row in rows[: len(rows) // 50]}
    assert (
        np.mean(
            [flagged.get(order_id) == item for order_id, _, _, item, _ in anomalies]
        )
        >= 0.9
    )


def test_anomaly_scores_are_zero_without_order_history(spark, awkward, warehouse):
    input_dir = warehouse(**read_table_rows(awkward, "order_requests"))
    assert set(collect_sorted(score_unusual_orders(spark, input_dir), "score")) == {
        (0.0,)
    }
