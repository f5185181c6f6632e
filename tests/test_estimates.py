"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from stockflow.plans.sales import estimates
from tests.support.tables import collect_sorted, query


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(quantiles, values, probabilities, rank_error):
    values = sorted(values)
    tolerance = rank_error * len(values) + 1
    assert list(quantiles) == sorted(quantiles)
    for value, probability in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank <= max_rank, f"{value} is not one of the values"
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_active_clients(spark, folder):
    lines_by_day = dict(
        query(folder, "SELECT ts::DATE, list(client_id) FROM order_lines GROUP BY 1")
    )
    clients_by_day = {day: set(clients) for day, clients in lines_by_day.items()}
    rows = collect_sorted(estimates.approx_active_clients(spark, folder))
    days = [
        min(lines_by_day) + timedelta(n)
        for n in range((max(lines_by_day) - min(lines_by_day)).days + 1)
    ]
    assert [row[:2] for row in rows] == [
        (day, len(lines_by_day.get(day, []))) for day in days
    ]
    for day, _, *approx_counts in rows:
        for approx_count, window_days in zip(approx_counts, (1, 30, 365), strict=True):
            exact_count = len(
                set().union(
                    *(
                        clients_by_day.get(day - timedelta(n), ())
                        for n in range(window_days)
                    )
                )
            )
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_order_quantiles(spark, folder):
    orders_sql = """
        SELECT date_trunc('month', min(ts))::DATE AS month, sum(qty * l.unit_price) AS total,
               sum(qty * coalesce(unit_volume, 0)) AS volume
        FROM order_lines l LEFT JOIN goods USING (goods_id) GROUP BY order_id
    """
    monthly_orders = query(
        folder,
        f"SELECT month, list(total), list(volume) FROM ({orders_sql}) GROUP BY 1",
    )
    rows = collect_sorted(estimates.approx_order_quantiles(spark, folder))
    for row, (month, totals, volumes) in zip(rows, sorted(monthly_orders), strict=True):
        assert row[:2] == (month, len(totals))
        assert_quantiles(row[2:5], totals, (0.5, 0.9, 0.99), rank_error=0.002)
        assert_quantiles(row[5:], volumes, (0.5, 0.9, 0.99), rank_error=0.002)


def test_arrival_delays(spark, folder):
    rows = collect_sorted(estimates.approx_arrival_delays(spark, folder))
    assert len(rows) == 5
    for feed, *metrics in rows:
        sql = f"SELECT epoch_us(arrived_at) - epoch_us(ts) FROM {feed} WHERE ts IS NOT NULL"
        delays = [delay for (delay,) in query(folder, sql)]
        n_very_late = sum(delay > 72 * 3_600_000_000 for delay in delays)
        assert metrics[:3] == [len(delays), n_very_late, max(delays)]
        assert_quantiles(metrics[3:], delays, (0.5, 0.95, 0.99), rank_error=0.001)
