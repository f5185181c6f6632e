"""Tests that reports match hand-calculated results, independently of the reference SQL.

In the example data, 10 bolts (volume 2) and 3 crates (volume 10) are received on 30 January at
8:00. At noon, 4 bolts and 1 crate are sold. On 2 February, 8 more bolts are sold, which exceeds
the available stock by 2.
"""

from datetime import date
from decimal import Decimal
from math import log, sqrt

import pytest

from stockflow.jobs import JOBS
from tests.support.example import EXAMPLE_TABLES
from tests.support.tables import assert_same_rows, parse_ts

IN = parse_ts("01-30 08:00")
NOON = parse_ts("01-30 12:00")
SHORT = parse_ts("02-02 09:00")
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
*FULL_DAYS, LAST_DAY = date(2024, 1, 30), date(2024, 1, 31), FEB, date(2024, 2, 2)
HOURS_IN_YEAR = 366 * 24
# Unit-hours per item: units in stock, summed over every hour of the year.
BOLT_HOURS = 10 * 4 + 6 * 69
CRATE_HOURS = 3 * 4 + 2 * (HOURS_IN_YEAR - 29 * 24 - 12)
# Sample standard deviation of daily bolt demand over 91 days, with sales of 4 and 8 on two days.
BOLT_STDDEV = sqrt((4**2 + 8**2 - 12**2 / 91) / 90)

RESTOCK_ROWS = {"receipts": [(3, "02-03", 1, 12, "2.00")]}
PRICE_CHANGES = {
    "goods_updates": [
        (1, 1, "03-01 12:00", "set", None, None, None, 9),
        (2, 1, "03-01 12:00", "set", None, None, None, 2),
        (3, 1, "03-02", "set", None, None, None, 2),
    ]
}
EXPECTED_VIOLATIONS = {
    "receipt_id_repeated": 1,
    "receipt_goods_unknown": 1,
    "receipt_qty_bad": 1,
    "receipt_ts_missing": 1,
    "request_client_unknown": 3,
    "request_goods_unknown": 1,
    "request_qty_bad": 1,
}
PASSING_RULES = (
    """line_item_repeated line_header_conflict line_numbers_broken line_client_unknown
    line_goods_unknown line_qty_bad line_before_registration goods_volume_bad""".split()
)

# Job name -> (extra rows appended to the example tables, expected result).
CASES = {
    "check_integrity": (
        {},
        (dict.fromkeys(PASSING_RULES, 0) | EXPECTED_VIOLATIONS).items(),
    ),
    "validate_clients": (
        {},
        [
            (10, parse_ts("01-01 09:00"), " ANN LEE ", "ann lee", None),
            (11, parse_ts("01-01 09:05"), "Иван Петров", "иван петров", None),
            (12, parse_ts("01-01 09:05"), "иван петров", "иван петров", None),
            (13, parse_ts("01-01 09:10"), None, None, "missing_name"),
            (14, parse_ts("01-01 09:00"), " Bo Chen", "bo chen", None),
        ],
    ),
    "assign_ids": (
        {},
        [
            (2, 14, parse_ts("01-01 09:00"), "Bo Chen"),
            (3, 11, parse_ts("01-01 09:05"), "Иван Петров"),
        ],
    ),
    "stream_add_clients": (
        {},
        [
            (2, 11, "Иван Петров", parse_ts("01-01 09:05")),
            (3, 14, "Bo Chen", parse_ts("01-01 09:00")),
        ],
    ),
    "validate_orders": (
        {},
        [
            (100, 1, None),
            (201, 1, "unknown_client"),
            (202, 2, "bad_qty"),
            (203, 3, None),
            (204, 1, "unknown_client"),
            (205, 1, "unknown_goods"),
            (206, 2, "bad_header"),
        ],
    ),
    "price_lines": (
        {},
        [(100, 1, 1, 99, 1.5, 148.5), (203, 1, 1, 4, 1.5, 6), (203, 2, 2, 1, 20, 20)]
        + [(order, 1, 1, 1, 1.5, 1.5) for order in (201, 202, 204)]
        + [(206, 1, 1, 2, 1.5, 3)],
    ),
    "allocate_stock": (
        {
            "stock_counts": [
                (1, 1, "02-10", 5),
                (2, 1, "02-10", 103),
                (3, 1, "02-11", -1),
            ]
        },
        [
            (100, 1, 99, 99),
            (201, 1, 1, 1),
            (202, 1, 1, 1),
            (203, 1, 4, 2),
            (203, 2, 1, 0),
        ]
        + [(204, 1, 1, 0), (205, 404, 1, 0), (206, 1, 2, 0)],
    ),
    "stock_history": (
        {},
        [(1, IN, NOON, 10), (1, NOON, SHORT, 6), (1, SHORT, None, -2)]
        + [(2, IN, NOON, 3), (2, NOON, None, 2)],
    ),
    "stock_as_of": (
        {
            "stock_probes": [
                (1, 1, NOON),
                (2, 1, "01-30 11:59"),
                (3, 404, NOON),
                (4, None, NOON),
            ]
        },
        [
            (1, 1, NOON, 6),
            (2, 1, parse_ts("01-30 11:59"), 10),
            (3, 404, NOON, 0),
            (4, None, NOON, None),
        ],
    ),
    "load_as_of": (
        {"stock_probes": [(1, 1, NOON), (2, 1, "01-01"), (3, 1, None)]},
        [(1, NOON, 8, 32), (2, parse_ts("01-01"), 0, 0), (3, None, None, None)],
    ),
    "utilisation": (
        {"storage_bays": [(2, 24, "01-31", "02-02")]},
        [(FULL_DAYS[0], 32, 40, 0.8, False), (LAST_DAY, 16, 40, 0.4, False)]
        + [(day, 32, 64, 0.5, False) for day in FULL_DAYS[1:]],
    ),
    "physical_load": (
        {},
        [(day, 2, 8, 32, 0, 0) for day in FULL_DAYS] + [(LAST_DAY, 1, 2, 20, 1, 2)],
    ),
    "overload_episodes": ({}, [(IN, NOON, 1, 50, IN)]),
    "monthly_load_profile": (
        {},
        [
            (JAN, 0, 50, IN, (50 * 4 + 32 * 36) / 744, 32),
            (FEB, 16, 32, parse_ts("02-01"), (32 * 33 + 16 * 663) / 696, 16),
        ],
    ),
    "daily_load_by_category": (
        {},
        [(day, "fasteners", 6, 12, 0.375) for day in FULL_DAYS]
        + [(day, None, 2, 20, 0.625) for day in FULL_DAYS]
        + [(LAST_DAY, "fasteners", -2, -4, -0.25), (LAST_DAY, None, 2, 20, 1.25)],
    ),
    "peak_load_makeup": ({}, [(2, IN, 3, 30, 1, 0.6), (1, IN, 10, 20, 2, 1.0)]),
    "load_restatement": (
        {"receipts": [(3, "01-31", 2, 1, None, "02-02")]},
        [(FULL_DAYS[0], 32, 32, 0, NOON), (LAST_DAY, 26, 26, 0, SHORT)]
        + [(day, 32, 42, 1, parse_ts("02-02")) for day in FULL_DAYS[1:]],
    ),
    "busiest_hour": (
        {"receipts": [(3, "02-02 08:00", 1, 5), (4, "02-02 08:01", 1, 1)]},
        [(FULL_DAYS[0], IN, 13, 2), (LAST_DAY, SHORT, 9, 2)],
    ),
    "monthly_stock_sheet": (
        {},
        [
            (1, JAN, 0, 10, 4, 6),
            (1, FEB, 6, 0, 8, -2),
            (2, JAN, 0, 3, 1, 2),
            (2, FEB, 2, 0, 0, 2),
        ],
    ),
    "stock_turnover": (
        {},
        [
            (
                item,
                2024,
                sold,
                hours / HOURS_IN_YEAR,
                hours * volume / 24,
                sold * HOURS_IN_YEAR / hours,
            )
            for item, sold, hours, volume in [
                (1, 12, BOLT_HOURS, 2),
                (2, 1, CRATE_HOURS, 10),
            ]
        ],
    ),
    "stockout_episodes": (RESTOCK_ROWS, [(1, SHORT, parse_ts("02-03"), -2, 8)]),
    "stream_stockout_alerts": (
        RESTOCK_ROWS,
        [(1, SHORT, "raised", -2), (1, parse_ts("02-03"), "cleared", 10)],
    ),
    "fifo_cost_of_sales": (
        {"receipts": [(3, "02-03", 1, 1, "2.00")]},
        [(100, 1, 1, 1, 4, 4), (100, 2, 2, 2, 1, 12)]
        + [(103, 1, 1, 1, 6, 6), (103, 1, 3, 1, 1, 2), (103, 1, None, 1, 1, None)],
    ),
    "gross_margin": (
        {},
        [(JAN, "fasteners", 4, 0, 6, 4, 2), (JAN, None, 1, 0, 20, 12, 8)]
        + [(FEB, "fasteners", 8, 2, 12, 6, 3)],
    ),
    "moving_average_cost": (
        {
            "receipts": [
                (3, "01-31", 1, 2, "3.00"),
                (4, "02-01", 1, 1),
                (5, "02-03", 1, 3, "5.50"),
            ]
        },
        [
            (1, 1, 0, 1.0),
            (2, 2, 0, 12.0),
            (3, 1, 6, 1.5),
            (4, 1, 8, 1.5),
            (5, 1, 1, 4.5),
        ],
    ),
    "stock_aging": (
        {"receipts": [(3, "03-01", 1, 12, "2.00")]},
        [(1, "0-30", 10, 20, parse_ts("03-01"), 20), (2, "31-90", 2, 20, IN, 24)],
    ),
    "backorder_waits": (
        RESTOCK_ROWS,
        [(100, 2, 0, NOON, NOON), (103, 1, 1, SHORT, parse_ts("02-03"))],
    ),
    "count_variance": (
        {
            "stock_counts": [
                (1, 1, NOON, 9),
                (2, 1, NOON, 5),
                (3, 1, SHORT, 0),
                (4, 2, NOON, -1),
            ]
        },
        [(2, 1, NOON, 6, -1, -1, -1.5), (3, 1, SHORT, -2, 2, 3, 4.5)],
    ),
    "reorder_list": (
        {},
        [(1, -2, 12 / 91, 14 * 12 / 91 + 1.65 * BOLT_STDDEV * sqrt(14), 0.0)],
    ),
    "abc_xyz_classes": ({}, [(1, 18, "A", 1 / 3, "X"), (2, 20, "A", 1.0, "Y")]),
    "dead_stock": ({"receipts": [(3, "07-28", 1, 12)]}, [(2, 2, 20, 40, NOON, 180)]),
    "sample_goods_for_count": (RESTOCK_ROWS, [(1, 15, 55), (2, 40, 145)]),
    "revenue_rollup": (
        {},
        [
            ("month_category", JAN, "fasteners", 1, 1, 4, 6),
            ("month_category", JAN, None, 1, 1, 1, 20),
            ("month_category", FEB, "fasteners", 1, 1, 8, 12),
            ("month", JAN, None, 1, 1, 5, 26),
            ("month", FEB, None, 1, 1, 8, 12),
            ("category", None, "fasteners", 2, 1, 12, 18),
            ("category", None, None, 1, 1, 1, 20),
            ("total", None, None, 2, 1, 13, 38),
        ],
    ),
    "double_submitted_orders": (
        {"order_lines": [(n, 1, 1, f"02-02 09:{n}", 1, 8, 1) for n in (10, 20, 31)]},
        [(n, 103, 1, parse_ts(f"02-02 09:{n}"), 8) for n in (10, 20)],
    ),
    "resubmitted_order_changes": (
        {},
        [(100, 1, 4, 99, "changed"), (100, 2, 1, None, "dropped")],
    ),
    "price_history": (
        PRICE_CHANGES,
        [
            (1, 1, 1.5, None, parse_ts("03-01 12:00")),
            (1, 2, 2, parse_ts("03-01 12:00"), None),
        ]
        + [(2, 1, 20, None, None)],
    ),
    "price_requests_as_of": (
        PRICE_CHANGES,
        [(100, 1, 0, 148.5, 148.5), (201, 1, 0, 1.5, 1.5), (202, 1, 0, 1.5, 1.5)]
        + [(203, 3, 2, 26, 28), (204, 1, 1, 1.5, 2), (206, 2, 2, 3, 4)],
    ),
    "demand_spikes": (
        {
            "order_lines": [
                (n, 1, 1, f"06-0{n}", 2, 3 if n == 8 else 1, 1) for n in range(1, 10)
            ]
        },
        [(2, date(2024, 6, 8), 3, 7, 0.25)],
    ),
    "price_elasticity": (
        {
            "order_lines": [
                (-n, 1, 1, "06-01", 9, *[(16, 1), (4, 2)][n % 2]) for n in range(30)
            ]
        },
        [(9, 30, -2.0, log(16))],
    ),
    "client_value_scores": (
        {
            "persons": [(2, "B"), (3, "C")],
            "order_lines": [(9, 1, 2, "01-31", 1, 1, "38.01")],
        },
        [
            (1, 2, 38, 0, 3, 3, 1),
            (2, 1, Decimal("38.01"), 2, 1, 1, 3),
            (3, 0, 0, *[None] * 4),
        ],
    ),
    "client_cohorts": (
        {"persons": [(2, "B", None, None, "01-31"), (3, "C", None, None, "02-01")]},
        [(JAN, 0, 2, 1, 26, 0.5), (JAN, 1, 2, 1, 12, 0.5), (FEB, 0, 1, 0, 0, 0.0)],
    ),
    "stream_top_goods": (
        {
            "order_messages": [
                (1, 7, 1, "03-10", [(1, 2), (2, 3)]),
                (2, 7, 1, "03-10", [(2, 50)]),
                (3, 8, 1, "03-11", [(1, 1), (1, 1)]),
            ]
        },
        [(date(2024, 3, 4), 1, 2, 3, 1), (date(2024, 3, 4), 2, 1, 2, 1)]
        + [(date(2024, 3, day), 1, 1, 4, 2) for day in range(5, 11)]
        + [(date(2024, 3, day), 2, 2, 3, 1) for day in range(5, 11)]
        + [(date(2024, 3, 11), 1, 1, 2, 1)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_calculated_results(spark, warehouse, job):
    extra_rows, expected = CASES[job]
    tables = {
        name: EXAMPLE_TABLES.get(name, []) + extra_rows.get(name, [])
        for name in EXAMPLE_TABLES | extra_rows
    }
    assert_same_rows(JOBS[job](spark, warehouse(**tables)), expected)
