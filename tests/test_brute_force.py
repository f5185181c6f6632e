"""Tests that sequential, graph and search jobs match their brute-force implementations."""

import pytest

from stockflow.jobs import JOBS
from tests.support import brute_force
from tests.support.marks import slow_param
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("tables", ["awkward", slow_param("medium")])
@pytest.mark.parametrize(
    "job",
    [
        "near_duplicate_names",
        "merge_duplicate_clients",
        "gate_orders_on_stock",
        "gate_lines_on_stock",
        "frequent_baskets",
        "simulate_restocking",
    ],
)
def test_job_matches_brute_force(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    expected = getattr(brute_force, job)(input_dir)
    assert expected
    assert_same_rows(JOBS[job](spark, input_dir), expected)
