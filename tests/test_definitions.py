"""Tests that every job with a reference SQL definition returns the same result as that SQL."""

import pytest

from stockflow.definitions import definition, list_definition_names
from stockflow.jobs import JOBS
from tests.support.marks import slow_param
from tests.support.settings import PRODUCTION_CONF, session_settings
from tests.support.tables import assert_same_rows, connect_duckdb

DEFINITIONS = {name: name for name in JOBS if name in list_definition_names()} | {
    "build_store_state": "store_state",
    "stream_store_state": "store_state",
    "register_functions": "load_and_revenue",
}
DUCKDB_TYPES = {
    "string": "varchar",
    "array<string>": "varchar[]",
    "int": "integer",
    "timestamp_ntz": "timestamp",
}
# Every test run also checks these jobs with the production config and on empty tables.
CORE_JOBS = {
    "add_clients",
    "create_orders",
    "update_store",
    "stock_as_of",
    "stream_store_state",
}
CASES = [
    (
        (job, dataset)
        if dataset == "awkward" or job in CORE_JOBS
        else slow_param(job, dataset)
    )
    for job in DEFINITIONS
    for dataset in ("awkward", "small", "empty")
]


@pytest.fixture
def folder(spark, request):
    with session_settings(spark, PRODUCTION_CONF if request.param == "small" else {}):
        yield request.getfixturevalue(request.param)


@pytest.mark.parametrize(("job", "folder"), CASES, indirect=["folder"])
def test_job_matches_sql_definition(spark, capsys, job, folder):
    result_df = JOBS[job](spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(definition(DEFINITIONS[job]))
        assert result_df.columns == expected.columns
        actual_types = [DUCKDB_TYPES.get(dtype, dtype) for _, dtype in result_df.dtypes]
        assert actual_types == [str(dtype).lower() for dtype in expected.types]
        assert_same_rows(result_df, expected.fetchall())

    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.slow
@pytest.mark.parametrize("job", [name for name in JOBS if name not in DEFINITIONS])
def test_jobs_without_sql_definition_accept_empty_tables(spark, empty, job):
    expected_row_counts = dict(
        approx_arrival_delays=5, forecast_load=6 * 28, simulate_restocking=3 * 366
    )
    assert len(JOBS[job](spark, empty).collect()) == expected_row_counts.get(job, 0)
