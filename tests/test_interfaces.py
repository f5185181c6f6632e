"""Tests for the CLI and the registered SQL functions."""

from datetime import date

import pytest

from stockflow import cli
from stockflow.jobs import JOBS
from stockflow.plans.tables.sql_access import register_functions
from tests.support.example import EXAMPLE_TABLES
from tests.support.tables import collect_sorted


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_cli_writes_tables_and_saves_report(spark, warehouse, output, tmp_path):
    cli.main(["load_tables", warehouse(**EXAMPLE_TABLES), output])
    cli.main(["daily_workload", output, "--save", str(tmp_path / "report")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report"))) == [
        (date(2024, 1, 30), 4, 13, 5),
        (date(2024, 2, 2), 1, 0, 8),
    ]


def test_job_parameters_are_exposed_as_cli_options(spark, warehouse, capsys):
    origin_args = ["--origins", "2024-01-31", "2024-02-05"]
    cli.main(
        ["forecast_load", warehouse(**EXAMPLE_TABLES), *origin_args, "--days", "1"]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|2024-01-31|2024-01-31|32|" in stdout
        and "|2024-02-05|2024-02-05|16|" in stdout
    )


def test_sql_functions_use_latest_registration(spark, empty, warehouse):
    register_functions(spark, empty)
    register_functions(spark, warehouse(**EXAMPLE_TABLES))
    scalar_sql = """
        SELECT line_amount(3, unit_price), line_amount(NULL, unit_price),
               load_ratio(unit_volume, 8), load_ratio(1, 0), load_ratio(NULL, 8)
        FROM goods WHERE name = 'bolt'
    """
    assert collect_sorted(spark.sql(scalar_sql)) == [(4.5, None, 0.25, None, None)]

    def query_volumes(first_day, last_day):
        load_df = spark.sql(
            f"SELECT * FROM store_load(DATE '{first_day}', DATE '{last_day}')"
        )
        return [volume for _, volume in collect_sorted(load_df)]

    assert query_volumes("2024-01-29", "2024-02-03") == [0, 32, 32, 32, 16, 16]
    assert query_volumes("2030-01-01", "2030-01-01") == [16]
    assert query_volumes("2024-02-03", "2024-01-29") == []
