"""SQL access to the warehouse: temporary views, SQL functions, and a report that uses both."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.sql import create_functions
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import STORAGE_BAYS
from stockflow.sources.tables import read_table

LOAD_AND_REVENUE_REPORT = """
WITH sales AS (
  SELECT CAST(ts AS DATE) AS day, sum(line_amount(qty, unit_price)) AS revenue
  FROM order_lines
  WHERE CAST(ts AS DATE) BETWEEN :first_day AND :last_day
  GROUP BY ALL
)
SELECT
  day,
  volume,
  load_ratio(volume, (SELECT sum(capacity) FROM storage_bays WHERE closed_on IS NULL))
    AS load_ratio,
  CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM store_load(:first_day, :last_day)
LEFT JOIN sales USING (day)
"""


def register_sql_objects(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register a temporary view per table, the ``movements`` view and the SQL functions.

    ``tables`` must contain at least receipts, order lines and goods. Calling this again replaces
    what an earlier call registered.
    """
    entries = ledger.entries(tables["receipts"], tables["order_lines"])
    movements = ledger.build_movements(entries, tables["goods"]).select(
        ledger.MOVEMENTS.columns
    )
    for view_name, df in {**tables, ledger.MOVEMENTS.name: movements}.items():
        df.createOrReplaceTempView(view_name)
    create_functions(spark)


def register_functions(
    spark: SparkSession, input_dir: str, year: int = 2024
) -> DataFrame:
    """Register the SQL views and functions, then query a year's daily storage load and revenue."""
    tables = (*ledger.LEDGER_SOURCES, STORAGE_BAYS)
    register_sql_objects(
        spark, {table.name: read_table(spark, input_dir, table) for table in tables}
    )
    query_params = {"first_day": date(year, 1, 1), "last_day": date(year, 12, 31)}
    return spark.sql(LOAD_AND_REVENUE_REPORT, args=query_params)
