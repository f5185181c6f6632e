"""SQL UDFs. Spark inlines them, so they add no overhead compared to plain SQL."""

from pyspark.sql import SparkSession

LINE_AMOUNT_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION line_amount(qty BIGINT, price DECIMAL(18, 2))
RETURNS DECIMAL(28, 2)
COMMENT 'Quantity times price, to the cent'
RETURN qty * price
"""

LOAD_RATIO_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION load_ratio(volume BIGINT, capacity BIGINT)
RETURNS DOUBLE
COMMENT 'Volume as a share of capacity, null if the capacity is 0'
RETURN try_divide(volume, capacity)
"""

STORE_LOAD_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION store_load(first_day DATE, last_day DATE)
RETURNS TABLE (day DATE, volume BIGINT)
COMMENT 'The closing volume of every day from first_day to last_day, both included'
RETURN
  SELECT day, sum(sum(volume_delta)) OVER (ORDER BY day)
  FROM (
    SELECT explode(sequence(first_day, last_day)) AS day, 0 AS volume_delta
    UNION ALL
    SELECT greatest(CAST(ts AS DATE), first_day), volume_delta
    FROM movements
    WHERE CAST(ts AS DATE) <= last_day
  )
  WHERE first_day <= last_day
  GROUP BY day
"""


def create_functions(spark: SparkSession) -> None:
    """Create or replace the SQL UDFs. ``store_load`` requires a view named ``movements``."""
    for statement in (LINE_AMOUNT_DDL, LOAD_RATIO_DDL, STORE_LOAD_DDL):
        spark.sql(statement)
