"""Exact arithmetic for money and for products of large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockflow.functions.columns import to_column, coalesce_zero

PRICE_TYPE = DecimalType(18, 2)
MONEY_TYPE = DecimalType(28, 2)


def line_amount(
    qty: Column | str = "qty", price: Column | str = "unit_price"
) -> Column:
    """Return quantity times price, rounded to two decimal places."""
    return (to_column(qty) * to_column(price)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TYPE)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that squares and products stay exact."""
    return to_column(count).cast(DecimalType(38, 0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def ratio_sort_key(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an array that sorts and compares exactly like the ratio of two positive bigints.

    It holds the quotient and 39 decimal places; any two distinct ratios differ within the first 38.
    """
    digit_groups = []
    remainder = to_wide_decimal(numerator)
    for _ in range(4):
        digit_groups.append(
            F.call_function("div", remainder, to_wide_decimal(denominator))
        )
        remainder = remainder % to_wide_decimal(denominator) * 10**13
    return F.array(*digit_groups)
