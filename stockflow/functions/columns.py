"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column with its keyword, for use in ``select`` and ``agg``."""
    return [to_column(value).alias(name) for name, value in columns.items()]


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum the rows that match the condition, or return 0 if none do."""
    return coalesce_zero(F.sum(F.when(condition, to_column(value))))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def is_null_or_non_positive(value: Column | str) -> Column:
    """Return true for null, zero and negative values. The result is never null."""
    return coalesce_zero(value) <= 0


def first_matching_label(**conditions: Column) -> Column:
    """Return the keyword of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
