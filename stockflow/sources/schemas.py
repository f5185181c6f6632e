"""Declared schemas of the warehouse's source tables and feeds.

Tables that a job produces are declared in that job's module.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockflow.functions.amounts import PRICE_TYPE
from stockflow.functions.dates import to_day, month_start

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """The partition spec of a stored table, with one ``<name>=<value>`` folder per partition."""

    name: str
    kind: DataType
    value: Callable[[], Column]


def by_month(time_column: str) -> Partitioning:
    """Partition by calendar month, using the month's first day as the partition value."""
    return Partitioning("month", DATE, lambda: month_start(time_column))


def by_day(time_column: str) -> Partitioning:
    """Partition by calendar day, for tables in which a stream reads or rewrites individual days."""
    return Partitioning("day", DATE, lambda: to_day(time_column))


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and optional partitioning.

    A stream may append change records instead of rewriting rows. ``fold`` then merges them into the
    current rows whenever the table is read or compacted.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def extended(self, **columns: DataType) -> "Table":
        """Return a copy of this table definition with additional columns."""
        return replace(
            self, schema=StructType(self.schema.fields + schema(**columns).fields)
        )

    @property
    def quarantine(self) -> "Table":
        """The quarantine table for this table's rejected rows, each with its ``reject_reason``."""
        return Table(
            f"rejected_{self.name}", self.extended(reject_reason=STRING).schema
        )


PERSONS = Table(
    "persons",
    schema(client_id=LONG, name=STRING, email=STRING, phone=STRING, registered_at=TIME),
)
GOODS = Table(
    "goods",
    schema(
        goods_id=LONG,
        name=STRING,
        category=STRING,
        unit_volume=LONG,
        unit_price=PRICE_TYPE,
    ),
)
STORAGE_BAYS = Table(
    "storage_bays", schema(bay_id=LONG, capacity=LONG, opened_on=DATE, closed_on=DATE)
)
ORDER_LINES = Table(
    "order_lines",
    schema(
        order_id=LONG,
        line_no=INT,
        client_id=LONG,
        ts=TIME,
        goods_id=LONG,
        qty=LONG,
        unit_price=PRICE_TYPE,
        arrived_at=TIME,
    ),
    by_month("ts"),
)
RECEIPTS = Table(
    "receipts",
    schema(
        receipt_id=LONG,
        ts=TIME,
        goods_id=LONG,
        qty=LONG,
        unit_cost=PRICE_TYPE,
        arrived_at=TIME,
    ),
    by_month("ts"),
)
STOCK_COUNTS = Table(
    "stock_counts", schema(count_id=LONG, goods_id=LONG, ts=TIME, units=LONG)
)
STOCK_PROBES = Table("stock_probes", schema(probe_id=LONG, goods_id=LONG, ts=TIME))
CLIENT_REQUESTS = Table(
    "client_requests",
    schema(
        request_id=LONG,
        ts=TIME,
        name=STRING,
        email=STRING,
        phone=STRING,
        arrived_at=TIME,
    ),
)
ORDER_REQUESTS = Table(
    "order_requests",
    schema(
        order_id=LONG, client_id=LONG, ts=TIME, goods_id=LONG, qty=LONG, arrived_at=TIME
    ),
)
ORDER_MESSAGES = Table(
    "order_messages",
    schema(
        message_id=LONG,
        order_id=LONG,
        client_id=LONG,
        ts=TIME,
        lines=ArrayType(schema(goods_id=LONG, qty=LONG)),
        arrived_at=TIME,
    ),
)
DELIVERY_LINES = Table(
    "delivery_lines",
    schema(line_id=LONG, file_name=STRING, raw_line=STRING, arrived_at=TIME),
)
GOODS_UPDATES = Table(
    "goods_updates",
    schema(
        update_id=LONG,
        goods_id=LONG,
        ts=TIME,
        kind=STRING,
        name=STRING,
        category=STRING,
        unit_volume=LONG,
        unit_price=PRICE_TYPE,
        arrived_at=TIME,
    ),
)
