"""Skew-tolerant running aggregates and lag/lead lookups over ordered rows.

A plain window sorts all rows of a key in one task. That fails for hot keys, such as the
best-selling item, and for warehouse-wide windows, which have no partition key. Instead,
``Sequences`` works in three steps:

1. A small sample identifies hot keys and the boundaries that split them into equal-sized slices.
   Boundaries use the full sort order, so even rows with the same timestamp can be split.
2. The window function runs within each slice.
3. Each slice of a hot key is also aggregated into one summary row. A window over those few rows
   computes each slice's carry-over from the other slices, which a broadcast join adds back.

The sample only affects load balancing: any boundaries give the same result as a plain window.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stockflow.functions.columns import to_column, alias_columns, coalesce_zero

SLICE_COLUMN = "_slice"

# Session config keys: the target number of slices (by default four per shuffle partition), and
# the sampling interval N, where the sample is drawn from one in every N rows.
SLICES_CONF = "spark.stockflow.slices"
SAMPLE_INTERVAL_CONF = "spark.stockflow.slices.sampleOneIn"

MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
# Together these two keep slices above roughly 33,000 rows; smaller keys are not worth splitting.
MIN_SAMPLES_PER_SLICE = 8
DEFAULT_SAMPLE_INTERVAL = 4_096

_KEY_HASH_COLUMN = "_key_hash"


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that it can be computed per slice."""

    value: Column
    within: Callable[
        [str, WindowSpec], Column
    ]  # window function over the rows of one slice
    summarise: Callable[
        [str, Column], Column
    ]  # aggregates one slice, given the sort key
    inherit: Callable[
        [str, WindowSpec], Column
    ]  # carry-over from the other slices' summaries
    combine: Callable[
        [Column, Column], Column
    ]  # merges the slice-local result and the carry-over


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate(
    value: Column | str, aggregate: Callable, combine: Callable
) -> WindowScan:
    return WindowScan(
        to_column(value),
        within=lambda name, window: aggregate(name).over(
            _frame_through_current_row(window)
        ),
        summarise=lambda name, _: aggregate(name),
        inherit=lambda name, window: aggregate(name).over(
            _frame_before_current_row(window)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return a scan for the sum up to and including each row, treating nulls as 0."""
    return _running_aggregate(
        coalesce_zero(value), F.sum, lambda local, carry: local + coalesce_zero(carry)
    )


def running_count(condition: Column | None = None) -> WindowScan:
    """Return a scan for the running count of matching rows; with no condition, the row number."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column | str) -> WindowScan:
    """Return a scan for the maximum value over the preceding rows."""
    scan = _running_aggregate(value, F.max, F.greatest)
    return replace(scan, within=scan.inherit)


def last_non_null(value: Column | str) -> WindowScan:
    """Return a scan for the last non-null value up to and including each row (forward fill)."""
    return WindowScan(
        to_column(value),
        within=lambda name, window: F.last(name, ignorenulls=True).over(
            _frame_through_current_row(window)
        ),
        summarise=lambda name, sort_key: F.max_by(
            name, F.when(F.isnotnull(name), sort_key)
        ),
        inherit=lambda name, window: F.last(name, ignorenulls=True).over(
            _frame_before_current_row(window)
        ),
        combine=F.coalesce,
    )


def previous_non_null(value: Column | str) -> WindowScan:
    """Return a scan for the last non-null value before each row."""
    scan = last_non_null(value)
    return replace(scan, within=scan.inherit)


def next_non_null(value: Column | str) -> WindowScan:
    """Return a scan for the first non-null value after each row."""

    def lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({name}) IGNORE NULLS").over(window)

    return WindowScan(
        to_column(value),
        within=lead_ignore_nulls,
        summarise=lambda name, sort_key: F.min_by(
            name, F.when(F.isnotnull(name), sort_key)
        ),
        inherit=lead_ignore_nulls,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key. Chained scans share a single shuffle::

    Sequences.of(changes, ["goods_id"], ["ts"]).scan(units=running_sum("units_delta")).rows
    """

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    is_hot: (
        Column | None
    )  # whether a row's key spans multiple slices; None if no key does

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> "Sequences":
        """Sample the rows and assign them to slices. This triggers a Spark job.

        ``order_by`` sorts ascending with nulls first, and should be unique within each key.
        Without keys, all rows form one sequence.
        """
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        hashed = df.withColumn(_KEY_HASH_COLUMN, key_hash)
        boundaries = _choose_slice_boundaries(
            hashed.select(_KEY_HASH_COLUMN, *order_by)
        )
        is_hot = (
            key_hash.isin({boundary[_KEY_HASH_COLUMN] for boundary in boundaries})
            if boundaries
            else None
        )
        return cls(
            _assign_slice_ids(hashed, [_KEY_HASH_COLUMN, *order_by], boundaries),
            keys,
            order_by,
            is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "Sequences":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> "Sequences":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **scans: WindowScan) -> "Sequences":
        """Add a column for each scan, computed over the whole sequence of the row's key."""
        input_cols = {name: f"_input_{name}" for name in scans}
        prepared = self.with_columns(
            **{input_cols[name]: scan.value for name, scan in scans.items()}
        )
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        local_exprs = {
            name: scan.within(input_cols[name], slice_window)
            for name, scan in scans.items()
        }
        result = replace(
            self,
            sliced=prepared.sliced.withColumns(local_exprs).drop(*input_cols.values()),
        )
        if self.is_hot is None:
            return result

        sort_key = F.struct(*self.order)
        summary_exprs = {
            input_cols[n]: scan.summarise(input_cols[n], sort_key)
            for n, scan in scans.items()
        }
        hot_slices = prepared.sliced.where(self.is_hot).groupBy(
            *self.keys, SLICE_COLUMN
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_overs = hot_slices.agg(*alias_columns(**summary_exprs)).withColumns(
            {
                input_cols[name]: scan.inherit(input_cols[name], key_window)
                for name, scan in scans.items()
            }
        )
        combined_exprs = {
            n: scan.combine(F.col(n), F.col(input_cols[n])) for n, scan in scans.items()
        }
        joined = result.attach(carry_overs).sliced
        return replace(
            self, sliced=joined.withColumns(combined_exprs).drop(*input_cols.values())
        )

    def attach(self, per_slice_df: DataFrame) -> "Sequences":
        """Left join a table with one row per slice of a hot key; other rows get nulls.

        Each hot key has one more slice than it has boundaries, so such a table has at most
        ``2 * MAX_SLICES`` rows and is safe to broadcast.
        """
        aliases = {name: f"_of_{name}" for name in [*self.keys, SLICE_COLUMN]}
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        joined = self.sliced.join(
            F.broadcast(per_slice_df.withColumnsRenamed(aliases)),
            join_condition,
            "left",
        )
        return replace(self, sliced=joined.drop(*aliases.values()))

    def sorted_slices(self) -> DataFrame:
        """Return the rows partitioned by slice and sorted, for recurrences no window can express."""
        partition_cols = [*self.keys, SLICE_COLUMN]
        return self.sliced.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, *self.order
        )


def _choose_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return sorted boundaries that split hot keys into slices of about equal size."""
    conf = sort_keys.sparkSession.conf
    default_slices = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(int(conf.get(SLICES_CONF, str(default_slices))), MAX_SLICES)
    sample_interval = int(conf.get(SAMPLE_INTERVAL_CONF, str(DEFAULT_SAMPLE_INTERVAL)))

    # Unlike random sampling, a hash filter is pushed down below joins and aggregations, so very
    # little is shuffled. Keeping one row per hash bucket then caps the sample size.
    row_hash = F.shiftrightunsigned(F.xxhash64(*sort_keys.columns), 1)
    bucket = F.shiftrightunsigned(row_hash, 31) % (num_slices * SAMPLES_PER_SLICE)
    sample = (
        sort_keys.where(row_hash % sample_interval == 0)
        .groupBy(bucket.alias("_cell"))
        .agg(
            *[
                F.min_by(name, F.xxhash64(row_hash)).alias(name)
                for name in sort_keys.columns
            ]
        )
        .drop("_cell")
        .collect()
    )
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    step = max(MIN_SAMPLES_PER_SLICE, -(-len(sample) // num_slices))
    by_key = groupby(sample, key=lambda row: row[_KEY_HASH_COLUMN])
    return [boundary for _, rows in by_key for boundary in list(rows)[step::step]]


def _assign_slice_ids(
    df: DataFrame, sort_cols: list[str], boundaries: list[Row]
) -> DataFrame:
    """Add each row's slice id: the number of boundaries at or before it.

    Uses a binary search with one projection per level.
    """
    literal_type = ArrayType(df.select(*sort_cols).schema)
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for level in reversed(range(max(len(boundaries), 1).bit_length())):
        pivots = [
            boundary.asDict()
            for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        ]
        pivot = F.get(
            F.from_json(F.lit(json.dumps(pivots, default=str)), literal_type),
            SLICE_COLUMN,
        )
        past_pivot = F.when(pivot <= F.struct(*sort_cols), 1).otherwise(0)
        df = df.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + past_pivot)
    return df.drop(_KEY_HASH_COLUMN)
