"""Tests that sliced scans match plain window functions and split hot keys across slices."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import sequences
from stockflow.operators.recurrences import linear_recurrence
from stockflow.operators.sequences import SLICE_COLUMN, SLICES_CONF, Sequences
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, parse_ts, sort_rows


def generate_skewed_rows(count):
    rng = random.Random(count)
    return [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"]),
            rng.choice(
                [
                    None,
                    parse_ts("03-31 02:30"),
                    parse_ts("01-01") + timedelta(microseconds=n % 50),
                ]
            ),
            n,
            rng.choice([None] * 9 + [rng.randrange(-9, 9)]),
        )
        for n in range(count)
    ]


def iter_row_histories(rows):
    """Yield each row with the preceding and following non-null values for its key, in sort order."""
    for key in {row[0] for row in rows}:
        sorted_rows = sort_rows(row for row in rows if row[0] == key)
        for index, row in enumerate(sorted_rows):
            preceding, following = sorted_rows[:index], sorted_rows[index + 1 :]
            yield row, *(
                [r[3] for r in frame if r[3] is not None]
                for frame in (preceding, following)
            )


def create_events_df(spark, rows):
    return spark.createDataFrame(
        rows, "key string, ts timestamp_ntz, id bigint, value bigint"
    )


@pytest.mark.parametrize("slices", [1, 3, 100])
def test_scan_results_are_independent_of_slice_count(spark, slices):
    rows = generate_skewed_rows(600)
    with session_settings(spark, {SLICES_CONF: slices}):
        event_sequences = Sequences.of(
            create_events_df(spark, rows), ["key"], ["ts", "id"]
        )
    scanned = event_sequences.scan(
        total=sequences.running_sum("value"),
        filled=sequences.running_count(F.isnotnull("value")),
        highest=sequences.max_before("value"),
        latest=sequences.last_non_null("value"),
        previous=sequences.previous_non_null("value"),
        following=sequences.next_non_null("value"),
    )
    expected = []
    for row, preceding, following in iter_row_histories(rows):
        prefix = preceding if row[3] is None else [*preceding, row[3]]
        nearest_values = (
            [None, *prefix][-1],
            [None, *preceding][-1],
            [*following, None][0],
        )
        expected.append(
            (
                *row,
                sum(prefix),
                len(prefix),
                max(preceding, default=None),
                *nearest_values,
            )
        )
    assert_same_rows(scanned.rows, expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_splits_hot_key_when_first_sort_column_is_tied(spark, keys):
    skewed_df = spark.range(60_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"),
        F.lit(Decimal("-1.50")).alias("tie"),
    )
    slice_sizes_df = (
        Sequences.of(skewed_df, keys, ["tie", "id"])
        .sliced.groupBy(*keys, SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 6_000


def test_linear_recurrence_carries_state_across_slices_and_arrow_batches(spark):
    rows = generate_skewed_rows(400)
    event_sequences = Sequences.of(create_events_df(spark, rows), ["key"], ["ts", "id"])
    decay = F.when(F.isnull("value"), 1.0).when(F.col("value") == 0, 0.0).otherwise(0.9)
    expected = []
    for row, preceding, _ in iter_row_histories(rows):
        x = 0.0
        for value in preceding if row[3] is None else [*preceding, row[3]]:
            x = 0.9 * x + value if value else 0.0
        expected.append((*row, x))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = linear_recurrence(
            event_sequences, decay, F.coalesce("value", F.lit(0)), "x"
        )
        assert_same_rows(result_df, expected)
