"""The linear recurrence ``x = keep * x + add``, which no window function can express."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import coalesce_zero
from stockflow.operators.sequences import SLICE_COLUMN, Sequences


def _compose_steps(steps: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Replace ``_keep`` and ``_add`` with the cumulative composition of each key's steps."""
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    sorted_steps = steps.withColumn("_first", is_first).sortWithinPartitions(
        *keys, *order_by
    )

    def compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_keep, carry_add = 1.0, 0.0
        for batch in batches:
            keep = np.r_[carry_keep, batch["_keep"].to_numpy()]
            add = np.r_[carry_add, batch["_add"].to_numpy()]
            is_done = np.r_[True, batch["_first"].to_numpy(zero_copy_only=False)]
            # Segmented prefix scan: each pass doubles the number of steps composed into a row.
            stride = 1
            while (pending := np.flatnonzero(~is_done)).size:
                add[pending] += keep[pending] * add[pending - stride]
                keep[pending] *= keep[pending - stride]
                is_done[pending] = is_done[pending - stride]
                stride *= 2
            carry_keep, carry_add = keep[-1], add[-1]
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.record_batch(columns | {"_keep": keep[1:], "_add": add[1:]})

    return sorted_steps.mapInArrow(compose_batches, sorted_steps.schema).drop("_first")


def linear_recurrence(
    sequences: Sequences, keep: Column, add: Column, result: str
) -> DataFrame:
    """Add column ``result`` with the value of ``x`` after each row, starting from 0 for every key.

    Two steps compose into one step of the same form. Each slice of a hot key is therefore reduced
    to a single step first, and composing those few steps gives each slice's initial value.
    """
    keys, order_by = sequences.keys, sequences.order
    steps = sequences.with_columns(
        _keep=keep.cast("double"), _add=add.cast("double")
    ).sliced
    composed = _compose_steps(steps, [*keys, SLICE_COLUMN], order_by)
    value = F.col("_add")
    if sequences.is_hot is not None:
        slice_steps = (
            _compose_steps(
                steps.where(sequences.is_hot), [*keys, SLICE_COLUMN], order_by
            )
            .groupBy(*keys, SLICE_COLUMN)
            .agg(
                *[
                    F.max_by(name, F.struct(*order_by)).alias(name)
                    for name in ("_keep", "_add")
                ]
            )
        )
        initial_value = (
            F.lag("_add")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias("_opening")
        )
        initial_values = _compose_steps(slice_steps, keys, [SLICE_COLUMN]).select(
            *keys, SLICE_COLUMN, initial_value
        )
        composed = replace(sequences, sliced=composed).attach(initial_values).sliced
        value = F.col("_keep") * coalesce_zero("_opening") + value
    return composed.withColumn(result, value).drop(
        SLICE_COLUMN, "_keep", "_add", "_opening"
    )
