"""Find the sales that would have been refused if stock were never allowed to go negative.

Nothing is refused until an item's running total first drops below zero, which a window detects.
After that, a refusal leaves its units for later lines, so movements must be processed sequentially.
Items are independent, and the rest of a hot item's history is split into slices that are simulated
in parallel from an estimated opening stock. Each simulation also yields the range of openings that
give the same refusals, so chaining the slices either confirms an estimate or improves it. Different
openings tend to converge once stock runs out, so a few iterations resolve all slices.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_where
from stockflow.operators.sequences import (
    SLICE_COLUMN,
    Sequences,
    running_count,
    running_sum,
)
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.scratch import materialize, release

SliceKey = tuple[int, int]  # (goods_id, slice number)

# An opening stock large enough to fulfill every line.
UNLIMITED_STOCK = 2**62
PROCESSING_ORDER = ["ts", "is_sale", "ref_id", "line_no"]


def get_movements_from_first_shortage(movements: DataFrame) -> DataFrame:
    """Return each item's movements from its first refusal on, preceded by an opening-stock receipt."""
    flagged_movements = movements.withColumn("is_sale", ledger.is_sale())
    is_shortage = F.col("level") < 0
    from_first_shortage = materialize(
        Sequences.of(
            flagged_movements.select("goods_id", *PROCESSING_ORDER, "units_delta"),
            ["goods_id"],
            PROCESSING_ORDER,
        )
        .scan(level=running_sum("units_delta"))
        .scan(shortages=running_count(is_shortage))
        .rows.where(F.col("shortages") > 0)
    )
    opening_columns = alias_columns(
        is_sale=F.lit(False), units_delta=F.col("level") - F.col("units_delta")
    )
    opening_receipts = from_first_shortage.where(
        is_shortage & (F.col("shortages") == 1)
    ).select("goods_id", "ts", *opening_columns)
    return union_by_name(
        from_first_shortage.drop("level", "shortages"), opening_receipts
    )


def _with_on_hand(history: Sequences) -> DataFrame:
    """Add the stock ``on_hand`` before each movement, starting each slice at its ``opening``."""
    key_columns = ["goods_id", SLICE_COLUMN, "opening"]
    sorted_df = replace(history, keys=["goods_id", "opening"]).sorted_slices()

    def compute_on_hand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, stock = None, 0
        for batch in batches:
            keys = zip(*[batch[name].to_numpy().tolist() for name in key_columns])
            on_hand = []
            for key, delta in zip(keys, batch["units_delta"].to_numpy().tolist()):
                if key != current_key:
                    current_key, stock = key, key[-1]
                on_hand.append(stock)
                if stock + delta >= 0:
                    stock += delta
            yield batch.append_column("on_hand", pa.array(on_hand, pa.int64()))

    return sorted_df.mapInArrow(
        compute_on_hand, sorted_df.withColumn("on_hand", F.col("units_delta")).schema
    )


def _simulate_openings(history: Sequences) -> list[Row]:
    """Return the ``net`` change per slice and opening, and the range of openings with the same refusals."""
    stock_after = F.col("on_hand") + F.col("units_delta")
    aggregates = alias_columns(
        net=sum_where(stock_after >= 0, "units_delta"),
        lowest=coalesce_zero(
            F.col("opening") - F.min(F.when(stock_after >= 0, stock_after))
        ),
        highest=F.coalesce(
            F.col("opening") - F.max(F.when(stock_after < 0, stock_after)) - 1,
            F.lit(UNLIMITED_STOCK),
        ),
    )
    simulations = (
        _with_on_hand(history)
        .groupBy("goods_id", SLICE_COLUMN, "opening")
        .agg(*aggregates)
    )
    return sorted(simulations.collect(), key=lambda sim: sim.opening, reverse=True)


def _propagate_openings(
    simulations: dict[SliceKey, list[Row]],
) -> tuple[dict[SliceKey, int], dict[SliceKey, int]]:
    """Return the estimated opening of every slice, and the openings that no simulation covers yet."""
    openings, unresolved = {}, {}
    stock: dict[int, int] = defaultdict(int)
    for (goods_id, slice_no), candidates in sorted(simulations.items()):
        opening = openings[goods_id, slice_no] = stock[goods_id]
        matches = [sim for sim in candidates if sim.lowest <= opening <= sim.highest]
        if matches:
            stock[goods_id] = opening + matches[0].net
        else:
            unresolved[goods_id, slice_no] = opening
            stock[goods_id] = candidates[-1].opening + candidates[-1].net
    return openings, unresolved


def _attach_openings(history: Sequences, openings: dict[SliceKey, int]) -> Sequences:
    rows = [
        {"goods_id": goods_id, SLICE_COLUMN: slice_no, "opening": stock}
        for (goods_id, slice_no), stock in openings.items()
    ]
    return history.attach(
        history.sliced.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    )


def _resolve_openings(history: Sequences) -> dict[SliceKey, int]:
    """Compute the exact opening stock of each hot item's slices, resolving at least one per iteration.

    Up to three simulations are kept per slice: unlimited stock, zero stock and the latest estimate.
    """
    hot_movements = history.where(history.is_hot).sliced
    hot_history = replace(history, sliced=materialize(hot_movements))
    pending = hot_history.with_columns(opening=F.explode(F.lit([0, UNLIMITED_STOCK])))
    simulations: dict[SliceKey, list[Row]] = defaultdict(list)
    while True:
        for sim in _simulate_openings(pending):
            simulations[sim.goods_id, sim[SLICE_COLUMN]][2:] = [sim]
        openings, unresolved = _propagate_openings(simulations)
        if not unresolved:
            release(hot_history.sliced)
            return openings
        pending = _attach_openings(hot_history, unresolved).where(
            F.isnotnull("opening")
        )


def find_refused_lines(movements: DataFrame) -> DataFrame:
    """Return the sold lines whose quantity exceeds the stock ``on_hand`` when they are processed.

    On equal timestamps, receipts come first, then lines by order ID and line number.
    """
    history = Sequences.of(
        get_movements_from_first_shortage(movements), ["goods_id"], PROCESSING_ORDER
    )
    if history.is_hot is None:
        with_openings = history.with_columns(opening=F.lit(0))
    else:
        with_openings = _attach_openings(history, _resolve_openings(history))
        with_openings = with_openings.with_columns(opening=coalesce_zero("opening"))
    refused_lines = _with_on_hand(with_openings).where(
        F.col("on_hand") + F.col("units_delta") < 0
    )
    qty = (-F.col("units_delta")).alias("qty")
    return refused_lines.select(
        *alias_columns(order_id="ref_id"), "line_no", "goods_id", "ts", qty, "on_hand"
    )


def gate_lines_on_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the sold lines that stock on hand could not have completely fulfilled."""
    return find_refused_lines(ledger.read_movements(spark, input_dir))
