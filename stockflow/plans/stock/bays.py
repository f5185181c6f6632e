"""Allocation of stock on hand to storage bays.

Items and bays are hash-partitioned into small zones that are packed in parallel. Unplaced units and
remaining capacity are repartitioned with a new seed each round, until no bay can fit another unit.
"""

from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero, sum_columns
from stockflow.operators.joins import lookup_join
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.plans.stock.balances import compute_item_balances
from stockflow.sources.schemas import STORAGE_BAYS
from stockflow.sources.scratch import materialize, materialize_and_release
from stockflow.sources.tables import read_table

# Target number of rows (items plus bays) per zone.
ZONE_ROWS = 512

_PLACEMENT_COLUMNS = ("goods_id", "bay_id", "placed", "taken")


def _fill_zones(items: DataFrame, bays: DataFrame) -> DataFrame:
    """Pack each zone greedily and return the units ``placed`` and volume ``taken`` per item and bay.

    Items are placed in ascending unit volume, so a bay that cannot fit one cannot fit any later
    one. Every placement therefore exhausts an item or a bay, which limits fragmentation.
    """
    output_schema = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))

    def pack_zone(items: pa.Table, bays: pa.Table) -> pa.Table:
        free_bays = sorted(zip(bays["room"].to_pylist(), bays["bay_id"].to_pylist()))[
            ::-1
        ]
        rows = []
        item_rows = zip(
            *items.select(["unit_volume", "goods_id", "waiting"]).to_pydict().values()
        )
        for volume, goods_id, remaining_units in sorted(item_rows):
            while remaining_units and free_bays:
                capacity, bay_id = free_bays.pop()
                if units := min(remaining_units, capacity // volume):
                    rows.append(
                        dict(
                            zip(
                                output_schema.names,
                                (goods_id, bay_id, units, units * volume),
                            )
                        )
                    )
                    free_bays.append((capacity - units * volume, bay_id))
                    remaining_units -= units
        return pa.Table.from_pylist(rows, output_schema)

    zones = items.groupBy("zone").cogroup(bays.groupBy("zone"))
    return zones.applyInArrow(
        pack_zone, ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    )


def _run_placement_round(
    items: DataFrame, bays: DataFrame, seed: int, zone_rows: int
) -> DataFrame | None:
    """Return one round of placements for the ``waiting`` units, or None if no unit fits any bay."""
    items, bays = items.where(F.col("waiting") > 0), bays.where(F.col("room") > 0)
    min_max_aggs = F.min(F.struct("unit_volume", "goods_id")), F.max(
        F.struct("room", "bay_id")
    )
    smallest_item, largest_bay = (
        df.agg(agg).first()[0] for df, agg in zip((items, bays), min_max_aggs)
    )
    if (
        not smallest_item
        or not largest_bay
        or smallest_item.unit_volume > largest_bay.room
    ):
        return None
    items = items.where(F.col("unit_volume") <= largest_bay.room)
    bays = bays.where(F.col("room") >= smallest_item.unit_volume)
    capacity_agg = F.sum(F.col("room").cast("double"))
    median_agg = F.percentile_approx("unit_volume", 0.5)
    num_rows, free_capacity, median_volume = (
        union_by_name(items, bays).agg(F.count("*"), capacity_agg, median_agg).first()
    )
    num_zones = ceil(num_rows / zone_rows)

    def assign_zones(
        df: DataFrame, key: str, pinned_id: int, amount_col: str, target_splits: Column
    ) -> DataFrame:
        """Split each row's amount evenly across ``target_splits`` zones, clamped to [1, num_zones].

        The smallest item and the largest bay are pinned to zone 0, so every round places a unit.
        """
        start_zone = F.when(F.col(key) == pinned_id, 0).otherwise(
            F.pmod(F.xxhash64(key, F.lit(seed)), num_zones)
        )
        num_splits = F.ceil(
            F.greatest(F.least(target_splits, F.lit(num_zones)), F.lit(1))
        )
        exploded = df.select(
            "*",
            *alias_columns(
                shares=num_splits, n=F.explode(F.sequence(F.lit(1), num_splits))
            ),
        )
        split_amount = F.expr(
            f"{amount_col} DIV shares + int(n <= {amount_col} % shares)"
        )
        return exploded.withColumns(
            {
                "zone": (start_zone + F.col("n") - 1) % num_zones,
                amount_col: split_amount,
            }
        )

    # Handle skew by splitting items and bays that exceed the average zone capacity across several
    # zones. Each split of a bay still fits one unit of the median volume.
    item_splits = F.least(
        F.col("waiting") / (free_capacity / num_zones) * F.col("unit_volume"), "waiting"
    )
    bay_splits = F.least(
        F.col("room") / (free_capacity / num_zones), F.expr(f"room DIV {median_volume}")
    )
    items = assign_zones(
        items, "goods_id", smallest_item.goods_id, "waiting", item_splits
    )
    bays = assign_zones(bays, "bay_id", largest_bay.bay_id, "room", bay_splits)
    return _fill_zones(items.select("zone", "goods_id", "unit_volume", "waiting"), bays)


def place_stock(
    stock: DataFrame, bays: DataFrame, zone_rows: int = ZONE_ROWS
) -> DataFrame:
    """Return each item's assigned bays, whole units per bay and unplaced (``left_over``) units.

    Only items with positive stock and a positive unit volume are included.
    """
    placeable_stock = stock.where((F.col("units") > 0) & (F.col("unit_volume") > 0))
    items = materialize(placeable_stock.select("goods_id", "units", "unit_volume"))
    bays = bays.where(F.isnull("closed_on")).select("bay_id", "capacity")
    placements = items.limit(0).select(
        *alias_columns(**dict.fromkeys(_PLACEMENT_COLUMNS, "units"))
    )
    for seed in count():
        item_totals = lookup_join(
            items,
            placements.groupBy("goods_id").agg(*sum_columns("placed")),
            "goods_id",
        )
        item_state = item_totals.withColumn(
            "waiting", F.col("units") - coalesce_zero("placed")
        )
        bay_totals = lookup_join(
            bays, placements.groupBy("bay_id").agg(*sum_columns("taken")), "bay_id"
        )
        bay_state = bay_totals.withColumn(
            "room", F.col("capacity") - coalesce_zero("taken")
        )
        if (
            new_placements := _run_placement_round(
                item_state, bay_state, seed, zone_rows
            )
        ) is None:
            break
        grouped = union_by_name(placements, new_placements).groupBy(
            "goods_id", "bay_id"
        )
        placements = materialize_and_release(
            placements, grouped.agg(*sum_columns("placed", "taken"))
        )

    sorted_placements = F.sort_array(
        F.collect_list(F.struct("bay_id", "placed"))
    ).alias("places")
    item_bays = F.coalesce("places", F.array())
    plan_columns = alias_columns(
        bay_ids=item_bays["bay_id"], bay_units=item_bays["placed"], left_over="waiting"
    )
    with_placements = lookup_join(
        item_state, placements.groupBy("goods_id").agg(sorted_placements), "goods_id"
    )
    return with_placements.select(*items.columns, *plan_columns)


def assign_bays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the stock on hand to active bays and report the units that do not fit."""
    stock = compute_item_balances(*ledger.read_entries(spark, input_dir))
    return place_stock(stock, read_table(spark, input_dir, STORAGE_BAYS))
