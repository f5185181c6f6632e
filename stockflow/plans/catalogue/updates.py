"""Merge a change feed of partial updates, inserts and deletes into the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import first_matching_label, alias_columns
from stockflow.operators.joins import semi_join
from stockflow.sources.schemas import GOODS, GOODS_UPDATES, TIME
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append, replace
from stockflow.sources.tables import get_batch_name, read_tables, seed_table

CATALOGUE = GOODS.extended(updated_at=TIME)
ATTRIBUTES = ("name", "category", "unit_volume", "unit_price")


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` column, which is null for valid updates."""
    reason = first_matching_label(
        missing_goods_id=F.isnull("goods_id"),
        missing_ts=F.isnull("ts"),
        unknown_kind=F.isnull("kind") | ~F.col("kind").isin("set", "delete"),
    )
    return updates.withColumn("reject_reason", reason)


def apply_updates(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply valid upserts and deletes to the catalogue in ``(ts, update_id)`` order.

    Updates are aggregated rather than replayed: each attribute takes the latest value set after the
    item's last delete, and falls back to the catalogue only if the item was never deleted.
    """
    sort_key = F.struct("ts", "update_id")
    is_set = F.col("kind") == "set"
    latest_values = {
        f"new_{name}": F.max(
            F.when(is_set & F.isnotnull(name), F.struct(sort_key.alias("turn"), name))
        )
        for name in ATTRIBUTES
    }
    net_changes = updates.groupBy("goods_id").agg(
        *alias_columns(
            last=F.max(sort_key),
            deleted=F.max(F.when(~is_set, sort_key)),
            **latest_values,
        )
    )

    never_deleted = F.isnull("deleted")
    merged_values = {
        name: F.when(never_deleted, F.coalesce(f"new_{name}.{name}", name)).when(
            F.col(f"new_{name}.turn") > F.col("deleted"), F.col(f"new_{name}.{name}")
        )
        for name in ATTRIBUTES
    }
    return (
        catalogue.join(net_changes, "goods_id", "full")
        .where(never_deleted | (F.col("last") > F.col("deleted")))
        .select(
            "goods_id",
            *alias_columns(
                **merged_values, updated_at=F.coalesce("last.ts", "updated_at")
            ),
        )
    )


@scratch_scope()
def merge_into_catalogue(store: TableStore, batch: str, updates: DataFrame) -> None:
    """Apply a change feed to the stored catalogue in one commit.

    Applied updates are retained, and each affected item is recomputed from its full history.
    Late-arriving updates are therefore applied in the right order, and duplicates have no effect.
    """
    if store.has_batch(batch):
        return
    applied = store.read(GOODS_UPDATES)
    quarantined = store.read(GOODS_UPDATES.quarantine)
    processed_ids = applied.select("update_id").union(quarantined.select("update_id"))
    new_updates = materialize(
        validate_updates(
            updates.distinct().join(processed_ids, "update_id", "left_anti")
        )
    )
    valid_updates = new_updates.where(F.isnull("reject_reason")).drop("reject_reason")
    history = valid_updates.unionByName(
        semi_join(applied, valid_updates.select("goods_id").distinct(), "goods_id")
    )
    store.commit(
        batch,
        replace(CATALOGUE, apply_updates(store.read(CATALOGUE), history)),
        append(GOODS_UPDATES, valid_updates),
        append(
            GOODS_UPDATES.quarantine, new_updates.where(F.isnotnull("reject_reason"))
        ),
    )


def merge_goods_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the catalogue table, merge the change feed into it, and return the result."""
    goods, updates = read_tables(spark, input_dir, GOODS, GOODS_UPDATES)
    store = TableStore(spark, output_dir)
    seed_table(store, GOODS, goods)
    merge_into_catalogue(
        store, get_batch_name(spark, "catalogue", input_dir, GOODS_UPDATES), updates
    )
    return store.read(CATALOGUE)
