"""A field-level audit log of the catalogue, with the old and new values of each update.

An update's entries are stored as a map from field name to old and new value. The values are
variants, so strings, volumes and prices keep their types in one column, and a new catalogue field
would need no schema change. When the log itself gains a column, existing files are not rewritten
and read as null in that column.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import semi_join, lookup_join, anti_join
from stockflow.operators.sequences import Sequences, previous_non_null
from stockflow.operators.unions import union_by_name
from stockflow.plans.catalogue.updates import ATTRIBUTES, validate_updates
from stockflow.sources.schemas import (
    GOODS,
    GOODS_UPDATES,
    LONG,
    STRING,
    TIME,
    Table,
    by_month,
    schema,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import get_batch_name, read_tables

_CHANGES_TYPE = MapType(STRING, schema(old=VariantType(), new=VariantType()))
CHANGE_LOG_V1 = Table(
    "goods_change_log",
    schema(update_id=LONG, goods_id=LONG, ts=TIME, changes=_CHANGES_TYPE),
    by_month("ts"),
)
CHANGE_LOG = CHANGE_LOG_V1.extended(arrived_at=TIME)
# Retained because a no-op update can become a change if a backdated update later precedes it.
PROCESSED_UPDATES = replace(GOODS_UPDATES, name="change_log_updates")

_UPDATE_ORDER = ["ts", "update_id"]


def cast_logged_value(value: Column | str, field: str) -> Column:
    """Cast a logged variant to its field's type in the catalogue schema."""
    return F.variant_get(value, "$", GOODS.schema[field].dataType.simpleString())


def _assignment(is_assigned: Column, value: Column) -> Column:
    """Wrap a nullable ``value`` in a struct, or return null if the row does not assign the field."""
    return F.when(is_assigned, F.struct(value.alias("value")))


def _initial_assignments(goods: DataFrame) -> DataFrame:
    assignment_exprs = {
        name: _assignment(F.lit(True), F.col(name)) for name in ATTRIBUTES
    }
    return goods.select("goods_id", *alias_columns(**assignment_exprs))


def _logged_assignments(goods: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the field assignments of the initial catalogue (null ``ts``) and the logged updates."""
    entries = {name: F.col("changes")[name] for name in ATTRIBUTES}
    logged = {
        n: _assignment(F.isnotnull(e), cast_logged_value(e["new"], n))
        for n, e in entries.items()
    }
    return union_by_name(
        _initial_assignments(goods),
        change_log.select("goods_id", *_UPDATE_ORDER, *alias_columns(**logged)),
    )


def compute_field_changes(
    goods: DataFrame, change_log: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the rows missing from ``change_log``, given the initial catalogue ``goods``.

    ``updates`` must hold all distinct valid updates of the items it covers. They are applied in
    ``(ts, update_id)`` order, and a no-op update adds no row. An old value is just the field's
    previous assignment, so a frequently updated item is not replayed in a single task.
    """
    is_set = F.col("kind") == "set"
    assignment_exprs = {
        name: _assignment(~is_set | F.isnotnull(name), F.when(is_set, F.col(name)))
        for name in ATTRIBUTES
    }
    logged_fields = F.flatten(F.collect_list(F.map_keys("changes")))
    annotated = lookup_join(
        updates,
        change_log.groupBy("update_id").agg(*alias_columns(logged=logged_fields)),
        "update_id",
    )
    assignments = union_by_name(
        _initial_assignments(goods), annotated.withColumns(assignment_exprs)
    )
    history = Sequences.of(assignments, ["goods_id"], _UPDATE_ORDER)
    with_old_values = history.scan(
        **{f"old_{name}": previous_non_null(name) for name in ATTRIBUTES}
    ).rows

    def build_change_entry(name: str) -> Column:
        old = F.col(f"old_{name}.value")
        new = F.col(f"{name}.value")
        values = F.struct(
            *alias_columns(old=old.cast("variant"), new=new.cast("variant"))
        )
        is_unlogged = F.isnotnull(name) & ~F.array_contains("logged", name).eqNullSafe(
            True
        )
        return F.when(is_unlogged & ~old.eqNullSafe(new), F.struct(F.lit(name), values))

    changes = F.map_from_entries(
        F.array_compact(F.array(*map(build_change_entry, ATTRIBUTES)))
    )
    log_rows = with_old_values.where(F.isnotnull("kind")).withColumn("changes", changes)
    return log_rows.where(F.size("changes") > 0).select(CHANGE_LOG.columns)


def get_values_as_of(
    goods: DataFrame, change_log: DataFrame, as_of_ts: Column
) -> DataFrame:
    """Return each item's field values as of ``as_of_ts``; all are null for a deleted item."""
    assignments = _logged_assignments(goods, change_log.where(F.col("ts") <= as_of_ts))
    latest_values = {
        n: F.max_by(n, F.when(F.isnotnull(n), F.struct(*_UPDATE_ORDER)))["value"]
        for n in ATTRIBUTES
    }
    return assignments.groupBy("goods_id").agg(*alias_columns(**latest_values))


def flatten_change_log(change_log: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with the old and new values as strings."""

    def cast_to_string(value_col: str) -> Column:
        cases = [
            F.when(F.col("field") == n, cast_logged_value(value_col, n).cast(STRING))
            for n in ATTRIBUTES
        ]
        return F.coalesce(*cases)

    entries = change_log.select("*", F.explode("changes").alias("field", "change"))
    values = alias_columns(
        old_value=cast_to_string("change.old"), new_value=cast_to_string("change.new")
    )
    return entries.select("update_id", "field", "goods_id", "ts", *values, "arrived_at")


@scratch_scope()
def goods_change_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    widened_on: date = date(2025, 4, 1),
) -> DataFrame:
    """Log every change to a catalogue field and return the full log.

    Changes before ``widened_on`` are written with the v1 schema, which lacks ``arrived_at``. The
    log is append-only: an entry keeps the old value that was known when it was written. Even after
    backdated updates, replaying the log reproduces the merged catalogue.
    """
    goods, updates = read_tables(spark, input_dir, GOODS, GOODS_UPDATES)
    store = TableStore(spark, output_dir)
    batch_name = get_batch_name(spark, "log", input_dir, GOODS_UPDATES)
    if not store.has_batch(f"{batch_name}/wide"):
        valid_updates = (
            validate_updates(updates)
            .where(F.isnull("reject_reason"))
            .drop("reject_reason")
        )
        processed_updates = store.read(PROCESSED_UPDATES)
        new_updates = materialize(
            anti_join(valid_updates.distinct(), processed_updates, "update_id")
        )
        history = union_by_name(
            new_updates,
            semi_join(
                processed_updates, new_updates.select("goods_id").distinct(), "goods_id"
            ),
        )
        log_rows = materialize(
            compute_field_changes(goods, store.read(CHANGE_LOG), history)
        )
        uses_v1_schema = to_day("ts") < widened_on
        store.commit(
            f"{batch_name}/first", append(CHANGE_LOG_V1, log_rows.where(uses_v1_schema))
        )
        current_schema_write = append(CHANGE_LOG, log_rows.where(~uses_v1_schema))
        store.commit(
            f"{batch_name}/wide",
            current_schema_write,
            append(PROCESSED_UPDATES, new_updates),
        )
    return flatten_change_log(store.read(CHANGE_LOG))
