"""Erase the PII of long-inactive clients. Their client IDs remain valid."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.functions.dates import to_day
from stockflow.operators.joins import semi_join, lookup_join, join_with_match_flag
from stockflow.operators.unions import union_by_name
from stockflow.plans.clients.registration import CLIENT_REGISTRY, init_registry
from stockflow.sources.files import Location
from stockflow.sources.schemas import (
    LONG,
    ORDER_LINES,
    ORDER_MESSAGES,
    ORDER_REQUESTS,
    PERSONS,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore, append, replace
from stockflow.sources.tables import read_tables

ERASED_CLIENTS = Table("erased_clients", schema(client_id=LONG))
# Replacement value for each PII column.
ERASED_VALUES = {"name": "", "email": None, "phone": None}


class IncompleteErasureError(RuntimeError):
    """Erased PII is still readable in ``folders``, which only their owner may delete."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these folders of earlier runs and run again: {' '.join(folders)}"
        )
        self.folders = folders


def get_last_activity(
    registry: DataFrame,
    order_lines: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Return the time of each client's latest registration, purchase or order, valid or not."""
    sources = [(registry, "registered_at"), (order_lines, "ts")]
    sources += [(requests, "arrived_at"), (messages, "arrived_at")]
    events = union_by_name(
        *[df.select("client_id", *alias_columns(at=ts_col)) for df, ts_col in sources]
    )
    return events.groupBy("client_id").agg(*alias_columns(last_active_at=F.max("at")))


def _has_pii() -> Column:
    return F.greatest(
        *[~F.col(name).eqNullSafe(value) for name, value in ERASED_VALUES.items()]
    )


def _find_folders_with_pii(store: TableStore, clients: DataFrame) -> list[str]:
    """Return unused registry folders that contain these clients' PII or an incomplete write."""
    unused_folders = store.unused_folders(CLIENT_REGISTRY)
    if not unused_folders:
        return []
    reader = store.spark.read.schema(CLIENT_REGISTRY.schema).option(
        "recursiveFileLookup", True
    )
    stale_pii = (
        reader.parquet(*unused_folders)
        .select("*", "_metadata.file_path")
        .where(_has_pii())
    )
    client_pii = semi_join(stale_pii, clients, "client_id")
    parent_dirs = (
        client_pii.select(F.regexp_replace("file_path", "[^/]*$", ""))
        .distinct()
        .collect()
    )

    def may_contain_pii(path: str) -> bool:
        # Match on the unique path suffix, since file systems may format the prefix differently.
        suffix = "/".join(path.split("/")[-2:])
        temp_dirs = map(
            Location(store.spark, path).glob, ["_temporary", "*/_temporary"]
        )
        return any(suffix in parent_dir for (parent_dir,) in parent_dirs) or any(
            temp_dirs
        )

    return list(filter(may_contain_pii, unused_folders))


def erase_clients(store: TableStore, clients: DataFrame) -> None:
    """Erase the PII of the given distinct clients from the stored registry and log their IDs.

    Previous registry versions are deleted if this ``store`` instance wrote them. If versions from
    earlier runs still contain the PII, ``IncompleteErasureError`` is raised after erasing it from
    the current version. Nothing is written if there is nothing left to erase or log.
    """
    registry = store.read(CLIENT_REGISTRY)
    clients = clients.select("client_id")
    matched = semi_join(registry, clients, "client_id")
    batch = f"erasure:{len(store.batches())}"
    log_write = store.append_unseen(ERASED_CLIENTS, matched)
    if not matched.where(_has_pii()).isEmpty():
        flagged = join_with_match_flag(registry, clients, "client_id", "erased")
        should_erase = F.col("erased")
        masked_cols = {
            name: F.when(should_erase, value).otherwise(F.col(name))
            for name, value in ERASED_VALUES.items()
        }
        store.commit(
            batch, replace(CLIENT_REGISTRY, flagged.withColumns(masked_cols)), log_write
        )
    elif not log_write.rows.isEmpty():
        store.commit(batch, log_write)
    store.remove_retired(CLIENT_REGISTRY)
    if folders := _find_folders_with_pii(store, clients):
        raise IncompleteErasureError(folders)


def erase_dormant_clients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inactive_since: date = date(2024, 1, 1),
) -> DataFrame:
    """Erase clients last active before ``inactive_since`` and return the stored registry.

    If no registry exists yet, it is built and erased in staging before being committed, so an
    interrupted run leaves no PII behind. For a registry from an earlier run, see ``erase_clients``.
    """
    tables = PERSONS, ORDER_LINES, ORDER_REQUESTS, ORDER_MESSAGES
    persons, *order_sources = read_tables(spark, input_dir, *tables)
    store = TableStore(spark, output_dir)
    registry = (
        store.read(CLIENT_REGISTRY) if store.has_table(CLIENT_REGISTRY) else persons
    )
    is_dormant = (to_day("last_active_at") < inactive_since).eqNullSafe(True)
    activity = materialize(
        get_last_activity(registry, *order_sources).withColumn("erased", is_dormant)
    )
    if not store.has_table(CLIENT_REGISTRY):
        with store.staging() as staging_store:
            init_registry(staging_store, persons)
            erase_clients(staging_store, activity.where("erased"))
            writes = [
                append(table, staging_store.read(table))
                for table in (CLIENT_REGISTRY, ERASED_CLIENTS)
            ]
            store.commit("erasure:opening", *writes)
    erase_clients(store, activity.where("erased"))
    return lookup_join(store.read(PERSONS), activity, "client_id")
