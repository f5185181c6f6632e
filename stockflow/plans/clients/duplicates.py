"""Duplicate detection for registered clients and incoming client requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.functions.text import digits, text_key
from stockflow.operators.components import connected_components
from stockflow.operators.edits import find_pairs_one_edit_apart
from stockflow.operators.joins import lookup_join
from stockflow.operators.pairs import tiled_join
from stockflow.sources.schemas import (
    CLIENT_REQUESTS,
    LONG,
    ORDER_LINES,
    PERSONS,
    Table,
    schema,
)
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, replace
from stockflow.sources.tables import get_batch_name, read_tables

CLIENT_MASTERS = Table("client_masters", schema(client_id=LONG, master_id=LONG))
MERGED_ORDER_LINES = Table("merged_order_lines", ORDER_LINES.schema)


def find_fuzzy_name_matches(requests: DataFrame, persons: DataFrame) -> DataFrame:
    """Match each request with an unregistered name to the clients whose name is one edit away."""
    request_keys = (
        requests.select("request_id", *alias_columns(request_key=text_key("name")))
        .dropna()
        .distinct()
    )
    client_keys = persons.select(
        "client_id", *alias_columns(client_key=text_key("name"))
    ).dropna()

    # Deduplicate names so that each is compared once, however many people share it.
    known_names = materialize(
        client_keys.groupBy("client_key").agg(
            *alias_columns(known_id=F.min("client_id"))
        )
    )
    new_names = materialize(
        request_keys.groupBy("request_key")
        .agg(*alias_columns(asked_id=F.min("request_id")))
        .join(known_names, F.col("request_key") == F.col("client_key"), "left_anti")
    )
    name_matches = find_pairs_one_edit_apart(
        new_names.select("asked_id", "request_key"),
        known_names.select("known_id", "client_key"),
    )
    matched_clients = materialize(
        tiled_join(materialize(name_matches), client_keys, "client_key")
    )
    pairs = tiled_join(request_keys, matched_clients, "request_key")
    return pairs.select("request_id", "client_id", "request_key", "client_key")


def build_contact_edges(persons: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each client to the lowest id with the same email or phone number.

    A contact shared by many clients thus produces one edge per client rather than one per pair.
    """
    phone = digits("phone")
    contacts = F.array(text_key("email"), F.when(phone.rlike("[1-9]"), phone))
    client_contacts = persons.select(
        "client_id", F.posexplode(contacts).alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        client_contacts.groupBy("kind", "contact")
        .agg(*alias_columns(lowest=F.min("client_id"), holders=F.count("*")))
        .where(F.col("holders") > 1)
    )
    linked_clients = lookup_join(
        client_contacts, shared_contacts, ["kind", "contact"], "inner"
    )
    return linked_clients.select(*alias_columns(a="client_id", b="lowest"))


def resolve_master_ids(persons: DataFrame) -> DataFrame:
    """Map each client to the lowest id in its connected component of shared contact details."""
    components = connected_components(build_contact_edges(persons))
    masters = components.groupBy("component").agg(
        *alias_columns(master_id=F.min("node"))
    )
    linked_clients = lookup_join(components, masters, "component").withColumnRenamed(
        "node", "client_id"
    )
    return persons.join(linked_clients, "client_id", "left").select(
        "client_id", *alias_columns(master_id=F.coalesce("master_id", "client_id"))
    )


def apply_master_ids(order_lines: DataFrame, masters: DataFrame) -> DataFrame:
    """Replace each registered client's id in the order lines with its master id."""
    mapped = lookup_join(order_lines, masters, "client_id")
    return mapped.withColumn("client_id", F.coalesce("master_id", "client_id")).drop(
        "master_id"
    )


def summarize_duplicate_groups(
    masters: DataFrame, merged_lines: DataFrame
) -> DataFrame:
    """Return each client with its master id and its duplicate group's size and order count."""
    order_counts = merged_lines.groupBy(*alias_columns(master_id="client_id")).agg(
        *alias_columns(group_orders=F.count_distinct("order_id"))
    )
    group_stats = (
        masters.groupBy("master_id")
        .agg(*alias_columns(group_size=F.count("*")))
        .join(order_counts, "master_id", "left")
        .withColumn("group_orders", coalesce_zero("group_orders"))
    )
    return lookup_join(masters, group_stats, "master_id")


def near_duplicate_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find client requests whose name is one edit away from a registered name."""
    return find_fuzzy_name_matches(
        *read_tables(spark, input_dir, CLIENT_REQUESTS, PERSONS)
    )


@scratch_scope()
def merge_duplicate_clients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each client's master id and the remapped order lines; return the duplicate groups."""
    persons, order_lines = read_tables(spark, input_dir, PERSONS, ORDER_LINES)
    store = TableStore(spark, output_dir)
    base_name = get_batch_name(spark, "duplicates", input_dir, PERSONS, ORDER_LINES)
    batch_name = store.rebuild_name(CLIENT_MASTERS, base_name)
    if not store.has_batch(batch_name):
        masters = materialize(resolve_master_ids(persons))
        merged_lines = apply_master_ids(order_lines, masters)
        store.commit(
            batch_name,
            replace(CLIENT_MASTERS, masters),
            replace(MERGED_ORDER_LINES, merged_lines),
        )
    return summarize_duplicate_groups(
        store.read(CLIENT_MASTERS), store.read(MERGED_ORDER_LINES)
    )
