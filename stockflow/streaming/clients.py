"""Streaming client registration from the request queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.text import text_key
from stockflow.operators.joins import anti_join
from stockflow.operators.unions import union_by_name
from stockflow.plans.clients import registration
from stockflow.plans.clients.registration import (
    REQUEST_ID_ORDER,
    CLIENT_REGISTRY,
    init_registry,
)
from stockflow.sources.replay import Replay
from stockflow.sources.schemas import CLIENT_REQUESTS, LONG, PERSONS, Table, schema
from stockflow.sources.store import TableStore, Write, append, replace
from stockflow.sources.tables import read_table
from stockflow.streaming.known_keys import KnownKeys

JOB = "client_intake"

MAX_CLIENT_ID = Table("highest_client_id", schema(client_id=LONG))
REJECTED_REQUESTS = CLIENT_REQUESTS.quarantine


def _dedup_key() -> Column:
    """Return a request's deduplication key: a hash of its name, or its ID if it has no name."""
    return F.coalesce(F.sha2(text_key("name"), 256), F.col("request_id").cast("string"))


def start_client_intake(
    requests: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new clients to the stored registry, in ``request_id`` order.

    Registered names are kept in Spark's state store and the maximum ID in a separate table, so a
    micro-batch reads only the most recently added registry rows.
    """

    def build_writes(batch_df: DataFrame, known_keys_df: DataFrame) -> list[Write]:
        new_requests = anti_join(
            batch_df.withColumn("key", _dedup_key()), known_keys_df, "key"
        )
        external_batches = store.batches_after(CLIENT_REGISTRY, MAX_CLIENT_ID)
        existing_ids = union_by_name(
            store.read(MAX_CLIENT_ID),
            store.written_by(CLIENT_REGISTRY, *external_batches, live=True),
        )
        first_requests = registration.get_first_requests(
            new_requests, register=existing_ids.limit(0), order=REQUEST_ID_ORDER
        )
        new_clients = registration.assign_client_ids(
            first_requests, existing_ids, REQUEST_ID_ORDER
        )
        return [
            append(CLIENT_REGISTRY, new_clients),
            replace(
                MAX_CLIENT_ID,
                union_by_name(new_clients, existing_ids).agg(
                    F.max("client_id").alias("client_id")
                ),
            ),
            append(
                REJECTED_REQUESTS,
                registration.get_rejected_requests(new_requests).distinct(),
            ),
        ]

    known_keys = KnownKeys(
        store, JOB, _dedup_key(), [CLIENT_REGISTRY, REJECTED_REQUESTS]
    )
    return known_keys.start(requests, build_writes, every)


def stream_add_clients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request queue into the registry and return the clients it added."""
    store = TableStore(spark, output_dir)
    replay = Replay(store, JOB, input_dir, [CLIENT_REQUESTS], "request_id")
    init_registry(store, read_table(spark, input_dir, PERSONS))
    replay.run(lambda requests: start_client_intake(requests, store))
    new_clients = store.read(CLIENT_REGISTRY).where(F.isnotnull("request_id"))
    return new_clients.select("client_id", "request_id", "name", "registered_at")
