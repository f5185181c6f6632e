"""Client registration: validate requests, deduplicate them by person and assign client IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import (
    first_matching_label,
    alias_columns,
    coalesce_zero,
)
from stockflow.functions.text import digits, text_key
from stockflow.operators.ranking import first_per_key
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.schemas import CLIENT_REQUESTS, LONG, PERSONS
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append
from stockflow.sources.tables import get_batch_name, read_table, read_tables, seed_table

# The stored registry also records each client's source request, which is null for seeded clients.
CLIENT_REGISTRY = PERSONS.extended(request_id=LONG)

# Maps each column that can identify a person to its key column name and normalization function.
# A missing phone number or email address is compared like any other value.
IDENTITY_KEYS = {
    "name": ("client_key", text_key),
    "phone": ("phone_key", digits),
    "email": ("email_key", lambda email: F.coalesce(text_key(email), F.lit(""))),
}

# Sort orders for processing requests. In time order, requests without a timestamp sort last.
TIME_ORDER = ("undated", "ts", "request_id")
REQUEST_ID_ORDER = ("request_id",)


def _with_identity_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    unknown_columns = set(key_columns) - set(IDENTITY_KEYS)
    if unknown_columns or not key_columns:
        raise ValueError(
            f"key columns must be some of {list(IDENTITY_KEYS)}, not {key_columns}"
        )
    key_exprs = {
        IDENTITY_KEYS[name][0]: IDENTITY_KEYS[name][1](name) for name in key_columns
    }
    return df.withColumns(key_exprs), list(key_exprs)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``client_key``, or a ``reject_reason`` if its name is missing."""
    keyed = requests.withColumn("client_key", text_key("name"))
    return keyed.withColumn(
        "reject_reason", first_matching_label(missing_name=F.isnull("client_key"))
    )


def get_first_requests(
    requests: DataFrame,
    register: DataFrame,
    key_columns: Sequence[str] = ("name",),
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return the first valid request for each unregistered person, with the name trimmed.

    Two rows refer to the same person if their normalized keys match for all ``key_columns``.
    """
    valid = (
        validate_requests(requests)
        .where(F.isnull("reject_reason"))
        .drop("reject_reason")
    )
    keyed, keys = _with_identity_keys(
        valid.withColumn("undated", F.isnull("ts")), key_columns
    )
    existing_keys = (
        _with_identity_keys(register, key_columns)[0].select(keys).distinct()
    )
    first_requests = first_per_key(keyed, keys, list(order)).join(
        existing_keys, keys, "left_anti"
    )
    return first_requests.withColumn("name", F.trim("name"))


def assign_client_ids(
    new_requests: DataFrame, register: DataFrame, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Convert deduplicated requests to registry rows, with consecutive IDs after the current max."""
    max_id = register.agg(coalesce_zero(F.max("client_id"))).scalar()
    numbered = Sequences.of(materialize(new_requests), [], list(order)).scan(
        place=running_count()
    )
    client_cols = {"client_id": max_id + F.col("place"), "registered_at": F.col("ts")}
    return numbered.rows.withColumns(client_cols).select(CLIENT_REGISTRY.columns)


def init_registry(store: TableStore, persons: DataFrame) -> None:
    """Seed the stored registry with ``persons`` if it does not exist yet."""
    seed_table(
        store, CLIENT_REGISTRY, persons.withColumn("request_id", F.lit(None).cast(LONG))
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, in the quarantine table's schema."""
    rejected = validate_requests(requests).where(F.isnotnull("reject_reason"))
    return rejected.select(CLIENT_REQUESTS.quarantine.columns)


def get_requests_batch_name(
    spark: SparkSession, input_dir: str, key_columns: Sequence[str] = ("name",)
) -> str:
    """Return the batch name for a folder's requests. Each set of key columns is a separate batch."""
    job = f"clients[{','.join(sorted(set(key_columns)))}]"
    return get_batch_name(spark, job, input_dir, CLIENT_REQUESTS)


@scratch_scope()
def register_clients(
    store: TableStore,
    batch: str,
    requests: DataFrame,
    persons: DataFrame,
    key_columns: Sequence[str] = ("name",),
) -> None:
    """Apply one batch of requests to the stored registry idempotently."""
    init_registry(store, persons)
    if store.has_batch(batch):
        return
    registry = store.read(CLIENT_REGISTRY)
    added_clients = assign_client_ids(
        get_first_requests(requests, registry, key_columns), registry
    )
    quarantine_write = store.append_unseen(
        CLIENT_REQUESTS.quarantine, get_rejected_requests(requests)
    )
    store.commit(batch, append(CLIENT_REGISTRY, added_clients), quarantine_write)


def validate_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each client request's key or rejection reason, without updating the registry."""
    requests = read_table(spark, input_dir, CLIENT_REQUESTS)
    return validate_requests(requests.select("request_id", "ts", "name").distinct())


def new_clients(
    spark: SparkSession, input_dir: str, key_columns: Sequence[str] = ("name", "phone")
) -> DataFrame:
    """Return each new person's first request. By default, both name and phone identify a person."""
    requests, persons = read_tables(spark, input_dir, CLIENT_REQUESTS, PERSONS)
    new_requests = get_first_requests(requests, persons, key_columns)
    return new_requests.select(
        "request_id", "ts", "name", *[IDENTITY_KEYS[c][0] for c in key_columns]
    )


def assign_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the IDs that new clients would get, without updating the registry."""
    requests, persons = read_tables(spark, input_dir, CLIENT_REQUESTS, PERSONS)
    numbered = assign_client_ids(get_first_requests(requests, persons), persons)
    return numbered.select(
        "client_id", "request_id", *alias_columns(ts="registered_at"), "name"
    )


def add_clients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    key_columns: Sequence[str] = ("name",),
) -> DataFrame:
    """Register new clients from the requests and return the full registry."""
    requests, persons = read_tables(spark, input_dir, CLIENT_REQUESTS, PERSONS)
    store = TableStore(spark, output_dir)
    batch = get_requests_batch_name(spark, input_dir, key_columns)
    register_clients(store, batch, requests, persons, key_columns)
    return store.read(CLIENT_REGISTRY).select(
        "client_id", "name", "registered_at", "request_id"
    )
