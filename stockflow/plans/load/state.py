"""Build and update the store state: the total warehouse load after each movement timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import first_matching_label, alias_columns, sum_columns
from stockflow.functions.dates import timestamp_literal
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.plans.stock import ledger
from stockflow.sources.schemas import LONG, STOCK_PROBES, TIME, Table, by_month, schema
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import (
    TableStore,
    Write,
    collect_partitions,
    replace,
    replace_partitions,
)
from stockflow.sources.tables import get_batch_name, read_table, read_tables

STORE_STATE = Table(
    "store_state",
    schema(ts=TIME, units_delta=LONG, volume_delta=LONG, units=LONG, volume=LONG),
    by_month("ts"),
)
DELTA_COLUMNS = ("units_delta", "volume_delta")
LEVEL_COLUMNS = ("units", "volume")


def compute_net_changes(movements: DataFrame) -> DataFrame:
    """Sum the unit and volume deltas per timestamp, keeping timestamps that net to zero."""
    return movements.groupBy("ts").agg(*sum_columns(*DELTA_COLUMNS))


def store_state(movements: DataFrame) -> DataFrame:
    """Return each timestamp's net change and running ``units`` and ``volume``, starting from 0."""
    timeline = Sequences.of(compute_net_changes(movements), [], ["ts"])
    return timeline.scan(
        units=running_sum("units_delta"), volume=running_sum("volume_delta")
    ).rows


def build_state_write(store: TableStore, changes: DataFrame) -> Write:
    """Build the write that merges materialized, possibly backdated net changes into the state.

    Only the monthly partitions from the earliest change onward are recomputed, using their stored
    deltas and the preceding partition's closing level. Earlier movements are not needed.
    """
    affected_months = collect_partitions(STORE_STATE, changes)
    if not affected_months:
        return replace_partitions(STORE_STATE, store.read(STORE_STATE, partitions=()))
    months = store.partitions(STORE_STATE)
    unchanged_months = [month for month in months if month < min(affected_months)]
    opening_balance = (
        store.read(STORE_STATE, unchanged_months[-1:]).orderBy(F.desc("ts")).first()
        if unchanged_months
        else None
    )
    stored_deltas = store.read(STORE_STATE, months[len(unchanged_months) :]).select(
        "ts", *DELTA_COLUMNS
    )
    state = store_state(stored_deltas.unionByName(changes.select("ts", *DELTA_COLUMNS)))
    if opening_balance:
        state = state.withColumns(
            {name: F.col(name) + opening_balance[name] for name in LEVEL_COLUMNS}
        )
    return replace_partitions(STORE_STATE, state)


def rebuild_state(
    store: TableStore,
    batch: str,
    receipts: DataFrame,
    order_lines: DataFrame,
    goods: DataFrame,
) -> None:
    """Overwrite the stored state with a full rebuild and quarantine invalid rows."""
    if store.has_batch(batch):
        return
    state = store_state(
        ledger.build_movements(ledger.entries(receipts, order_lines), goods)
    )
    rejected = ledger.get_rejected_entries(receipts, order_lines, goods)
    writes = replace(STORE_STATE, state), replace(ledger.REJECTED_MOVEMENTS, rejected)
    store.commit(batch, *writes, covers=store.batches_seen_by(receipts, order_lines))


def compare_states(state: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Add a ``status`` of ``new``, ``same`` or ``revised`` relative to ``previous_state``."""
    metrics = F.struct(*DELTA_COLUMNS, *LEVEL_COLUMNS)
    status = first_matching_label(
        new=F.isnull("earlier"), same=F.col("earlier") == metrics, revised=F.lit(True)
    )
    joined = state.join(
        previous_state.select("ts", metrics.alias("earlier")), "ts", "left"
    )
    return joined.select(*STORE_STATE.columns, status.alias("status"))


def with_load_as_of(probes: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the ``units`` and ``volume`` in stock as of each probe's ``ts``, or null if it is null.

    ``changes`` can be movements or the store state. Probe timestamps are unioned in as zero deltas.
    """
    probe_times = probes.select("ts").dropna()
    levels = store_state(
        union_by_name(changes.select("ts", *DELTA_COLUMNS), probe_times)
    )
    return lookup_join(probes, levels.select("ts", *LEVEL_COLUMNS), "ts")


def load_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the total warehouse load as of each stock probe's timestamp."""
    probes = read_table(spark, input_dir, STOCK_PROBES).select("probe_id", "ts")
    return with_load_as_of(probes, ledger.read_movements(spark, input_dir))


def build_store_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, store and return the state from all receipts and order lines, partitioned by month."""
    sources = read_tables(spark, input_dir, *ledger.LEDGER_SOURCES)
    store = TableStore(spark, output_dir)
    batch = get_batch_name(spark, "state", input_dir, *ledger.LEDGER_SOURCES)
    rebuild_state(store, store.rebuild_name(STORE_STATE, batch), *sources)
    return store.read(STORE_STATE)


@scratch_scope()
def update_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[str] = ("2024-10-01", "2024-11-01", "2024-12-01"),
) -> DataFrame:
    """Write the initial state, then update it incrementally, one batch at a time.

    Movements are split by ``arrived_at`` at the ascending ``batch_starts`` boundaries. Those before
    the first boundary form the initial state. Each batch is recorded, so a restart resumes after
    the last committed one. Returns the final state, compared with the initial state.
    """
    movements = ledger.read_movements(spark, input_dir)
    store = TableStore(spark, output_dir)
    base_name = get_batch_name(
        spark, f"state[{','.join(batch_starts)}]", input_dir, *ledger.LEDGER_SOURCES
    )
    run_name = store.rebuild_name(STORE_STATE, base_name)
    batches = [f"{run_name}/{index}" for index in range(len(batch_starts) + 1)]
    pending_indices = [
        index for index, batch in enumerate(batches) if not store.has_batch(batch)
    ]
    if pending_indices:
        boundary_flags = [
            (F.col("arrived_at") >= timestamp_literal(start)).cast("int")
            for start in batch_starts
        ]
        grouped = movements.groupBy(
            *alias_columns(batch=sum(boundary_flags, F.lit(0))), "ts"
        )
        changes = materialize(grouped.agg(*sum_columns(*DELTA_COLUMNS)))
        n_covered = store.batches_seen_by(movements)
        for index in pending_indices:
            batch_changes = changes.where(F.col("batch") == index)
            write = (
                build_state_write(store, batch_changes)
                if index
                else replace(STORE_STATE, store_state(batch_changes))
            )
            store.commit(batches[index], write, covers=n_covered)
    return compare_states(
        store.read(STORE_STATE), store.written_by(STORE_STATE, batches[0])
    )
