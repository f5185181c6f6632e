"""Exactly-once streaming writes to stored tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, Write


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that passes each materialized micro-batch and its id to ``batch_handler``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes the
    available data and stops. ``condense`` may aggregate a batch before it is materialized; it must
    not join, or Spark might skip reading the batch. The checkpoint is kept under the store's root,
    so it always stays with the data.
    """

    @scratch_scope()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Read every batch exactly once, even a replayed one, so that stateful operators advance.
        batch_handler(materialize(condense(batch), store.spark), batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", (store.root / f"_checkpoints/{job_name}").path
    ).start()


def start_store_sink(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    build_writes: Callable[[DataFrame], Iterable[Write]],
    every: str | None = None,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but write each micro-batch to the store as a single commit.

    Spark replays a micro-batch under the same id if it stopped before checkpointing its completion,
    and the store skips batches it has already committed. Together these give exactly-once writes.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_key := f"{job_name}:{batch_id}") or batch.isEmpty():
            return
        if writes := list(build_writes(batch)):
            store.commit(batch_key, *writes)

    return start_foreach_batch(
        stream, store, job_name, commit_batch, every, output_mode, condense
    )
