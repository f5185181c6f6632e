"""Detect missed deadlines in a stream using per-key event-time timeouts."""

from bisect import bisect_left
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockflow.functions.dates import duration_to_micros
from stockflow.operators.sequences import Sequences, next_non_null, running_count
from stockflow.operators.unions import union_by_name
from stockflow.sources.schemas import BOOLEAN, LONG, STRING, Table, schema
from stockflow.streaming.clock import with_watermark_from

# ``at`` is in epoch microseconds. A row is a request if ``question`` is set, otherwise a response.
# A request ``is_overdue`` if its own batch shows that the deadline passed without a response.
DEADLINE_EVENTS = Table(
    "deadline_events", schema(key=STRING, at=LONG, question=STRING, is_overdue=BOOLEAN)
)


def prune_resolved_events(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Reduce a batch to the events that ``detect_timeouts`` needs, without changing its result.

    Requests resolved within the batch are dropped, and those that can no longer be resolved get
    their own keys. At most two responses per key can affect other batches. Regardless of batch
    size, a key's task and state are therefore bounded by its pending requests within one
    ``timeout`` interval. A request with a null key is never resolved.
    """
    event_time = F.col("at")
    timeout_micros = duration_to_micros(timeout)
    is_response = F.col("is_answer")
    batch_start, batch_end = (
        F.lit(bound).cast(LONG)
        for bound in events.agg(F.min(event_time), F.max(event_time)).first()
    )
    flagged = events.withColumn("is_answer", F.isnull("question"))
    flagged = flagged.where(F.isnotnull("key") | ~is_response)
    sequenced = Sequences.of(flagged, ["key"], ["at", "is_answer", "question"]).scan(
        next_answer=next_non_null(F.when(is_response, event_time)),
        n_answers=running_count(is_response),
    )

    affects_earlier_batch = (F.col("n_answers") == 1) & (
        event_time <= batch_start + timeout_micros
    )
    affects_later_batch = F.isnull("next_answer") & (event_time == batch_end)
    is_unresolved = F.isnull("next_answer") | (
        F.col("next_answer") > event_time + timeout_micros
    )
    pruned = sequenced.rows.where(
        F.when(is_response, affects_earlier_batch | affects_later_batch).otherwise(
            is_unresolved
        )
    )
    # A request at the batch's earliest timestamp may have its response in the previous batch.
    is_overdue = (
        ~is_response
        & (event_time + timeout_micros < batch_end)
        & (F.isnull("key") | (event_time > batch_start))
    )
    is_unresolvable = F.isnull("key") | is_overdue
    request_key, shared_key = (
        F.concat(F.lit(f"{name}:"), name) for name in ("question", "key")
    )
    key = F.when(is_unresolvable, request_key).otherwise(shared_key)
    return pruned.select(
        key.alias("key"), "at", "question", is_overdue.alias("is_overdue")
    )


def detect_timeouts(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return a stream of the requests that get no response with the same key within ``timeout``.

    Events must arrive in ``at`` order. A response exactly at the request time or deadline counts.
    Each request is emitted once, when an event for any key passes its deadline. A key with no
    pending requests keeps no state past its latest timestamp. Requests already flagged
    ``is_overdue`` are emitted immediately, because a timer costs two Python calls per key.
    """
    timeout_micros = duration_to_micros(timeout)

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_events = list(zip(*state.get)) if state.exists else []
        for pdf in pdfs:
            key_events += zip(pdf["at"].tolist(), pdf["question"].tolist())
        response_times = sorted(ts for ts, request in key_events if pd.isna(request))
        watermark, retained, overdue = state.getCurrentWatermarkMs(), [], []
        for ts, request in key_events:
            if bisect_left(response_times, ts) == bisect_left(
                response_times, ts + timeout_micros + 1
            ):
                (overdue if ts + timeout_micros < watermark else retained).append(
                    (ts, request)
                )
        # More requests may still arrive with the same timestamp as the latest response.
        retained += [(ts, None) for ts in response_times[-1:] if ts >= watermark]

        if retained:
            state.update(tuple(map(list, zip(*retained))))
            state.setTimeoutTimestamp(
                max(
                    min(
                        ts + timeout_micros * bool(request) for ts, request in retained
                    ),
                    1,
                )
            )
        else:
            state.remove()
        if overdue:
            yield pd.DataFrame(overdue, columns=["at", "question"])

    is_overdue = F.col("is_overdue").eqNullSafe(True)
    timed_out = (
        with_watermark_from(events.where(~is_overdue).drop("is_overdue"), events, "at")
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            outputStructType="at bigint, question string",
            stateStructType="times array<bigint>, questions array<string>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return union_by_name(timed_out, events.where(is_overdue).select("at", "question"))
