"""Gaps-and-islands operators: episodes in which a level meets a condition, and sessionization."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.sequences import (
    Sequences,
    max_before,
    running_count,
    running_sum,
)


def find_level_episodes(
    changes: DataFrame,
    keys: list[str],
    delta: str,
    holds: Callable[[Column], Column],
    **measures: Column,
) -> DataFrame:
    """Return one row per maximal interval where the running total of ``delta`` satisfies ``holds``.

    ``changes`` must have one row per key and ``ts``. The result has the keys, ``started_at``,
    ``ended_at`` (the first timestamp after the episode, or null if it is ongoing) and the
    aggregates in ``measures``. These may reference ``level``, which is null outside the episode.
    """
    is_active = holds(F.col("level"))
    was_active = holds(F.col("level") - F.col(delta))
    numbered = (
        Sequences.of(changes, keys, ["ts"])
        .scan(level=running_sum(delta))
        .where(is_active | was_active)
        .scan(episode=running_count(is_active & ~was_active))
        .with_columns(level=F.when(is_active, F.col("level")))
    )
    bounds = alias_columns(
        started_at=F.min(F.when(F.isnotnull("level"), F.col("ts"))),
        ended_at=F.min(F.when(F.isnull("level"), F.col("ts"))),
    )
    episodes = numbered.rows.groupBy(*keys, "episode").agg(
        *bounds, *alias_columns(**measures)
    )
    return episodes.where(F.isnotnull("started_at")).drop("episode")


def merge_spans(
    spans: DataFrame, keys: list[str], max_gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's ``[started_at, last_at]`` spans that overlap or are within ``max_gap``."""
    is_new_session = F.isnull("reach") | (
        F.col("started_at") > F.col("reach") + max_gap
    )
    numbered = (
        Sequences.of(spans, keys, ["started_at", "last_at"])
        .scan(reach=max_before("last_at"))
        .scan(session=running_count(is_new_session))
    )
    bounds = alias_columns(started_at=F.min("started_at"), last_at=F.max("last_at"))
    return (
        numbered.rows.groupBy(*keys, "session").agg(*bounds, *measures).drop("session")
    )
