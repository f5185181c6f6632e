"""Look up which of a micro-batch's keys are already stored, without scanning the tables.

Stored keys are published to the query as a second stream: a full snapshot first, then the keys
added by each later batch from any job. A streaming aggregation keeps them in Spark's state store
and looks up the incoming keys. It partially aggregates before the shuffle, so a hot key does not
overload any task.

Each key carries a ``mark``: the store version (its batch count) when the key was published. The
highest mark shows how current the state is, and the few rows stored since then are read directly.
The result is therefore correct however restarts, retried batches and other jobs interleave.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import alias_columns
from stockflow.operators.unions import union_by_name
from stockflow.sources.files import Location
from stockflow.sources.replay import publish_to_feed, read_feed
from stockflow.sources.schemas import LONG, Table, schema
from stockflow.sources.store import TableStore, Write
from stockflow.streaming.sink import start_store_sink


@dataclass(frozen=True)
class KnownKeys:
    """Track the values of ``key`` in the stored ``tables`` and in any extra ``history`` rows."""

    store: TableStore
    job: str
    key: Column
    tables: Sequence[Table]
    history: Sequence[DataFrame] = ()

    def start(
        self,
        stream: DataFrame,
        build_writes: Callable[[DataFrame, DataFrame], Iterable[Write]],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query like ``start_store_sink``, also passing known keys to ``build_writes``.

        The extra DataFrame has a single, deduplicated column, ``key``, containing at least every
        known key that occurs in the micro-batch.
        """

        def build_writes_with_known_keys(batch_df: DataFrame) -> Iterable[Write]:
            is_input_row = F.isnull("answer")
            row_count, version = batch_df.agg(
                F.count_if(is_input_row), F.max("answer.mark")
            ).first()
            if not row_count:
                return []
            self._feed_new_keys()
            is_still_stored = F.col("answer.mark") >= self.store.batches_until_rewrite(
                *self.tables
            )
            known_keys = union_by_name(
                batch_df.where(is_still_stored).select("answer.key"),
                *self._keys_after(version),
            )
            return build_writes(
                batch_df.where(is_input_row).drop("answer"), known_keys.distinct()
            )

        self._feed_new_keys()
        combined = union_by_name(stream, self._answers(stream))
        return start_store_sink(
            combined,
            self.store,
            self.job,
            build_writes_with_known_keys,
            every,
            "update",
        )

    @property
    def _feed(self) -> Location:
        return self.store.root / f"_feeds/{self.job}/known_keys"

    def _answers(self, stream: DataFrame) -> DataFrame:
        """Return the latest ``mark`` for each known incoming key and the always-published null."""
        lookup_keys = stream.select(
            *alias_columns(key=F.explode(F.array(self.key, F.lit(None))))
        )
        feed_table = Table(
            "known_keys", schema(key=lookup_keys.schema["key"].dataType, mark=LONG)
        )
        published_keys = read_feed(self.store.spark, self._feed.path, feed_table)
        grouped = union_by_name(
            published_keys, lookup_keys.withColumn("asked", F.lit(True))
        ).groupBy("key")
        key_state = grouped.agg(
            *alias_columns(mark=F.max("mark"), asked=F.max("asked"))
        )
        matched_keys = key_state.dropna(subset=["mark", "asked"])
        return matched_keys.select(*alias_columns(answer=F.struct("key", "mark")))

    def _keys_after(self, version: int | None) -> list[DataFrame]:
        """Return the keys stored after ``version``, or all keys if rows were replaced since."""
        store = self.store
        if version is None or version < store.batches_until_rewrite(*self.tables):
            dfs = [*map(store.read, self.tables), *self.history]
        else:
            new_batches = {
                table: store.batches(table, after=version) for table in self.tables
            }
            dfs = [
                store.written_by(t, *names, live=True)
                for t, names in new_batches.items()
                if names
            ]
        return [df.select(self.key.alias("key")) for df in dfs]

    def _feed_new_keys(self) -> None:
        version = len(self.store.batches())
        if key_dfs := self._keys_after(
            max(map(int, self._feed.glob("[0-9]*")), default=None)
        ):
            null_key = self.store.spark.range(1).drop("id")
            keys = union_by_name(*key_dfs, null_key).distinct()
            publish_to_feed(
                keys.withColumn("mark", F.lit(version).cast(LONG)),
                self._feed,
                str(version),
            )
