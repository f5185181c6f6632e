"""File-based streaming feeds, and replay of tables through them to backfill or test a job."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.unions import union_by_name
from stockflow.session import run_concurrently
from stockflow.sources.files import Location
from stockflow.sources.schemas import Table
from stockflow.sources.store import TableStore
from stockflow.sources.tables import get_batch_name, read_tables

NUM_BATCHES = 3


def read_feed(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(feed_dir)
    )


def publish_to_feed(df: DataFrame, feed_dir: Location, batch_name: str) -> None:
    """Atomically publish rows to a feed, unless a batch with that name already exists."""
    if not (feed_dir / batch_name).exists():
        staging_dir = feed_dir / f"_draft-{uuid4().hex}"
        df.write.parquet(staging_dir.path)
        staging_dir.rename(feed_dir / batch_name)


class Replay:
    """Replays tables into a streaming job in batches, ordered by one column of each table.

    Rows with equal values in that column land in the same batch, across all tables. Batches are
    staged under the store's root and moved to the job's inbox one at a time, so an interrupted
    replay resumes where it stopped. A job accepts only one replay, because a second version of the
    same tables would double-count their existing rows.
    """

    def __init__(
        self,
        store: TableStore,
        job_name: str,
        input_dir: str,
        tables: Sequence[Table],
        order: str | Sequence[str],
    ):
        self._spark = store.spark
        self._order = dict(
            zip(tables, [order] * len(tables) if isinstance(order, str) else order)
        )
        self._sources = dict(zip(tables, read_tables(store.spark, input_dir, *tables)))
        feed_dir = store.root / f"_feeds/{job_name}"
        input_version = get_batch_name(
            store.spark, "input", input_dir, *tables
        ).replace(":", "-")
        if feed_dir.glob("input-*") not in ([], [input_version]):
            raise ValueError(
                f"{store.root.path} has had a replay of other files into {job_name}"
            )
        self._inbox = feed_dir / "inbox"
        self._waiting = feed_dir / input_version
        self._draft = feed_dir / f"draft-{uuid4().hex}"

    def run(
        self,
        start_query: Callable[..., StreamingQuery],
        num_batches: int = NUM_BATCHES,
        has_deadlines: bool = False,
    ) -> None:
        """For each batch, call ``start_query`` with one stream per table and await termination.

        Spark applies a new watermark in a no-data micro-batch, which it does not rerun after a
        restart. If ``has_deadlines`` is set and no batches remain, an empty file is published to
        trigger a micro-batch.
        """
        if not self._waiting.exists():
            self._split(num_batches)
        inboxes = {table: self._inbox / table.name for table in self._sources}
        for inbox in inboxes.values():
            inbox.make_folder()
        streams = [
            read_feed(self._spark, inbox.path, table)
            for table, inbox in inboxes.items()
        ]

        pending_batch_ids = sorted(
            {int(path.split("=")[1]) for path in self._waiting.glob("*/batch=*")}
        )
        for batch_id in pending_batch_ids:
            for table, inbox in inboxes.items():
                batch_dir = self._waiting / f"{table.name}/batch={batch_id}"
                if batch_dir.exists():
                    batch_dir.rename(inbox / f"replay-{batch_id}")
            start_query(*streams).awaitTermination()
        if not pending_batch_ids:
            if has_deadlines:
                table, df = next(iter(self._sources.items()))
                publish_to_feed(df.limit(0), inboxes[table], f"end-{uuid4().hex}")
            start_query(*streams).awaitTermination()

    def _split(self, num_batches: int) -> None:
        probabilities = [i / num_batches for i in range(1, num_batches + 1)]
        sort_key_dfs = [
            df.select(self._order[t]).toDF("place") for t, df in self._sources.items()
        ]
        quantiles = union_by_name(*sort_key_dfs).agg(
            F.percentile_approx("place", probabilities, 100).cast("array<string>")
        )
        sort_key_type = sort_key_dfs[0].schema["place"].dataType
        boundaries = [
            F.lit(quantile).cast(sort_key_type)
            for quantile in (quantiles.first()[0] or [])[:-1]
        ]

        def write_batches(table: Table) -> None:
            boundary_flags = [
                F.when(F.col(self._order[table]) > boundary, 1).otherwise(0)
                for boundary in boundaries
            ]
            batched_df = self._sources[table].withColumn(
                "batch", sum(boundary_flags, F.lit(0))
            )
            batched_df.write.partitionBy("batch").parquet(
                (self._draft / table.name).path
            )

        run_concurrently(self._spark, write_batches, self._sources)
        self._draft.rename(self._waiting)
