"""Interval overlap join, implemented as an equi-join on bins.

With a plain overlap condition, Spark compares all pairs of rows for each key. Fixed-width bins are
little better: hot keys overload them, and the long intervals of sparse keys are replicated into
thousands of bins. Bins are therefore equi-depth, with a fixed number of interval starts per key
and bin. Each pair is matched once, in the bin where the later interval starts, and a hot key is
spread across many bins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.sequences import Sequences, running_sum
from stockflow.operators.unions import union_by_name
from stockflow.sources.scratch import materialize, materialize_and_release

STARTS_PER_BIN = 32


def _add_bin_range(
    intervals: DataFrame, keys: list[str], starts_per_bin: int
) -> DataFrame:
    """Add the ``_first`` and ``_last`` bin that each interval spans."""
    intervals = materialize(
        intervals.withColumn("_id", F.monotonically_increasing_id())
    )
    # On ties, ends sort before starts because intervals are half-open.
    endpoints = intervals.select(
        "*", F.posexplode(F.array("end", "start")).alias("_opens", "_at")
    )
    ordered = Sequences.of(endpoints, keys, ["_at", "_opens", "_id"])
    counted = ordered.scan(_starts=running_sum("_opens"))
    bin_id = F.expr(f"_starts DIV {starts_per_bin}")
    bin_range = alias_columns(_first=F.min(bin_id), _last=F.max(bin_id))
    return materialize_and_release(
        intervals, counted.rows.groupBy(intervals.columns).agg(*bin_range)
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    starts_per_bin: int = STARTS_PER_BIN,
) -> DataFrame:
    """Return one row per pair of overlapping ``[start, end)`` intervals with equal keys.

    The result has the keys, each side's other columns in the structs ``left`` and ``right``, and
    the ``start`` and ``end`` of the overlap. Bounds may be numbers, dates or timestamps. Rows with
    a null key, a null bound or a non-positive length never match.
    """

    def filter_and_nest(df: DataFrame, side: str) -> DataFrame:
        valid = df.dropna(subset=[*keys, "start", "end"]).where(
            F.col("start") < F.col("end")
        )
        return valid.select(
            *keys, "start", "end", F.struct(df.drop(*keys).columns).alias(side)
        )

    binned = _add_bin_range(
        union_by_name(filter_and_nest(left, "left"), filter_and_nest(right, "right")),
        keys,
        starts_per_bin,
    )
    all_bins = binned.withColumn("_bin", F.explode(F.sequence("_first", "_last")))
    start_bins = binned.withColumn("_bin", F.col("_first"))
    later_bins = all_bins.where(F.col("_bin") > F.col("_first"))

    def join_on_bin(*dfs: DataFrame) -> DataFrame:
        left_df, right_df = (
            df.where(F.isnotnull(side)).select(*keys, "_bin", side)
            for df, side in zip(dfs, ("left", "right"))
        )
        return left_df.join(right_df, [*keys, "_bin"])

    start = F.greatest("left.start", "right.start")
    end = F.least("left.end", "right.end")
    pairs = join_on_bin(start_bins, all_bins).unionByName(
        join_on_bin(later_bins, start_bins)
    )
    return pairs.where(start < end).select(
        *keys, "left", "right", *alias_columns(start=start, end=end)
    )
