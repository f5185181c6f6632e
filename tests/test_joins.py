"""Test that the join helpers preserve standard join semantics and let Spark split skewed keys."""

from pyspark.sql import functions as F

from stockflow.operators.joins import (
    semi_join,
    lookup_join,
    join_with_match_flag,
    anti_join,
)
from stockflow.operators.pairs import tiled_join
from tests.support.settings import session_settings
from tests.support.tables import collect_sorted


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "null")], "key bigint, label string"
    )
    assert collect_sorted(semi_join(df, lookup_df, "key")) == [(0,)]
    assert collect_sorted(anti_join(df, lookup_df, "key")) == [(None,), (1,)]
    assert collect_sorted(join_with_match_flag(df, lookup_df, "key", "found")) == [
        (None, None, False),
        (0, "zero", True),
        (1, None, False),
    ]


def test_tiled_join_splits_key_skewed_on_both_sides_without_losing_rows(spark):
    key = (
        F.when(F.col("id") < 700, 0)
        .when(F.col("id") < 790, F.col("id") % 30 + 1)
        .alias("key")
    )
    left, right = (
        spark.range(800).select(key, F.col("id").alias(name)) for name in "xy"
    )
    agg_exprs = F.count("*"), F.sum(F.hash("key", "x", "y"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_stats = (
            tiled_join(left, right, "key")
            .groupBy(F.spark_partition_id())
            .agg(*agg_exprs)
        )
        _, row_counts, checksums = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(checksums)) == tuple(
        left.join(right, "key").agg(*agg_exprs).first()
    )
    assert max(row_counts) < sum(row_counts) / 2


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark, capsys):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    df = spark.range(0, 200_000, numPartitions=8).select("id", key)
    key_counts = df.groupBy("key").count()
    result = (
        lookup_join(df, key_counts, "key")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, no_broadcast_conf):
        assert len(result.collect()) == 501
    result.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
