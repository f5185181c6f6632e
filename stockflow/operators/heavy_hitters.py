"""Exact top-k keys for every span of periods, using small summaries (Cao and Wang, PODC 2004).

Aggregating every key over every span would multiply the row count by the square of the number of
periods. Instead:

1. Summarize each period by its top keys and an *upper bound* on the amount of any other key.
   To merge summaries over a span, union the keys and sum the upper bounds.
2. Compute exact totals for these candidate keys. A span's k-th highest total is its *threshold*.
3. A key outside the summaries cannot exceed the span's upper bound, so the ranking is final if the
   threshold is higher. Otherwise, such a key can only qualify if its overall total reaches the
   threshold and at least one period reaches the threshold divided by the span length. Exact totals
   are also computed for keys that meet both conditions, so there are no false negatives.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.operators.joins import semi_join, lookup_join, anti_join
from stockflow.operators.ranking import top_k_per_key
from stockflow.sources.scratch import materialize, release, materialize_and_release

# Number of keys in each period's summary, as a multiple of k.
DEPTH_FACTOR = 4

_SPAN_COLUMNS = ["first", "last"]


def _compute_span_totals(
    histories: DataFrame, keys: list[str], n_periods: int
) -> DataFrame:
    """Compute each key's ``amount`` in every span as the difference of two prefix sums."""

    def prefix_sum(stop: Column) -> Column:
        preceding = F.filter("history", lambda entry: entry["number"] < stop)
        return F.aggregate(
            preceding["amount"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    last_index = F.lit(n_periods - 1)
    with_sums = histories.withColumn(
        "sums", F.transform(F.sequence(F.lit(0), last_index + 1), prefix_sum)
    )
    spans = with_sums.withColumn("first", F.explode(F.sequence(F.lit(0), last_index)))
    spans = spans.withColumn("last", F.explode(F.sequence("first", last_index)))
    amount = F.get("sums", F.col("last") + 1) - F.get("sums", "first")
    return spans.select(*_SPAN_COLUMNS, *keys, amount.alias("amount")).where(
        F.col("amount") > 0
    )


def top_k_per_span(
    amounts: DataFrame, keys: list[str], k: int, depth_factor: int = DEPTH_FACTOR
) -> DataFrame:
    """Return the top ``k`` keys by ``amount`` for every span of periods ``first`` to ``last``.

    ``amounts`` must have one row per key and ``period``, a positive bigint ``amount`` and no nulls.
    It is scanned up to three times. Spans start and end at periods present in the data. These are
    collected to the driver, so they should be low-cardinality, such as calendar periods. ``rank``
    starts at 1, with ties broken by key.
    """
    if k < 1 or depth_factor < 1:
        raise ValueError("k and depth_factor must be positive")
    order = [F.desc("amount"), *keys]
    depth = k * depth_factor
    summaries = materialize(
        top_k_per_key(amounts, ["period"], order, depth + 1, "rank")
    )
    max_excluded = coalesce_zero(F.max(F.when(F.col("rank") > depth, F.col("amount"))))
    upper_bounds = dict(sorted(summaries.groupBy("period").agg(max_excluded).collect()))
    periods = F.lit(list(upper_bounds)).cast(
        ArrayType(amounts.schema["period"].dataType)
    )
    indexed = amounts.withColumn(
        "number", F.array_position(periods, F.col("period")) - 1
    )

    def compute_exact_totals(
        df: DataFrame, min_total: int = 0, min_peak: int = 0
    ) -> DataFrame:
        history = F.collect_list(F.struct("number", "amount"))
        aggs = alias_columns(
            history=history, total=F.sum("amount"), peak=F.max("amount")
        )
        may_qualify = (F.col("total") >= min_total) & (F.col("peak") >= min_peak)
        return _compute_span_totals(
            df.groupBy(*keys).agg(*aggs).where(may_qualify), keys, len(upper_bounds)
        )

    candidate_keys = summaries.where(F.col("rank") <= depth).select(*keys).distinct()
    totals = compute_exact_totals(semi_join(indexed, candidate_keys, keys))
    ranked = materialize(top_k_per_key(totals, _SPAN_COLUMNS, order, k, "rank"))

    # A span with fewer than k keys has no threshold, but its summaries are then complete.
    cumulative_bounds = F.lit([0, *accumulate(upper_bounds.values())])
    span_upper_bound = F.get(cumulative_bounds, F.col("last") + 1) - F.get(
        cumulative_bounds, "first"
    )
    thresholds = ranked.where(F.col("rank") == k).select(
        *_SPAN_COLUMNS, *alias_columns(bar="amount")
    )
    unresolved = thresholds.where(F.col("bar") <= span_upper_bound)
    cutoffs = unresolved.agg(
        F.min("bar"), F.min(F.expr("bar DIV (last - first + 1)"))
    ).first()
    if cutoffs[0] is not None:
        other_totals = compute_exact_totals(
            anti_join(indexed, candidate_keys, keys), *cutoffs
        )
        extra_candidates = lookup_join(
            other_totals, unresolved, _SPAN_COLUMNS, "inner"
        ).where(F.col("amount") >= F.col("bar"))
        combined = ranked.drop("rank").unionByName(extra_candidates.drop("bar"))
        ranked = materialize_and_release(
            ranked, top_k_per_key(combined, _SPAN_COLUMNS, order, k, "rank")
        )
    release(summaries)
    period_cols = [F.get(periods, name).alias(name) for name in _SPAN_COLUMNS]
    return ranked.select(*period_cols, "rank", *keys, "amount")
