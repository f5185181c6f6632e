"""Resample sources to target mixture weights, using only Spark SQL.

Word counts are aggregated per source, a word budget is allocated to the sources by weight, and each
source's target divided by its size gives its sampling rate. A document is emitted ``floor(rate)``
times, plus once more if a uniform value hashed from its id is below the rate's fractional part.

Sources stay in a distributed DataFrame, so there can be as many as there are web hosts. They are
joined only to ids and sizes, and texts are never shuffled by source, so one very large source does
not overload a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide
from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.llm.corpus import documents
from stockflow.llm.draws import uniform
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_count, running_sum
from stockflow.sources.scratch import materialize, release, materialize_and_release

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Weighting:
    """Assign the given weights to the named sources and ``default_weight`` to all others."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default_weight)))

    return add_weights


def weight_by_size(exponent: float) -> Weighting:
    """Weight sources by a power of their size: 1 keeps the proportions, and 0 makes them uniform."""
    return lambda sources: sources.withColumn(
        "weight", F.pow("source_size", F.lit(exponent))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign the weights round-robin to the sources, sorted in code point order with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = (
            Sequences.of(flagged, [], ["unnamed", "source"])
            .scan(place=running_count())
            .rows
        )
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_idx]
        )

    return add_weights


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce_zero(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def _add_source_targets(
    weighted_sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` and ``rate``, allocating the budget by water-filling.

    After capping and redistribution, all uncapped sources have the same level of words per unit
    weight. Sources reach their cap in order of capacity per unit weight, and capping too few or too
    many of them can only lower the level. The correct level is therefore the maximum over all
    cutoff points in that order.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    allocation_cols = alias_columns(weight=weight, room=capacity)
    sources = materialize(
        weighted_sources.select("source", "source_size", *allocation_cols)
    )
    total_words, total_capacity = sources.agg(
        coalesce_zero(F.sum("source_size")), coalesce_zero(F.sum("room"))
    ).first()

    eligible = sources.where(weight > 0).withColumn(
        "tightness", -F.col("room") / weight
    )
    uncapped = Sequences.of(eligible, [], ["tightness", "source"]).scan(
        open_room=running_sum("room"), open_weight=running_sum("weight")
    )
    candidate_levels = (
        share * total_words - (total_capacity - F.col("open_room"))
    ) / F.col("open_weight")
    (level,) = uncapped.rows.agg(coalesce_zero(F.max(candidate_levels))).first()

    target = F.least("room", weight * level)
    rate = F.least(
        coalesce_zero(safe_divide(target, "source_size")), F.lit(float(max_epochs))
    )
    return materialize_and_release(
        sources, sources.withColumns({"target": target, "rate": rate}).drop("room")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that specifies how many times each document is emitted."""

    sources: DataFrame  # source, source_size, weight, target, rate
    plan: (
        DataFrame  # doc_id, size and copies, with the columns of the document's source
    )

    def copies(self) -> DataFrame:
        """Explode the plan to one row per sampled copy, with a one-based ``copy`` number."""
        return _explode_copies(self.plan)

    def emit(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the mixed corpus: ``doc_id``, ``copy``, ``text`` and the passthrough columns in ``carry``.

        Each text is shuffled once, by its id, regardless of how many copies are emitted.
        """
        docs = documents(
            docs, _source_column(), F.struct("text", *carry).alias("carried")
        )
        copy_counts = self.plan.select("doc_id", "copies").hint("shuffle_hash")
        mixed = _explode_copies(
            lookup_join(
                docs.select("doc_id", "carried"), copy_counts, "doc_id", "inner"
            )
        )
        return mixed.select("doc_id", "copy", "carried.*")


def _source_column() -> Column:
    return F.col("source").cast("string")


def _explode_copies(df: DataFrame) -> DataFrame:
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return df.where(F.col("copies") > 0).withColumn("copy", copy_number)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, allocated to sources by weight.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed to
    the other sources by weight; if all are capped, the mixture falls short of the budget. A source's
    sampled word count equals its target in expectation, and tracks it more closely the more
    documents the source has.

    A null source is treated as a separate source. Sources with no words or without a positive
    weight are not sampled. A null or blank text has size 0, and a long text costs one pass in one
    task. Identical texts with different ids are sampled independently. Other columns are ignored,
    and empty input gives an empty plan. See ``corpus`` for null and duplicate ids.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    docs = documents(docs, _source_column())
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(*alias_columns(source_size=F.sum("size")))
    )
    sources = _add_source_targets(weighting(source_sizes), share, max_epochs)
    release(source_sizes)

    join_condition = F.col("source").eqNullSafe(F.col("name"))
    doc_rates = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), join_condition
    ).drop("name")
    base_copies = F.floor("rate")
    has_extra_copy = uniform(f"mix{seed}") < F.col("rate") - base_copies
    return Mixture(
        sources,
        doc_rates.withColumn("copies", base_copies + has_extra_copy.cast("int")),
    )
