"""Collocation mining: find phrases whose parts rarely occur without each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.amounts import to_wide_decimal
from stockflow.functions.columns import alias_columns
from stockflow.llm.phrase_counts import PhraseChunker, frequent_phrases
from stockflow.operators.joins import lookup_join
from stockflow.operators.sequences import Sequences, running_count
from stockflow.sources.scratch import materialize, materialize_and_release

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


def _subphrase(first: Column | int, length: Column | int) -> Column:
    """Extract ``length`` words from the ``phrase`` column, starting at 1-based position ``first``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates if one longer phrase covers at least ``nested_percent`` of their occurrences.

    A phrase is never more frequent than its parts, so checking phrases one word longer is enough.
    """
    subphrase = F.explode(
        F.array(*[_subphrase(first, F.col("n_words") - 1) for first in (1, 2)])
    )
    nested_df = candidates.where(F.col("n_words") > 2).select(
        "lang", subphrase.alias("phrase"), "a"
    )
    parent_counts = nested_df.groupBy("lang", "phrase").agg(
        *alias_columns(longer=F.max("a"))
    )
    is_standalone = F.isnull("longer") | (
        100 * F.col("longer") < nested_percent * F.col("a")
    )
    return (
        lookup_join(candidates, parent_counts, ["lang", "phrase"])
        .where(is_standalone)
        .drop("longer")
    )


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum ``score`` over all splits, with that split's counts ``l`` and ``r``."""
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    parts = {
        "l": _subphrase(1, F.col("k")),
        "r": _subphrase(F.col("k") + 1, F.col("n_words")),
    }
    for side, part in parts.items():
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", "part", side
        )
        splits = lookup_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"], "inner"
        )
    score = F.call_function(
        "div",
        to_wide_decimal("a") * F.col("a") * MAX_SCORE,
        to_wide_decimal("l") * F.col("r"),
    )
    min_split = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    top_k: int = 2000,
    nested_percent: int = 50,
    parser: PhraseChunker = PhraseChunker(),
) -> DataFrame:
    """Return the ``top_k`` phrases of 2 to ``parser.max_words`` words per language, ranked from 1.

    A candidate's count ``a`` must be at least ``min_count``. Each split into two parts with counts
    ``l`` and ``r`` scores ``MAX_SCORE * a * a / (l * r)``, using exact integer division. The
    lowest-scoring split is used, with ties going to the earliest. A candidate is dropped if a longer
    one contains it and has at least ``nested_percent`` percent of its count. Phrases are ranked by
    score and ``a``, both descending, then in byte order. ``n`` is the language's total word count.

    A null language becomes ``und``, and texts that are null or have no words are ignored. Identical
    texts with different ids are all counted. A long text is parsed in one task but counted across
    many. Other columns are ignored, and empty input returns no rows. See ``corpus`` for how null
    and duplicate ids are handled.
    """
    counts = materialize(frequent_phrases(docs, min_count, parser))
    candidates = counts.where(F.col("n_words") > 1).withColumnRenamed("count", "a")
    word_totals = counts.where(F.col("n_words") == 0).select(
        "lang", *alias_columns(n="count")
    )
    scored_df = _min_split_scores(
        _drop_nested_phrases(candidates, nested_percent), counts
    )
    desc_sort_keys = alias_columns(less_score=-F.col("score"), less_a=-F.col("a"))
    scored_df = materialize_and_release(
        counts, lookup_join(scored_df, word_totals, "lang").select("*", *desc_sort_keys)
    )

    sorted_phrases = Sequences.of(
        scored_df, ["lang"], ["less_score", "less_a", "phrase"]
    )
    top_phrases = sorted_phrases.scan(rank=running_count()).rows.where(
        F.col("rank") <= top_k
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
