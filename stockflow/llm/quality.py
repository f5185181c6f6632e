"""Text quality classifier: interpretable rules over text statistics, trained on labelled documents.

Scores depend only on the text. The statistics are mostly ratios and means, which need no word lists
and are comparable across languages that separate words with spaces. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.arrays import changes, parent_row_indices, row_sums
from stockflow.llm.corpus import documents
from stockflow.llm.rule_ensemble import RuleEnsemble, fit_rules
from stockflow.llm.tasks import iter_chunks, configure_workers
from stockflow.llm.words import Words
from stockflow.operators.joins import lookup_join

# Maximum number of labelled training documents; only their statistics are collected to the driver.
MAX_EXAMPLES = 20_000

TEXT_STATISTIC_NAMES = (
    "words",
    "word_bytes",
    "words_per_line",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "symbol_words",
    "stutters",
    "top_word",
    "distinct_words",
    "distinct_trigrams",
)

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_END = range(6)


def _classify_char(character: str) -> int:
    if not character.isascii() or character.islower() or character in " \t\r":
        return _OTHER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    return (
        _LINE_END
        if character == "\n"
        else _PUNCTUATION if character in ".,;:'" else _SYMBOL
    )


_CHAR_CLASS_BY_BYTE = bytes(_classify_char(chr(code)) for code in range(256))


def _compute_repetition_stats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    shift = 64 - len(counts).bit_length()
    sorted_keys = np.sort(
        parent_row_indices(counts).view(np.uint64) << shift | hashes >> (64 - shift)
    )
    run_starts = np.flatnonzero(changes(sorted_keys))
    text_indices = (sorted_keys[run_starts] >> shift).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_counts, text_indices, np.diff(run_starts, append=len(sorted_keys))
    )
    return np.bincount(text_indices, minlength=len(counts)), max_counts


def _compute_chunk_statistics(chunk: pa.Table) -> pa.Array:
    words = Words.of(chunk["text"])
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
    )
    n_words = np.maximum(words.counts, 1)
    n_bytes = row_sums(words.sizes, words.bounds)

    def count_bytes(char_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(char_classes == char_class), words.fences)
        )

    def byte_fraction(char_class: int) -> np.ndarray:
        return count_bytes(char_class) / np.maximum(n_bytes, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, words.bounds) / n_words

    repeats_previous_word = ~(
        changes(words.hashes) | changes(parent_row_indices(words.counts))
    )
    n_distinct_words, top_word_count = _compute_repetition_stats(
        words.hashes, words.counts
    )
    trigrams, n_trigrams = words.windows(3)
    stats = {
        "words": words.counts.astype(np.float64),
        "word_bytes": n_bytes / n_words,
        "words_per_line": words.counts / (count_bytes(_LINE_END) + 1),
        "short_words": word_fraction(words.sizes <= 3),
        "capitals": byte_fraction(_CAPITAL),
        "digits": byte_fraction(_DIGIT),
        "punctuation": byte_fraction(_PUNCTUATION),
        "symbols": byte_fraction(_SYMBOL),
        "symbol_words": word_fraction(char_classes[words.ends - 1] == _SYMBOL),
        "stutters": word_fraction(repeats_previous_word),
        "top_word": top_word_count / n_words,
        "distinct_words": n_distinct_words / n_words,
        "distinct_trigrams": (_compute_repetition_stats(trigrams, n_trigrams)[0] + 1)
        / (n_trigrams + 1),
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in TEXT_STATISTIC_NAMES], TEXT_STATISTIC_NAMES
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of non-null ``TEXT_STATISTIC_NAMES`` fields. Null text is treated as empty."""
    configure_workers(SparkSession.active())

    @F.arrow_udf(", ".join(f"{name} double" for name in TEXT_STATISTIC_NAMES))
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_chunk_statistics(chunk)
                for chunk in iter_chunks(pa.table({"text": texts}))
            ]
        )

    return statistics(text.cast("string"))


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train a classifier on ``labels.quality`` (1 good, 0 bad), joined to ``docs`` on ``doc_id``.

    If more than ``max_examples`` documents are labelled, those with the smallest id hashes are
    used. Null labels and labels for unknown documents are ignored, and multiple labels for one
    document are averaged. With no labels, every text scores 0.5. See ``corpus`` for how null and
    duplicate ids are handled.
    """
    docs = documents(docs)
    mean_labels_df = (
        labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    matched_df = lookup_join(docs.select("doc_id"), mean_labels_df, "doc_id", "inner")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples_df = docs.join(F.broadcast(sampled_df), "doc_id")
    stats_df = examples_df.withColumn("statistics", text_statistics(F.col("text")))
    sample = (
        stats_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in TEXT_STATISTIC_NAMES}
    return fit_rules(features, sample["label"].to_numpy())


def quality_score(classifier: RuleEnsemble, text: Column) -> Column:
    """Return the probability (0 to 1, never null) that a text is high quality.

    Identical texts get the same score, and null text is treated as empty. A very long text is
    processed in full by a single task.
    """
    return classifier.probability(text_statistics(text))
