"""Entry points that run each corpus operator on a directory of tables with production settings.

See ``corpus`` for how null texts, null and duplicate ids, and very long texts are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.llm.collocations import find_collocations
from stockflow.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    documents,
    fold,
)
from stockflow.llm.decontamination import find_leaks
from stockflow.llm.embedding_dedup import find_near_duplicates
from stockflow.llm.jaccard_join import cluster_similar_documents
from stockflow.llm.line_dedup import remove_repeated_lines
from stockflow.llm.lm_scoring import compute_attention_scores, compute_unigram_scores
from stockflow.llm.mixing import weight_round_robin, mix_sources
from stockflow.llm.packing import pack_documents
from stockflow.llm.quality import quality_score, train_classifier
from stockflow.llm.resampling import HashedNgramFeatures, resample
from stockflow.llm.rule_ensemble import RuleEnsemble
from stockflow.llm.secret_scan import BASE_RULES, SecretLedger
from stockflow.llm.substring_dedup import remove_repeated_passages
from stockflow.llm.subwords import Vocabulary
from stockflow.llm.token_counts import TokenLedger
from stockflow.sources.store import TableStore
from stockflow.sources.tables import get_batch_name, read_table

# Documents with a quality score below this threshold are rejected.
MIN_QUALITY = 0.3
# Winnowing finds duplicate runs of two or more lines; single lines of any length are deduplicated next.
LINE_DEDUP_OPTIONS = {"min_lines": 2, "long_line": 1}
# Token id appended to every document in a packed sequence.
EOS_TOKEN_ID = 2


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, input_dir, DOCUMENTS), **LINE_DEDUP_OPTIONS
    )


def lm_scoring(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Score each document with attention and unigram models, holding out one of seven folds."""
    docs = read_table(spark, input_dir, DOCUMENTS)
    is_held_out = fold(7) == 2
    unigram_df = compute_unigram_scores(docs, ~is_held_out)
    attention_df = compute_attention_scores(
        docs, ~is_held_out, Vocabulary.load(spark, tokenizer)
    )
    scores_df = unigram_df.join(attention_df, "doc_id")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def secret_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan documents not yet in the ledger in ``output_dir`` and return findings for all documents."""
    ledger = SecretLedger(TableStore(spark, output_dir))
    # Derive the version from the input files so that reruns are idempotent.
    version = int(get_batch_name(spark, "secrets", input_dir, DOCUMENTS)[-15:], 16)
    docs = documents(read_table(spark, input_dir, DOCUMENTS))
    ledger.scan(
        docs.select("text", *alias_columns(path="doc_id", version=F.lit(version)))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    report_columns = alias_columns(
        doc_id=F.col("path").cast("bigint"),
        **{
            f"n_{kind}": F.size(filter_spans(kind)).cast("bigint")
            for kind in base_kinds
        },
        base_sha256=F.sha2(format_spans(filter_spans(*base_kinds)), 256),
        spans=format_spans(F.col("spans")),
    )
    return ledger.findings().where(F.col("version") == version).select(*report_columns)


def quality_rules(spark: SparkSession, input_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, input_dir, LABELS).where(fold(5) != 0)
    return train_classifier(read_table(spark, input_dir, DOCUMENTS), labels)


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's text quality and flag whether it meets ``MIN_QUALITY``."""
    score = quality_score(quality_rules(spark, input_dir), F.col("text"))
    docs = documents(read_table(spark, input_dir, DOCUMENTS))
    scored_df = docs.select(
        "doc_id", *alias_columns(held_out=fold(5) == 0, score=score)
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Sync the token ledger in ``output_dir`` with the documents and return its totals."""
    ledger = TokenLedger(TableStore(spark, output_dir))
    batch_name = get_batch_name(spark, "token_counts", input_dir, DOCUMENTS)
    ledger.sync(
        batch_name,
        read_table(spark, input_dir, DOCUMENTS),
        Vocabulary.load(spark, tokenizer),
    )
    return ledger.totals()


def packing(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the placement of each packed segment, with its token ids replaced by a checksum."""
    docs = read_table(spark, input_dir, DOCUMENTS)
    segments_df = pack_documents(docs, Vocabulary.load(spark, tokenizer), EOS_TOKEN_ID)
    return segments_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's number of words in duplicate passages and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, input_dir, DOCUMENTS))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates."""
    return cluster_similar_documents(read_table(spark, input_dir, DOCUMENTS))


def decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the item occurs in the document."""
    docs, benchmark_df = (
        read_table(spark, input_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return find_leaks(docs, benchmark_df)


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each embedding to a cluster of near-duplicates and report the audited recall, if any."""
    result = find_near_duplicates(read_table(spark, input_dir, EMBEDDINGS))
    audit_columns = alias_columns(
        audited_recall=F.lit(result.recall).cast("double"),
        audited_links=F.lit(result.audited_links).cast("bigint"),
    )
    return result.groups.select("*", *audit_columns)


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 5, 2 and 1."""
    mixture = mix_sources(
        read_table(spark, input_dir, DOCUMENTS), weight_round_robin([5, 2, 1])
    )
    sampled_words_df = (
        mixture.copies().groupBy("doc_id").agg(*alias_columns(taken=F.sum("size")))
    )
    report_df = mixture.plan.join(
        sampled_words_df.hint("shuffle_hash"), "doc_id", "left"
    )
    return report_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *alias_columns(taken=coalesce_zero("taken")),
    )


def importance_resampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark and sample 10%."""
    docs, target = (
        read_table(spark, input_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return resample(
        docs, target, features=HashedNgramFeatures(longest=1), seed=2024
    ).drop("n_words")


def phrase_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2,000 two- and three-word collocations in each language."""
    return find_collocations(read_table(spark, input_dir, DOCUMENTS))
