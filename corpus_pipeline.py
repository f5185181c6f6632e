"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the output of the previous stage, and the input directory that
holds the labels and benchmark tables. All stages but the last return the ``documents`` schema and
drop any extra columns. Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id`` by
keeping the greatest row, treats null text as empty, and returns no rows for empty input.
Each text is processed whole, so it must fit in the memory of a single task.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_PATH
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.copies import find_near_duplicate_ids
from stockflow.llm.corpus import BENCHMARK, DOCUMENTS, documents, exclude_documents
from stockflow.llm.decontamination import find_leaks
from stockflow.llm.line_dedup import WHITESPACE, remove_repeated_lines
from stockflow.llm.packing import pack_documents
from stockflow.llm.quality import quality_score
from stockflow.llm.queries import (
    EOS_TOKEN_ID,
    LINE_DEDUP_OPTIONS,
    MIN_QUALITY,
    quality_rules,
)
from stockflow.llm.subwords import Vocabulary
from stockflow.session import build_session
from stockflow.sources.scratch import materialize_and_release
from stockflow.sources.tables import read_table

METADATA_COLUMNS = ("lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier trained on the labels table."""
    score = quality_score(quality_rules(spark, sf_dir), F.col("text"))
    return documents(docs, *METADATA_COLUMNS).where(score >= MIN_QUALITY)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(
        docs, **LINE_DEDUP_OPTIONS, carry=METADATA_COLUMNS
    )
    is_changed = F.col("n_removed") > 0
    filtered_df = deduped_df.where(
        ~is_changed | (F.btrim("text", F.lit(WHITESPACE)) != "")
    )
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Documents that were near duplicates in the raw input, before line deduplication, still belong
    to the same cluster.
    """
    duplicate_ids = find_near_duplicate_ids(docs, read_table(spark, sf_dir, DOCUMENTS))
    return exclude_documents(documents(docs, *METADATA_COLUMNS), duplicate_ids)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, ignoring coincidental matches."""
    docs = documents(docs, *METADATA_COLUMNS)
    leaks = find_leaks(docs, read_table(spark, sf_dir, BENCHMARK))
    return exclude_documents(docs, leaks.where("is_conclusive"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks with their ids and sequence positions."""
    return pack_documents(docs, Vocabulary.load(spark), EOS_TOKEN_ID)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_path", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input_dir).write.parquet(
        args.output_path
    )


if __name__ == "__main__":
    main()
