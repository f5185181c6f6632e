"""Near-duplicate detection for documents that may have gone through line deduplication.

Line deduplication removes exactly the lines that a near duplicate shares with its source, so the
two are no longer similar. Documents are therefore compared on both their current and original text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.llm.corpus import documents
from stockflow.llm.jaccard_join import cluster_documents_per_corpus
from stockflow.operators.components import connected_components
from stockflow.operators.joins import lookup_join
from stockflow.sources.scratch import materialize, release


def _find_derived_doc_ids(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ids of documents whose lines all occur in their original. Only hashes are shuffled."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_df = documents(docs).select("doc_id", line_hashes.alias("now"))
    original_df = (
        documents(originals)
        .select("doc_id", line_hashes.alias("before"))
        .hint("shuffle_hash")
    )
    is_derived = F.size(F.array_except("now", "before")) == 0
    return current_df.join(original_df, "doc_id").where(is_derived).select("doc_id")


def _pair_with_group_min(df: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Pair each member (``b``) with the smallest member of its group (``a``)."""
    group_min_df = (
        df.groupBy(group_col)
        .agg(*alias_columns(a=F.min(member_col)))
        .hint("shuffle_hash")
    )
    return lookup_join(df, group_min_df, group_col).select(
        "a", *alias_columns(b=member_col)
    )


def find_near_duplicate_ids(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document that is a transitive near duplicate of a smaller id.

    Near duplicates are found as in ``cluster_similar_documents``, within ``docs`` or within
    ``originals``. An original only applies to a document that could be derived from it by deleting
    lines. Other originals can connect a cluster but are never its representative, so every cluster
    keeps one document from ``docs``.
    """
    clusters = cluster_documents_per_corpus([docs, originals])
    current_df, original_df = (
        clusters.where(F.col("corpus") == corpus) for corpus in (0, 1)
    )
    derived_df = materialize(
        original_df.join(
            _find_derived_doc_ids(docs, originals).hint("shuffle_hash"), "doc_id"
        )
    )
    edges = current_df.select(*alias_columns(a="component_id", b="doc_id"))
    components = connected_components(
        edges.union(_pair_with_group_min(derived_df, "doc_id", "component_id"))
    )
    duplicate_pairs = _pair_with_group_min(components, "node", "component").where(
        F.col("a") < F.col("b")
    )
    duplicate_ids = materialize(duplicate_pairs.select(*alias_columns(doc_id="b")))
    release(clusters, derived_df, components)
    return duplicate_ids
