"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the lowest-hash node among itself and its neighbors, until no edges
remain. This shrinks the graph by a constant factor regardless of its shape, so even long chains
converge in few passes, and a node with millions of edges costs only an aggregation and a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import lookup_join
from stockflow.sources.scratch import materialize, release, materialize_and_release

# With a fixed hash order, a star of any size contracts in two passes. Periodic reseeding breaks
# up chains that happen to be sorted by the previous order.
PASSES_PER_ORDER = 3


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("component")
    )
    return candidates.groupBy("node").agg(
        *alias_columns(component=F.min_by("component", hash_node("component")))
    )


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``labels``, if it has one."""
    joined = lookup_join(
        df,
        labels.select(*alias_columns(**{node_col: "node", "_label": "component"})),
        node_col,
    )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative of its ``component``.

    Node ids are bigints. Nodes that have only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(edges))
    mappings: list[DataFrame] = []
    while edges.count():
        mappings.append(
            materialize(
                _choose_representatives(edges, len(mappings) // PASSES_PER_ORDER)
            )
        )
        edges = materialize_and_release(
            edges,
            _simplify_edges(
                relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            ),
        )
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings[-1]
    for representatives in reversed(mappings[:-1]):
        labels = relabel(representatives, "component", labels)
    labels = materialize(labels)
    release(edges, *mappings)
    return labels
