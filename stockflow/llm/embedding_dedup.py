"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a short list of its nearest known neighbours. Every round compares a vector's
neighbours and reverse neighbours with each other, since a neighbour of a neighbour is likely to be
a neighbour too. Leaves of new random projection trees initialize the graph and help it escape local
optima. Outside dense clusters, every compared pair at or above the similarity threshold is kept as
a link (a graph edge), and a list saturated with links doubles in capacity. Iteration stops once few
new links are found and recall, audited against brute force, reaches the target. Labels whose recall
is too low or unknown after the last round fall back to an exact tiled search.

A vector that saturates a maximum-size list belongs to a dense cluster (``crowd`` in column and field
names), which has too many pairs to enumerate. The links in its component are counted instead: those
within the core follow from the triangle inequality, and the rest are computed in tiles. Links to
external vectors that the triangle inequality cannot prune (see ``balls``) are also computed in
tiles, and the components they connect are merged. No link with an endpoint in such a component is
missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos
from typing import NamedTuple
from warnings import warn

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns, coalesce_zero
from stockflow.llm.balls import ball_range_join
from stockflow.llm.corpus import deduplicate_by_id
from stockflow.llm.tasks import Columns, map_chunks, map_partitions
from stockflow.llm.vectors import (
    TOLERANCE,
    TILE,
    cosines_to_angles,
    collect_members,
    in_tiles,
    iter_normalized_blocks,
    iter_normalized_pools,
    normalize_rows,
)
from stockflow.llm.words import mix64
from stockflow.operators.components import connected_components, relabel
from stockflow.operators.joins import lookup_join, join_with_match_flag
from stockflow.operators.ranking import top_k_per_key
from stockflow.sources.scratch import materialize, release, materialize_and_release


@dataclass(frozen=True)
class NNDescentConfig:
    """Search and convergence parameters for NN-descent."""

    neighbours: int = 6
    max_neighbours: int = 24
    trees: int = 8  # per round
    leaf: int = 128
    audit_every: int = (
        100  # vectors whose id is divisible by this are audited by brute force
    )
    recall: float = 0.98
    tolerance: float = (
        0.005  # maximum fraction of new links in a round that counts as converged
    )
    max_rounds: int = 30


class NearDuplicateResult(NamedTuple):
    """Groups, links and recall metrics returned by ``find_near_duplicates``."""

    groups: DataFrame  # vec_id, n_links, component_id, kept
    links: DataFrame  # a < b, cosine; for dense clusters, only a subset that keeps them connected
    # Mean fraction of an audited vector's true links that are counted and fall within its group.
    # ``crowd_recall`` covers vectors with at least ``max_neighbours`` true links and
    # ``other_recall`` the rest. Each is None if no such vector was audited.
    crowd_recall: float | None
    other_recall: float | None
    audited_links: int  # number of true links the recall estimates are based on

    @property
    def recall(self) -> float | None:
        """The lower of the two recalls; None if no audited vector has a link."""
        return _min_recall(self.crowd_recall, self.other_recall)


def _min_recall(*recalls: float | None) -> float | None:
    return min((recall for recall in recalls if recall is not None), default=None)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to valid vectors and add ``space``, the blocking key within which they are compared."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    space = F.xxhash64("label", F.size("embedding"))
    return vectors.where(is_valid).select("vec_id", "embedding", space.alias("space"))


def _count_true_links(points: DataFrame, threshold: float, every: int) -> DataFrame:
    """Count ``true_links`` per audited vector by brute force, omitting vectors with none."""

    def count_links(table: pa.Table) -> Columns:
        counts = []
        for vectors, ids, is_row in iter_normalized_pools(table, "vec_id", "is_row"):
            is_linked = vectors[is_row] @ vectors[~is_row].T >= threshold
            counts.append(
                (
                    ids[is_row],
                    (is_linked & (ids[is_row, None] != ids[~is_row])).sum(axis=1),
                )
            )
        return list(map(np.concatenate, zip(*counts)))

    tiles = in_tiles(
        points.where(F.col("vec_id") % every == 0), points, "space", "vec_id"
    )
    counts = map_chunks(tiles, count_links, "vec_id bigint, links bigint").where(
        F.col("links") > 0
    )
    return counts.groupBy("vec_id").agg(*alias_columns(true_links=F.sum("links")))


def _recall_aggregates(found: Column, descent: NNDescentConfig) -> list[Column]:
    """Average recall separately inside and outside dense clusters, so neither masks the other."""
    recall = found / F.col("true_links")
    is_dense = F.col("true_links") >= descent.max_neighbours
    return [F.avg(F.when(condition, recall)) for condition in (is_dense, ~is_dense)]


def _audit_component_recall(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> Row:
    """Compute final recall, requiring each link to be counted and to lie within one component."""
    component_points = nodes.select(
        "vec_id", "embedding", *alias_columns(space="component_id")
    )
    internal_counts = _count_true_links(
        component_points, threshold, descent.audit_every
    ).toDF("vec_id", "together")
    audited = lookup_join(
        nodes.where(F.isnotnull("true_links")), internal_counts, "vec_id"
    )
    recalls = _recall_aggregates(F.least("n_links", coalesce_zero("together")), descent)
    return audited.agg(*recalls, coalesce_zero(F.sum("true_links"))).first()


def _random_projection_leaves(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Group vectors into candidate pools by the prefix of their random hyperplane signature.

    Splitting the sorted signatures into fixed-size runs keeps leaves balanced despite data skew.
    """

    def compute_signatures(tables: Iterator[pa.Table]) -> Iterator[Columns]:
        planes_by_dim = {}
        for block, vectors in (
            block for table in tables for block in iter_normalized_blocks(table)
        ):
            if (dim := vectors.shape[1]) not in planes_by_dim:
                planes_by_dim[dim] = np.random.default_rng(seed).normal(
                    size=(dim, descent.trees * 64)
                )
            signatures = (
                np.packbits(vectors @ planes_by_dim[dim] > 0)
                .view(">i8")
                .astype(np.int64)
            )
            row, tree = np.divmod(np.arange(len(signatures)), descent.trees)
            yield block["vec_id"].take(row), block["space"].take(row), tree, signatures

    output_schema = "vec_id bigint, space bigint, tree int, sides bigint"
    signatures = map_partitions(
        nodes.select("vec_id", "space", "embedding"), compute_signatures, output_schema
    )
    sorted_signatures = signatures.orderBy(
        "space", "tree", "sides", F.xxhash64("vec_id", "tree", F.lit(seed))
    )
    leaf_id = F.expr(f"monotonically_increasing_id() DIV {descent.leaf}")
    return sorted_signatures.select("vec_id", "tree", leaf_id.alias("pool"))


def _found_link_count(descent: NNDescentConfig) -> Column:
    """Return the link count so far, or null in dense clusters, which are counted exactly later."""
    return F.when(F.col("links") < descent.max_neighbours, F.col("links"))


def _exhaustive_pools(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Build a pool for every pair of blocks in each space whose recall is too low or unknown."""
    recall = coalesce_zero(
        F.least(*_recall_aggregates(_found_link_count(descent), descent))
    )
    space_stats = nodes.groupBy("space").agg(
        *alias_columns(recall=recall, blocks=F.ceil(F.count("*") / TILE))
    )
    low_recall_nodes = lookup_join(
        nodes, space_stats.where(F.col("recall") < descent.recall), "space", "inner"
    )
    block_id = F.pmod(F.xxhash64("vec_id"), "blocks")
    replicated = low_recall_nodes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pool_id = F.least(block_id, "other") * F.col("blocks") + F.greatest(
        block_id, "other"
    )
    return replicated.select("vec_id", *alias_columns(tree=F.lit(0), pool=pool_id))


def _build_neighbourhood_pools(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Pool each vector's neighbours and sampled reverse neighbours, using only changed lists."""
    edges = nodes.where("is_new").select(
        "vec_id", F.explode("neighbours").alias("other")
    )
    forward = edges.toDF("pool", "vec_id")
    reverse = edges.toDF("vec_id", "pool")
    hash_order = [F.xxhash64("vec_id", "pool")]
    reverse = top_k_per_key(
        reverse, ["pool"], hash_order, descent.neighbours, "rank"
    ).drop("rank")
    pools = forward.unionByName(reverse).distinct()
    return pools.withColumn("tree", F.lit(None).cast("int"))


def _compare_within_pools(
    pools: DataFrame,
    nodes: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Return the links in each pool, plus other pairs that could improve a neighbour list.

    Dense cluster members emit only a sample of their links, flagged ``in_crowd`` so that the full
    set is counted later.
    """

    def local_join(table: pa.Table) -> Columns:
        results = []
        for vectors, ids, capacity, min_cosine, known_counts in iter_normalized_pools(
            table, *fields
        ):
            cosines = vectors @ vectors.T
            cosines[ids[:, None] == ids] = -np.inf
            # Rank links first, in pseudorandom order, so tight clusters also link to each other.
            row, column = np.nonzero(cosines >= threshold)
            scores = cosines.copy()
            hashes = mix64(ids.view(np.uint64) + seed)
            scores[row, column] = (
                2 + mix64(hashes[row] * 3 + hashes[column] + hashes.min()) / 2**64
            )
            link_counts = np.bincount(row, minlength=len(ids))
            is_dense = np.maximum(link_counts, known_counts) >= descent.max_neighbours
            limits = np.where(is_dense, capacity, np.maximum(capacity, link_counts))
            top_indices = np.argsort(-scores, axis=1)[:, : limits.max()]
            within_limit = np.arange(top_indices.shape[1]) < limits[:, None]
            row, rank = np.nonzero(
                within_limit
                & (np.take_along_axis(scores, top_indices, 1) > min_cosine[:, None])
            )
            column = top_indices[row, rank]
            results.append((ids[row], ids[column], cosines[row, column], is_dense[row]))
        src_ids, dst_ids, cosines, is_dense = map(np.concatenate, zip(*results))
        return (
            np.minimum(src_ids, dst_ids),
            np.maximum(src_ids, dst_ids),
            cosines,
            is_dense,
        )

    fields = "vec_id", "capacity", "floor", "links"
    pool_members = collect_members(
        lookup_join(pools, nodes, "vec_id", "inner"), ["space", "tree", "pool"], *fields
    )
    return map_chunks(
        pool_members, local_join, "a bigint, b bigint, cosine double, in_crowd boolean"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directed_pairs = [
        F.struct(*alias_columns(vec_id=src, other=dst)) for src, dst in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*directed_pairs)), "cosine")


def _update_neighbour_lists(
    nodes: DataFrame, pairs: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Rebuild neighbour lists from the pairs, doubling capacity until it exceeds the link count."""
    order = [F.desc("cosine"), F.desc("other")]
    nearest = top_k_per_key(
        _symmetrize_pairs(pairs), ["vec_id"], order, descent.max_neighbours, "rank"
    )
    ranked = nearest.groupBy("vec_id").agg(
        F.sort_array(F.collect_list(F.struct("cosine", "other")), asc=False).alias(
            "ranked"
        ),
        F.count_if(F.col("cosine") >= threshold).alias("found"),
    )
    link_count = coalesce_zero("found")
    is_dense = link_count >= descent.max_neighbours
    doublings = F.greatest(
        F.ceil(F.log2((link_count + 1) / descent.neighbours)), F.lit(0)
    )
    capacity = F.least(
        descent.neighbours * 2**doublings, F.lit(descent.max_neighbours)
    ).cast("int")
    # Dense cluster members need no neighbour list; one link per pool keeps the cluster connected.
    top_neighbours = F.slice(
        F.coalesce("ranked", F.array()), 1, F.when(is_dense, 0).otherwise(capacity)
    )
    min_cosine = F.coalesce(F.get(top_neighbours["cosine"], capacity - 1), F.lit(-2.0))
    state_columns = alias_columns(
        links=link_count,
        capacity=F.when(is_dense, 1).otherwise(capacity),
        floor=F.when(is_dense, threshold).otherwise(min_cosine),
        neighbours=top_neighbours["other"],
        cosines=top_neighbours["cosine"],
        is_new=top_neighbours["other"] != F.col("neighbours"),
        is_saturated=~is_dense & (link_count >= F.col("capacity")),
    )
    passthrough_columns = "vec_id", "space", "embedding", "true_links"
    return lookup_join(nodes, ranked, "vec_id").select(
        *passthrough_columns, *state_columns
    )


def _run_nn_descent(
    points: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Run NN-descent and return the nodes and pairs from the final round."""
    initial_state = alias_columns(
        links=F.lit(0),
        capacity=F.lit(descent.neighbours),
        floor=F.lit(-2.0),
        neighbours=F.array().cast("array<bigint>"),
    )
    ground_truth = materialize(
        _count_true_links(points, threshold, descent.audit_every)
    )
    nodes = lookup_join(points, ground_truth, "vec_id").select("*", *initial_state)
    pairs = None
    previous_count = 0
    for iteration in range(descent.max_rounds + 1):
        is_fallback = iteration == descent.max_rounds
        pools = (
            _exhaustive_pools(nodes, descent)
            if is_fallback
            else _random_projection_leaves(nodes, descent, iteration)
        )
        if pairs is None:
            candidates = _compare_within_pools(
                pools, nodes, threshold, descent, iteration
            )
        else:
            neighbour_pairs = nodes.select(
                "vec_id", F.inline(F.arrays_zip("neighbours", "cosines"))
            )
            endpoints = F.least("vec_id", "neighbours"), F.greatest(
                "vec_id", "neighbours"
            )
            neighbour_pairs = neighbour_pairs.select(
                *endpoints, "cosines", F.lit(False)
            )
            known_pairs = pairs.where(F.col("cosine") >= threshold).union(
                neighbour_pairs
            )
            pools = pools.unionByName(_build_neighbourhood_pools(nodes, descent))
            candidates = _compare_within_pools(
                pools, nodes, threshold, descent, iteration
            ).union(known_pairs)
        pair_aggs = alias_columns(cosine=F.max("cosine"), in_crowd=F.max("in_crowd"))
        distinct_pairs = candidates.groupBy("a", "b").agg(*pair_aggs)
        pairs = (
            materialize(distinct_pairs)
            if pairs is None
            else materialize_and_release(pairs, distinct_pairs)
        )
        nodes = materialize_and_release(
            nodes, _update_neighbour_lists(nodes, pairs, threshold, descent)
        )

        recall_aggs = _recall_aggregates(_found_link_count(descent), descent)
        progress_aggs = (
            coalesce_zero(F.sum("links")),
            F.count_if("is_saturated"),
            *recall_aggs,
        )
        link_count, saturated_count, *recalls = nodes.agg(*progress_aggs).first()
        recall = _min_recall(*recalls)
        has_converged = (
            link_count - previous_count + saturated_count * descent.neighbours
            <= descent.tolerance * link_count
        )
        if iteration and has_converged and (recall is None or recall >= descent.recall):
            break
        previous_count = link_count
    release(ground_truth)
    return nodes, pairs


def _assign_components(
    nodes: DataFrame, links: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Add each node's connected ``component_id`` and, for dense clusters, a ``centre`` vector."""
    passthrough_columns = "vec_id", "space", "embedding", "links", "true_links"
    singletons = nodes.select(*passthrough_columns, *alias_columns(component="vec_id"))
    labelled = relabel(singletons, "component", connected_components(links))
    dense_ids = links.where("in_crowd").select(*alias_columns(vec_id="a")).distinct()
    flagged = join_with_match_flag(labelled, dense_ids, "vec_id", "in_crowd")
    is_dense = F.col("in_crowd") | (F.col("links") >= descent.max_neighbours)
    centre = F.min_by("embedding", F.when(is_dense, F.col("vec_id")))
    components = flagged.groupBy("component").agg(
        *alias_columns(component_id=F.min("vec_id"), centre=centre)
    )
    return lookup_join(labelled, components, "component").drop("component")


def _add_centre_angles(members: DataFrame) -> DataFrame:
    """Compute the ``angle`` between each member and its ``centre``."""

    def compute_angles(tables: Iterator[pa.Table]) -> Iterator[Columns]:
        for block, vectors in (
            block for table in tables for block in iter_normalized_blocks(table)
        ):
            centres = normalize_rows(
                pc.list_flatten(block["centre"]).to_numpy(), block.num_rows
            )
            angles = cosines_to_angles(np.einsum("ij,ij->i", vectors, centres))
            yield block["vec_id"], block["component_id"], block["embedding"], angles

    output_schema = (
        "vec_id bigint, component_id bigint, embedding array<double>, angle double"
    )
    return map_partitions(members, compute_angles, output_schema)


def _count_dense_cluster_links(dense_members: DataFrame, threshold: float) -> DataFrame:
    """Compute ``crowd_links``, each member's exact link count within its component."""

    def count_links(table: pa.Table) -> Columns:
        counts = []
        for vectors, ids, in_core, is_row in iter_normalized_pools(
            table, "vec_id", "in_core", "is_row"
        ):
            is_linked = vectors[is_row] @ vectors[~is_row].T >= threshold
            is_linked &= ids[is_row, None] != ids[~is_row]
            counts.append((ids[is_row], is_linked.sum(axis=1)))
            counts.append((ids[~is_row], is_linked.sum(axis=0) * in_core[~is_row]))
        return list(map(np.concatenate, zip(*counts)))

    # By the triangle inequality, vectors within half the threshold angle of the centre are linked.
    members = dense_members.withColumn(
        "in_core", F.col("angle") <= acos(threshold) / 2 - TOLERANCE
    )
    core = members.where("in_core")
    non_core = members.where(~F.col("in_core"))
    tiles = in_tiles(non_core, members, "component_id", "vec_id", "in_core")
    tile_counts = map_chunks(tiles, count_links, "vec_id bigint, links bigint")
    core_with_size = lookup_join(
        core, core.groupBy("component_id").count(), "component_id", "inner"
    )
    counts = tile_counts.union(core_with_size.select("vec_id", F.col("count") - 1))
    return counts.groupBy("vec_id").agg(F.sum("links").alias("crowd_links"))


def _find_external_candidates(
    nodes: DataFrame, dense_members: DataFrame, threshold: float
) -> DataFrame:
    """Find external vectors that may link to dense cluster ``component_id``, with their ``angle``.

    Between two dense clusters, only the one with the smaller id searches the other, which avoids
    duplicate pairs.
    """
    radius_agg = alias_columns(reach=F.max("angle") + acos(threshold) + TOLERANCE)
    radii = dense_members.groupBy(*alias_columns(vec_id="component_id")).agg(
        *radius_agg
    )
    centres = lookup_join(nodes, radii, "vec_id", "inner").withColumn(
        "embedding", F.col("centre")
    )
    in_range = ball_range_join(centres, nodes)
    memberships = nodes.where(F.isnotnull("centre")).select(
        "vec_id", *alias_columns(home="component_id")
    )
    is_external = F.isnull("home") | (F.col("ball") < F.col("home"))
    candidates = lookup_join(in_range, memberships, "vec_id").where(is_external)
    return materialize_and_release(
        in_range,
        candidates.select("vec_id", *alias_columns(component_id="ball"), "angle"),
    )


def _find_cross_cluster_links(
    nodes: DataFrame, dense_members: DataFrame, threshold: float
) -> DataFrame:
    """Count the ``links`` leaving dense clusters per tile and endpoint, keeping the closest one."""

    def compare_tiles(table: pa.Table) -> Columns:
        results = []
        for vectors, ids, is_row in iter_normalized_pools(table, "vec_id", "is_row"):
            tile_cosines = vectors[is_row] @ vectors[~is_row].T
            for is_src, cosines in ((is_row, tile_cosines), (~is_row, tile_cosines.T)):
                link_counts = (cosines >= threshold).sum(axis=1)
                row = np.flatnonzero(link_counts)
                column = cosines[row].argmax(axis=1) if len(row) else row
                results.append(
                    (
                        ids[is_src][row],
                        ids[~is_src][column],
                        cosines[row, column],
                        link_counts[row],
                    )
                )
        src_ids, dst_ids, cosines, link_counts = map(np.concatenate, zip(*results))
        return (
            src_ids,
            link_counts,
            np.minimum(src_ids, dst_ids),
            np.maximum(src_ids, dst_ids),
            cosines,
        )

    candidates = _find_external_candidates(nodes, dense_members, threshold)
    min_angles = candidates.groupBy("component_id").agg(
        *alias_columns(nearest=F.min("angle"))
    )
    is_boundary = F.col("angle") >= F.col("nearest") - acos(threshold) - TOLERANCE
    boundary_members = lookup_join(
        dense_members, min_angles, "component_id", "inner"
    ).where(is_boundary)
    candidate_vectors = lookup_join(
        candidates, nodes.select("vec_id", "embedding"), "vec_id", "inner"
    )
    tiles = in_tiles(candidate_vectors, boundary_members, "component_id", "vec_id")
    output_schema = "vec_id bigint, links bigint, a bigint, b bigint, cosine double"
    return materialize_and_release(
        candidates, map_chunks(tiles, compare_tiles, output_schema)
    )


def _complete(
    nodes: DataFrame, links: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their final ``n_links`` and ``component_id``, and connecting links."""
    dense_members = materialize(_add_centre_angles(nodes.where(F.isnotnull("centre"))))
    cross_links = _find_cross_cluster_links(nodes, dense_members, threshold)
    memberships = nodes.select(*alias_columns(node="vec_id", component="component_id"))
    merged = connected_components(
        relabel(relabel(cross_links, "a", memberships), "b", memberships)
    )
    min_ids = merged.groupBy("component").agg(*alias_columns(smallest=F.min("node")))
    labels = lookup_join(merged, min_ids, "component").select(
        "node", *alias_columns(component="smallest")
    )

    cross_counts = cross_links.groupBy("vec_id").agg(
        *alias_columns(leaving=F.sum("links"))
    )
    with_counts = lookup_join(
        lookup_join(
            nodes, _count_dense_cluster_links(dense_members, threshold), "vec_id"
        ),
        cross_counts,
        "vec_id",
    )
    n_links = F.coalesce("crowd_links", "links") + coalesce_zero("leaving")
    final_nodes = with_counts.withColumn("n_links", n_links).drop(
        "centre", "links", "crowd_links", "leaving"
    )
    final_nodes = materialize_and_release(
        nodes, relabel(final_nodes, "component_id", labels)
    )
    new_links = cross_links.groupBy("a", "b").agg(
        *alias_columns(cosine=F.max("cosine"))
    )
    links = materialize_and_release(
        links, links.drop("in_crowd").unionByName(new_links)
    )
    release(dense_members, cross_links, merged)
    return final_nodes, links


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    descent: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicateResult:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    Similarity is computed on ``embedding`` in double precision, so links may be missed but there
    are no false positives. Each ``vec_id`` gets its link count, the smallest id in its connected
    component, and a ``kept`` flag that is true for that smallest id. A vector has no links if its
    label is null, or if it is null, empty, all zeros or has a null or non-finite element. Vectors
    of different dimensions are never linked. Rows with a null id are dropped, and duplicate ids
    keep the maximum row. Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or descent.max_rounds < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and max_rounds positive"
        )
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    nodes, pairs = _run_nn_descent(_prepare_vectors(vectors), threshold, descent)
    links = materialize_and_release(pairs, pairs.where(F.col("cosine") >= threshold))
    nodes = materialize_and_release(nodes, _assign_components(nodes, links, descent))
    nodes, links = _complete(nodes, links, threshold)

    joined = lookup_join(vectors.select("vec_id"), nodes, "vec_id")
    component_id = F.coalesce("component_id", "vec_id")
    output_columns = alias_columns(
        n_links=coalesce_zero("n_links"),
        component_id=component_id,
        kept=component_id == F.col("vec_id"),
    )
    *recalls, audited_links = _audit_component_recall(nodes, threshold, descent)
    if (recall := _min_recall(*recalls)) is not None and recall < descent.recall:
        warn(
            f"the audited recall is only {recall:.3f}; allow more trees or rounds",
            stacklevel=2,
        )
    return NearDuplicateResult(
        joined.select("vec_id", *output_columns), links, *recalls, audited_links
    )
