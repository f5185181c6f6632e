"""Check NN-descent edges against brute force, including in dense clusters, and verify reported recall."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm import embedding_dedup as dedup
from stockflow.llm.corpus import EMBEDDINGS
from stockflow.llm.queries import embedding_dedup
from tests.llm.support import get_component_min_ids
from tests.support.tables import assert_same_rows, collect_sorted


def create_embeddings_df(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = {
        name: F.lit("extra") for name in ("space", "links", "component_id")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def reference_edges(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] < ids)
    )
    return set(map(tuple, ids[np.argwhere(adjacency)].tolist()))


def reference_groups(rows):
    edges = reference_edges(rows)
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = get_component_min_ids([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


def generate_clusters(rng, sizes, noise, dimensions=48):
    centroids = np.repeat(rng.normal(size=(len(sizes), dimensions)), sizes, axis=0)
    return list(centroids + rng.normal(0, noise, centroids.shape))


def generate_bridged_clusters():
    """Generate four dense clusters on an arc, chained by single edges, with an outlier at each end."""
    degrees = [
        *np.repeat([0, 30, 60, 90], 400),
        5,
        25,
        35,
        55,
        65,
        85,
        -5,
        -25,
        95,
        115,
    ]
    rng = np.random.default_rng(2)
    angles = np.radians(degrees)
    # Offset cluster members from the arc as far as bridge endpoints are offset along it, so the endpoints are not outliers.
    noise = rng.normal(0, 0.02, (len(angles), 30)) * (np.mod(degrees, 30) == 0)[:, None]
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise])
    return [
        (int(n), vector, "x")
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def test_degrees_are_exact_for_pairs_cliques_and_dense_clusters(spark, tiles_of):
    tiles_of(40)
    rng = np.random.default_rng(0)
    vectors = generate_clusters(rng, [1] * 200 + [2] * 40 + [9, 20, 150], 0.1)
    vectors += generate_clusters(rng, [200], 0) + generate_clusters(rng, [120], 0.25)
    rows = [
        (int(n), vector, "x")
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [(-1 - n, vector, "y") for n, vector in enumerate(vectors[195:215])]
    result = dedup.find_near_duplicates(
        create_embeddings_df(spark, rows), descent=dedup.NNDescentConfig(leaf=32)
    )
    assert_same_rows(result.groups, reference_groups(rows))
    edges = set(collect_sorted(result.links, "a", "b"))
    assert (
        edges < reference_edges(rows) and len(edges) < len(reference_edges(rows)) * 0.6
    )
    assert result.recall > 0.99


def test_bridged_clusters_form_one_component(spark, tiles_of):
    tiles_of(150)
    rows = generate_bridged_clusters()
    rows += [(-1 - n, vector, "y") for n, vector, _ in rows[370:430]]
    result = dedup.find_near_duplicates(create_embeddings_df(spark, rows))
    expected = reference_groups(rows)
    assert sum(is_kept for *_, is_kept in expected) == 3
    assert_same_rows(result.groups, expected)
    edges = collect_sorted(result.links, "a", "b")
    assert len(edges) == len(set(edges)) and set(edges) <= reference_edges(rows)
    assert (
        len(set(get_component_min_ids([row[0] for row in rows], edges).values())) == 3
    )


def test_finds_edges_between_clusters_with_different_pivots(spark, monkeypatch):
    monkeypatch.setattr("stockflow.llm.balls.TILE", 2)
    result = dedup.find_near_duplicates(
        create_embeddings_df(spark, generate_bridged_clusters())
    )
    assert_same_rows(result.groups, reference_groups(generate_bridged_clusters()))


def test_full_neighbor_list_does_not_drop_edges(spark):
    vectors = generate_clusters(np.random.default_rng(3), [20, 30], 0.1)
    rows = [(n, vector, "x") for n, vector in enumerate(vectors)]
    result = dedup.find_near_duplicates(
        create_embeddings_df(spark, rows),
        descent=dedup.NNDescentConfig(trees=1, max_rounds=1),
    )
    assert_same_rows(result.groups, reference_groups(rows))


def generate_scattered_embeddings():
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    return [(n, vector, "x") for n, vector in enumerate(vectors)]


def test_label_failing_final_audit_falls_back_to_exact_search(spark, tiles_of):
    tiles_of(200)
    low_recall_config = dedup.NNDescentConfig(trees=1, leaf=6, max_rounds=1)
    result = dedup.find_near_duplicates(
        create_embeddings_df(spark, generate_scattered_embeddings()),
        0.93,
        low_recall_config,
    )
    assert_same_rows(result.groups, reference_groups(generate_scattered_embeddings()))
    assert result.recall == 1


def test_refines_poor_initial_graph_until_audit_passes(spark, monkeypatch):
    monkeypatch.delattr(dedup, "_exhaustive_pools")
    expected = reference_edges(generate_scattered_embeddings())
    low_recall_config = dedup.NNDescentConfig(
        trees=1, leaf=6, audit_every=1, tolerance=0.2
    )
    result = dedup.find_near_duplicates(
        create_embeddings_df(spark, generate_scattered_embeddings()),
        0.93,
        low_recall_config,
    )
    edges = set(collect_sorted(result.links, "a", "b"))
    assert edges <= expected and len(edges) > 0.95 * len(expected)


def test_audit_detects_split_cluster(spark, monkeypatch):
    def split_cluster(*args, original=dedup._complete):
        nodes_df, edges_df = original(*args)
        split_component_id = F.when(
            F.col("vec_id") < 100, F.col("vec_id") % 2
        ).otherwise(F.col("component_id"))
        return nodes_df.withColumn("component_id", split_component_id), edges_df

    monkeypatch.setattr(dedup, "_complete", split_cluster)
    vectors = generate_clusters(np.random.default_rng(4), [100, 2, 2], 0.1)
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, "x") for n, vector in enumerate(vectors)]
    )
    with pytest.warns(UserWarning, match="recall"):
        result = dedup.find_near_duplicates(
            embeddings_df, descent=dedup.NNDescentConfig(audit_every=1)
        )
    assert result.recall == result.crowd_recall == pytest.approx(49 / 99)
    assert result.other_recall == 1


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    rows = [(n, vector, "x") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1, 0], "x"),
        (23, [1, 1], "y"),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (None, [1, 1], "x"),
        (30, [1e-200, 1e-200], "x"),
        *[(31, [1e200, 1e200], "x")] * 2,
    ]
    result = dedup.find_near_duplicates(create_embeddings_df(spark, rows))
    assert collect_sorted(result.groups) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input(spark):
    assert (
        dedup.find_near_duplicates(create_embeddings_df(spark, [])).groups.collect()
        == []
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1, 0, 0, 0], "x"), (2, [1, 1, 1, 1], "x"), (3, [0, 1, 0, -0.01], "x")]
    assert collect_sorted(
        dedup.find_near_duplicates(create_embeddings_df(spark, rows), 0.5).links
    ) == [(1, 2, 0.5)]


def test_full_table_with_injected_near_duplicates(spark, production, medium, tmp_path):
    embeddings_df = spark.read.parquet(f"{medium}/embeddings.parquet")
    rng = np.random.default_rng(5)
    rows = collect_sorted(embeddings_df, "vec_id", "embedding", "label")
    for vec_id, vector, label in rows[::2]:
        noise = rng.normal(0, 0.25 * np.std(vector), len(vector))
        rows.append((-1 - vec_id, np.float32(vector + noise).tolist(), label))
    spark.createDataFrame(rows, EMBEDDINGS.schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = reference_groups(rows)
    audited_edge_count = sum(
        degree for vec_id, degree, *_ in expected if vec_id % 100 == 0
    )
    assert audited_edge_count > 0
    assert_same_rows(
        embedding_dedup(spark, str(tmp_path)),
        [(*row, 1.0, audited_edge_count) for row in expected],
    )
