"""Edge-case tests for connected components and single-edit string matching."""

import random

from pyspark.sql import functions as F

from stockflow.operators.components import connected_components
from stockflow.operators.edits import BLOCK_SIZE, find_pairs_one_edit_apart
from tests.support import brute_force
from tests.support.tables import collect_sorted


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(1_000, 1_200)),
        *(
            (rng.randrange(2_000, 2_100), rng.randrange(2_100, 2_200))
            for _ in range(90)
        ),
    ]
    labels = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert {
        frozenset(nodes) for _, nodes in components
    } == brute_force.find_connected_components(edges)
    assert sum(len(nodes) for _, nodes in components) == len(
        {n for edge in edges for n in edge}
    )


def test_finds_all_edit_types_at_string_and_block_boundaries(spark):
    rng = random.Random(5)
    alphabet = "aaabя́\U0001f4e6"
    lengths = [
        1,
        2,
        3,
        BLOCK_SIZE - 1,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        2 * BLOCK_SIZE,
        3_000,
    ]
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = set(references)
    for text in references:
        for i in {
            0,
            1,
            BLOCK_SIZE - 2,
            BLOCK_SIZE - 1,
            BLOCK_SIZE,
            BLOCK_SIZE + 1,
            len(text) - 1,
            len(text),
        }:
            prefix, suffix = text[:i], text[i:]
            transposed = prefix + suffix[1:2] + suffix[:1] + suffix[2:]
            queries |= {
                prefix + suffix[1:],
                prefix + "z" + suffix,
                prefix + "z" + suffix[1:],
                transposed,
            }
    pairs = find_pairs_one_edit_apart(
        spark.createDataFrame(list(enumerate(queries)), "left_id long, asked string"),
        spark.createDataFrame(
            list(enumerate(references)), "right_id long, known string"
        ),
    )
    expected = sorted(
        (a, b)
        for a in queries
        for b in references
        if brute_force.is_within_one_edit(a, b)
    )
    assert collect_sorted(pairs, "asked", "known") == expected
