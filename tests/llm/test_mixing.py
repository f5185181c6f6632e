"""Check source targets against iterative capping and redistribution, and that sampling meets them."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from stockflow.llm.mixing import (
    weight_by_name,
    weight_by_size,
    weight_round_robin,
    mix_sources,
)
from stockflow.llm.queries import source_mixing
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    run_sql_definition,
    create_tagged_documents_df,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_sorted


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        budget_per_weight = Fraction(budget - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if uncapped[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * budget_per_weight
                for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("share", [0.25, 2.5, 4])
def test_redistributes_excess_budget_from_capped_sources(spark, share):
    rng = random.Random(1)
    names = [
        *sorted([*(f"host{n}" for n in range(300)), "", "Z", "\uffff", "😀"]),
        None,
    ]
    sizes = {name: int(rng.paretovariate(1)) * rng.randrange(4) for name in names}
    docs_df = create_tagged_documents_df(
        spark, [(n, "w " * sizes[name], name) for n, name in enumerate(names)], "source"
    )
    targets = reference_budget_allocation(
        sizes, dict(zip(names, cycle([5, 2, 1]))), share * sum(sizes.values()), 3
    )
    sources_df = mix_sources(docs_df, weight_round_robin([5, 2, 1]), share).sources
    expected = [(name, sizes[name], float(targets[name])) for name in names]
    assert_same_rows(sources_df.select("source", "source_size", "target"), expected)


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    source = (
        F.when(F.col("id") < 500, "books")
        .when(F.col("id") < 2500, "code")
        .otherwise("web")
    )
    text = F.repeat(F.lit("word "), (F.col("id") % 9).cast("int"))
    docs_df = (
        spark.range(9000).select("id", text, source).toDF("doc_id", "text", "source")
    )
    mixture = mix_sources(docs_df, weight_by_size(0))
    plan = mixture.plan.collect()
    sampled_word_counts = Counter()
    assert all(0 <= row.copies - int(row.rate) <= (row.rate % 1 > 0) for row in plan)

    emitted = collect_sorted(mixture.emit(docs_df, ["source"]))
    for _, _, text, source in emitted:
        sampled_word_counts[source] += len(split_words(text))
    assert sampled_word_counts == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.03
    )
    copies = [row[:2] for row in emitted]
    assert copies == sorted(
        (row.doc_id, n + 1) for row in plan for n in range(row.copies)
    )
    for seed, should_match in [(0, True), (1, False)]:
        resampled_df = mix_sources(
            docs_df.repartition(5), weight_by_size(0), seed=seed
        ).copies()
        assert (
            collect_sorted(resampled_df, "doc_id", "copy") == copies
        ) == should_match


def test_excludes_zero_weight_and_empty_sources(spark):
    rows = [(1, "a b", None), (2, "c d e f", "spam"), (3, " ", "blank")]
    docs_df = create_tagged_documents_df(spark, rows, "source")
    mixture = mix_sources(docs_df, weight_by_name({None: 1, "blank": 9}))
    assert collect_sorted(mixture.emit(docs_df, ["size"])) == [
        (1, n, "a b", "extra") for n in (1, 2, 3)
    ]
    assert mix_sources(docs_df, weight_by_name({})).copies().collect() == []


def test_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 300_000)]
    docs_df = create_tagged_documents_df(
        spark, [(*row, None) for row in rows], "source"
    )
    mixture = mix_sources(docs_df, weight_round_robin([5, 2, 1]))
    expected = [
        (doc_id, len(split_words(text)), 1)
        for doc_id, text in get_texts_by_id(rows).items()
    ]
    assert collect_sorted(mixture.plan, "doc_id", "size", "copies") == expected
    assert dict(
        collect_sorted(mixture.emit(docs_df), "doc_id", "text")
    ) == get_texts_by_id(rows)
    assert mix_sources(docs_df.limit(0), weight_round_robin([1])).plan.collect() == []


def test_full_corpus_matches_sql_definition_without_python_udfs(
    spark, production, medium, capsys
):
    result = source_mixing(spark, medium)
    assert_same_rows(result, run_sql_definition(medium, "source_mixture"))
    result.explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        node in physical_plan for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
