"""Pipeline tests: each stage removes only what it targets, and the stages run end to end."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from stockflow.llm.corpus import DOCUMENTS
from stockflow.llm.quality import quality_score
from stockflow.llm.queries import MIN_QUALITY, quality_rules
from stockflow.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_full_documents_df,
    get_texts_by_id,
    create_documents_df,
    generate_words,
    compute_jaccard_groups,
    unpack_token_ids,
    write_documents,
)
from tests.support.tables import collect_sorted


def test_bad_documents_are_dropped_at_expected_stage(spark, medium, corpus, ids_of):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    good_texts = [
        corpus[doc_id]
        for (doc_id,) in collect_sorted(labels_df.where("quality = 1"), "doc_id")
    ]
    benchmark_texts = [
        text
        for _, text in collect_sorted(spark.read.parquet(f"{medium}/benchmark.parquet"))
    ]
    lines = (
        line for text in good_texts for line in text.split("\n") if len(line) > 600
    )
    a, b, c, d = [
        line for line in lines if not any(item[:40] in line for item in benchmark_texts)
    ][:200:50]
    rows = [
        (1, a),
        (2, "BUY!! " * 80),
        (3, f"{b}\n{a}"),
        (4, a),
        (5, c),
        (6, f"{c} too"),
    ]
    docs_df, ids_by_stage = (
        create_full_documents_df(spark, [*rows, (7, f"{d} {benchmark_texts[0]}")]),
        [],
    )
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, medium))
        ids_by_stage.append(sorted({row.doc_id for row in docs_df.collect()}))
        if "text" in docs_df.columns:
            assert docs_df.schema == DOCUMENTS.schema
            assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        [1, 3, 5],
        [1, 3, 5],
    ]
    assert unpack_token_ids(docs_df.collect()) == {
        1: ids_of(a) + [2],
        3: ids_of(b) + [2],
        5: ids_of(c) + [2],
    }


def test_near_duplicate_is_dropped_after_line_dedup_removes_shared_lines(
    spark, tmp_path
):
    lines = [" ".join(generate_words(n, 30)) for n in range(12)]
    edited_lines = [*lines[:10], f"{lines[10]} again", f"{lines[11]} too"]
    rows = [
        (n, "\n".join(text))
        for n, text in enumerate([lines, lines, edited_lines, lines])
    ]
    data_dir = write_documents(spark, rows, tmp_path)
    # Simulate earlier stages dropping the first document and changing the text of the last.
    docs_df = create_full_documents_df(spark, [*rows[1:3], (3, "something else")])
    for name in ("line_dedup", "jaccard_join"):
        assert docs_df.count() == 3
        docs_df = materialize(dict(STAGES)[name](spark, docs_df, data_dir))
    assert collect_sorted(docs_df, "doc_id") == [(1,), (3,)]


def test_line_dedup_removes_short_duplicate_lines_and_documents(spark, small):
    rows = [(1, "a\nb"), (2, "a\nb"), (3, "c\na\nb"), (4, "d\n b\nd")]
    deduplicated_df = dict(STAGES)["line_dedup"](
        spark, create_full_documents_df(spark, rows), small
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (1, "a\nb"),
        (3, "c"),
        (4, "d"),
    ]


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_long_texts_and_empty_input(spark, small, name):
    rows = [*EDGE_CASE_ROWS, (1, " ".join(generate_words(1, 150_000)))]
    stage = dict(STAGES)[name]
    actual = {
        row.doc_id: row
        for row in stage(spark, create_full_documents_df(spark, rows), small).collect()
    }
    expected = get_texts_by_id(rows)
    if name == "quality_classifier":
        quality_filter = (
            quality_score(quality_rules(spark, small), F.col("text")) >= MIN_QUALITY
        )
        expected = dict(
            collect_sorted(
                create_documents_df(spark, expected.items()).where(quality_filter),
                "doc_id",
                "text",
            )
        )
    assert actual and set(actual) == set(expected)
    assert (
        name == "packing"
        or {doc_id: row.text for doc_id, row in actual.items()} == expected
    )
    assert stage(spark, create_full_documents_df(spark, []), small).collect() == []


def test_full_corpus_end_to_end(spark, production, medium, corpus):
    packed = unpack_token_ids(run(spark, medium).collect())
    labels = dict(
        collect_sorted(
            spark.read.parquet(f"{medium}/labels.parquet"), "doc_id", "quality"
        )
    )
    benchmark_texts = [
        text
        for _, text in collect_sorted(spark.read.parquet(f"{medium}/benchmark.parquet"))
    ]
    assert len(set(map(tuple, packed.values()))) == len(packed)
    assert sum(labels.get(doc_id) == 0 for doc_id in packed) <= 2
    group_by_doc = {
        doc_id: group_id for doc_id, _, group_id in compute_jaccard_groups(corpus)
    }
    assert len({group_by_doc[doc_id] for doc_id in packed}) == len(packed)
    first_ids = {
        text[:150]: doc_id for doc_id, text in reversed(corpus.items())
    }.values()
    clean_ids = [
        n
        for n in first_ids
        if labels.get(n) and not any(item in corpus[n] for item in benchmark_texts)
    ]
    assert sum(doc_id in packed for doc_id in clean_ids) >= 0.97 * len(clean_ids)
