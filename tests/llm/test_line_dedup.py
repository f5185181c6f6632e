"""Check that winnowing removes exactly the same lines as a brute-force scan of all line runs."""

import random

import pytest

from stockflow.llm import line_dedup as winnowing
from stockflow.llm.line_dedup import WHITESPACE, remove_repeated_lines
from stockflow.llm.queries import LINE_DEDUP_OPTIONS, line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    find_repeated_window_positions,
)
from tests.support.tables import assert_same_rows, collect_sorted


def reference_line_dedup(texts, min_lines, long_line):
    lines = {i: [] if text is None else text.split("\n") for i, text in texts.items()}
    line_numbers = {
        i: [n for n, line in enumerate(lines[i]) if line.strip(WHITESPACE)]
        for i in texts
    }
    non_blank_lines = {
        i: [lines[i][n].strip(WHITESPACE) for n in line_numbers[i]] for i in texts
    }
    run_duplicates = find_repeated_window_positions(non_blank_lines, min_lines)
    line_duplicates = find_repeated_window_positions(non_blank_lines, 1)
    for i, text in texts.items():
        long_duplicates = {
            pos
            for pos in line_duplicates[i]
            if len(non_blank_lines[i][pos]) >= long_line
        }
        removed = {line_numbers[i][pos] for pos in run_duplicates[i] | long_duplicates}
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(lines[i]) if n not in removed
        )
        yield i, cleaned_text, len(lines[i]), len(removed), len(
            run_duplicates[i]
        ), sorted(removed)


def test_removes_later_duplicate_runs_and_keeps_shorter_repeats(spark):
    rows = [
        (2, "x\n a\n\nb \r\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "b\nc\nd"),
    ]
    assert collect_sorted(
        remove_repeated_lines(create_documents_df(spark, rows), carry=("label",))
    ) == [
        (1, "a\nb\nc\nd", 4, 0, 0, [], "extra"),
        (2, "x\n\ny", 7, 4, 4, [1, 3, 4, 5], "extra"),
        (3, "a\nb\nz", 3, 0, 0, [], "extra"),
        (4, "", 3, 3, 3, [0, 1, 2], "extra"),
    ]


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_random_low_cardinality_lines_and_edge_case_rows(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = ["a", "b", " b", "c", "d", "", "a rather long line"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(14)))) for n in range(120)
    ]
    rows += [*EDGE_CASE_ROWS, (500, "again\n" * 20_000)]
    result = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, long_line=18
    )
    assert_same_rows(result, reference_line_dedup(get_texts_by_id(rows), min_lines, 18))


def test_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_full_corpus_matches_reference(spark, production, medium, corpus):
    rows = collect_sorted(line_dedup(spark, medium))
    assert rows == list(reference_line_dedup(corpus, 2, 1))
    # The run and single-line steps each remove lines, and together keep only the first occurrence of each.
    assert 0 < sum(row[4] for row in rows) < sum(row[3] for row in rows)
    assert [row[1] for row in rows] == [
        row[1] for row in reference_line_dedup(corpus, 1, 1)
    ]


def test_selects_fewer_fingerprints_than_lines(spark, corpus):
    lines_df = winnowing._fingerprint_lines(
        create_documents_df(spark, list(corpus.items())), **LINE_DEDUP_OPTIONS
    )
    assert lines_df.where("is_fingerprint").count() < 0.7 * lines_df.count()


@pytest.mark.parametrize("width", [1, 2, 4])
def test_fingerprints_are_rightmost_window_minima(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "\n".join(rng.choices(["a", "b", "c", "d", ""], k=n % 12)))
        for n in range(80)
    ]
    lines = sorted(
        winnowing._fingerprint_lines(
            create_documents_df(spark, rows), width, 1
        ).collect()
    )
    windows = (lines[start : start + width] for start in range(len(lines) - width + 1))
    single_doc_windows = (
        window for window in windows if window[0].doc_id == window[-1].doc_id
    )
    minima = {
        min(reversed(window), key=lambda line: line.hash)[:2]
        for window in single_doc_windows
    }
    assert {line[:2] for line in lines if line.is_fingerprint} == minima


def test_null_and_blank_documents_are_unchanged(spark):
    cleaned_df = remove_repeated_lines(
        create_documents_df(spark, [(1, None), (2, ""), (3, " \n\n")])
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, " \n\n"),
    ]


def test_full_corpus_with_longer_runs_matches_reference(spark, production, corpus):
    result = remove_repeated_lines(create_documents_df(spark, list(corpus.items())))
    assert_same_rows(result, reference_line_dedup(corpus, 3, 200))
