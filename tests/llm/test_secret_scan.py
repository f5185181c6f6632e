"""Secret scan tests: findings match reference regexes and each (blob, rule) is scanned once."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from stockflow.llm.queries import secret_scan
from stockflow.llm.secret_scan import BASE_RULES, FINDINGS, SCANS, Rule, SecretLedger
from stockflow.sources.store import TableStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    write_documents,
)
from tests.support.failures import stopped_at_commit
from tests.support.tables import assert_same_rows, collect_sorted

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
# All credentials in this file are fake test data.
SAMPLE_SECRET = "password=madeup123"


def find_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def create_versioned_documents_df(spark, rows, version=1):
    return create_documents_df(spark, rows).withColumns(
        {"path": F.col("doc_id"), "version": F.lit(version)}
    )


def test_spans_match_reference_on_random_and_edge_case_rows(spark, output):
    rng = random.Random(3)
    parts = [
        "token",
        "API_key",
        "ſecret",
        ":",
        " = ",
        "'",
        "abc",
        "0f" * 7,
        "AKIA",
        "Z9" * 5,
        "😀 ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (400, "secret: token: abcdefgh"),
        *[(401, f"{SAMPLE_SECRET} " * 20_000)] * 2,
    ]
    ledger = SecretLedger(TableStore(spark, output), BASE_RULES)
    ledger.scan(create_versioned_documents_df(spark, rows))
    expected = [
        (None if n is None else str(n), find_secret_spans(text))
        for n, text in set(rows)
    ]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(ledger.findings().select("path", "spans"), expected)


def test_detects_known_credential_formats(spark, output):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "url_password": "://someone:madeup@",
    }
    ledger = SecretLedger(TableStore(spark, output))
    ledger.scan(
        create_versioned_documents_df(
            spark, [(n, f"see {text} !") for n, text in enumerate(texts.values())]
        )
    )
    spans = [spans for _, spans in collect_sorted(ledger.findings(), "path", "spans")]
    assert spans == [[(kind, 4, 4 + len(text))] for kind, text in texts.items()]


def test_scans_only_new_blob_rule_pairs(spark, output):
    def get_latest_scan_rows():
        return collect_sorted(store.written_by(SCANS, store.batches()[-1]), "rules")

    initial_df = create_versioned_documents_df(
        spark, [(1, SAMPLE_SECRET), (2, SAMPLE_SECRET), (3, "pin 1234")]
    )
    with stopped_at_commit(1):
        SecretLedger(TableStore(spark, output)).scan(initial_df)
    store = TableStore(spark, output)
    ledger = SecretLedger(store, BASE_RULES)
    ledger.scan(initial_df)
    assert len(get_latest_scan_rows()) == 2

    ledger.scan(
        create_versioned_documents_df(
            spark, [(1, "removed"), (2, SAMPLE_SECRET), (4, SAMPLE_SECRET)], version=2
        )
    )
    assert len(get_latest_scan_rows()) == 1 and store.read(FINDINGS).count() == 1
    flagged_rows = collect_sorted(
        ledger.findings().where("size(spans) > 0"), "path", "version"
    )
    assert flagged_rows == [("1", 1), ("2", 1), ("2", 2), ("4", 2)]

    pin_rule = Rule("pin", r"pin \d{4}")
    ledger = SecretLedger(store, [*BASE_RULES[1:], pin_rule])
    ledger.scan(initial_df)
    assert get_latest_scan_rows() == [([pin_rule.version],)] * 2
    assert collect_sorted(ledger.unscanned(), "path", "version") == [("1", 2)]
    flagged_rows = collect_sorted(
        ledger.findings().where("size(spans) > 0"), "path", "spans"
    )
    assert flagged_rows == [("3", [("pin", 0, 8)])]


def test_empty_input(spark, output):
    ledger = SecretLedger(TableStore(spark, output))
    ledger.scan(create_versioned_documents_df(spark, []))
    assert ledger.findings().collect() == []


def test_full_corpus_scan_matches_reference_and_is_idempotent(
    spark, production, medium, corpus, output
):
    expected = []
    for doc_id, text in corpus.items():
        spans = find_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    for _ in ("first scan", "nothing new"):
        assert_same_rows(secret_scan(spark, medium, output), expected)


def test_report_deduplicates_ids_and_drops_null_ids(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (None, SAMPLE_SECRET),
        (1, SAMPLE_SECRET),
        (1, SAMPLE_SECRET),
        (1, "a lesser text"),
    ]
    report_df = secret_scan(spark, write_documents(spark, rows, tmp_path))
    assert collect_sorted(report_df, "doc_id", "n_assign") == [
        (n, n == 1) for n in get_texts_by_id(rows)
    ]
