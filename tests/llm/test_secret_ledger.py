"""Test secret scanning against Python regexes, and check that the ledger avoids rescans."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

from earshot.llm.queries import secret_report
from earshot.llm.secret_ledger import ALL_RULES, BASE_RULES, Rule, SecretLedger
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    read_sample_rows,
    count_row_occurrences,
    with_edge_case_rows,
)

# All credentials here are fake test values.
FRAGMENTS = [
    "password = 'hunter22'",
    'API_KEY":"abc/def+1=',
    "token=token: abcdefgh",
    "secret=short",
    "ſecret=abcdefgh",
    "AKIA" + "MADEUP00" * 2,
    "AKIA123",
    "0123456789abcdef" * 2,
    "f" * 23,
    "token=",
    *" \n😀é:x",
]
REFERENCE_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force_secret_scan(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda finding: finding[1]))


def collect_findings(scanned_df):
    return Counter(
        (*row[:-1], tuple(map(tuple, row.findings))) for row in scanned_df.collect()
    )


def test_offsets_are_exact_in_edge_case_and_long_texts(session, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(3, 60), 40_000]
    ]
    rows = with_edge_case_rows(texts + [texts[5]] * 40)
    ledger = SecretLedger(session, str(tmp_path))
    scanned_df = ledger.scan(make_documents_df(session, rows), ["doc_id"], BASE_RULES)
    assert collect_findings(scanned_df) == Counter(
        (doc_id, brute_force_secret_scan(text)) for doc_id, text in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    secret_text = FRAGMENTS[0]

    def scan(history, rules):
        versions_df = make_df(spark, history, "name string, version int, text string")
        return (
            collect_findings(ledger.scan(versions_df, ["name", "version"], rules)),
            ledger.entries().count(),
        )

    history = [("a", 1, secret_text), ("a", 2, "pin 1234"), ("b", 1, secret_text)]
    expected = Counter((*key, brute_force_secret_scan(text)) for *key, text in history)
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 2 * 3)

    history += [("a", 3, secret_text), ("c", 1, "new")]
    findings, n_entries = scan(history, BASE_RULES)
    assert (
        n_entries == 3 * 3
        and ("a", 3, brute_force_secret_scan(secret_text)) in findings
    )

    findings, n_entries = scan(history, [Rule("assign", r"pin \d+"), *BASE_RULES[1:]])
    assert n_entries == 3 * 4
    assert [row for row in findings if row[2]] == [("a", 2, (("assign", 0, 8),))]


def test_interrupted_scan_is_rerun(spark, tmp_path):
    (tmp_path / "scan-stopped").mkdir()
    # Deliberately not a Parquet file.
    (tmp_path / "scan-stopped" / "part-0.parquet").write_text("cut short")
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(
        make_documents_df(spark, [(1, "f" * 24)]), ["doc_id"]
    )
    assert list(collect_findings(scanned_df)) == [(1, (("hex", 0, 24),))]


def test_detects_standard_secret_formats_and_handles_empty_table(spark, tmp_path):
    # Fake credentials for testing.
    text = "db://me:pw@host eyJmadeup00.madeup000.madeup000 -----BEGIN PRIVATE KEY-----\nbWFkZXVw"
    ledger = SecretLedger(spark, str(tmp_path))
    assert ledger.scan(make_documents_df(spark, []), ["doc_id"]).count() == 0
    (row,) = ledger.scan(
        make_documents_df(spark, [(1, text)]), ["doc_id"], ALL_RULES
    ).collect()
    assert [kind for kind, *_ in row.findings] == [
        "url_password",
        "web_token",
        "private_key",
    ]


def test_sample_documents_match_brute_force(spark, samples):
    expected = Counter()
    for doc_id, text in read_sample_rows(
        samples / "sf0.01", "documents", "doc_id", "text"
    ):
        findings = brute_force_secret_scan(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in REFERENCE_PATTERNS
        ]
        expected[doc_id, *counts, sha256(spans.encode()).hexdigest(), spans] += 1
    assert count_row_occurrences(secret_report(spark, samples / "sf0.01")) == expected
