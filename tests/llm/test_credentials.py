"""Test secret scanning against a reference implementation using Python regexes. All credentials here are fake."""

import hashlib
import random
import re

from sendledger.llm import queries
from sendledger.llm.credentials import (
    DETECTORS,
    SCOPE_BREAK_DETECTOR,
    SECRET,
    find_credentials,
)
from tests.llm.corpus import make_documents, edge_case_rows, write_documents
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Fake credentials for testing only.
ACCESS_ID = "AKIA" + "MADEUP42" * 2
BLOB = "MadeUp0ForTests1" * 2 + "abcdEFGH"
FRAGMENTS = [
    *(
        ACCESS_ID,
        ACCESS_ID[:-1],
        BLOB,
        "0123456789abcdef01234567",
        "0123456789abcdef0123456",
        "😀é",
        "x" * 90,
    ),
    *(
        "token = ",
        "PassWord':'",
        "secret=",
        "api_key=abc",
        "toKen=abcdefg",
        "user=alice",
        "pwd: madeup1",
    ),
    *(
        "host=db.example",
        "postgres://bob:madeup2@db.example:5432/x",
        "https://example.org",
        "\n\n",
        "\n[prod]\n",
    ),
    *(" ", " ", " ", "\n", '"'),
]


def random_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def brute_force_findings(text, max_distance):
    scope_breaks = [
        match.start(1) for match in re.finditer(SCOPE_BREAK_DETECTOR.pattern, text)
    ]
    parts = sorted(
        (
            match.start(1),
            index,
            match.end(1),
            sum(offset <= match.start(1) for offset in scope_breaks),
            detector,
        )
        for index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.accept, match[1])
    )
    findings = []
    for start, _, end, scope, detector in parts:
        linked = any(
            scope == other_scope
            and (detector.role == SECRET) != (other.role == SECRET)
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other_scope, other in parts
        )
        if linked or not detector.weak:
            findings.append(
                {
                    "start": start,
                    "end": end,
                    "kind": detector.kind,
                    "role": detector.role,
                    "linked": linked,
                }
            )
    return findings


def detect_credential_parts(spark, texts, **kwargs):
    results = dict(
        collect_rows(find_credentials(make_documents(spark, texts), **kwargs))
    )
    return [
        [(part["kind"], text[part["start"] : part["end"]]) for part in results[i]]
        for i, text in enumerate(texts)
    ]


def test_findings_match_brute_force(spark):
    texts = random_texts(300)
    expected = {
        doc_id: brute_force_findings(text, 40) for doc_id, text in enumerate(texts)
    }
    assert {part["kind"] for parts in expected.values() for part in parts} == {
        detector.kind for detector in DETECTORS
    }
    assert (
        dict(collect_rows(find_credentials(make_documents(spark, texts), reach=40)))
        == expected
    )


def test_strong_detector_counts_and_digests_match_reference(
    spark, tmp_path, written_plans
):
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]

    def expected_row(doc_id, text, *_):
        spans = sorted(
            (match.start(), index, kind, match.end())
            for index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(span[2] == kind for span in spans) for kind, *_ in rules]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    texts = [
        *random_texts(200),
        "secret=token = swallowed",
        "😀 " * 200_000 + "token=at-the-end",
    ]
    rows = [*edge_case_rows(), *((8, text, None, None) for text in texts)]
    result = queries.secret_spans(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        result.drop("spans", "n_linked"), [expected_row(*row) for row in rows]
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*written_plans, get_physical_plan(result)]),
    )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    cases = {
        '😀 Token = "madeup" x': [("assign", 'Token = "madeup')],
        "password = short": [],
        "secret==abcde": [("assign", "secret==abcde")],
        "secret==abcd": [],
    }
    assert detect_credential_parts(spark, list(cases)) == list(cases.values())


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        f"checksum {BLOB}": [],
        "user=alice host=db.example": [],
        f"{ACCESS_ID} {BLOB}": [("access", ACCESS_ID), ("blob", BLOB)],
        f"{ACCESS_ID}\n \n{BLOB}": [("access", ACCESS_ID)],
        "[a]\nuser=alice\n[b]\npwd=madeup1": [],
        f"user=alice{' ' * 196}pwd=madeup1": [
            ("login", "alice"),
            ("phrase", "madeup1"),
        ],
        f"user=alice{' ' * 197}pwd=madeup1": [],
        "db://bob:madeup2@db.example:1/": [
            ("url_user", "bob"),
            ("url_password", "madeup2"),
            ("url_host", "db.example:1"),
        ],
    }
    assert detect_credential_parts(spark, list(cases)) == list(cases.values())


def test_large_credential_dump_avoids_pairwise_comparison(spark):
    [parts] = detect_credential_parts(spark, ["user=alice pwd=madeup1\n" * 30_000])
    assert parts == [("login", "alice"), ("phrase", "madeup1")] * 30_000


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_credentials(odd_docs), [(row[0], []) for row in edge_case_rows()]
    )
    assert find_credentials(no_docs).isEmpty()
