"""Test secret detection against Python regexes, plus credential linking and redaction. All credentials are fake."""

import re

import pytest

from matchflow.llm.queries import secret_spans
from matchflow.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sha256,
    write_corpus,
)
from tests.support import collect_by_key

CORE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUpKey0" * 4


def find_expected_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(CORE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.usefixtures("spread_out")
def test_core_spans_match_python_regex(spark, tmp_path):
    generator = TextGenerator(1)
    fragments = ["token", "API_KEY", "Secret", "=", " = ", ': "', " ", "\n\n", "😀é"]
    fragments += ["AKIA", "ABCDEFG", "deadbeef", "0123", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmn",
        "ſecret=abcdefghijklmn",
        f"é {'0a' * 8} user=me " * 3_000,
    ]
    texts += ["token=" * 100_000, "secret" + " " * 500_000, "Aa" * 300_000]
    texts += ["".join(generator.choices(fragments, k=150)) for _ in range(80)]
    result = collect_by_key(
        secret_spans(spark, write_corpus(tmp_path, texts)), "doc_id"
    )
    assert len(result) == len(texts)
    for doc_id, row in result.items():
        spans = find_expected_spans(texts[doc_id])
        assert row["base_sha256"] == sha256(",".join(spans))
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(("assign:", "access:", "hex:"))
        ] == spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, *_ in CORE_RULES
        )


def test_weak_matches_require_a_nearby_linked_match_in_the_same_scope(spark):
    cases = {
        "password: hunter2": [],
        f"{FAKE_SECRET_KEY} and pwd=hunter2": [],
        "user=alice at https://db.example.test": [],
        "user=alice\npassword: hunter2": ["account", "weak_password"],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": ["access", "bare_key"],
        "host: db.example.test:5432, pwd=hunter2": ["host", "weak_password"],
        "user=alice\n\npassword: hunter2": [],
        "[one]\nuser=alice\n[two]\npassword: hunter2": [],
        f"user=alice{' ' * 300}pwd=hunter2": ["account", "weak_password"],
        f"user=alice{' ' * 301}pwd=hunter2": [],
        f"{FAKE_ACCESS_KEY_ID}\n---\n{FAKE_SECRET_KEY}": ["access"],
        "postgres://bob:hunter2@db.example.test/x": ["url", "url_password"],
        f"ghp_{'x' * 36}": ["vendor_token"],
        "-----BEGIN PRIVATE KEY-----\nmadeup\n-----END PRIVATE KEY-----": [
            "private_key"
        ],
    }
    findings_by_text = collect_by_key(
        scan_secrets(create_documents_df(spark, cases)), "text", "findings"
    )
    assert {
        text: [finding["kind"] for finding in findings]
        for text, findings in findings_by_text.items()
    } == cases
    assert findings_by_text["user=alice\npassword: hunter2"][1] == dict(
        start=11,
        value_start=21,
        end=28,
        kind="weak_password",
        role="secret",
        linked_to=["identifier"],
    )


def test_long_and_unusual_secrets_are_fully_redacted(spark):
    body = (
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00AA\n\n" + "made-up " * 20_000
    )
    cases = {
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY * 125} end": "[REDACTED] [REDACTED] end",
        f"user=bob pwd={'Made-Up!' * 700} end": "user=[REDACTED] pwd=[REDACTED] end",
        "user=bob pwd=madeupmadeupmadeup end": "user=[REDACTED] pwd=[REDACTED] end",
        "password=MadeUpMadeUp!tailtail, end": "password=[REDACTED], end",
        f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----.": "[REDACTED].",
    }
    redacted = collect_by_key(
        redact_secrets(create_documents_df(spark, cases)), "doc_id", "text"
    )
    assert redacted == dict(enumerate(cases.values()))


def test_redaction_masks_values_once_and_preserves_other_text(spark):
    cases = {
        None: None,
        "Nothing to hide: 😀.": "Nothing to hide: 😀.",
        f'é😀 token = "{"0a" * 20}" ü {FAKE_ACCESS_KEY_ID}': 'é😀 token = "[REDACTED]" ü [REDACTED]',
        f"{'f' * 16}{FAKE_ACCESS_KEY_ID}!": "[REDACTED]!",
        f"secret=x{'0' * 16}x{'1' * 16}x end": "secret=[REDACTED] end",
        "user=alice pwd=pässwört, then\n\npwd=alone": "user=[REDACTED] pwd=[REDACTED], then\n\npwd=alone",
    }
    redacted = collect_by_key(
        redact_secrets(create_documents_df(spark, cases)), "doc_id", "text"
    )
    assert redacted == dict(enumerate(cases.values()))
