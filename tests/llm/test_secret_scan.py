"""Test secret scanning against reference regexes and on random keys. All credentials are fake."""

import random
import re
import string
from collections import Counter

import pytest

from tallyworks.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tests.llm.support import documents, make_edge_case_rows

CODE_TEMPLATE = "def connect(settings):\n    client = Client(settings.host)\n    {}\n    return client.open(timeout=30)\n"


def random_key(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_spans(text):
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_regex, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_formats_match_reference_regexes():
    rng = random.Random(14)
    scanner = SecretScanner()
    kind_counts = Counter()
    parts = ["Token", "to\u212aen", "apikey=", "secret", "=", ":", " ", '"']
    parts += ["AKIA", "X7Q2Z9", "0123456789abcdef", "a", "😀"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        expected = reference_spans(text)
        assert [
            span[:3] for span in scanner.find(text) if span.kind in PATTERN_KINDS
        ] == expected
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in PATTERN_KINDS) > 10


@pytest.mark.parametrize(
    "line",
    ["Authorization: Bearer {}", 'signing_key = "{}"', "db://app:{}@example.org"],
)
def test_novel_secrets_require_high_entropy_and_sensitive_context(line):
    scanner = SecretScanner()
    for seed in range(100):
        key = random_key(seed, 20 + seed)
        text = CODE_TEMPLATE.format(line.format(key)) * 2
        assert [
            (span.kind, text[span.start : span.end]) for span in scanner.find(text)
        ] == [("novel", key)] * 2
        assert scanner.find(CODE_TEMPLATE.format(f'etag = "{key}"')) == []
    non_secrets = ["get_password_from_environment", "YOUR_API_KEY_HERE", "x" * 40]
    non_secrets += ["KeyboardInterruptHandler", "/etc/ssl/private/a"]
    assert [
        value
        for value in non_secrets
        if scanner.find(CODE_TEMPLATE.format(line.format(value)))
    ] == []


def test_scans_and_masks_full_documents(spark):
    long_text = make_edge_case_rows()[4][1]
    pem_body = f"{random_key(1, 64)}\n{random_key(2, 30)}=="
    cases = {
        f"{long_text} token: abcdefgh": f"{long_text} [ASSIGN]",
        f"use ghp_{random_key(3, 36)} now": "use [NOVEL] now",
        f"BEGIN PRIVATE KEY-----\n{pem_body}\n-----END": "BEGIN PRIVATE KEY-----\n[NOVEL]\n-----END",
        "password=" + "ab" * 16: "[ASSIGN]",
        "f" * 200_000: "[HEX]",
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    docs_df = documents(spark, rows, clashing="spans kind")
    assert [len(row.spans) for row in find_secrets(docs_df).collect()] == [
        1,
        1,
        1,
        2,
        1,
        *[0] * len(make_edge_case_rows()),
    ]
    assert [row[:2] for row in mask_secrets(docs_df).collect()] == [
        (i, cases.get(text, text)) for i, text in rows
    ]
    assert find_secrets(documents(spark, [])).collect() == []
