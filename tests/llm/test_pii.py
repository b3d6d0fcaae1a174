"""Test PII detection against reference regexes and handwritten cases. All names and numbers are fictitious."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm import pii, weak_supervision
from tallyworks.llm.pii_candidates import CERTAIN_KINDS, candidates
from tests.llm.support import documents, make_edge_case_rows

MASKING_CASES = {
    "Write to ann.lee@example.org, 😀 or 10.0.0.255.": "Write to [EMAIL], 😀 or [IP].",
    "Paid with 4111 1111 1111 1111 from +1 (202) 555-0143.": "Paid with [CARD] from [PHONE].",
    "Not 4111 1111 1111 1112, 1.2.3.256 or +1 2345.": None,
    "Call me on (202) 555-0143.": "Call me on [LOCAL_PHONE].",
    "Order 202 555 0143 has shipped.": None,
    "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
    "Part 000-00-0000": None,
    "Amex card 3782 822463 10005": "Amex card [SHORT_CARD]",
    "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [IBAN]",
    "Code GB83 WEST 1234 5698 7654 32": None,
    "Born 1984-03-09, published 2020-01-05?": "Born [BIRTH_DATE], published 2020-01-05?",
    "She lives at 12 Sample Hill Road.": "She lives at [ADDRESS].",
    "jane.doe [at] example [dot] org": "[SPELLED_EMAIL]",
    "Then Mary Smith met Dr. Quillon Varnesh in New York.": "Then [NAME] met Dr. [NAME] in New York.",
    "Dear Valued Customer, see the General Public License.": None,
    "root@10.1.2.3": "[EMAIL]",
}


def reference_spans(text):
    def get_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                int(c)
                for i, n in enumerate(reversed(digits))
                for c in str(n * (1 + i % 2))
            )
            % 10
            == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(get_digits(s)) <= 19 and passes_luhn(get_digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(get_digits(s)) <= 15),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in formats.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def test_high_confidence_spans_match_reference_regexes():
    rng = random.Random(12)
    parts = [
        "a",
        "@",
        "@b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "é",
        "1",
        "1.",
        "0255.",
        "256",
        "4111",
        "1111 ",
        "+49 ",
    ]
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(
            rng.choices(parts, [rng.random() ** 3 for _ in parts], k=rng.randrange(30))
        )
        expected = reference_spans(text)
        assert [
            span[:3] for span in candidates(text) if span.kind in CERTAIN_KINDS
        ] == expected
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in CERTAIN_KINDS) > 10


@pytest.mark.parametrize("run", ["7", "a", "1.", "+1 ", "a@", "Aa ", "x (at) "])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert all(span.end <= 100_000 * len(run) for span in candidates(run * 100_000))


def test_masks_pii_and_preserves_other_text(spark):
    rows = [
        *enumerate(MASKING_CASES),
        *make_edge_case_rows(),
        (950, make_edge_case_rows()[4][1] + " z@example.org"),
    ]
    docs_df = documents(spark, rows, clashing="spans pattern count")
    expected = {**MASKING_CASES, rows[-1][1]: make_edge_case_rows()[4][1] + " [EMAIL]"}
    classifier = pii.train_span_classifier(docs_df)
    masked_df = pii.mask_personal_data(docs_df, classifier)
    assert masked_df.columns == docs_df.columns
    assert Counter(row[:2] for row in masked_df.collect()) == Counter(
        (i, expected.get(text) or text) for i, text in rows
    )
    actual = pii.find_personal_data(docs_df, classifier).collect()
    assert [span[:3] for span in actual[0].spans] == [("email", 9, 28), ("ip", 35, 45)]
    assert [bool(row.spans) for row in actual] == [
        bool(expected.get(text)) for _, text in rows
    ]


def test_estimates_labeling_function_accuracy_without_labels():
    rng = np.random.default_rng(13)
    labels = np.where(rng.random(30_000) < 0.25, 1, -1)
    accuracy = np.array([0.95, 0.85, 0.7, 0.55, 0.55])
    votes = (
        labels[:, None]
        * np.where(rng.random((30_000, 5)) < accuracy, 1, -1)
        * (rng.random((30_000, 5)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, soft_labels = weak_supervision.estimate_reliabilities(
        patterns, counts, 0.25
    )
    assert reliabilities == pytest.approx(accuracy, abs=0.02)

    design_matrix = np.column_stack([patterns, np.ones(len(patterns))])
    *weights, intercept = weak_supervision.fit_soft_labels(
        design_matrix, counts, soft_labels, np.zeros(6)
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (labels > 0))
    assert (
        np.mean((votes @ weights + intercept > 0) == (labels > 0))
        > majority_vote_accuracy + 0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_masks_all_adjacent_pii_numbers(spark):
    values = [
        "+1 (202) 555-0143",
        "+44 20 7946 0958",
        "192.0.2.17",
        "4111 1111 1111 1111",
        "5500005555555559",
    ]
    texts = [f"see {first} {second} here" for first in values for second in values]
    non_pii_texts = [
        "years 1990 1991 1992 1999 2001",
        "gains +1.25 2.50 3.75 4.00 5.25 6.50",
        "lot 4111111111111112 7",
    ]
    rows = enumerate([*texts, f"{values[0]} 9807915762804490", *non_pii_texts])
    masked_texts = [
        row.text
        for row in sorted(pii.mask_personal_data(documents(spark, rows)).collect())
    ]
    assert [
        text for text in masked_texts[: len(texts)] if re.search("[0-9]", text)
    ] == []
    assert masked_texts[len(texts) :] == [
        "[ADJOINING_PHONE] 9807915762804490",
        *non_pii_texts,
    ]
