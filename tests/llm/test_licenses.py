"""Test license scanning against a brute-force phrase search and on handwritten notices."""

import math
import random
from collections import Counter

import pytest

from tallyworks.llm import licenses
from tallyworks.llm.license_templates import CORE_PHRASES
from tests.llm.support import tokenize_alphanumeric, documents, make_edge_case_rows

GPL = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version"


def test_finds_all_core_phrase_occurrences(spark):
    rng = random.Random(3)
    parts = ["Under the", "MIT", "license", "under the mit license"]
    parts += ["Apache License,", "Version 2.0", "cc", "BY-NC", "é"]
    rows = [
        (i, " ".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(300)
    ] + make_edge_case_rows()
    rows += [(950, "under the"), (951, "mit license"), (952, "cc by nc " * 5000)]
    phrases = [tokenize_alphanumeric(phrase.text) for phrase in CORE_PHRASES]

    def find_matches(words):
        return tuple(
            (i, n)
            for i in range(len(words))
            for n, p in enumerate(phrases)
            if words[i : i + len(p)] == p
        )

    actual = licenses.scan_licenses(
        documents(spark, rows, clashing="n_words matches word")
    ).collect()
    core_matches = [
        tuple((m.start, m.template) for m in row.matches if m.template < len(phrases))
        for row in actual
    ]
    expected = Counter(
        (
            doc_id,
            len(tokenize_alphanumeric(text)),
            find_matches(tokenize_alphanumeric(text)),
        )
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, matches)
            for row, matches in zip(actual, core_matches)
        )
        == expected
    )


def test_fuzzy_matching_allows_rewording_but_requires_key_phrases(spark):
    texts = [
        f"Shared {GPL} 3 of the License.",
        f"# {GPL} 2 of the License".replace(
            "as published by", "\n# first issued in print by"
        ),
        f"{GPL} 9 of the License",
        "The GNU General Public License is long. I prefer version 3.",
        "Free public license terms: general foundation software, published under either version 3 of GNU.",
    ]
    actual = (
        licenses.scan_licenses(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.matches] for row in actual] == [
        ["gpl-3"],
        ["gpl-2"],
        [],
        [],
        [],
    ]
    assert (
        actual[0].matches[0].start,
        actual[0].matches[0].end,
        actual[0].matches[0].score,
    ) == (1, 23, 1.0)
    assert 0.7 <= actual[1].matches[0].score < 1


def test_idf_counts_documents_not_occurrences(spark):
    idf = licenses.compute_idf(
        documents(spark, enumerate(["mit mit MIT", "mit license", None]))
    )
    assert [idf[word] for word in (b"mit", b"license", b"gnu")] == pytest.approx(
        [1 + math.log(4 / smoothed_doc_freq) for smoothed_doc_freq in (3, 2, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
