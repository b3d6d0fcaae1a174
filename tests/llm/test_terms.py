"""Test term extraction against a pure-Python reference, and term selection on synthetic examples."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyworks.llm import term_choice, terms
from tests.llm.support import tokenize_alphanumeric, table

TEXT_FRAGMENTS = [
    "",
    "a",
    "Abcd",
    "abcde",
    "ÉCOLE",
    "école",
    "abcdefghijk",
    "猫",
    "-+",
    "x " * 126,
    "y " * 127,
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(" ".join), min_size=1)


def reference_terms(text):
    words = [word.lower() for word in tokenize_alphanumeric(text)]
    counts = Counter(words) + Counter(
        word[:n] + "-" for word in words for n in range(3, min(9, len(word)))
    )
    return [
        *counts,
        *[
            term + "+"
            for term, count in counts.items()
            if count > 1 and 128 * count >= len(words)
        ],
    ]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([None, [], ["abc-+", "école", "unheld", "x", "x+"]]))
@example(["abcd abcde " + "x " * 254, "abcd abcde " + "x " * 255], None)
def test_extracted_terms_match_reference(texts, vocabulary):
    names, row_indices, term_indices = terms.extract_terms(pa.array(texts), vocabulary)
    expected = [
        (row, term) for row, text in enumerate(texts) for term in reference_terms(text)
    ]
    assert row_indices.tolist() == sorted(row_indices)
    assert sorted(
        zip(row_indices.tolist(), names.take(term_indices).to_pylist())
    ) == sorted(
        pair for pair in expected if vocabulary is None or pair[1] in vocabulary
    )


@settings(deadline=None)
@given(TEXTS, st.integers(-(2**63), 2**63 - 1))
def test_bitmap_filter_keeps_exactly_the_keys_with_set_bits(texts, bitmap):
    names, keys, row_indices, term_indices = terms.extract_hashed_terms(
        pa.array(texts), np.array([bitmap])
    )
    key_by_term = dict(zip(names.to_pylist(), keys.tolist()))
    expected = [
        (row, term) for row, text in enumerate(texts) for term in reference_terms(text)
    ]
    assert len(set(key_by_term.values())) == len(names)
    assert sorted(
        zip(row_indices.tolist(), names.take(term_indices).to_pylist())
    ) == sorted(pair for pair in expected if bitmap >> key_by_term[pair[1]] % 64 & 1)


def test_selects_small_group_terms_and_skips_equally_rare_redundant_term(
    spark, tmp_path
):
    term_stats = {
        "common": (0.1, 52.0),
        "bystander": (0.01, 5.0),
        "rare": (0.01, 5.0),
        "rarer": (0.005, 6.0),
    }
    term_stats |= {"weaker twin": (0.02, 3.0)}
    term_lists = (
        [["common"]] * 36
        + [["common", "bystander"]] * 4
        + [["rare", "weaker twin"]] * 4
        + [["rarer"]] * 3
        + [[]]
    )
    examples_df = table(
        spark, "example bigint, copies bigint", [(i, 1) for i in range(len(term_lists))]
    )
    term_rows = [
        (i, key, *term_stats[key]) for i, keys in enumerate(term_lists) for key in keys
    ]
    example_terms_df = table(
        spark, "example bigint, key string, share double, evidence double", term_rows
    )
    selected_df = term_choice.select_significant_keys(
        examples_df, example_terms_df, 5000, str(tmp_path)
    )
    assert sorted(row.key for row in selected_df.collect()) == [
        "common",
        "rare",
        "rarer",
    ]
