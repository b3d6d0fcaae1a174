"""Tests for MinHash sketches and the weighting of synthetic near-duplicate families."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.families import FAMILY_WEIGHT, find_families, compute_sketches
from tests.llm.support import (
    tokenize_alphanumeric,
    generate_near_duplicates,
    make_edge_case_rows,
    generate_text,
    table,
)

EXAMPLES_SCHEMA = "text string, copies bigint"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["", "a", "B", "école", "猫", "-"]), max_size=14).map(
            " ".join
        )
    )
)
def test_sketch_is_elementwise_minimum_of_shingle_sketches(texts):
    for text, sketch in zip(
        texts, compute_sketches(pa.array(texts, pa.string())), strict=True
    ):
        words = tokenize_alphanumeric(text)
        shingles = [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        assert (
            sketch.tolist()
            == np.min(
                [compute_sketches(pa.array([s]))[0] for s in shingles], axis=0
            ).tolist()
        )


def test_family_weight_is_independent_of_size_and_other_texts_keep_unit_weight(spark):
    large = generate_near_duplicates(generate_text(1, 400), 600, 2)
    small = generate_near_duplicates(generate_text(2, 400), 20, 2)
    unrelated = [
        f"{generate_text(n, 400)} {generate_text(3, 10)}" for n in range(10, 60)
    ] + [text or "" for _, text in make_edge_case_rows()]
    examples = [(text, 1) for text in {*large[:300], *small, *unrelated[:50], None}]
    families = find_families(
        table(spark, EXAMPLES_SCHEMA, [*examples, ("A copied text", 50)])
    )

    for members in (large[:300], large[300:], small):
        assert families.text_weights(pa.array(members)).sum() == pytest.approx(
            FAMILY_WEIGHT, rel=0.1
        )
    assert set(families.text_weights(pa.array([*unrelated, "A copied text"]))) == {1}
    duplicate_weight, unique_weight = families.row_weights()[
        families.numbers(pa.array(["A copied text", unrelated[0]]))
    ]
    assert (50 * duplicate_weight, unique_weight) == pytest.approx(
        (FAMILY_WEIGHT, 1), rel=1e-4
    )


def test_empty_input_produces_no_families(spark):
    families = find_families(table(spark, EXAMPLES_SCHEMA, []))
    assert families.text_weights(pa.array(["", "some text"])).tolist() == [1, 1]
