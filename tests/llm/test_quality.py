"""Test quality metrics against a pure-Python reference, and each rule on a text that violates it."""

import random
from collections import Counter

from tallyworks.llm import quality
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        i + j
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = random.Random(10)
    parts = [
        "a ",
        "a ",
        "b ",
        "B ",
        "😀",
        "#",
        "<&> ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\u00a0",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(300)]
    rows += [*make_edge_case_rows(), (950, "again " * 50_000)]
    result_df = quality.evaluate_quality(
        documents(spark, rows, clashing="n_words kept words lines")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        Counter(map(tuple, result_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )


def test_each_rule_flags_its_violation(spark):
    lines = [f"The {generate_text(i, 9)}" for i in range(10)]
    valid_text = "\n".join(lines)
    cases = {
        valid_text: [],
        "\n".join(lines[:5]): [],
        f"of {generate_text(50, 49)} {valid_text} of {generate_text(50, 49)}": [],
        f"of {generate_text(50, 50)} {valid_text} of {generate_text(50, 50)}": [
            "repetitive"
        ],
        "\n".join(lines[:5]).rpartition(" ")[0]: ["too_short"],
        None: ["too_short"],
        valid_text.replace("w", "wooooooooo"): ["odd_word_length"],
        valid_text.replace(" w", " #w"): ["many_symbols"],
        valid_text.upper(): ["shouting"],
        valid_text.replace("w", "2024"): ["mostly_numbers"],
        generate_text(1, 100): ["few_stop_words"],
        valid_text + "\nHome" * 13: ["duplicate_lines"],
        valid_text.replace("The", "- The"): ["mostly_bullets"],
        valid_text.replace("\n", "...\n"): ["many_teasers"],
        valid_text.replace(" w", "\nw"): ["choppy_lines"],
    }
    actual = quality.evaluate_quality(documents(spark, enumerate(cases))).collect()
    assert {row.text: row.failed_rules for row in actual} == cases
    assert all(row.kept == (not row.failed_rules) for row in actual)


def test_custom_rules_and_empty_input(spark):
    rules = [quality.Rule("long", "n_words", highest=2)]
    result_df = quality.evaluate_quality(
        documents(spark, enumerate(["a b", "a b c"])), rules
    )
    assert [row.kept for row in result_df.collect()] == [True, False]
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
