"""Tests range validation against exact Python Decimal comparisons. The malformed numbers are synthetic."""

import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.cli import main
from tallyworks.jobs.validation import validate_table
from tallyworks.operators.validation import PROBLEM_TYPES, Rule, validate_numbers
from tallyworks.sources.tables import load
from tests.support import final_plan

RULES = [
    Rule("marks", 0, 100, required=True),
    Rule("a.`share", Decimal("0.1"), Decimal("0.99999999999999999999999")),
    Rule("frost", Decimal("-273.15"), -10),
    Rule("debt", highest=0),
    Rule("any"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    ".",
    "72,5",
    "85d",
    "1_0",
    "0x40",
    "٣",
    "nan",
    "-INF",
    "1e999",
    "1e-999",
    "-1e-999",
]
EDGE_CASE_TEXTS += [
    "-0",
    "0e99999",
    " 77　",
    "+64",
    ".5",
    "85.",
    "1.23456789e-15",
    "9" * 5000,
    "0." + "0" * 5000 + "1",
]


def generate_boundary_texts(bound):
    """Yield numeric strings at, just below and just above `bound`, in fixed-point and scientific notation."""
    scaled_bound = int(Decimal(bound) * 10**23) * 10**17
    for value in (scaled_bound + offset for offset in (-(10**25), -1, 0, 1, 10**25)):
        sign = "-" * (value < 0)
        digits = f"{abs(value):045}"
        yield from (
            f"{value}e-40",
            f"{sign}{digits[:-40]}.{digits[-40:]}00",
            f"{sign}.{digits}E+5",
        )


def reference_validate(text, rule):
    """Return the expected (status, parsed value) for `text` under `rule`. The status is None for valid input."""
    text = (text or "").strip()
    if not text:
        return "missing" if rule.required else None, None
    if not re.fullmatch(
        r"(?ai)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", text
    ):
        return "not_a_number", None
    value_and_bounds = [
        value
        for value in (rule.lowest, Decimal(text), rule.highest)
        if value is not None
    ]
    return (
        (None, float(text))
        if math.isfinite(float(text)) and value_and_bounds == sorted(value_and_bounds)
        else ("out_of_range", None)
    )


def test_validates_strings_at_full_precision(spark):
    rng = random.Random(1)
    bounds = [
        bound
        for rule in RULES
        for bound in (rule.lowest, rule.highest)
        if bound is not None
    ]
    texts = EDGE_CASE_TEXTS + [
        text for bound in [*bounds, 1] for text in generate_boundary_texts(bound)
    ]
    texts += [
        "".join(rng.choices("0019.-+e ", k=rng.randrange(7))) for _ in range(2000)
    ]
    input_df = spark.createDataFrame(zip(texts), "text string").withColumns(
        {rule.column: F.col("text") for rule in RULES}
    )
    validated_df = validate_numbers(input_df, RULES)
    rows = validated_df.collect()
    assert [row.text for row in rows] == texts and "Exchange" not in final_plan(
        validated_df
    )
    for row in rows:
        expected = {rule.column: reference_validate(row.text, rule) for rule in RULES}
        assert row.numbers.asDict() == {
            column: value for column, (_, value) in expected.items()
        }, row.text
        assert row.problems == [
            (column, status, row.text)
            for column, (status, _) in expected.items()
            if status
        ]


@pytest.mark.parametrize(
    ("rule", "valid", "invalid"),
    [
        ("x=..9007199254740992", "9007199254740992L", "9007199254740993L"),
        ("x=0..1", "1.000000000000000000000000BD", "1.000000000000000000000001BD"),
        ("x=..0.1", "0.1F", "0.10000001F"),
        ("x=0.3..", "0.3D", "0.29999999999999993D"),
        ("x=0..", "-0.0D", "double('inf')"),
        ("x=..", "1e308D", "double('nan')"),
        ("x!=..", "1", "null"),
        ("x=..", "null", "date '2025-01-01'"),
    ],
)
def test_validates_typed_columns_at_native_precision(spark, rule, valid, invalid):
    validated_df = validate_numbers(
        spark.sql(f"SELECT explode(array({valid}, {invalid})) AS x"), [Rule.parse(rule)]
    )
    assert [len(row.problems) for row in validated_df.collect()] == [0, 1]


@pytest.mark.parametrize(
    "text",
    [
        "marks",
        "marks=0-100",
        "=0..1",
        "marks=2..1",
        "marks=0..1e999",
        "marks=1e-320..1",
    ],
)
def test_rejects_invalid_rule(text):
    with pytest.raises(ValueError):
        Rule.parse(text)


def test_rejects_unknown_and_conflicting_columns(spark):
    with pytest.raises(ValueError, match="one rule each"):
        validate_numbers(spark.range(1), [Rule("marks")])
    with pytest.raises(ValueError, match="overwritten"):
        validate_numbers(spark.range(1).toDF("Numbers"), [Rule("Numbers")])


@pytest.mark.parametrize("size", [0, 30])
def test_validate_table_writes_each_row_once_with_stable_report_schema(
    spark, tmp_path, size
):
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    rules = ["id=0..26", "marks!=0..100"]
    spark.range(size).selectExpr(
        "id", "array('1e-30', 'absent', null)[int(id % 3)] AS marks"
    ).write.parquet(input_path)
    main(["validate-table", input_path, output_path, "--rules", "id=..0"])
    result = validate_table(spark, input_path, output_path, rules)
    zero_counts = dict.fromkeys(PROBLEM_TYPES, 0)
    assert result.report == {
        "accepted": 3 * size // 10,
        "rejected": 7 * size // 10,
        "problems": {
            "id": zero_counts | {"out_of_range": size // 10},
            "marks": zero_counts | {"missing": size // 3, "not_a_number": size // 3},
        },
    }
    accepted_df = result.table.filter("outcome = 'accepted'").select(
        "id", "numbers.marks"
    )
    assert sorted(accepted_df.collect()) == [
        (key, 1e-30) for key in range(0, min(size, 27), 3)
    ]
