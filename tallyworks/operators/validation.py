"""Validate numeric or string columns against inclusive ranges, without a shuffle.

Strings are compared by their exact decimal value rather than the nearest double, so "100.000000000000000000001" is
above 100 and "-1e-999" is below 0. Parsed doubles are added alongside the original values, which are left unchanged.
"""

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tallyworks.functions.numbers import (
    DECIMAL_PATTERN,
    NON_FINITE_PATTERN,
    compare_exactly,
    is_finite,
)
from tallyworks.functions.text import quoted, strip

PROBLEM_TYPES = ("missing", "not_a_number", "out_of_range")

_BOUND_PATTERN = r"([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)?"
_RULE_PATTERN = re.compile(
    rf"(.+?)(!?)={_BOUND_PATTERN}\.\.{_BOUND_PATTERN}", re.ASCII | re.DOTALL
)


@dataclass(frozen=True)
class Rule:
    """Restrict `column` to finite numbers from `lowest` to `highest`. Nulls and blanks pass unless `required`."""

    column: str
    lowest: Decimal | int | None = None
    highest: Decimal | int | None = None
    required: bool = False

    def __post_init__(self) -> None:
        bounds = [bound for bound in (self.lowest, self.highest) if bound is not None]
        if any(
            bound and not sys.float_info.min <= abs(float(bound)) <= sys.float_info.max
            for bound in bounds
        ):
            raise ValueError(
                f"The bounds of '{self.column}' must lie within the range of a double"
            )
        if bounds != sorted(bounds):
            raise ValueError(f"The range of '{self.column}' ends before it begins")

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Parse a rule like "marks=0..100". Either bound may be omitted, and "marks!=0.." also requires a value."""
        if not (match := _RULE_PATTERN.fullmatch(text)):
            raise ValueError(f"A rule looks like column=0..100, not like {text!r}")
        column, required, *bounds = match.groups()
        return cls(
            column,
            *[bound and Decimal(bound) for bound in bounds],
            required=bool(required),
        )


def validate_numbers(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `numbers` struct with each checked value as a double (null if invalid), and a `problems` array.

    Each problem is a struct of `column_name`, `status` (one of `PROBLEM_TYPES`) and the `cell` as a string, listed in
    rule order. Strings are stripped of whitespace first. NaN, infinities and numbers that overflow a double are always
    out of range. Invalid values never raise an error, and all rows are kept, including duplicates.
    """
    names = [rule.column for rule in rules]
    if not names or len(set(names)) < len(names) or not set(names) <= set(df.columns):
        raise ValueError(
            f"Give one rule each for some of the columns {df.columns}, not for {names}"
        )
    if conflicts := [
        name for name in df.columns if name.lower() in ("numbers", "problems")
    ]:
        raise ValueError(f"The columns {conflicts} would be overwritten; rename them")

    columns = [df[quoted(name)] for name in names]
    statuses = [
        _validation_status(column, df.schema[rule.column].dataType, rule)
        for column, rule in zip(columns, rules)
    ]
    status_df = df.withColumn("problems", F.array(statuses))
    numbers = []
    problems = []
    for position, (name, column) in enumerate(zip(names, columns)):
        status = F.col("problems")[position]
        numbers.append(
            F.when(
                status.isNull(), _nearest_double(column, df.schema[name].dataType)
            ).alias(name)
        )
        problem_fields = (
            F.lit(name).alias("column_name"),
            status.alias("status"),
            column.cast("string").alias("cell"),
        )
        problems.append(
            F.when(status.isNotNull(), F.array(F.struct(*problem_fields))).otherwise(
                F.array()
            )
        )
    return status_df.select(
        *map(quoted, df.columns),
        F.struct(*numbers).alias("numbers"),
        F.concat(*problems).alias("problems"),
    )


def _nearest_double(column: Column, data_type: DataType) -> Column:
    return (
        column
        if isinstance(data_type, DoubleType)
        else strip(column.cast("string")).try_cast("double")
    )


def _validation_status(column: Column, data_type: DataType, rule: Rule) -> Column:
    """Return the problem type, or null if valid. Floating-point columns are range-checked in their own precision."""
    is_floating = isinstance(data_type, (DoubleType, FloatType))
    text = strip(column.cast("string"))

    def compare_to_bound(bound: Decimal | int) -> Column:
        exact_bound = Decimal(str(bound))
        return (
            F.signum(column - F.lit(str(exact_bound)).cast(data_type))
            if is_floating
            else compare_exactly(text, exact_bound)
        )

    is_out_of_range = ~is_finite(_nearest_double(column, data_type))
    for bound, violation_sign in ((rule.lowest, -1), (rule.highest, 1)):
        if bound is not None:
            is_out_of_range |= compare_to_bound(bound) == violation_sign

    missing_status = "missing" if rule.required else None
    status = F.when(column.isNull(), missing_status)
    if not is_floating:
        parse_error_status = F.when(
            text.rlike(NON_FINITE_PATTERN), "out_of_range"
        ).otherwise("not_a_number")
        status = status.when(text == "", missing_status).when(
            ~text.rlike(DECIMAL_PATTERN), parse_error_status
        )
    return status.when(is_out_of_range, "out_of_range")
