"""Arithmetic and parsing helpers that behave the same with Spark's ANSI mode on or off."""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# These patterns are stricter than Spark's casts, which also accept "85d" and hexadecimal floats.
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
NON_FINITE_PATTERN = r"\A[+-]?(?i:nan|inf|infinity)\z"
NUMBER_PATTERN = f"{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}"


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) <= sys.float_info.max


def finite_or_null(number: Column) -> Column:
    """Cast the number to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return F.when(is_finite(value), value)


def is_probability(number: Column) -> Column:
    """Return whether the number is in [0, 1]. NaN returns false because Spark orders it above every number."""
    return number.between(0.0, 1.0)


def probability_or_null(number: Column) -> Column:
    """Return the number if it is in [0, 1], otherwise null."""
    return F.when(is_probability(number), number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_integer(text: Column, integer_type: DataType | str) -> Column:
    """Parse text such as "1998" or "1998.0", truncating any fraction. Return null if non-numeric or out of range."""
    digits = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
        text
    )
    return F.coalesce(
        digits.try_cast(integer_type),
        text.try_cast("decimal(38,18)").try_cast(integer_type),
    )


def compare_exactly(text: Column, bound: Decimal) -> Column:
    """Return -1, 0 or 1 if `text` is numerically less than, equal to or greater than `bound`.

    `text` must match `DECIMAL_PATTERN` and can be any length. `bound` must be within the range of a double.

    Rounding to double never reverses the order of two values. If they round to the same double, they are close enough
    for their significant digits to break the tie. That comparison is inverted when they straddle a power of ten.
    """
    as_double = text.try_cast("double")
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    bound_digits = "".join(map(str, bound.as_tuple().digits)).strip("0")
    digit_comparison = (
        F.when(digits == bound_digits, 0).when(digits > bound_digits, 1).otherwise(-1)
    )
    straddles_power_of_ten = F.concat(
        F.left(digits, F.lit(1)), F.lit(bound_digits[:1])
    ).isin("19", "91")
    tiebreaker = F.when(
        straddles_power_of_ten != text.startswith("-"), -digit_comparison
    ).otherwise(digit_comparison)
    return (
        F.when(as_double < float(bound), -1)
        .when(as_double > float(bound), 1)
        .otherwise(tiebreaker)
    )


def format_fixed_point(number: Column | str, decimal_places: int) -> Column:
    """Format the number with a fixed number of decimal places, using half-even rounding."""
    return F.format_string(
        f"%.{decimal_places}f", F.bround(number, decimal_places).cast("double")
    )
