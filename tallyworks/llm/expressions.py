"""Built-in column expressions and DataFrame helpers shared by the text operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import broadcast_if_small
from tallyworks.workspace import materialize_parquet


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def one_based_range(last: Column) -> Column:
    """Return the array [1, 2, ..., `last`], or an empty array if `last` is less than 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_non_empty(text: Column, separator: str) -> Column:
    """Split `text` on the `separator` regex and drop empty strings. Null input returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator expression so that downstream filters and projections cannot re-evaluate it.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, fields)


def anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Drop rows whose `keys` match the same-named fixed-width columns in `excluded_df`, using null-safe equality."""
    excluded_keys = materialize_parquet(
        excluded_df.select(F.struct(*keys).alias("_unwanted_key")).distinct(),
        "unwanted",
    )
    join_key = F.struct(*[value.alias(name) for name, value in keys.items()])
    return df.join(
        broadcast_if_small(excluded_keys, excluded_keys.count()),
        join_key == excluded_keys["_unwanted_key"],
        "left_anti",
    )
