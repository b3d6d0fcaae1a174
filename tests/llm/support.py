"""Synthetic documents and helpers for testing the text operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    """Create a DataFrame, adding a string column for each name in `clashing` to test column name collisions."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
    return df.withColumns({name: F.lit("extra") for name in clashing.split()})


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, "doc_id bigint, text string", rows, clashing)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        "w" + "".join("bcdfghjklm"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def generate_near_duplicates(text: str, count: int, n_changed_words: int) -> list[str]:
    """Generate copies of `text`, replacing words at random positions with tokens unique to each copy."""
    words = text.split()
    changes = [
        set(random.Random(copy_id).sample(range(len(words)), n_changed_words))
        for copy_id in range(count)
    ]
    return [
        " ".join(
            f"{copy_id}x{position}" if position in positions else word
            for position, word in enumerate(words)
        )
        for copy_id, positions in enumerate(changes)
    ]


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII, very long and duplicate texts, plus one with a null ID."""
    duplicate_row = (905, "Said twice, said twice")
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "ÉCOLE école İstanbul ΟΔΟΣ.Α 猫 😀\u00a0x\x00y \u212a"),
        (904, generate_text(904, long_text_words)),
        duplicate_row,
        duplicate_row,
        (None, "No id at all"),
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER_CASE)


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Split text into ASCII-lowercased tokens of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_min_bins(
    items: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count for a small bin-packing problem, using exhaustive search."""
    if not items:
        return len(loads)
    choices = [
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(items[1:], capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )
