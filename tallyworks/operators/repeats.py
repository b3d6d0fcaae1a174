"""Deduplicate a wide table, shuffling full rows only for candidate duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.hashing import row_hash
from tallyworks.workspace import materialize

# The bitmap of duplicate hashes holds at most 2**18 64-bit words, regardless of table size.
_WORD_INDEX_BITS = 18


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the same rows as `df.distinct()`. `df` is scanned three times, so it should be a stored table.

    Only row hashes are shuffled at first, and duplicate hashes are flagged in a bitmap. Unflagged rows are unique and
    skip the shuffle. Flagged rows are compared on all columns, so a hash collision costs time but never drops a row.
    """
    word_index = F.shiftrightunsigned("hash", 64 - _WORD_INDEX_BITS)
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    hashed = df.select(
        F.struct("*").alias("row"), row_hash(df.columns, seed=0).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("marks")
        )
    )
    joined = hashed.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    is_candidate = F.coalesce("marks", F.lit(0)).bitwiseAND(bit_mask) != 0
    return (
        joined.filter(~is_candidate)
        .select("row.*")
        .union(joined.filter(is_candidate).select("row.*").distinct())
    )
