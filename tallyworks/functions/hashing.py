"""Row-level hash functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import quoted


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the columns.

    Unlike plain `xxhash64`, which skips nulls, this distinguishes (1, null) from (null, 1).
    """
    quoted_names = [quoted(name) for name in columns]
    return F.xxhash64(F.lit(seed), *quoted_names, *map(F.isnull, quoted_names))


def deterministic_uniform(columns: Sequence[str], seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) per row. All 53 bits of precision come from the row hash."""
    return F.shiftrightunsigned(row_hash(columns, seed), 64 - 53) / float(2**53)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 16-byte row fingerprint. The probability of any collision among a trillion rows is about 1e-15."""
    return F.unhex(
        F.concat(*[F.lpad(F.hex(row_hash(columns, seed)), 16, "0") for seed in (1, 2)])
    )
