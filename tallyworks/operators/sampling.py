"""Train/test splitting, sampling and class weighting for rows with a binary (0/1) label."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.hashing import row_hash, deterministic_uniform
from tallyworks.functions.text import quoted
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.skew import repeat_rows
from tallyworks.workspace import materialize

CLASSES = (0, 1)
TEST_SHARE = 0.2
SEED = 42

_HASH_BITS = 60
_BITS_PER_PASS = 12
_SPARE_DRAWS = 64


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(F.col(label_col).isin(*CLASSES))


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Count the rows of each class present in `df`."""
    return dict(filter_labelled(df, label_col).groupBy(label_col).count().collect())


def balanced_weight(label_col: str, counts: Mapping[int, int]) -> Column:
    """Return row weights that give every class the same total weight and sum to the overall row count."""
    total = sum(counts.values())
    return _lookup_by_class(
        label_col,
        {label: total / (len(counts) * count) for label, count in counts.items()},
    ).cast("double")


def _lookup_by_class(label_col: str, values: Mapping[int, object]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(label_col) == label, F.lit(values.get(label)))
            for label in CLASSES
        ]
    )


def allocate_equal_quotas(counts: Mapping[int, int], size: int) -> dict[int, int]:
    """Allocate `size` rows equally across classes, reassigning any minority class shortfall to the other class."""
    if size < len(counts):
        raise ValueError(
            f"A sample of {size} rows cannot hold all {len(counts)} classes"
        )
    quotas: dict[int, int] = {}
    for label in sorted(counts, key=lambda label: (counts[label], label)):
        quotas[label] = min(
            counts[label], (size - sum(quotas.values())) // (len(counts) - len(quotas))
        )
    return quotas


def downsample_to_quotas(
    row_counts: DataFrame,
    label_col: str,
    counts: Mapping[int, int],
    quotas: Mapping[int, int],
    seed: int = SEED,
) -> DataFrame:
    """Downsample the `copies` of distinct rows, reducing each class from its total in `counts` to exactly its quota.

    All copies in a class have the same inclusion probability, however small, and `stands_for` holds its inverse. Rows
    with no remaining copies are dropped. The sample depends on the seed and the data, not on the partitioning.

    Rows are first pre-sampled within their partitions to slightly over twice the quota in total; the probability of a
    shortfall is below 1e-27. Only those rows are shuffled, for systematic sampling in a pseudorandom order.
    """
    sampling_weight = _lookup_by_class(
        label_col, {label: counts[label] / quotas[label] for label in counts}
    ).cast("double")
    if all(quotas[label] == counts[label] for label in counts):
        return row_counts.withColumn("stands_for", sampling_weight)

    key_cols = row_counts.drop("copies").columns
    sampling_rates = {
        label: min(1.0, (2 * quotas[label] + _SPARE_DRAWS) / counts[label])
        for label in counts
    }
    expected = F.col("copies") * _lookup_by_class(label_col, sampling_rates)
    presampled_copies = F.floor(expected) + (
        deterministic_uniform(key_cols, seed) < expected % 1
    ).cast("int")
    pool = materialize(
        row_counts.withColumn("copies", presampled_copies).filter("copies > 0")
    )

    order_by = [row_hash(key_cols, seed + 1), *map(quoted, key_cols)]
    ranked = with_running_sums(
        pool,
        [label_col],
        order_by,
        {"_through": F.col("copies")},
        {"_pool": F.col("copies")},
    )

    def count_sampled(prefix_size: Column) -> Column:
        random_start = F.pmod(F.xxhash64(F.lit(seed), label_col), F.col("_pool"))
        return F.call_function(
            "div",
            prefix_size * _lookup_by_class(label_col, quotas) + random_start,
            F.col("_pool"),
        )

    sampled_copies = count_sampled(F.col("_through")) - count_sampled(
        F.col("_through") - F.col("copies")
    )
    downsampled = ranked.withColumns(
        {"copies": sampled_copies, "stands_for": sampling_weight}
    )
    return downsampled.filter("copies > 0").drop("_through", "_pool")


def balanced_sample(
    df: DataFrame, label_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` labelled rows (or all, if there are fewer), balancing classes as far as their sizes allow.

    Adds `stands_for`, the inverse inclusion probability, and `weight`, which also balances the classes and sums to
    the number of labelled rows. A duplicate row can be sampled as many times as it occurs.
    """
    labelled = filter_labelled(df, label_col).drop("stands_for", "weight")
    counts = class_counts(labelled, label_col)
    packed = labelled.select(
        F.struct("*").alias("row"), F.col(label_col).alias("label")
    )
    row_counts = packed.groupBy("row", "label").agg(F.count("*").alias("copies"))
    sample = repeat_rows(
        downsample_to_quotas(
            row_counts, "label", counts, allocate_equal_quotas(counts, size), seed
        ),
        at_most=size,
    )
    weight = F.col("stands_for") * balanced_weight("label", counts)
    return sample.select("row.*", "stands_for", weight.alias("weight"))


def allocate_test_quotas(
    counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate `ceil(test_fraction * n)` test rows proportionally across classes by the largest remainder method."""
    total = sum(counts.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * total)
    quotas = {label: test_size * count // total for label, count in counts.items()}
    by_remainder = sorted(
        counts,
        key=lambda label: (test_size * counts[label] % total, label),
        reverse=True,
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an `is_test` flag that is true for exactly each class's test quota, and null for unlabelled rows.

    Rows are hashed on the seed and `key_cols`, which must be unique, and the lowest hashes are held out, so the split
    is independent of partitioning. Instead of sorting, each class's hash threshold is refined from histograms by a
    factor of 4,096 per pass: two passes for millions of rows, four for trillions. The rows are never shuffled.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"The test share lies from 0 to 1, not {test_fraction}")
    key_hash = F.shiftrightunsigned(row_hash(key_cols, seed), 64 - _HASH_BITS)
    hashes = filter_labelled(df, label_col).select(label_col, key_hash.alias("draw"))

    thresholds = dict.fromkeys(CLASSES, 0)
    remaining_bits = _HASH_BITS
    histograms = _count_buckets(hashes, label_col, thresholds, remaining_bits)
    rows_needed = allocate_test_quotas(
        {label: sum(counts.values()) for label, counts in histograms.items()},
        test_fraction,
    )
    while True:
        remaining_bits -= _BITS_PER_PASS
        for label, counts in histograms.items():
            bucket, rows_needed[label] = _take_whole_buckets(counts, rows_needed[label])
            thresholds[label] = bucket << remaining_bits
        unresolved = {
            label: thresholds[label] for label in histograms if rows_needed[label]
        }
        if not unresolved:
            return df.withColumn(
                "is_test", key_hash < _lookup_by_class(label_col, thresholds)
            )
        if not remaining_bits:
            raise ValueError(
                f"The split needs unique rows, but {list(key_cols)} repeat"
            )
        histograms = _count_buckets(hashes, label_col, unresolved, remaining_bits)


def _count_buckets(
    hashes: DataFrame, label_col: str, starts: Mapping[int, int], bits: int
) -> dict[int, dict[int, int]]:
    """Build a 4,096-bucket histogram per class over the `2**bits` hash values beginning at its entry in `starts`."""
    in_range = (
        F.shiftright(F.col("draw") - _lookup_by_class(label_col, starts), bits) == 0
    )
    bucket_counts = (
        hashes.filter(in_range)
        .groupBy(label_col, F.shiftright("draw", bits - _BITS_PER_PASS))
        .count()
    )
    histograms: dict[int, dict[int, int]] = {}
    for label, bucket, count in bucket_counts.collect():
        histograms.setdefault(label, {})[bucket] = count
    return histograms


def _take_whole_buckets(counts: Mapping[int, int], rows_needed: int) -> tuple[int, int]:
    """Consume buckets in ascending order. Return the first that does not fit and the number of rows still needed."""
    for bucket, count in sorted(counts.items()):
        if count > rows_needed:
            return bucket, rows_needed
        rows_needed -= count
    return max(counts) + 1, rows_needed
