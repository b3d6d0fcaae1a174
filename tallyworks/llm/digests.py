"""Compute SHA-256 digests of texts that may span multiple rows."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.workspace import materialize_parquet


def digest_parts(parts: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Aggregate to one row per key, hashing each string column to a hex digest and summing the other columns.

    Values are hashed in `order_col` order, and that column is dropped. A row with a null `order_col` must be the only
    row for its key, and is hashed without a shuffle. SHA-256 is sequential, so the parts of any other key are streamed
    through a single task, which never holds them all in memory. Values must not be null.
    """
    string_cols = [
        name
        for name, dtype in parts.drop(key_col, order_col).dtypes
        if dtype == "string"
    ]
    sum_cols = parts.drop(key_col, order_col, *string_cols).columns
    is_unsplit = F.isnull(order_col)
    hash_exprs = {
        name: F.when(is_unsplit, F.sha2(name, 256)).otherwise(F.col(name))
        for name in string_cols
    }
    materialized_df = materialize_parquet(parts.withColumns(hash_exprs), "digests")
    unsplit_df = materialized_df.where(is_unsplit).drop(order_col)
    schema = to_arrow_schema(unsplit_df.schema)

    def digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for key, group in groupby(rows, lambda row: row[key_col]):
            hashers, totals = {name: sha256() for name in string_cols}, Counter()
            for row in group:
                totals.update({name: row[name] for name in sum_cols})
                for name, hasher in hashers.items():
                    hasher.update(row[name].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **totals, **digests}], schema
            )

    split_df = (
        materialized_df.where(~is_unsplit)
        .repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
    )
    return unsplit_df.unionByName(split_df.mapInArrow(digest_groups, unsplit_df.schema))
