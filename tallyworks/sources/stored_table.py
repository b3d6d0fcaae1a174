"""A Parquet table partitioned by `load` and `bucket`, updated by incremental loads with exactly-once semantics.

A load writes only changed rows and becomes visible once its commit marker exists. Loads are idempotent: an interrupted
load can be retried, and rerunning a committed load is a no-op. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.skew import join_lookup, force_sort_merge_join
from tallyworks.sources import files
from tallyworks.sources.generated import create_empty_table
from tallyworks.workspace import materialize

DEFAULT_NUM_BUCKETS = 16


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`. Rows are upserted on non-null `keys`; without keys, the table is append-only.

    The schema's first column, which must be a key if there are any, is hashed into `buckets`, and a load reads only
    the affected buckets. The bucket count is fixed by the first load.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    buckets: int = DEFAULT_NUM_BUCKETS

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, if any."""
        return max(self._markers(), default=None)

    def rows(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, which holds one or more leading key columns."""
        versions = self.versions(beside=matching)
        if matching is not None:
            versions = join_lookup(
                versions, force_sort_merge_join(matching), matching.columns, "left_semi"
            )
        return self._newest(versions).drop("first_load", "load")

    def versions(self, beside: DataFrame | None = None) -> DataFrame:
        """Return current and superseded rows with their `load`, optionally pruned to the buckets `beside` hashes to."""
        schema = f"{self.schema}, load bigint, bucket int"
        markers = self._markers()
        if not markers:
            return create_empty_table(self.spark, schema).drop("bucket")
        df = (
            self.spark.read.schema(schema)
            .parquet(files.escape_glob(self.path))
            .filter(F.col("load").isin(*markers))
        )
        if beside is not None:
            df = df.filter(
                F.col("bucket").isin(
                    beside.agg(F.collect_set(self._bucket(markers))).first()[0]
                )
            )
        return df.drop("bucket")

    def rows_after(self, load_id: int | None) -> DataFrame:
        """Return row versions written after `load_id` (all if `None`), for incrementally updating a derived table."""
        return (
            self.versions()
            if load_id is None
            else self.versions().filter(F.col("load") > load_id)
        )

    def rows_with_change(self, update_label: str = "updated") -> DataFrame:
        """Return the current rows with their change type in the latest load: "inserted", `update_label` or "kept"."""
        last_load_id = F.lit(self.last_load())
        change_type = F.when(F.col("first_load") == last_load_id, "inserted").when(
            F.col("load") == last_load_id, update_label
        )
        return (
            self._newest(self.versions())
            .withColumn("change", change_type.otherwise("kept"))
            .drop("first_load", "load")
        )

    def put(self, load_id: int, rows: DataFrame) -> None:
        """Write `rows`, at most one per key, unless `load_id` is committed. IDs must be non-negative and increasing."""
        if load_id in (markers := self._markers()):
            return
        if load_id < max(markers, default=0):
            raise ValueError(f"{self.path}: load {load_id} comes out of order")
        rows = rows.select(
            [
                F.col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(self.schema)
            ]
        )
        writer = (
            rows.withColumn("bucket", self._bucket(markers))
            .hint("rebalance", "bucket")
            .write
        )
        writer.save(
            f"{self.path}/load={load_id}",
            "parquet",
            "overwrite",
            "bucket",
            partitionOverwriteMode="static",
        )
        files.touch(
            self.spark,
            f"{self.path}/_loaded/{load_id}-{max(markers.values(), default=self.buckets)}",
        )

    def merge(
        self, load_id: int, rows: DataFrame, *rank_cols: str, lowest_wins: bool = False
    ) -> None:
        """Upsert `rows` that have a new key or higher `rank_cols` than the stored row (lower if `lowest_wins`)."""
        rows = rows if self.last_load() is None else materialize(rows)
        # The current row outranks all its earlier versions, so there is no need to deduplicate them first.
        stored_df = force_sort_merge_join(self.versions(beside=rows)).alias("stored")
        new_rank, stored_rank = (
            F.struct(*[f"{side}.{name}" for name in rank_cols])
            for side in ("new", "stored")
        )
        keep_stored = (
            stored_rank <= new_rank if lowest_wins else stored_rank >= new_rank
        )
        key_conditions = [
            F.col(f"new.{key}") == F.col(f"stored.{key}") for key in self.keys
        ]
        self.put(
            load_id,
            rows.alias("new").join(
                stored_df, [*key_conditions, keep_stored], "left_anti"
            ),
        )

    def follow(
        self,
        load_id: int,
        source: "StoredTable",
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally refresh this table to `aggregate(source.rows())`, recomputing only keys changed in `source`.

        Both tables must use the same load IDs, and this table's keys must be a prefix of the source's keys.
        """
        last_load_id = self.last_load()
        changed_keys = (
            None
            if last_load_id is None
            else source.rows_after(last_load_id).select(*self.keys).distinct()
        )
        self.put(load_id, aggregate(source.rows(matching=changed_keys)))

    def copy_to(self, path: str, buckets: int = DEFAULT_NUM_BUCKETS) -> "StoredTable":
        """Compact the current rows into a new table, as one load with the latest ID. The copy accepts later loads."""
        target = replace(self, path=path, buckets=buckets)
        if (last_load_id := self.last_load()) is not None:
            target.put(last_load_id, self.rows())
        return target

    def _markers(self) -> dict[int, int]:
        """Map each committed load ID to the bucket count it was written with."""
        marker_paths = files.glob(
            self.spark, f"{files.escape_glob(self.path)}/_loaded/[0-9]*"
        )
        return dict(
            map(int, marker.rpartition("/")[2].split("-")) for marker in marker_paths
        )

    def _bucket(self, markers: dict[int, int]) -> Column:
        bucket_field = StructType.fromDDL(self.schema)[0]
        buckets = max(markers.values(), default=self.buckets)
        return F.pmod(
            F.xxhash64(F.col(bucket_field.name).cast(bucket_field.dataType)),
            F.lit(buckets),
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        if not self.keys or len(self._markers()) < 2:
            return versions.withColumn("first_load", F.col("load"))
        key_window = Window.partitionBy(*self.keys)
        load_bounds = {
            "first_load": F.min("load").over(key_window),
            "_newest": F.max("load").over(key_window),
        }
        return (
            versions.withColumns(load_bounds).filter("load = _newest").drop("_newest")
        )
