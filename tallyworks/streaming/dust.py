"""Streaming job over robot positions that handles late and duplicate readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import proximity
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS, StoredTable
from tallyworks.streaming.runner import foreach_batch
from tallyworks.workspace import materialize


def _get_spots_table(spark: SparkSession, folder: str, buckets: int) -> StoredTable:
    schema = "device_id bigint, target_x double, target_y double, targets bigint, first_seq bigint"
    return StoredTable(
        spark, f"{folder}/spots", schema, proximity.LOCATION_KEYS, buckets
    )


def get_dust_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the per-device totals table written by `maintain_dust_totals`."""
    schema = "device_id bigint, dust_collected bigint, last_collected_seq bigint"
    return StoredTable(spark, f"{folder}/totals", schema, ["device_id"])


def maintain_dust_totals(
    readings: DataFrame,
    targets: DataFrame,
    folder: str,
    radius: float = proximity.DUST_RADIUS,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataStreamWriter:
    """Upsert the earliest reading within `radius` of each dust location and recompute totals for affected devices."""
    dust_map = proximity.build_dust_map(targets, radius)
    dust_map = dust_map._replace(spots=materialize(dust_map.spots))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spots_table = _get_spots_table(batch_df.sparkSession, folder, buckets)
        spots_table.merge(
            batch_id,
            proximity.find_collected_locations(batch_df, dust_map),
            "first_seq",
            lowest_wins=True,
        )
        get_dust_totals_table(batch_df.sparkSession, folder).follow(
            batch_id, spots_table, proximity.dust_totals
        )

    return foreach_batch(readings, folder, upsert_batch)
