"""Sessionize the position logs of cleaning robots into cleaning, docked and stopped sessions.

Each device's log is split into chunks of bounded size, so even a heavily skewed device is spread across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite
from tallyworks.operators import proximity
from tallyworks.operators.levels import with_clamped_running_sum
from tallyworks.operators.ordering import with_row_numbers, with_running_sums
from tallyworks.operators.skew import get_rows_per_task
from tallyworks.workspace import materialize

CLEANING = "Cleaning"
DOCKED = "Docked"
STOPPED = "Stopped"

# Battery levels are stored as integer hundredths of a percent to keep sums exact.
_UNITS_PER_PERCENT = 100
_FULL_CHARGE = 100 * _UNITS_PER_PERCENT
# Detecting a session start needs the previous reading's status, which in turn depends on the reading before it.
_CONTEXT_READINGS = 2


@dataclass(frozen=True)
class BatteryConfig:
    """Charge per docked reading, drain per active reading and low-battery threshold, in percent to two decimals."""

    charge: float = 0.1
    drain: float = 0.05
    low: float = 30.0


def sessionize_readings(
    readings: DataFrame, targets: DataFrame, battery: BatteryConfig = BatteryConfig()
) -> DataFrame:
    """Group consecutive readings with the same `status` into sessions, numbered per device by `spell_no` from 1.

    Readings are deduplicated and ordered by `seq`. A device has moved if its current and previous coordinates are
    finite and differ. The status is "Cleaning" if the `cleaning` flag is set, else "Docked" if the device has not moved
    and is within range of a dock, else "Stopped". The battery starts full, charges while docked, drains while cleaning
    or moving, and is clamped to [0, 100]. The `battery` column is the level at the end of the session, and
    `dust_collected` counts the dust targets first reached during it.
    """
    segments = materialize(
        _build_session_segments(_annotate_readings(readings, targets), battery)
    )
    numbered_segments = with_running_sums(
        segments, ["device_id"], ["first_seq"], {"spell_no": F.col("opens_spell")}
    )
    sessions = numbered_segments.groupBy("device_id", "spell_no", "status").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        *[F.sum(name).alias(name) for name in ("readings", "change", "dust_collected")],
    )
    session_levels = with_clamped_running_sum(
        materialize(sessions),
        ["device_id"],
        "spell_no",
        F.col("change"),
        _FULL_CHARGE,
        (0, _FULL_CHARGE),
    )
    return session_levels.withColumn(
        "battery", F.col("level") / _UNITS_PER_PERCENT
    ).select(
        "device_id",
        "spell_no",
        "status",
        "first_seq",
        "last_seq",
        "readings",
        "battery",
        "dust_collected",
    )


def summarize_devices(
    sessions: DataFrame, battery: BatteryConfig = BatteryConfig()
) -> DataFrame:
    """Return each device's latest `status` and `battery`, an `is_low` battery flag, and total `dust_collected`."""
    latest_exprs = [
        F.max_by(name, "spell_no").alias(name) for name in ("status", "battery")
    ]
    devices = sessions.groupBy("device_id").agg(
        *latest_exprs, F.sum("dust_collected").alias("dust_collected")
    )
    return devices.withColumn("is_low", F.col("battery") <= battery.low)


def _annotate_readings(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Deduplicate readings and add `near_dock` and `dust`, the number of targets first reached at that reading.

    Both coordinates are null unless both are finite. One aggregation removes duplicates and merges the annotations.
    """
    has_valid_position = is_finite("x") & is_finite("y")
    is_cleaning = F.coalesce("cleaning", F.lit(False))
    coordinates = [
        F.when(has_valid_position, F.col(axis)).alias(axis) for axis in ("x", "y")
    ]
    docks = (
        proximity.filter_targets_by_kind(targets, "dock")
        .select(*proximity.LOCATION_KEYS)
        .distinct()
    )
    near_dock = proximity.within_radius(
        readings.filter(~is_cleaning), docks, proximity.DOCK_RADIUS
    )
    collected_dust = proximity.find_collected_locations(
        readings, proximity.build_dust_map(targets)
    )
    combined = (
        readings.select(
            "device_id",
            "seq",
            *coordinates,
            is_cleaning.alias("cleaning"),
            F.lit(0).alias("dust"),
        )
        .unionByName(
            near_dock.selectExpr("device_id", "seq", "true AS near_dock"),
            allowMissingColumns=True,
        )
        .unionByName(
            collected_dust.selectExpr(
                "device_id", "first_seq AS seq", "targets AS dust"
            ),
            allowMissingColumns=True,
        )
    )
    max_exprs = [
        F.max(name).alias(name) for name in ("x", "y", "cleaning", "near_dock")
    ]
    return materialize(
        combined.groupBy("device_id", "seq").agg(
            *max_exprs, F.sum("dust").alias("dust")
        )
    )


def _build_session_segments(readings: DataFrame, battery: BatteryConfig) -> DataFrame:
    """Build per-chunk session segments with their battery `change`. `opens_spell` is 1 at a session start, else 0."""
    chunk_size = max(get_rows_per_task(readings.sparkSession), _CONTEXT_READINGS)
    primary_chunk, overlap_chunk = (
        F.expr(f"(position - 1 + {offset}) div {chunk_size}")
        for offset in (0, _CONTEXT_READINGS)
    )
    chunk_window = Window.partitionBy("device_id", "stretch").orderBy("seq")
    has_changed = {
        name: F.col(name) != F.lag(name).over(chunk_window)
        for name in ("x", "y", "status")
    }
    has_moved = F.col("moved")
    is_cleaning = F.col("cleaning")
    charge = round(battery.charge * _UNITS_PER_PERCENT)
    drain = round(battery.drain * _UNITS_PER_PERCENT)
    battery_delta = (
        F.when(F.col("status") == DOCKED, charge)
        .when(is_cleaning | has_moved, -drain)
        .otherwise(0)
    )
    return (
        with_row_numbers(readings, ["device_id"], ["seq"], "position")
        .withColumn("stretch", F.explode(F.sequence(primary_chunk, overlap_chunk)))
        .repartition("device_id", "stretch")
        .withColumn(
            "moved", F.coalesce(has_changed["x"] | has_changed["y"], F.lit(False))
        )
        .withColumn(
            "status",
            F.when(is_cleaning, CLEANING)
            .when(~has_moved & F.col("near_dock"), DOCKED)
            .otherwise(STOPPED),
        )
        .withColumn(
            "opens_spell", F.coalesce(has_changed["status"], F.lit(True)).cast("int")
        )
        .withColumn("piece", F.sum("opens_spell").over(chunk_window))
        .filter(F.col("stretch") == primary_chunk)
        .groupBy("device_id", "stretch", "piece", "status")
        .agg(
            F.max("opens_spell").alias("opens_spell"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("readings"),
            F.sum(battery_delta).alias("change"),
            F.sum("dust").alias("dust_collected"),
        )
    )
