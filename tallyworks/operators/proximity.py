"""Distance-based spatial joins between the logged positions of cleaning robots and the targets on their floors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.skew import join_lookup, force_sort_merge_join
from tallyworks.workspace import materialize

# A device collects dust, or can dock, when its distance to the target is strictly less than the radius.
DUST_RADIUS = 40.0
DOCK_RADIUS = 60.0

LOCATION_KEYS = ["device_id", "target_x", "target_y"]


def filter_targets_by_kind(targets: DataFrame, kind: str) -> DataFrame:
    """Return the `target_id` and `LOCATION_KEYS` of targets of the given kind."""
    return targets.filter(F.col("kind") == kind).select(
        "target_id",
        "device_id",
        F.col("x").alias("target_x"),
        F.col("y").alias("target_y"),
    )


def _grid_index(coordinate: Column, radius: float) -> Column:
    return F.floor(coordinate / (2 * radius))


def _distance() -> Column:
    dx = F.col("x") - F.col("target_x")
    dy = F.col("y") - F.col("target_y")
    return F.sqrt(dx * dx + dy * dy)


def within_radius(positions: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Join positions (`x`, `y`) to targets (`target_x`, `target_y`) of the same device where `distance` < radius.

    Uses a grid with cells twice as wide as the radius. A target's bounding box overlaps four cells and a position lies
    in one, so an equi-join on device and cell finds each pair exactly once and spreads a skewed device across tasks.
    """
    if radius <= 0:
        raise ValueError(f"The radius must be positive, not {radius}")
    for axis in ("x", "y"):
        coord = F.col(f"target_{axis}").cast("double")
        overlapping_cells = F.sequence(
            _grid_index(coord - radius, radius), _grid_index(coord + radius, radius)
        )
        targets = targets.filter(is_finite(coord)).withColumn(
            f"_square_{axis}", F.explode(overlapping_cells)
        )
        positions = positions.filter(is_finite(axis)).withColumn(
            f"_square_{axis}", _grid_index(F.col(axis), radius)
        )
    return (
        positions.join(
            force_sort_merge_join(targets), ["device_id", "_square_x", "_square_y"]
        )
        .withColumn("distance", _distance())
        .filter(F.col("distance") < radius)
        .drop("_square_x", "_square_y")
    )


def _filter_cleaning_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("cleaning").select("device_id", "seq", "x", "y")


def find_dust_hits(
    readings: DataFrame, targets: DataFrame, radius: float = DUST_RADIUS
) -> DataFrame:
    """Join each distinct cleaning reading to every dust target within `radius`."""
    pairs = within_radius(
        _filter_cleaning_readings(readings).distinct(),
        filter_targets_by_kind(targets, "dust"),
        radius,
    )
    return pairs.select("device_id", "seq", "target_id", "distance")


class DustMap(NamedTuple):
    """Dust locations with their `targets` counts, the collection radius, and whether any grid cell is dense."""

    spots: DataFrame
    radius: float
    is_crowded: bool


def build_dust_map(
    targets: DataFrame, radius: float = DUST_RADIUS, crowded_above: int = 64
) -> DustMap:
    """Count dust targets per location, and check whether any grid cell has more than `crowded_above` locations."""
    locations = (
        filter_targets_by_kind(targets, "dust")
        .groupBy(*LOCATION_KEYS)
        .agg(F.count("*").alias("targets"))
    )
    cells = locations.groupBy(
        "device_id",
        _grid_index(F.col("target_x"), radius),
        _grid_index(F.col("target_y"), radius),
    )
    return DustMap(
        locations,
        radius,
        not cells.count().filter(F.col("count") > crowded_above).isEmpty(),
    )


def find_collected_locations(readings: DataFrame, dust_map: DustMap) -> DataFrame:
    """Return the dust locations hit while cleaning, each with its `targets` count and earliest hit as `first_seq`."""
    find_hits = _find_first_hit_candidates if dust_map.is_crowded else within_radius
    hits = find_hits(
        _filter_cleaning_readings(readings), dust_map.spots, dust_map.radius
    )
    return hits.groupBy(*LOCATION_KEYS, "targets").agg(F.min("seq").alias("first_seq"))


def _find_first_hit_candidates(
    positions: DataFrame, spots: DataFrame, radius: float
) -> DataFrame:
    """Return a subset of hits guaranteed to include each location's first, without joining all nearby pairs.

    Locations are first joined to only the earliest reading in each small tile. The first of these within the radius is
    an upper bound: any earlier hit must lie in one of the few tiles entered before it, so later tiles are pruned.
    """
    tile_width = radius / 2
    tile_keys = ["device_id", "_tile_x", "_tile_y"]
    tiled = positions.withColumns(
        {f"_tile_{axis}": F.rint(F.col(axis) / tile_width) for axis in ("x", "y")}
    )
    first_readings = tiled.groupBy(*tile_keys).agg(
        *[F.min_by(name, "seq").alias(name) for name in ("seq", "x", "y")]
    )
    seq_upper_bound = F.min(F.when(F.col("distance") < radius, F.col("seq"))).over(
        Window.partitionBy(*LOCATION_KEYS)
    )
    candidate_tiles = (
        within_radius(first_readings, spots, radius + 1.5 * tile_width)
        .withColumn(
            "_too_late", F.coalesce(F.col("seq") > seq_upper_bound, F.lit(False))
        )
        .filter(~F.col("_too_late"))
        .select(*spots.columns, *tile_keys[1:])
    )
    return tiled.join(force_sort_merge_join(candidate_tiles), tile_keys).filter(
        _distance() < radius
    )


def find_first_hits(
    readings: DataFrame, targets: DataFrame, radius: float = DUST_RADIUS
) -> DataFrame:
    """Return each collected dust target with its first hit and the device's running `dust_collected` total."""
    locations = materialize(
        find_collected_locations(readings, build_dust_map(targets, radius))
    )
    cumulative = with_running_sums(
        locations, ["device_id"], ["first_seq"], {"dust_collected": F.col("targets")}
    )
    collected = join_lookup(
        filter_targets_by_kind(targets, "dust"),
        force_sort_merge_join(cumulative),
        LOCATION_KEYS,
        "inner",
    )
    return collected.select("target_id", "device_id", "first_seq", "dust_collected")


def dust_totals(spots: DataFrame) -> DataFrame:
    """Aggregate `find_collected_locations` output into each device's dust total and `seq` of its last collection."""
    return spots.groupBy("device_id").agg(
        F.sum("targets").alias("dust_collected"),
        F.max("first_seq").alias("last_collected_seq"),
    )


def summarize_dock_proximity(
    readings: DataFrame, targets: DataFrame, radius: float = DOCK_RADIUS
) -> DataFrame:
    """Count distinct readings per device, with the count, first `seq` and minimum distance of those in dock range."""
    docks = filter_targets_by_kind(targets, "dock").select(*LOCATION_KEYS).distinct()
    in_range_stats = (
        within_radius(readings, docks, radius)
        .groupBy("device_id")
        .agg(
            F.countDistinct("seq").alias("readings_in_reach"),
            F.min("seq").alias("first_seq"),
            F.min("distance").alias("closest"),
        )
    )
    reading_counts = readings.groupBy("device_id").agg(
        F.countDistinct("seq").alias("readings")
    )
    return reading_counts.join(in_range_stats, "device_id", "left").fillna(
        {"readings_in_reach": 0}
    )
