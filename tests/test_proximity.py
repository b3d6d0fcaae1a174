"""Tests for distance joins, checked against a brute-force comparison of all pairs."""

import math
import random

import pytest

from tallyworks.operators import proximity
from tallyworks.sources.tables import load
from tests.support import assert_same_rows

READINGS_SCHEMA = "device_id bigint, seq bigint, x double, y double, cleaning boolean"
TARGETS_SCHEMA = "target_id bigint, device_id bigint, kind string, x int, y int"


def test_radius_is_exclusive_and_each_target_is_counted_once(spark):
    readings_df = spark.createDataFrame(
        [(1, seq, 0.0, 0.0, seq > 1) for seq in (1, 2, 3)], READINGS_SCHEMA
    )
    targets_df = spark.createDataFrame(
        [(10, 1, "dust", 24, 32), (11, 1, "dust", -39, 0)], TARGETS_SCHEMA
    )
    assert proximity.find_first_hits(readings_df, targets_df).collect() == [
        (11, 1, 2, 1)
    ]


@pytest.mark.parametrize("radius", [7.5, 40.0])
def test_tiled_search_matches_brute_force_on_dense_targets(spark, radius):
    rng = random.Random(5)
    path = [(rng.uniform(-100, 100), rng.uniform(-60, 60)) for _ in range(800)]
    dust = list({(rng.randint(-150, 150), rng.randint(-110, 110)) for _ in range(3000)})
    readings_df = spark.createDataFrame(
        [(1, seq, *pos, True) for seq, pos in enumerate(path)], READINGS_SCHEMA
    )
    targets_df = spark.createDataFrame(
        [(i, 1, "dust", *loc) for i, loc in enumerate(dust)], TARGETS_SCHEMA
    )

    dust_map = proximity.build_dust_map(targets_df, radius, crowded_above=8)
    assert dust_map.is_crowded
    first_hits = {
        loc: next(
            (seq for seq, pos in enumerate(path) if math.dist(pos, loc) < radius), None
        )
        for loc in dust
    }
    expected = [(1, *loc, 1, seq) for loc, seq in first_hits.items() if seq is not None]
    assert_same_rows(
        proximity.find_collected_locations(readings_df, dust_map).collect(), expected
    )


def test_tiled_and_default_searches_match_on_edge_cases(spark, awkward_dir):
    readings_df = load(spark, awkward_dir, "robot_positions")
    dust_map = proximity.build_dust_map(load(spark, awkward_dir, "floor_targets"))
    assert not dust_map.is_crowded
    tiled_df = proximity.find_collected_locations(
        readings_df, dust_map._replace(is_crowded=True)
    )
    assert_same_rows(
        tiled_df.collect(),
        proximity.find_collected_locations(readings_df, dust_map).collect(),
    )
