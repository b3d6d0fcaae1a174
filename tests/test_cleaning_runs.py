"""Robot state intervals (spells) and battery levels, checked against a worked example and a Python reference."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyworks.cli import main
from tallyworks.operators.levels import with_clamped_running_sum
from tests.support import write_rows


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_clamped_running_sum_matches_python_reference(spark, block_rows):
    rng = random.Random(block_rows)
    groups = {
        size: [rng.randint(-9, 9) for _ in range(size)]
        for size in (1, 5, 6, 25, 26, 300)
    }
    rows = [
        (key, seq, change)
        for key, changes in groups.items()
        for seq, change in enumerate(changes, 1)
    ]
    expected_sums = {
        key: list(
            accumulate(
                changes, lambda acc, change: min(max(acc + change, -5), 40), initial=7
            )
        )
        for key, changes in groups.items()
    }
    df = spark.createDataFrame(rows, "key int, at int, change int")
    result_df = with_clamped_running_sum(
        df, ["key"], "at", F.col("change"), 7, (-5, 40), block_rows
    )
    assert sorted(result_df.collect()) == [
        (key, seq, change, expected_sums[key][seq]) for key, seq, change in rows
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_reports_run_that_drains_and_recharges_battery(spark, tmp_path):
    docked = [(0, 0, False)] * 2
    cleaning = [(300, 0, True)] * 9
    returning = [(100, 0, None), (10, 0, False)]
    log = [
        *docked,
        *cleaning,
        *returning,
        *[(10, 0, False)] * 3,
        (float("nan"), 0, False),
    ]
    readings = [
        (1, 10 * seq, None, *reading) for seq, reading in enumerate(log)
    ] * 2 + [(2, 0, None, 0, 0, False)]
    targets = [
        (1, 1, "dock", 0, 0),
        (2, 1, "dust", 310, 0),
        (3, 1, "dust", 310, 0),
        (4, 1, "dust", 0, 0),
    ]
    inputs = [
        write_rows(tmp_path / "positions.parquet", "robot_positions", readings),
        write_rows(tmp_path / "targets.parquet", "floor_targets", targets),
    ]
    main(
        [
            "report-cleaning-runs",
            *inputs,
            str(tmp_path / "out"),
            "--charge",
            "10",
            "--drain",
            "12.5",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out/spells").collect()) == [
        (1, 1, "Docked", 0, 10, 2, 100.0, 0),
        (1, 2, "Cleaning", 20, 100, 9, 0.0, 2),
        (1, 3, "Stopped", 110, 120, 2, 0.0, 0),
        (1, 4, "Docked", 130, 150, 3, 30.0, 0),
        (1, 5, "Stopped", 160, 160, 1, 30.0, 0),
        (2, 1, "Stopped", 0, 0, 1, 100.0, 0),
    ]
    devices_df = spark.read.parquet(f"{tmp_path}/out/devices")
    assert sorted(devices_df.collect()) == [
        (1, "Stopped", 30.0, 2, True),
        (2, "Stopped", 100.0, 0, False),
    ]
