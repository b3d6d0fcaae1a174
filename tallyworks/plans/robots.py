"""Queries over cleaning robot position logs and floor maps."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.robots import report_cleaning_runs
from tallyworks.operators import proximity
from tallyworks.sources.tables import load, table_path
from tallyworks.streaming.dust import maintain_dust_totals, get_dust_totals_table
from tallyworks.streaming.runner import run_available_now, replay
from tallyworks.workspace import new_run_folder


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaning position to all dust spots within the device's cleaning radius."""
    return proximity.find_dust_hits(
        load(spark, data_dir, "robot_positions"), load(spark, data_dir, "floor_targets")
    )


def first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each dust spot was collected and the device's running total at that point."""
    return proximity.find_first_hits(
        load(spark, data_dir, "robot_positions"), load(spark, data_dir, "floor_targets")
    )


def dock_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each device was within range of one of its docks, and when it first came into range."""
    return proximity.summarize_dock_proximity(
        load(spark, data_dir, "robot_positions"), load(spark, data_dir, "floor_targets")
    )


def cleaning_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return dust collected and remaining battery per cleaning, docked or stopped session."""
    input_paths = [
        table_path(data_dir, table_name)
        for table_name in ("robot_positions", "floor_targets")
    ]
    return report_cleaning_runs(
        spark, *input_paths, new_run_folder(spark, "cleaning-runs")
    ).table


def stream_dust_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all positions as a stream and return the collected dust count per device from the sink."""
    run_dir = new_run_folder(spark, "dust-stream")
    with replay(spark, data_dir, "robot_positions") as positions_stream:
        run_available_now(
            maintain_dust_totals(
                positions_stream, load(spark, data_dir, "floor_targets"), run_dir
            )
        )
    return get_dust_totals_table(spark, run_dir).rows()
