"""Report on the runs of cleaning robots."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import cleaning_runs
from tallyworks.operators.cleaning_runs import BatteryConfig
from tallyworks.sources import files, tables


def report_cleaning_runs(
    spark: SparkSession,
    positions_path: str,
    targets_path: str,
    output_dir: str,
    battery: BatteryConfig = BatteryConfig(),
) -> JobResult:
    """Write each robot's cleaning, docking and stopped sessions to `spells`, and its latest state to `devices`."""
    files.require_disjoint_paths(spark, output_dir, positions_path, targets_path)
    readings_df = tables.read_parquet(spark, positions_path, "robot_positions")
    targets_df = tables.read_parquet(spark, targets_path, "floor_targets")
    sessions_df = tables.write_table(
        cleaning_runs.sessionize_readings(readings_df, targets_df, battery),
        f"{output_dir}/spells",
    )
    summary_df = tables.write_table(
        cleaning_runs.summarize_devices(sessions_df, battery), f"{output_dir}/devices"
    )
    device_count, low_battery_count = summary_df.agg(
        F.count("*"), F.count_if("is_low")
    ).first()
    return finish_job(
        "report_cleaning_runs",
        sessions_df,
        devices=device_count,
        low_batteries=low_battery_count,
    )
