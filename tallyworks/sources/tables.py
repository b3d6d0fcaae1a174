"""Schemas and I/O helpers for the Parquet tables that the queries read."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

SCHEMAS = {
    "match_results": """
        match_id bigint, tournament_year int, kickoff_at timestamp_ntz, stage string, stadium string,
        home_team_name string, away_team_name string, home_team_goals int, away_team_goals int,
        win_conditions string, attendance int""",
    "teams": "team string, confederation string, appearances int, first_year int, last_year int",
    "team_aliases": "name string, team string",
    "squads": "team string, players_listed int, tournament_year int",
    "squad_pages": """
        page_id bigint, url string, tournament_year int, fetched_at timestamp_ntz, http_status int, html string""",
    "candidates": """
        candidate_id bigint, bracket_id bigint, team string, goal_diff int, win_rate double, appearances int,
        players_listed int, confederation string, panel_prob double, market_prob double, made_finals int""",
    "animals": """
        animalname string, hair int, feathers int, eggs int, milk int, airborne int, aquatic int, predator int,
        toothed int, backbone int, breathes int, venomous int, fins int, legs int, tail int, domestic int,
        catsize int, class_type bigint""",
    "animal_classes": """
        class_number bigint, number_of_animal_species_in_class int, class_type string, animal_names string""",
    "animal_metadata": "file_id bigint, json_text string",
    "mark_entries": """
        entry_id bigint, student_id bigint, subject string, marks_text string, entered_at timestamp_ntz,
        uploaded_at timestamp_ntz""",
    "line_points": "point_id bigint, series_id bigint, x double, y double",
    "robot_positions": "device_id bigint, seq bigint, logged_at timestamp_ntz, x double, y double, cleaning boolean",
    "floor_targets": "target_id bigint, device_id bigint, kind string, x int, y int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet, overwriting any previous output, and return a DataFrame that reads it back."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))
