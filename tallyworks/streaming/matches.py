"""Streaming jobs over match reports, where duplicates may arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.numbers import ratio_or_zero
from tallyworks.operators import matches
from tallyworks.operators.team_features import select_registry_features
from tallyworks.sources.stored_table import StoredTable
from tallyworks.streaming.runner import (
    append_files,
    deduplicate_stream,
    upsert_aggregates,
)


def ingest_reports(reports: DataFrame, folder: str) -> DataStreamWriter:
    """Append each distinct report once, under `outcome=clean` or, if it lacks a team, `outcome=missing_team`."""
    deduplicated_df = deduplicate_stream(matches.standardize_reports(reports))
    return append_files(
        matches.with_cleaning_outcome(deduplicated_df), folder, "matches"
    ).partitionBy("outcome")


def read_matches(
    spark: SparkSession, folder: str, outcome: str = matches.CLEAN
) -> DataFrame:
    """Read the reports with the given `outcome` from micro-batches committed by `ingest_reports`."""
    stored_df = spark.read.schema(f"{matches.MATCH_SCHEMA}, outcome string").parquet(
        f"{folder}/matches"
    )
    return stored_df.filter(stored_df["outcome"] == outcome).drop("outcome")


def get_team_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the team totals table written by `maintain_team_totals`."""
    return StoredTable(
        spark,
        f"{folder}/totals",
        f"{matches.TOTALS_SCHEMA}, confederation string",
        ["year", "team"],
    )


def maintain_team_totals(
    reports: DataFrame, teams: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain goals, wins and win rate per team and year, enriched with the team's confederation."""
    totals = matches.team_totals(
        deduplicate_stream(matches.filter_valid_reports(reports))
    )
    # Every micro-batch shuffles both sides of the join, so compute derived columns after it to reduce shuffle size.
    derived_cols = {
        "goal_diff": F.col("goals_for") - F.col("goals_against"),
        "win_rate": ratio_or_zero(F.col("wins"), F.col("matches_played")),
    }
    joined_df = totals.drop(*derived_cols).join(
        select_registry_features(teams).select("team", "confederation"), "team", "left"
    )
    return upsert_aggregates(
        joined_df.withColumns(derived_cols),
        folder,
        get_team_totals_table(reports.sparkSession, folder),
    )
