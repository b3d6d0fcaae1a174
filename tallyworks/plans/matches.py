"""Queries over match reports: totals, feature tables, data quality and team name reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import features, profiles
from tallyworks.jobs.ingest import History
from tallyworks.operators import matches, medians, profiling, team_features, team_names
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources import files
from tallyworks.sources.csv_files import csv_copies
from tallyworks.sources.tables import load, table_path
from tallyworks.streaming import matches as match_streams
from tallyworks.streaming.runner import run_available_now, replay
from tallyworks.workspace import materialize, new_run_folder

HISTORY_TABLES = ("match_results", "squads", "teams")


def load_history(spark: SparkSession, data_dir: str) -> History:
    """Load the match, squad and team tables, trimming team names in the squad table."""
    reports_df, squads_df, teams_df = (
        load(spark, data_dir, table_name) for table_name in HISTORY_TABLES
    )
    return History(reports_df, team_features.clean_squads(squads_df), teams_df)


def load_aliases(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the team alias table, or return None if it does not exist."""
    return (
        load(spark, data_dir, "team_aliases")
        if files.exists(spark, table_path(data_dir, "team_aliases"))
        else None
    )


def _load_dated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.clean_dated_matches(load(spark, data_dir, "match_results"))


def team_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on CSV copies of the tables: totals, squad size and team attributes per year and team."""
    output_dir = new_run_folder(spark, "team-features")
    with csv_copies(spark, data_dir, *HISTORY_TABLES) as input_paths:
        return features.build_team_features(spark, *input_paths, output_dir).table


def team_year_features_text_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with winners parsed from the match notes and squad team names left untrimmed."""
    output_dir = new_run_folder(spark, "team-features")
    with csv_copies(spark, data_dir, *HISTORY_TABLES) as input_paths:
        return features.build_team_features(
            spark, *input_paths, output_dir, "text", strip_squad_names=False
        ).table


def side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match statistics by year, team and side (home or away)."""
    return matches.sum_team_stats(
        matches.explode_team_stats(_load_dated_matches(spark, data_dir)),
        ["year", "team", "side"],
    )


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each match's winner by score with the winner in its notes to assess the notes' reliability."""
    return matches.compare_winners(_load_dated_matches(spark, data_dir))


def final_round_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams in each year's final rounds, flagging those that played in the final itself."""
    return matches.final_round_teams(_load_dated_matches(spark, data_dir))


def match_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped by cleaning and the suspect reports retained, per year."""
    return matches.quality_by_year(load(spark, data_dir, "match_results"))


def match_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and exact distinct counts for each column of the raw reports."""
    return profiling.column_profile(load(spark, data_dir, "match_results"))


def squad_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job on the squad table and return value counts for team, squad size and year."""
    return profiles.profile_table(
        spark, table_path(data_dir, "squads"), new_run_folder(spark, "squad-profile")
    ).table


def approx_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams, match IDs and pairings per year, without shuffling raw rows."""
    return matches.approximate_year_profile(load(spark, data_dir, "match_results"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly join coverage against the team and squad tables, and the fan-out from duplicate squad rows."""
    reports_df, squads_df, teams_df = load_history(spark, data_dir)
    return team_features.join_coverage(reports_df, squads_df, teams_df)


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playing teams missing from the team table, suggesting a name where only case or punctuation differs."""
    team_stats_df = matches.explode_team_stats(_load_dated_matches(spark, data_dir))
    return team_names.find_unmatched_names(
        team_stats_df, repartition_if_small(load(spark, data_dir, "teams"))
    )


def team_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name in the reports to its canonical name and record the matching method."""
    team_stats_df = matches.explode_team_stats(_load_dated_matches(spark, data_dir))
    return team_names.reconcile_names(
        team_stats_df,
        repartition_if_small(load(spark, data_dir, "teams")),
        load_aliases(spark, data_dir),
    )


def reconciled_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by canonical team name, so matches with malformed names count for the right team."""
    reports_df, squads_df, teams_df = load_history(spark, data_dir)
    totals_df = materialize(
        matches.team_totals(matches.clean_dated_matches(reports_df))
    )
    name_mapping_df = team_names.reconcile_names(
        totals_df, repartition_if_small(teams_df), load_aliases(spark, data_dir)
    )
    canonical_totals_df = team_names.with_registered_names(totals_df, name_mapping_df)
    return team_features.enrich_team_totals(
        matches.sum_team_stats(canonical_totals_df), squads_df, teams_df
    )


def squad_size_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing squad sizes with the yearly median, then the overall median, and record each value's source."""
    squads_df = load(spark, data_dir, "squads").select(
        "team", F.col("tournament_year").alias("year"), "players_listed"
    )
    return medians.fill_with_medians(squads_df, "players_listed", "year")


def candidate_features_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's model features as of its latest year, ready to be scored for the next tournament."""
    reports_df, squads_df, teams_df = load_history(spark, data_dir)
    return team_features.features_from_history(
        matches.clean_dated_matches(reports_df), squads_df, teams_df
    )


def team_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    first_batch_end: str = "2022-07-01",
    second_batch_start: str = "2022-01-01",
) -> DataFrame:
    """Upsert team totals from two overlapping batches, split by kick-off time, and flag the second batch's changes."""
    run_dir = new_run_folder(spark, "team-totals")
    reports_df = load(spark, data_dir, "match_results")
    kickoff_col = F.col("kickoff_at")
    features.merge_matches(reports_df.filter(kickoff_col < first_batch_end), run_dir, 1)
    features.merge_matches(
        reports_df.filter(kickoff_col.isNull() | (kickoff_col >= second_batch_start)),
        run_dir,
        2,
    )
    return features.open_totals_table(spark, run_dir).rows_with_change()


def stream_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports as a stream and return the cleaned matches from the sink."""
    run_dir = new_run_folder(spark, "match-stream")
    with replay(spark, data_dir, "match_results") as reports_stream:
        run_available_now(match_streams.ingest_reports(reports_stream, run_dir))
    return match_streams.read_matches(spark, run_dir)


def stream_team_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports as a stream and return the totals per year and team from the sink."""
    run_dir = new_run_folder(spark, "totals-stream")
    with replay(spark, data_dir, "match_results") as reports_stream:
        run_available_now(
            match_streams.maintain_team_totals(
                reports_stream, load(spark, data_dir, "teams"), run_dir
            )
        )
    return match_streams.get_team_totals_table(spark, run_dir).rows()
