"""Ingest the raw football files: matches, squads and the team reference table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.profiles import report_distinct_values
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import matches
from tallyworks.operators.profiling import infer_types
from tallyworks.operators.team_features import SQUAD_EXTRAS, clean_squads
from tallyworks.sources import files, tables
from tallyworks.sources.csv_files import (
    MISSING_VALUE_MARKERS,
    CsvLayout,
    CsvOptions,
    read_cells,
    read_csv,
    read_inferred_csv,
    read_optional_csv,
)
from tallyworks.workspace import run_concurrently

# Map the lowercased multi-word headers of published match files to standard column names.
SPACED_HEADERS = {
    "home team name": "home_team",
    "away team name": "away_team",
    "home team goals": "home_goals",
    "away team goals": "away_goals",
    "win conditions": "win_conditions",
}

MATCH_CSV_LAYOUT = CsvLayout(
    matches.MATCH_SCHEMA,
    required=("year", "home_team", "away_team", "home_goals", "away_goals"),
    aliases={**matches.STANDARD_NAMES, **SPACED_HEADERS},
)
SQUAD_CSV_LAYOUT = CsvLayout(
    "team string, players_listed int, year int",
    required=("team", "year"),
    aliases={"tournament_year": "year"},
)
TEAM_CSV_LAYOUT = CsvLayout(
    "team string, confederation string, appearances int", required=("team",)
)
ALIAS_CSV_LAYOUT = CsvLayout(tables.SCHEMAS["team_aliases"], required=("name", "team"))

# Lenient parsing options for files exported from spreadsheets or statistics tools.
EXPORTED_CSV_OPTIONS = CsvOptions(MISSING_VALUE_MARKERS, short_rows=True)


class History(NamedTuple):
    """Input DataFrames for the feature and modelling jobs."""

    reports: DataFrame
    squads: DataFrame
    teams: DataFrame


def read_history(
    spark: SparkSession,
    matches_path: str,
    squads_path: str,
    teams_path: str,
    strip_squad_names: bool = True,
    all_squad_columns: bool = False,
    csv: CsvOptions = CsvOptions(),
) -> History:
    """Read the history CSV files. The match file is required; a missing or empty squad or team file yields no rows."""
    reports_df, squads_df, teams_df = run_concurrently(
        spark,
        lambda: read_csv(spark, matches_path, MATCH_CSV_LAYOUT, csv),
        lambda: read_optional_csv(
            spark,
            squads_path,
            SQUAD_CSV_LAYOUT,
            csv,
            SQUAD_EXTRAS if all_squad_columns else None,
        ),
        lambda: read_optional_csv(spark, teams_path, TEAM_CSV_LAYOUT, csv),
    )
    return History(
        reports_df,
        clean_squads(squads_df) if strip_squad_names else squads_df,
        teams_df,
    )


def ingest_matches(
    spark: SparkSession,
    matches_path: str,
    output_dir: str,
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Load match CSV files into a typed, deduplicated table and quarantine rows with a missing team.

    The `outcome=clean` and `outcome=missing_team` partitions are written in a single pass.
    """
    files.require_disjoint_paths(spark, output_dir, matches_path)
    reports_df = matches.standardize_reports(
        read_csv(spark, matches_path, MATCH_CSV_LAYOUT, csv)
    )
    output_df = tables.write_table(
        matches.with_cleaning_outcome(reports_df.dropDuplicates()),
        output_dir,
        "outcome",
    )
    clean_df = output_df.filter(output_df["outcome"] == matches.CLEAN).drop("outcome")
    return finish_job("ingest_matches", clean_df, output=output_dir)


def load_squads(
    spark: SparkSession, squads_path: str, csv: CsvOptions = CsvOptions()
) -> JobResult:
    """Load a hand-edited squad file: normalize headers, trim names and validate that years are numeric."""
    squads_df = clean_squads(read_csv(spark, squads_path, SQUAD_CSV_LAYOUT, csv))
    row_count, year_report = run_concurrently(
        spark,
        squads_df.count,
        lambda: report_distinct_values(squads_df, "year", "years"),
    )
    return finish_job(
        "load_squads",
        squads_df,
        rows=row_count,
        columns=len(squads_df.columns),
        **year_report
    )


def describe_csv(
    spark: SparkSession, path: str, csv: CsvOptions = CsvOptions()
) -> JobResult:
    """Infer the column types of schemaless CSV files by scanning every value."""
    headers, cells_df = read_cells(spark, path, csv)
    return finish_job(
        "describe_csv", infer_types(cells_df, headers), columns=len(headers)
    )


def load_csv(
    spark: SparkSession,
    path: str,
    output_path: str,
    csv: CsvOptions = EXPORTED_CSV_OPTIONS,
) -> JobResult:
    """Load arbitrary CSV files into a Parquet table, inferring the schema from every value.

    No columns or precision are lost: blank and duplicate headers get unique names, missing trailing fields are null,
    and integers that overflow a bigint remain strings. A row with too many fields fails the job before any output is
    overwritten.
    """
    files.require_disjoint_paths(spark, output_path, path)
    df = tables.write_table(read_inferred_csv(spark, path, csv), output_path)
    return finish_job("load_csv", df, types=dict(df.dtypes))
