"""Build feature tables per team and year from CSV files, or update their totals incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.hashing import row_fingerprint
from tallyworks.jobs.ingest import (
    ALIAS_CSV_LAYOUT,
    MATCH_CSV_LAYOUT,
    TEAM_CSV_LAYOUT,
    read_history,
)
from tallyworks.jobs.profiles import report_distinct_values
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import matches, team_features, team_names
from tallyworks.operators.profiling import count_and_head
from tallyworks.operators.team_features import MODELLING_COLUMNS, ModellingRules
from tallyworks.sources import files
from tallyworks.sources.csv_files import (
    CsvOptions,
    read_csv,
    read_optional_csv,
    write_csv,
)
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS, StoredTable
from tallyworks.workspace import (
    materialize,
    run_concurrently,
    scratch_folder,
    materialize_parquet,
)

PREVIEW_ROWS = 10

_LEDGER_SCHEMA = "year int, fingerprint binary, home_team string, away_team string, home_goals int, away_goals int"


def build_team_features(
    spark: SparkSession,
    matches_path: str,
    squads_path: str,
    teams_path: str,
    output_path: str,
    wins_from: str = "score",
    strip_squad_names: bool = True,
    all_squad_columns: bool = False,
    csv: CsvOptions = CsvOptions(),
    *,
    totals: DataFrame | None = None,
) -> JobResult:
    """Build a CSV of features per team and year from raw match, squad and team CSV files.

    With `all_squad_columns`, extra columns in the squad file are passed through with their inferred types. From Python,
    runs that differ only in their squad or team files can reuse the `totals` precomputed by `store_match_totals`.
    """
    files.require_disjoint_paths(
        spark, output_path, matches_path, squads_path, teams_path
    )
    history = read_history(
        spark,
        matches_path,
        squads_path,
        teams_path,
        strip_squad_names,
        all_squad_columns,
        csv,
    )
    with scratch_folder(spark, "team-features") as scratch_dir:
        if totals is None:
            features_df = team_features.team_year_features(
                *history, wins_from, scratch_dir
            )
        else:
            features_df = team_features.enrich_team_totals(
                totals, history.squads, history.teams
            )
        output_df = write_csv(features_df, output_path)
    row_count, preview = count_and_head(output_df, ["year", "team"], PREVIEW_ROWS)
    return finish_job(
        "build_team_features",
        output_df,
        rows=row_count,
        columns=len(output_df.columns),
        first_rows=preview,
    )


def store_match_totals(
    spark: SparkSession,
    matches_path: str,
    folder: str,
    wins_from: str = "score",
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Materialize match totals per year and team under `folder` for reuse across runs of `build_team_features`.

    Those runs must use the same match file, `wins_from` and `csv`.
    """
    reports = read_csv(spark, matches_path, MATCH_CSV_LAYOUT, csv)
    with scratch_folder(spark, "match-totals") as scratch_dir:
        return materialize_parquet(
            matches.team_totals(
                matches.clean_dated_matches(reports, scratch_dir), wins_from
            ),
            "totals",
            folder,
        )


def build_modelling_table(
    spark: SparkSession,
    matches_path: str,
    squads_path: str,
    teams_path: str,
    output_path: str,
    rules: ModellingRules = ModellingRules(),
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Build the labelled, imputed training CSV for the finalist classifiers from the raw CSV files.

    The returned table includes the two extra columns from `build_modelling_rows` that training requires.
    """
    files.require_disjoint_paths(
        spark, output_path, matches_path, squads_path, teams_path
    )
    history = read_history(spark, matches_path, squads_path, teams_path, csv=csv)
    if "stage" not in history.reports.columns:
        raise ValueError(
            f"{matches_path}: finalists cannot be labelled without a stage column"
        )
    modelling_df = team_features.build_modelling_rows(*history, rules)
    _, years_report, rows_with_squad_size = run_concurrently(
        spark,
        lambda: write_csv(modelling_df.select(*MODELLING_COLUMNS), output_path),
        lambda: report_distinct_values(history.squads, "year", "squad_years"),
        modelling_df.filter(F.col("filled_from") == "given").count,
    )
    return finish_job(
        "build_modelling_table",
        modelling_df,
        **years_report,
        rows_with_squad_size=rows_with_squad_size,
    )


def reconcile_team_names(
    spark: SparkSession,
    matches_path: str,
    teams_path: str,
    aliases_path: str,
    output_path: str,
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Write a mapping from each team name in the matches to its registered team.

    The alias CSV, with columns name and team, does not have to exist.
    """
    files.require_disjoint_paths(
        spark, output_path, matches_path, teams_path, aliases_path
    )
    team_stats_df = matches.explode_team_stats(
        matches.clean_dated_matches(
            read_csv(spark, matches_path, MATCH_CSV_LAYOUT, csv)
        )
    )
    teams_df = read_optional_csv(spark, teams_path, TEAM_CSV_LAYOUT, csv)
    reconciled_df = team_names.reconcile_names(
        team_stats_df,
        teams_df,
        read_optional_csv(spark, aliases_path, ALIAS_CSV_LAYOUT, csv),
    )
    return finish_job("reconcile_team_names", write_csv(reconciled_df, output_path))


def open_totals_table(
    spark: SparkSession, store_dir: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StoredTable:
    """Open the table of totals per year and team that `merge_matches` maintains."""
    return StoredTable(
        spark, f"{store_dir}/totals", matches.TOTALS_SCHEMA, ["year", "team"], buckets
    )


def merge_matches(
    reports: DataFrame, store_dir: str, load_no: int, buckets: int = DEFAULT_NUM_BUCKETS
) -> None:
    """Merge a batch of match reports into the stored totals, deduplicating against all earlier loads.

    New matches are appended to a ledger first and the totals are updated from that ledger, so if a run fails between
    the two steps, the next run completes the update. Only the ledger `buckets` that contain the batch's years are
    read. Matches are compared using the columns and types of `MATCH_SCHEMA`; extra columns are ignored.
    """
    ledger = StoredTable(
        reports.sparkSession, f"{store_dir}/ledger", _LEDGER_SCHEMA, buckets=buckets
    )
    valid_df = matches.conform_to_match_schema(matches.filter_valid_reports(reports))
    incoming_df = valid_df.withColumn(
        "fingerprint", row_fingerprint(valid_df.columns)
    ).select(ledger.columns)
    ledger.put(
        load_no,
        incoming_df.distinct().join(
            ledger.versions(beside=valid_df), "fingerprint", "left_anti"
        ),
    )

    totals = open_totals_table(reports.sparkSession, store_dir, buckets)
    updates_df = matches.team_totals(ledger.rows_after(totals.last_load()))
    if totals.last_load() is not None:
        updates_df = materialize(updates_df)
        updates_df = matches.sum_team_stats(
            updates_df.unionByName(
                totals.rows(matching=updates_df.select(*totals.keys))
            )
        )
    totals.put(load_no, updates_df)
