"""Feature tables per team and year: match totals joined with squad sizes and the team registry.

`squads` has `team`, `year` and `players_listed`, and may contain any number of rows per team and year. Duplicate rows
are collapsed to a count before the joins and expanded again at the end.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import empty_to_null, strip
from tallyworks.operators import matches as match_ops
from tallyworks.operators.medians import exact_medians, fill_with_medians
from tallyworks.operators.skew import join_lookup, repeat_rows
from tallyworks.workspace import materialize_parquet

TOTALS_COLUMNS = (
    "year",
    "team",
    "goals_for",
    "goals_against",
    "matches_played",
    "goal_diff",
    "wins",
    "win_rate",
)
FEATURE_COLUMNS = (*TOTALS_COLUMNS, "players_listed", "confederation", "appearances")
MODELLING_COLUMNS = (
    *TOTALS_COLUMNS,
    "confederation",
    "appearances",
    "players_listed",
    "is_finalist",
)

# Optional struct column on squad rows whose fields are passed through to the feature table.
SQUAD_EXTRAS = "squad_extras"

# Defaults for values missing from the team registry.
REGISTRY_DEFAULTS = {"confederation": "OTHER", "appearances": 0}


@dataclass(frozen=True)
class ModellingRules:
    """Settings that select the matches for the modelling table and the stages that define the finalist label."""

    first_year: int = 1998
    last_year: int = 2022
    clean_first: bool = True
    home_only: bool = False
    finalist_stage: str = match_ops.FINAL_PATTERN


# Keep duplicate reports, count only home goals and matches, and label quarter-finalists as finalists.
HOME_ONLY_RULES = ModellingRules(
    clean_first=False, home_only=True, finalist_stage=match_ops.ANY_FINAL_ROUND_PATTERN
)


def clean_squads(squads: DataFrame) -> DataFrame:
    """Return squad rows with team names stripped and empty names converted to null."""
    squads = squads.withColumnRenamed("tournament_year", "year")
    extra_cols = {SQUAD_EXTRAS}.intersection(squads.columns)
    return squads.select(
        empty_to_null(strip("team")).alias("team"),
        "players_listed",
        "year",
        *extra_cols,
    )


def select_registry_features(teams: DataFrame) -> DataFrame:
    """Select the feature columns from the team registry, which has one row per team."""
    return teams.select(
        "team", empty_to_null("confederation").alias("confederation"), "appearances"
    )


def _join_dimensions(
    totals: DataFrame, squads: DataFrame, teams: DataFrame
) -> DataFrame:
    squad_counts = squads.groupBy(*squads.columns).agg(F.count("*").alias("copies"))
    return (
        totals.join(squad_counts, ["year", "team"], "left")
        .join(select_registry_features(teams), "team", "left")
        .fillna({"copies": 1})
    )


def enrich_team_totals(
    totals: DataFrame, squads: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build `FEATURE_COLUMNS` from team-year totals: one row per matching squad row, or one with a null squad size.

    Any `SQUAD_EXTRAS` fields are appended as columns, prefixed with "squad_" if they collide with a feature name.
    """
    extra_names = (
        squads.schema[SQUAD_EXTRAS].dataType.names
        if SQUAD_EXTRAS in squads.columns
        else []
    )
    extra_cols = [
        F.col(SQUAD_EXTRAS)[name].alias(
            f"squad_{name}" if name in FEATURE_COLUMNS else name
        )
        for name in extra_names
    ]
    max_copies = (
        squads.groupBy("year", "team").count().agg(F.max("count")).first()[0] or 1
    )
    return repeat_rows(
        _join_dimensions(totals, squads, teams), at_most=max_copies
    ).select(*FEATURE_COLUMNS, *extra_cols)


def team_year_features(
    reports: DataFrame,
    squads: DataFrame,
    teams: DataFrame,
    wins_from: str = "score",
    scratch_dir: str | None = None,
) -> DataFrame:
    """Build `FEATURE_COLUMNS` from raw match reports, deriving wins from the "score" or the note's "text".

    Passing `scratch_dir` avoids most of the shuffle in `clean_dated_matches`. The directory must exist for as long as
    the result is in use.
    """
    return enrich_team_totals(
        match_ops.team_totals(
            match_ops.clean_dated_matches(reports, scratch_dir), wins_from
        ),
        squads,
        teams,
    )


def build_modelling_rows(
    reports: DataFrame,
    squads: DataFrame,
    teams: DataFrame,
    rules: ModellingRules = ModellingRules(),
) -> DataFrame:
    """Build labelled, imputed rows with `MODELLING_COLUMNS` and two metadata columns.

    `filled_from` records the source of the squad size, and `copy_no` distinguishes duplicate rows. The result is backed
    by a single materialized table, so it is cheap to read again.
    """
    matches = match_ops.standardize_reports(reports).filter(
        F.col("year").between(rules.first_year, rules.last_year)
    )
    if rules.clean_first:
        matches = match_ops.clean_matches(matches)
    label = match_ops.played_in_stage(rules.finalist_stage).alias("is_finalist")
    totals = match_ops.sum_team_stats(
        match_ops.explode_team_stats(matches, home_only=rules.home_only), extra=[label]
    )
    features = materialize_parquet(
        _join_dimensions(totals, squads, teams).fillna(REGISTRY_DEFAULTS),
        "modelling-rows",
    )
    imputed = fill_with_medians(features, "players_listed", "year", weight="copies")
    return repeat_rows(imputed).select(*MODELLING_COLUMNS, "filled_from", "copy_no")


def with_prior_form(df: DataFrame) -> DataFrame:
    """Replace `goal_diff` and `win_rate` with those of the team's previous year in `df`, dropping its first year."""
    team_window = Window.partitionBy("team").orderBy("year")
    lag_cols = ("goal_diff", "win_rate")
    seasons = df.select("year", "team", *lag_cols).distinct()
    lagged = seasons.withColumns(
        {name: F.lag(name).over(team_window) for name in lag_cols}
    ).dropna()
    return join_lookup(df.drop(*lag_cols), lagged, ["year", "team"], "inner")


def join_coverage(reports: DataFrame, squads: DataFrame, teams: DataFrame) -> DataFrame:
    """Count, per year, the participating teams that join to registry and squad rows, and the resulting feature rows."""
    team_years = (
        match_ops.explode_team_stats(match_ops.filter_valid_reports(reports))
        .select("year", "team")
        .distinct()
    )
    squad_counts = squads.groupBy("year", "team").agg(
        F.count("*").alias("squad_rows"), F.count("players_listed").alias("known_sizes")
    )
    return (
        team_years.join(squad_counts, ["year", "team"], "left")
        .join(
            select_registry_features(teams).withColumn("in_register", F.lit(True)),
            "team",
            "left",
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("team_count"),
            F.count("in_register").alias("registered"),
            F.count("confederation").alias("with_confederation"),
            F.count("squad_rows").alias("with_squad"),
            F.count_if(F.col("known_sizes") > 0).alias("with_players"),
            F.count_if(F.col("squad_rows") > 1).alias("repeated_squad"),
            F.sum(F.coalesce("squad_rows", F.lit(1))).alias("joined_rows"),
        )
    )


def features_from_history(
    matches: DataFrame, squads: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each team's model features as of its latest year, with `appearances` as the number of years played."""
    latest = (
        match_ops.team_totals(matches)
        .groupBy("team")
        .agg(
            F.max("year").alias("year"),
            F.max_by("goal_diff", "year").alias("goal_diff"),
            F.max_by("win_rate", "year").alias("win_rate"),
            F.count("*").cast("int").alias("appearances"),
        )
    )
    squad_sizes = exact_medians(
        squads, ["year", "team"], "players_listed"
    ).withColumnRenamed("median", "players_listed")
    return (
        latest.join(select_registry_features(teams).drop("appearances"), "team", "left")
        .join(squad_sizes, ["year", "team"], "left")
        .fillna(REGISTRY_DEFAULTS)
        .withColumnRenamed("year", "latest_year")
        .select(
            "team",
            "latest_year",
            "goal_diff",
            "win_rate",
            "appearances",
            "players_listed",
            "confederation",
        )
    )
