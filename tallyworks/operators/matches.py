"""Clean match reports and aggregate them per team.

Team names are always compared exactly: case, whitespace and accents are all significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import ratio_or_zero
from tallyworks.functions.text import (
    empty_to_null,
    matches_ignore_case,
    quoted,
    text_before,
)
from tallyworks.operators.profiling import approximate_distinct_counts
from tallyworks.operators.repeats import deduplicate_rows
from tallyworks.workspace import materialize_parquet

STANDARD_NAMES = {
    "tournament_year": "year",
    "home_team_name": "home_team",
    "away_team_name": "away_team",
    "home_team_goals": "home_goals",
    "away_team_goals": "away_goals",
}
MATCH_SCHEMA = """
    match_id bigint, year int, kickoff_at timestamp_ntz, stage string, stadium string, home_team string,
    away_team string, home_goals int, away_goals int, win_conditions string, attendance int"""
TOTALS_SCHEMA = """
    year int, team string, goals_for bigint, goals_against bigint, matches_played bigint, goal_diff bigint,
    wins bigint, win_rate double"""

CLEAN = "clean"
MISSING_TEAM = "missing_team"

# Stage patterns: the final itself, and every round with "final" in its name.
FINAL_PATTERN = r"\Afinal\z"
ANY_FINAL_ROUND_PATTERN = "final"


def standardize_reports(reports: DataFrame) -> DataFrame:
    """Rename report columns to match `MATCH_SCHEMA` and replace empty strings with null."""
    string_exprs = {
        name: empty_to_null(quoted(name))
        for name, data_type in reports.dtypes
        if data_type == "string"
    }
    return reports.withColumns(string_exprs).withColumnsRenamed(STANDARD_NAMES)


def conform_to_match_schema(reports: DataFrame) -> DataFrame:
    """Select and cast the `MATCH_SCHEMA` columns from standardized reports, filling missing columns with null."""
    schema = StructType.fromDDL(MATCH_SCHEMA)
    padded_reports = reports.withColumns(
        {name: F.lit(None) for name in schema.names if name not in reports.columns}
    )
    return padded_reports.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def has_both_teams() -> Column:
    """Return whether both team names in a standardized report are non-null."""
    return F.isnotnull("home_team") & F.isnotnull("away_team")


def with_cleaning_outcome(reports: DataFrame) -> DataFrame:
    """Add the `outcome` of cleaning to standardized reports: `CLEAN` or `MISSING_TEAM`."""
    return reports.withColumn(
        "outcome", F.when(has_both_teams(), CLEAN).otherwise(MISSING_TEAM)
    )


def clean_matches(reports: DataFrame) -> DataFrame:
    """Standardize reports, drop those missing a team, and deduplicate on all columns."""
    return standardize_reports(reports).filter(has_both_teams()).dropDuplicates()


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the standardized reports that have both teams and a year, keeping duplicates."""
    return standardize_reports(reports).filter(has_both_teams() & F.isnotnull("year"))


def clean_dated_matches(
    reports: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return the cleaned, deduplicated matches that have a year. All yearly totals are built from these.

    If `scratch_dir` is given, the reports are materialized there and only potential duplicates are shuffled.
    """
    valid_reports = filter_valid_reports(reports)
    return (
        deduplicate_rows(materialize_parquet(valid_reports, "reports", scratch_dir))
        if scratch_dir
        else valid_reports.dropDuplicates()
    )


def score_winner() -> Column:
    """Return the team with more goals, or null on a draw or if either goal count is missing."""
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    return F.when(home_goals > away_goals, F.col("home_team")).when(
        home_goals < away_goals, F.col("away_team")
    )


def text_winner() -> Column:
    """Whom the match note names: "X after penalties" gives "X", but "X win after extra time" gives "X win"."""
    return text_before("win_conditions", "after")


def _team_stats_struct(
    side: str,
    team: Column,
    goals_for: Column,
    goals_against: Column,
    matches_played: int,
    is_win: Column,
) -> Column:
    zero = F.lit(0)
    return F.struct(
        F.lit(side).alias("side"),
        team.alias("team"),
        F.coalesce(goals_for, zero).alias("goals_for"),
        F.coalesce(goals_against, zero).alias("goals_against"),
        F.lit(matches_played).alias("matches_played"),
        F.when(is_win, 1).otherwise(0).alias("wins"),
    )


def explode_team_stats(
    matches: DataFrame, wins_from: str = "score", home_only: bool = False
) -> DataFrame:
    """Explode each match into one row of stats per `side` and `team`, keeping the original match columns.

    With `wins_from="text"`, a third row credits the win to the team named in `win_conditions`, even if it did not play.
    With `home_only`, away matches count towards wins but not towards goals or matches played.
    """
    if wins_from not in ("score", "text"):
        raise ValueError(f"wins_from is 'score' or 'text', not {wins_from!r}")
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    zero = F.lit(0)
    use_score = F.lit(wins_from == "score")
    away_stats = (zero, zero, 0) if home_only else (away_goals, home_goals, 1)
    stats_structs = [
        _team_stats_struct(
            "home",
            F.col("home_team"),
            home_goals,
            away_goals,
            1,
            use_score & (home_goals > away_goals),
        ),
        _team_stats_struct(
            "away",
            F.col("away_team"),
            *away_stats,
            use_score & (away_goals > home_goals),
        ),
    ]
    if wins_from == "text":
        stats_structs.append(
            _team_stats_struct("note", text_winner(), zero, zero, 0, F.lit(True))
        )
    return matches.select("*", F.inline(F.array(stats_structs))).filter(
        F.isnotnull("team")
    )


def sum_team_stats(
    team_stats: DataFrame,
    keys: Sequence[str] = ("year", "team"),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sum per-match stats or partial totals by `keys`. `extra` aggregates are computed in the same pass."""
    goals_for, goals_against, matches_played, wins = map(
        F.sum, ("goals_for", "goals_against", "matches_played", "wins")
    )
    return team_stats.groupBy(*keys).agg(
        goals_for.alias("goals_for"),
        goals_against.alias("goals_against"),
        matches_played.alias("matches_played"),
        (goals_for - goals_against).alias("goal_diff"),
        wins.alias("wins"),
        ratio_or_zero(wins, matches_played).alias("win_rate"),
        *extra,
    )


def team_totals(matches: DataFrame, wins_from: str = "score") -> DataFrame:
    """Sum goals, matches and wins per year and team. Text-based wins are null without a `win_conditions` column."""
    if wins_from == "text" and "win_conditions" not in matches.columns:
        null_value = F.lit(None)
        return team_totals(matches).withColumns(
            {"wins": null_value.cast("bigint"), "win_rate": null_value.cast("double")}
        )
    return sum_team_stats(explode_team_stats(matches, wins_from)).filter(
        F.col("matches_played") > 0
    )


def compare_winners(matches: DataFrame) -> DataFrame:
    """Compare each match's score-based and text-based winners, and classify the result in `verdict`."""
    winner_by_score = F.col("score_winner")
    winner_by_text = F.col("text_winner")
    verdict = (
        F.when(winner_by_text.isNull(), "no_text")
        .when(
            ~winner_by_text.isin(F.col("home_team"), F.col("away_team")), "not_a_side"
        )
        .when(winner_by_score.isNull(), "text_only")
        .when(winner_by_score == winner_by_text, "agree")
        .otherwise("conflict")
    )
    winner_exprs = {"score_winner": score_winner(), "text_winner": text_winner()}
    return matches.withColumns(winner_exprs).select(
        "match_id",
        "year",
        "home_team",
        "away_team",
        *winner_exprs,
        verdict.alias("verdict"),
    )


def played_in_stage(pattern: str) -> Column:
    """Build an aggregate that is 1 if any `stage` in the group matches `pattern`, ignoring ASCII case, else 0."""
    return F.max(matches_ignore_case("stage", pattern).cast("int"))


def final_round_teams(matches: DataFrame) -> DataFrame:
    """Count final-round matches per year and team, and flag the teams that played in the final itself."""
    return (
        matches.filter(matches_ignore_case("stage", ANY_FINAL_ROUND_PATTERN))
        .select(
            "year",
            "stage",
            F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias(
                "team"
            ),
        )
        .groupBy("year", "team")
        .agg(
            F.count("*").alias("final_round_matches"),
            played_in_stage(FINAL_PATTERN).alias("is_finalist"),
        )
    )


def quality_by_year(reports: DataFrame) -> DataFrame:
    """Compute data quality counts per year (including null): rows dropped by cleaning and suspect rows retained."""
    standardized = standardize_reports(reports)
    is_valid = has_both_teams()
    count_exprs = {
        "raw_rows": F.sum("count"),
        "repeated_rows": F.sum(F.col("count") - 1),
        "missing_team": F.count_if(~is_valid),
        "kept_rows": F.count_if(is_valid),
        "missing_score": F.count_if(
            is_valid & (F.isnull("home_goals") | F.isnull("away_goals"))
        ),
        "self_matches": F.count_if(F.col("home_team") == F.col("away_team")),
    }
    counts_by_match_id = (
        standardized.groupBy(*map(quoted, standardized.columns))
        .count()
        .groupBy("year", "match_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    has_id_conflict = F.isnotnull("match_id") & (F.col("kept_rows") > 1)
    return counts_by_match_id.groupBy("year").agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        F.count_if(has_id_conflict).alias("conflicting_ids"),
    )


def approximate_year_profile(reports: DataFrame) -> DataFrame:
    """Profile raw reports per year: exact row count and approximate distinct teams, match IDs and pairings."""
    count_specs = {
        "team_count": [["home_team"], ["away_team"]],
        "match_id_count": [["match_id"]],
        "pairing_count": [["home_team", "away_team"]],
    }
    dated_reports = reports.withColumnsRenamed(STANDARD_NAMES).filter(
        F.isnotnull("year")
    )
    return approximate_distinct_counts(dated_reports, ["year"], count_specs)
