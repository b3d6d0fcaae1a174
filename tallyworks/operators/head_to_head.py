"""Predict head-to-head winners from team scores. The higher score wins, and a tie goes to the second team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.matches import has_both_teams, standardize_reports
from tallyworks.operators.skew import join_lookup


def get_team_scores(candidates: DataFrame) -> DataFrame:
    """Return each team's first non-null `score`, in `candidate_id` order."""
    return (
        candidates.filter(F.isnotnull("score"))
        .groupBy("team")
        .agg(F.min_by("score", "candidate_id").alias("score"))
    )


def _with_scores(matches: DataFrame, scores: DataFrame) -> DataFrame:
    for team_col, score_col in (("home_team", "score_a"), ("away_team", "score_b")):
        matches = join_lookup(
            matches,
            scores.select("team", "score").toDF(team_col, score_col),
            [team_col],
        )
    return matches


def _first_is_picked() -> Column:
    """Return whether the first team is predicted to win, or null if either score is missing."""
    return F.col("score_a") > F.col("score_b")


def build_scored_pairings(reports: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the distinct (home, away) pairs as `team_a` and `team_b`, each with its score or null."""
    pairs = (
        standardize_reports(reports)
        .filter(has_both_teams())
        .select("home_team", "away_team")
        .distinct()
    )
    return _with_scores(pairs, scores).withColumnsRenamed(
        {"home_team": "team_a", "away_team": "team_b"}
    )


def predict_winners(pairings: DataFrame) -> DataFrame:
    """Keep the pairings in which both teams have a score, and add the predicted `winner`."""
    winner = F.when(_first_is_picked(), F.col("team_a")).otherwise(F.col("team_b"))
    return pairings.dropna(subset=["score_a", "score_b"]).withColumn("winner", winner)


def find_unscored_pairings(pairings: DataFrame) -> DataFrame:
    """Find pairings with a missing score, returning one row per pairing and `unscored_team`."""
    unscored_teams = [
        F.when(F.isnull(f"score_{side}"), F.col(f"team_{side}")) for side in "ab"
    ]
    exploded = pairings.select(
        "team_a",
        "team_b",
        F.explode(F.array_distinct(F.array(unscored_teams))).alias("unscored_team"),
    )
    return exploded.filter(F.isnotnull("unscored_team"))


def backtest(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Count each year's matches, those with a prediction and those also with a winner, and compute the hit rate."""
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    is_correct = F.when(
        home_goals != away_goals, _first_is_picked() == (home_goals > away_goals)
    )
    return (
        _with_scores(matches, scores)
        .groupBy("year")
        .agg(
            F.count("*").alias("match_count"),
            F.count(_first_is_picked()).alias("picked"),
            F.count(is_correct).alias("decided"),
            F.count_if(is_correct).alias("correct"),
        )
        .withColumn("hit_rate", F.try_divide("correct", "decided"))
    )
