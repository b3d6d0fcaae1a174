"""Queries that rank candidates by a given forecast, simulate their brackets and predict head-to-head winners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import rankings
from tallyworks.operators import brackets, matches
from tallyworks.operators import head_to_head as pairings
from tallyworks.sources.tables import load
from tallyworks.streaming.candidates import keep_seeds, get_seeds_table
from tallyworks.streaming.runner import run_available_now, replay
from tallyworks.workspace import new_run_folder


def _load_panel_scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return brackets.with_score(load(spark, data_dir, "candidates"), "panel_prob")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates across all brackets by market probability and write them in rank order."""
    candidates = brackets.with_score(load(spark, data_dir, "candidates"), "market_prob")
    return rankings.write_ranking(candidates, new_run_folder(spark, "ranking")).table


def top_candidates(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` candidates per bracket by panel probability."""
    top_seeds = brackets.select_top_seeds(
        _load_panel_scored_candidates(spark, data_dir), limit
    )
    return top_seeds.select("bracket_id", "seed", "candidate_id", "team", "score")


def knockout_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate all matches for each bracket's top 16 seeds, from the first round to the final."""
    results = rankings.write_knockout(
        _load_panel_scored_candidates(spark, data_dir),
        new_run_folder(spark, "knockout"),
    ).table
    return results.drop("team1", "team2")


def knockout_full_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate all matches with each bracket's entrant count rounded down to a power of two."""
    return brackets.simulate_knockout(
        brackets.build_open_fields(_load_panel_scored_candidates(spark, data_dir))
    ).select(
        "bracket_id",
        "round_no",
        F.col("match_no").cast("int"),
        F.col("entrants_left").cast("int"),
        F.col("first.seed").cast("int").alias("seed1"),
        F.col("second.seed").cast("int").alias("seed2"),
        F.col("winner.seed").cast("int").alias("winner_seed"),
        F.col("winner.candidate_id").alias("winner_id"),
        F.col("winner.team").alias("winner"),
    )


def knockout_given_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate all matches with every entrant included and paired in list order."""
    return brackets.simulate_knockout(
        brackets.build_list_order_fields(_load_panel_scored_candidates(spark, data_dir))
    ).select(
        "bracket_id",
        "round_no",
        F.col("match_no").cast("int"),
        F.col("first.candidate_id").alias("first_id"),
        F.col("second.candidate_id").alias("second_id"),
        F.col("winner.candidate_id").alias("winner_id"),
        F.col("winner.team").alias("winner"),
    )


def champion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate, seeded or not, with its probability and a flag marking the bracket's champion."""
    return rankings.write_champion_flags(
        _load_panel_scored_candidates(spark, data_dir),
        new_run_folder(spark, "champion-flags"),
    ).table


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winner of every historical pairing in which both teams have a probability."""
    reports = load(spark, data_dir, "match_results")
    return rankings.predict_pairing_winners(
        reports,
        _load_panel_scored_candidates(spark, data_dir),
        new_run_folder(spark, "pairings"),
    ).table


def head_to_head_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per year, how often the team with the higher probability won."""
    dated_matches = matches.clean_dated_matches(load(spark, data_dir, "match_results"))
    return pairings.backtest(
        dated_matches,
        pairings.get_team_scores(_load_panel_scored_candidates(spark, data_dir)),
    )


def stream_bracket_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all candidates as a stream and return the stored top 16 seeds per bracket with first-round opponents."""
    folder = new_run_folder(spark, "seed-stream")
    with replay(spark, data_dir, "candidates") as candidates:
        run_available_now(
            keep_seeds(brackets.with_score(candidates, "panel_prob"), folder)
        )
    return get_seeds_table(spark, folder).rows()
