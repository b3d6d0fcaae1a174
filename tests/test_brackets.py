"""Tests for knockout rules, using hand-computed brackets, and for ranking job outputs."""

import pytest

from tallyworks.jobs import rankings
from tallyworks.operators import brackets
from tallyworks.sources.tables import load
from tests.support import read_csv_folder, settings


def make_bracket_df(spark, **scores):
    rows = [
        (candidate_id, 1, team, score)
        for candidate_id, (team, score) in enumerate(scores.items())
    ]
    return spark.createDataFrame(
        rows, "candidate_id bigint, bracket_id bigint, team string, score double"
    )


def test_second_team_wins_ties_and_scores_are_rounded_only_for_output(spark):
    report_df = brackets.build_match_report(
        make_bracket_df(spark, A=0.9, B=0.9, C=0.0625, D=0.06249)
    ).orderBy("round_no", "match_no")
    assert report_df.select(
        "round_name", "match_label", "winner", "prob_team1", "prob_team2"
    ).collect() == [
        ("Semifinals", "A vs B", "B", 0.9, 0.9),
        ("Semifinals", "C vs D", "C", 0.062, 0.062),
        ("Final", "B vs C", "B", 0.9, 0.062),
    ]


def test_large_bracket_names_early_rounds_by_size(spark):
    report_df = brackets.build_match_report(
        make_bracket_df(spark, **{f"T{i}": 0.5 for i in range(70)}), size=64
    )
    match_counts = {
        "Round of 64": 32,
        "Round of 32": 16,
        "Round of 16": 8,
        "Quarterfinals": 4,
        "Semifinals": 2,
        "Final": 1,
    }
    assert dict(report_df.groupBy("round_name").count().collect()) == match_counts
    assert report_df.filter("round_name = 'Final'").first().winner == "T63"


def test_bracket_size_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        brackets.build_standard_fields(make_bracket_df(spark, A=0.5), size=12)


def test_ranking_is_written_in_order_across_files(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rankings.write_ranking(
            brackets.with_score(load(spark, awkward_dir, "candidates"), "market_prob"),
            str(tmp_path),
        )
    ranks = [int(row["place"]) for row in read_csv_folder(tmp_path / "ranking")]
    assert (
        ranks == list(range(1, len(ranks) + 1))
        and len(list(tmp_path.glob("ranking/*.csv"))) > 1
    )


def test_pairings_with_unscored_team_are_quarantined(spark, tmp_path):
    pairings_df = spark.createDataFrame(
        map(tuple, ["AB", "AA", "AX", "XY", "YY"]), "home_team string, away_team string"
    )
    predictions_df = rankings.predict_pairing_winners(
        pairings_df, make_bracket_df(spark, A=0.5, B=0.5, X=None), str(tmp_path)
    ).table
    assert sorted(predictions_df.collect()) == [
        ("A", "A", 0.5, 0.5, "A"),
        ("A", "B", 0.5, 0.5, "B"),
    ]
    unscored_rows = spark.read.parquet(f"{tmp_path}/unscored_pairings").collect()
    assert sorted(map("".join, unscored_rows)) == ["AXX", "XYX", "XYY", "YYY"]
