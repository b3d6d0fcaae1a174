"""Tests for the feature jobs, using a season small enough to verify by hand, and for team name reconciliation."""

from datetime import datetime
from pathlib import Path
from unittest.mock import ANY

import pytest

from tallyworks.jobs import features
from tallyworks.operators import team_features, team_names
from tallyworks.plans import matches as queries
from tallyworks.sources.stored_table import StoredTable
from tallyworks.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_rows,
    run_sql,
    write_tables,
)

SEASON_CSV = """\
match_id,Year,Stage,Home Team Name,Away Team Name,Home Team Goals,Away Team Goals,Win conditions
1,2018,Group,A,B,2,0,
1,2018,Group,A,B,2,0,
2,2018,Group,B,C,1,1," "
3,2018,Semi-finals,B,C,0,1,C win after extra time
4,2018,Final,A,C,3,2,A after extra time
5,2018,,B,A,0,1,
6,2018,,,,,,
"""
TEAM_STAT_COLUMNS = ("goals_for", "goals_against", "matches_played", "wins", "win_rate")


@pytest.fixture
def inputs(tmp_path):
    contents = {
        "matches": SEASON_CSV,
        "squads": "Team,players_listed,year\n A ,23,2018\n",
        "teams": "team,confederation\nA,N\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return [str(tmp_path / f"{name}.csv") for name in contents]


def collect_sorted_by_team(df, *columns):
    return [tuple(row) for row in df.orderBy("team").select(*columns).collect()]


def test_rerun_overwrites_feature_output_and_returns_report(spark, inputs, tmp_path):
    output_path = str(tmp_path / "new" / "features")
    text_wins_df = features.build_team_features(
        spark, *inputs, output_path, "text", strip_squad_names=False
    ).table
    assert collect_sorted_by_team(text_wins_df, "wins", "players_listed") == [
        (1, None),
        (0, None),
        (0, None),
    ]

    result = features.build_team_features(spark, *inputs, output_path)
    assert collect_sorted_by_team(result.table, *TEAM_STAT_COLUMNS) == [
        (6, 2, 3, 3, 1.0),
        (1, 5, 4, 0, 0.0),
        (4, 4, 3, 1, 1 / 3),
    ]
    assert collect_sorted_by_team(
        result.table, "players_listed", "confederation", "appearances"
    )[0] == (23, "N", None)
    assert (result.report["rows"], result.report["columns"]) == (3, 11)
    assert [row.team for row in result.report["first_rows"]] == ["A", "B", "C"]
    assert len(read_csv_folder(output_path)) == 3


def test_lookup_files_and_win_conditions_column_are_optional(spark, tmp_path):
    (tmp_path / "matches.csv").write_text(
        "".join(line.rsplit(",", 1)[0] + "\n" for line in SEASON_CSV.splitlines())
    )
    paths = [
        str(tmp_path / name) for name in ("matches.csv", "no-squads", "no-teams", "out")
    ]
    features_df = features.build_team_features(spark, *paths, wins_from="text").table
    assert features_df.orderBy("team").first() == (
        2018,
        "A",
        6,
        2,
        3,
        4,
        None,
        None,
        None,
        None,
        None,
    )


def test_match_file_is_required(spark, inputs, tmp_path):
    with pytest.raises(FileNotFoundError):
        features.build_team_features(
            spark, str(tmp_path / "absent"), *inputs[1:], str(tmp_path / "out")
        )


@pytest.mark.parametrize("wins_from", ["score", "text"])
def test_precomputed_totals_give_same_rows_without_reading_matches(
    spark, inputs, tmp_path, wins_from
):
    matches_path, squads_path, teams_path = inputs
    Path(matches_path).write_text(
        SEASON_CSV
        + "1,2018,Group,A,D,,1,\n,2018,,D,D,1,0,E after a replay\n7,,Final,A,B,1,0,\n"
    )
    Path(squads_path).write_text(
        "team,players_listed,year\nA,23,2018\nA,23,2018\nA,,2018\n,20,2018\nB,21,\n"
    )
    missing_path = str(tmp_path / "absent")
    output_path = str(tmp_path / "out")
    lookup_paths = [(squads_path, missing_path), (missing_path, teams_path)]

    def collect_features(*paths, **kwargs):
        return features.build_team_features(
            spark, *paths, output_path, wins_from, **kwargs
        ).table.collect()

    expected = [collect_features(matches_path, *paths) for paths in lookup_paths]
    totals = features.store_match_totals(
        spark, matches_path, str(tmp_path / "shared"), wins_from
    )
    Path(matches_path).write_text(
        SEASON_CSV + "a row of the wrong width, which fails any job that reads it\n"
    )
    for paths, expected_rows in zip(lookup_paths, expected):
        assert_same_rows(
            collect_features(matches_path, *paths, totals=totals), expected_rows
        )
    with pytest.raises(FileNotFoundError):
        collect_features(missing_path, squads_path, teams_path, totals=totals)


def test_rejects_output_path_containing_an_input(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        features.build_team_features(spark, *inputs, f"file:{tmp_path}/elsewhere/..")
    assert (tmp_path / "matches.csv").read_text() == SEASON_CSV


def test_modelling_table_labels_finalists_from_final_only(spark, inputs, tmp_path):
    result = features.build_modelling_table(spark, *inputs, str(tmp_path / "out"))
    assert collect_sorted_by_team(
        result.table, "confederation", "appearances", "players_listed", "is_finalist"
    ) == [
        ("N", 0, 23.0, 1),
        ("OTHER", 0, 23.0, 0),
        ("OTHER", 0, 23.0, 1),
    ]
    expected_year_stats = {
        "squad_years": [2018],
        "squad_years_count": 1,
        "squad_years_table": ANY,
    }
    assert result.report == {**expected_year_stats, "rows_with_squad_size": 1}
    assert (
        tuple(read_csv_folder(tmp_path / "out")[0]) == team_features.MODELLING_COLUMNS
    )


def test_home_only_rules_without_squad_file(spark, inputs, tmp_path):
    paths = (inputs[0], str(tmp_path / "absent"), inputs[2], str(tmp_path / "out"))
    modelling_df = features.build_modelling_table(
        spark, *paths, team_features.HOME_ONLY_RULES
    ).table
    assert collect_sorted_by_team(
        modelling_df, *TEAM_STAT_COLUMNS, "is_finalist", "players_listed"
    ) == [
        (7, 2, 3, 4, 4 / 3, 1, None),
        (1, 3, 3, 0, 0.0, 1, None),
        (0, 0, 0, 1, 0.0, 1, None),
    ]


def test_prior_form_uses_previous_appearance(spark):
    seasons = [
        (1998, "A", 1, 0.1),
        (2006, "A", 2, 0.2),
        (2006, "A", 2, 0.2),
        (2010, "A", 3, 0.3),
        (2010, "B", 4, 0.4),
    ]
    seasons_df = spark.createDataFrame(
        seasons, "year int, team string, goal_diff bigint, win_rate double"
    )
    assert sorted(team_features.with_prior_form(seasons_df).collect()) == [
        (2006, "A", 1, 0.1)
    ] * 2 + [(2010, "A", 2, 0.2)]


def report(match_id, home_team, away_team):
    return (
        match_id,
        2018,
        datetime(2018, 6, 1),
        "Group",
        None,
        home_team,
        away_team,
        1,
        0,
        None,
        None,
    )


def test_totals_count_each_match_once_across_failed_and_repeated_loads(
    spark, tmp_path, monkeypatch
):
    first_batch_df = spark.createDataFrame(
        [report(1, "A", "B"), report(2, "C", "D")], SCHEMAS["match_results"]
    )
    second_batch_df = spark.createDataFrame(
        [report(2, "C", "D"), report(3, "A", "E")], SCHEMAS["match_results"]
    )
    store_dir = str(tmp_path)
    features.merge_matches(first_batch_df, store_dir, 1)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "rows_after")
        features.merge_matches(second_batch_df, store_dir, 2)
    for _ in range(2):
        features.merge_matches(second_batch_df, store_dir, 2)
    totals_table = features.open_totals_table(spark, store_dir)
    expected = [(2, "updated"), (1, "kept"), (1, "kept"), (1, "kept"), (1, "inserted")]
    assert (
        collect_sorted_by_team(
            totals_table.rows_with_change(), "matches_played", "change"
        )
        == expected
    )

    features.merge_matches(second_batch_df, store_dir, 3)
    assert collect_sorted_by_team(
        totals_table.rows_with_change(), "matches_played", "change"
    ) == [(count, "kept") for count, _ in expected]


# Synthetic test data: registered team names and their malformed variants.
REGISTERED_TEAMS = [
    "Alder",
    "Côte d'Aïr",
    "Birch & Elm",
    "Fir",
    "Far",
    "FC Oak",
    "Yew",
    "YEW",
    "楓",
]
SPELLING_CASES = {
    "Alder": ("Alder", "exact"),
    "YEW": ("YEW", "exact"),
    'td">Alder': ("Alder", "spelling"),
    "<b>Birch & Elm</b>": ("Birch & Elm", "spelling"),
    "\xa0Birch-elm* ": ("Birch & Elm", "spelling"),
    "楓*": ("楓", "spelling"),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}LDER": ("Alder", "spelling"),
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te d\N{RIGHT SINGLE QUOTATION MARK}Air": (
        "Côte d'Aïr",
        "spelling",
    ),
    "A\N{REPLACEMENT CHARACTER}der": ("Alder", "broken_character"),
    "C\N{REPLACEMENT CHARACTER}te d'A\N{REPLACEMENT CHARACTER}r": (
        "Côte d'Aïr",
        "broken_character",
    ),
    "Alder FC": ("Alder", "spelling"),
    "Alderfc": (None, "unmatched"),
    "Oak": (None, "unmatched"),
    "Alder[1]": (None, "unmatched"),
    "old alderi\N{REPLACEMENT CHARACTER}ns": ("Alder", "listed"),
    "Old Alderians": ("Alder", "listed"),
    "F\N{REPLACEMENT CHARACTER}r": (None, "ambiguous"),
    "yew": (None, "ambiguous"),
    "Aldor": (None, "unmatched"),
    "Alder United": (None, "unmatched"),
    "柳": (None, "unmatched"),
    "*": (None, "unmatched"),
}


def test_reconciles_only_unambiguous_names(spark):
    played_df = spark.createDataFrame(
        [(2018, name, 1) for name in SPELLING_CASES],
        "year int, team string, matches_played int",
    )
    teams_df = spark.createDataFrame(
        [(name, f"{name} league", 1, None, None) for name in REGISTERED_TEAMS],
        SCHEMAS["teams"],
    )
    aliases_df = spark.createDataFrame(
        [("Old Alderians", "Alder"), ("Aldor", "Unregistered")],
        "name string, team string",
    )
    expected = [
        (name, team, method, team and f"{team} league", 1)
        for name, (team, method) in SPELLING_CASES.items()
    ]
    assert_same_rows(
        team_names.reconcile_names(played_df, teams_df, aliases_df).collect(), expected
    )


def test_reconciled_features_aggregate_name_variants(spark, tmp_path):
    reports = [
        report(1, "Alder", "Stranger"),
        report(2, "ALDER", "Stranger"),
        report(3, "Stranger", "Alder FC"),
    ]
    data_dir = write_tables(
        tmp_path, match_results=reports, teams=[{"team": "Alder", "confederation": "N"}]
    )
    features_df = queries.reconciled_team_features(spark, data_dir)
    expected = [("Alder", 3, 2, "N"), ("Stranger", 3, 1, None)]
    assert (
        collect_sorted_by_team(
            features_df, "team", "matches_played", "wins", "confederation"
        )
        == expected
    )


def test_reconciliation_preserves_match_counts_per_name(spark, data_dir):
    rows = queries.team_name_reconciliation(spark, data_dir).collect()
    expected_counts = (
        queries.side_totals(spark, data_dir)
        .groupBy("team")
        .sum("matches_played")
        .collect()
    )
    assert sorted((row.name, row.side_count) for row in rows) == sorted(expected_counts)
    assert {row.team for row in rows} <= {
        None,
        *(team["team"] for team in read_rows(data_dir, "teams")),
    }


def test_approx_year_profile_is_exact_at_low_cardinality(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """
        SELECT tournament_year, count(*), len(list_distinct(list(home_team_name) || list(away_team_name))),
               count(DISTINCT match_id),
               count(DISTINCT (home_team_name, away_team_name)) FILTER (home_team_name || away_team_name IS NOT NULL)
        FROM match_results WHERE tournament_year IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(queries.approx_year_profile(spark, data_dir).collect(), exact_rows)
