"""Tests name reconciliation against a brute-force search over all teams and aliases. All names are synthetic."""

import random
import re
import unicodedata

import pytest

from tallyworks.operators import team_names
from tallyworks.plans.matches import team_name_reconciliation
from tests.support import assert_same_rows, read_rows, write_tables

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def normalize_name(text):
    decomposed = unicodedata.normalize(
        "NFKD", re.sub("<[^>]*>", "", text or "").rpartition(">")[2]
    ).lower()
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    tokens = re.findall(rf"(?:[^\W_]|{REPLACEMENT_CHAR})+", unaccented)
    return "".join(tokens[:-1] if tokens[-1:] == ["fc"] else tokens)


def assert_matches_brute_force(spark, data_dir):
    team_keys = {
        row["team"]: normalize_name(row["team"]) for row in read_rows(data_dir, "teams")
    }
    alias_edges = [
        (normalize_name(row["name"]), normalize_name(row["team"]))
        for row in read_rows(data_dir, "team_aliases")
    ]

    def find_candidates(name):
        matches_name = re.compile(
            normalize_name(name).replace(REPLACEMENT_CHAR, ".") or "(?!)"
        ).fullmatch
        if candidates := {name} & team_keys.keys() or {
            team for team in team_keys if matches_name(team_keys[team])
        }:
            return candidates
        reachable = [
            target for source, target in alias_edges if target and matches_name(source)
        ]
        for key in reachable:
            matched_teams = {team for team in team_keys if team_keys[team] == key}
            candidates |= matched_teams
            reachable += {
                target
                for source, target in alias_edges
                if target and source == key and not matched_teams
            } - set(reachable)
        return candidates

    rows = team_name_reconciliation(spark, data_dir).select("name", "team").collect()
    assert_same_rows(
        rows,
        [
            (
                name,
                (
                    min(candidates)
                    if len(candidates := find_candidates(name)) == 1
                    else None
                ),
            )
            for name, _ in rows
        ],
    )
    return dict(rows)


def write_names(data_dir, raw_names, teams, aliases):
    matches = [
        {"tournament_year": 2018, "home_team_name": name, "away_team_name": name}
        for name in raw_names
    ]
    return write_tables(
        data_dir,
        match_results=matches,
        teams=[{"team": team} for team in teams],
        team_aliases=aliases,
    )


def test_sample_names_match_brute_force(spark, sample_dir):
    assert_matches_brute_force(spark, sample_dir)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_names_and_aliases_match_brute_force(spark, tmp_path, seed):
    rng = random.Random(seed)

    def generate_names(count):
        return [
            "".join(
                rng.choices(
                    [*"abcdeÉ𠀋 >", REPLACEMENT_CHAR, "<i>", " FC"], k=rng.randint(1, 4)
                )
            )
            for _ in range(count)
        ]

    aliases = [*zip(generate_names(250), generate_names(250)), (None, "a"), ("a", None)]
    assert_matches_brute_force(
        spark,
        write_names(tmp_path, generate_names(1500), set(generate_names(25)), aliases),
    )


def test_long_alias_chain_resolves_in_few_iterations(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    original_materialize = team_names.materialize
    monkeypatch.setattr(
        team_names,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    alias_chain = [(f"Name {i}", f"NAME {i + 1} FC") for i in range(200)]
    data_dir = write_names(tmp_path, ["name 0"], ["Name 200"], alias_chain)
    assert (
        assert_matches_brute_force(spark, data_dir) == {"name 0": "Name 200"}
        and len(materialized_dfs) < 15
    )
