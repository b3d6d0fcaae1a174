"""Tests that deduplication is exact, only candidate duplicates are shuffled and CSV exports are compressed."""

import csv
import gzip
import re

import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import features
from tallyworks.operators import repeats
from tallyworks.sources.csv_files import export_tables
from tests.support import assert_same_rows, final_plan, write_tables


@pytest.mark.parametrize("clashing", [False, True])
def test_deduplication_is_exact_even_with_hash_collisions(spark, monkeypatch, clashing):
    if clashing:
        monkeypatch.setattr(
            repeats, "row_hash", lambda _columns, seed: F.lit(-1).cast("bigint")
        )
    duplicate_rows = [(None, None, None), (1, None, "a"), (None, 1, "a"), (1, 1, "")]
    unique_rows = [(n, 1, "b") for n in range(200)]
    df = spark.createDataFrame(
        duplicate_rows + unique_rows + duplicate_rows, "hash int, `a.b` int, row string"
    )
    deduplicated_df = repeats.deduplicate_rows(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(deduplicated_df.collect(), duplicate_rows + unique_rows)


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("season")
    match = {
        "tournament_year": 2022,
        "home_team_name": "A",
        "away_team_name": "B",
        "stadium": "North\r\nPark",
    }
    data_dir = write_tables(
        base_dir, match_results=[{**match, "match_id": n} for n in [*range(500), 7]]
    )
    return (
        export_tables(
            spark, data_dir, str(base_dir / "csv"), "match_results", "squads", "teams"
        ),
        base_dir / "csv",
    )


def test_csv_exports_are_compressed_and_preserve_all_rows(copies):
    rows = []
    for part_file in (copies[1] / "match_results").glob("*.csv.gz"):
        with gzip.open(part_file, "rt", newline="", encoding="utf-8") as csv_file:
            rows.extend(
                (int(row["match_id"]), row["stadium"])
                for row in csv.DictReader(csv_file)
            )
    assert_same_rows(rows, [(n, "North\r\nPark") for n in [*range(500), 7]])


def test_feature_job_shuffles_only_candidate_duplicates(
    spark, copies, tmp_path, monkeypatch
):
    plans, write = [], features.write_csv
    monkeypatch.setattr(
        features,
        "write_csv",
        lambda df, path: plans.append(final_plan(df)) or write(df, path),
    )
    features_df = features.build_team_features(
        spark, *copies[0], str(tmp_path / "out")
    ).table
    assert sorted(features_df.select("team", "matches_played").collect()) == [
        ("A", 500),
        ("B", 500),
    ]
    _, shuffle_input_plan = re.split(r"Exchange hashpartitioning\(.*stadium", plans[0])
    assert re.search(r"Filter .*marks", shuffle_input_plan)
