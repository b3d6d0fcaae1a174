"""Tests for input files with null tokens, extra columns, blank lines or unusual numbers. All files are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyworks.cli import main
from tallyworks.jobs import animals, features, ingest
from tallyworks.sources.csv_files import read_optional_csv, read_text_records
from tallyworks.sources.tables import SCHEMAS
from tests.support import read_csv_folder, settings, write_rows

pytestmark = pytest.mark.usefixtures("spark")

MATCHES_CSV = "year,home_team,away_team,home_goals,away_goals,attendance\n2018,A,Old B,1,0,NA\n2018,A,Old B,1,0,\n"


@pytest.fixture
def deliver(tmp_path):
    def write(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write


def test_optional_file_may_have_many_leading_blank_lines(spark, deliver):
    path = deliver("squads.csv", "\n" * 100 + "team,players_listed,year\nA,23,2018\n")
    assert read_optional_csv(spark, path, ingest.SQUAD_CSV_LAYOUT).collect() == [
        ("A", 23, 2018)
    ]


def test_reports_all_distinct_years_in_corrupt_file(spark, deliver):
    path = deliver(
        "squads.csv",
        "team,players_listed,year\n"
        + "".join(f"A,23,{year}\n" for year in range(1500)),
    )
    report = ingest.load_squads(spark, path).report
    assert report["years_count"] == 1500
    assert sorted(
        row.year for row in spark.read.parquet(report["years_table"]).collect()
    ) == list(range(1500))


def test_text_records_can_be_split_across_partitions(spark, deliver):
    records = [[str(i)] * (1 + i % 3) for i in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_text_records(
            spark, deliver("a.csv", "\n".join(map(",".join, records))), split_files=True
        )
        assert df.rdd.getNumPartitions() > 3 and sorted(
            row.fields for row in df.collect()
        ) == sorted(records)


def test_feature_job_handles_null_tokens_and_extra_squad_columns(deliver, tmp_path):
    squads_path = deliver(
        "squads.csv",
        "team,year,players_listed,Avg. Age,wins\nA,2018,23,27.5,NA\nA,2018,23,26,4\n",
    )
    paths = [
        deliver("matches.csv", MATCHES_CSV),
        squads_path,
        str(tmp_path / "absent"),
        str(tmp_path / "out"),
    ]
    main(
        [
            "build-team-features",
            *paths,
            "--all-squad-columns",
            "--split-files",
            "--null-tokens",
            "NA",
        ]
    )
    rows = [
        (row["team"], row["wins"], row["avg. age"], row["squad_wins"])
        for row in read_csv_folder(paths[-1])
    ]
    assert sorted(rows) == [
        ("A", "1", "26.0", "4"),
        ("A", "1", "27.5", ""),
        ("Old B", "0", "", ""),
    ]


def test_load_csv_infers_schema(spark, deliver, tmp_path):
    main(
        [
            "load-csv",
            deliver("a.csv", "id,rate,note\n1,inf, NA\nNULL,NaN,None\n"),
            str(tmp_path / "out"),
        ]
    )
    df = spark.read.parquet(str(tmp_path / "out"))
    assert df.dtypes == [("id", "bigint"), ("rate", "double"), ("note", "string")]
    assert df.collect() == [(1, float("inf"), " NA"), (None, None, None)]


def test_alias_file_resolves_renamed_teams(deliver, tmp_path):
    inputs = {
        "matches.csv": MATCHES_CSV,
        "teams.csv": "team\nB\nC\n",
        "aliases.csv": "name,team\nOld B,B\nA,B\nA,C\n",
    }
    paths = [deliver(*file) for file in inputs.items()]
    main(["reconcile-team-names", *paths, str(tmp_path / "out"), "--null-tokens", "NA"])
    resolutions = {
        row["name"]: (row["team"], row["method"])
        for row in read_csv_folder(tmp_path / "out")
    }
    assert resolutions == {"Old B": ("B", "listed"), "A": ("", "ambiguous")}


def test_batch_resent_with_wider_types_is_deduplicated(spark, tmp_path):
    batch_df = spark.createDataFrame(
        [(1, 2018, None, None, None, "A", "B", 1, 0, None, 5)], SCHEMAS["match_results"]
    )
    widened_cols = {
        name: F.col(name).cast("bigint") for name in ("tournament_year", "attendance")
    }
    features.merge_matches(batch_df, str(tmp_path), 1)
    features.merge_matches(
        batch_df.withColumns({**widened_cols, "referee": F.lit("R")}).drop("stage"),
        str(tmp_path),
        2,
    )
    assert [
        row.matches_played
        for row in features.open_totals_table(spark, str(tmp_path)).rows().collect()
    ] == [1, 1]


def test_json_number_literals_are_preserved(spark, tmp_path):
    numbers = ["1e999", "0.0001", "12345678.5", "-0.1234567890123456789012345", "1.50"]
    values = [*numbers, '[{"n1":1e999,"s":"n2\\"3"},0.0001,true]']
    record = (
        "{" + ",".join(f'"{key}":{value}' for key, value in enumerate(values)) + "}"
    )
    invalid_docs = [
        f'[{{"a": {number}}}]' for number in ("01", "1.", "+1", ".5", "1 2")
    ] + ["[{1: 2}]", "[1]"]
    path = write_rows(
        tmp_path / "in.parquet",
        "animal_metadata",
        enumerate([f"[{record} ]", *invalid_docs]),
    )
    scanned_df = animals.scan_metadata(spark, path, str(tmp_path / "scan")).table
    assert [row.key_value for row in scanned_df.collect()] == values
    animals.repair_metadata(spark, path, str(tmp_path / "out"))
    assert spark.read.text(f"{tmp_path}/out/metadata").collect() == [(record,)]
