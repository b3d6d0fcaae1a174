"""Tests for CSV I/O and the raw file ingestion jobs. All files, including the malformed ones, are synthetic."""

import csv
import itertools
from datetime import datetime
from unittest.mock import ANY

import pytest

from tallyworks.jobs import ingest
from tallyworks.sources.csv_files import (
    SPLIT_FILES_SETTING,
    CsvLayout,
    CsvOptions,
    read_csv,
    read_inferred_csv,
    read_optional_csv,
    read_text_records,
    write_csv,
)
from tests.support import assert_same_rows, read_csv_folder, settings

LAYOUT = CsvLayout("name string, year int, note string", required=("name",))

# All strings of length 1 to 3 built from "a" and the characters that CSV treats specially.
TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in itertools.product('a "\\,\n\r#\t', repeat=size)
]
TEXTS += ["NA", "null", "\\N", "楓", "x" * 20_000]


def write_csv_file(folder, text: str, name: str = "input.csv") -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_round_trip_preserves_text(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate([*TEXTS, '"\0', "\n\0"])] + [
        (None, None, None)
    ]
    written_df = write_csv(
        spark.createDataFrame(rows, LAYOUT.schema), str(tmp_path / "out")
    )
    assert_same_rows(written_df.collect(), rows)
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), LAYOUT).collect(), rows)
    assert sorted(row["note"] for row in read_csv_folder(tmp_path / "out")) == sorted(
        row[2] or "" for row in rows
    )


@pytest.mark.parametrize("name", ["notes.txt", "partners.csv", "p"])
def test_refuses_to_overwrite_non_spark_files(spark, tmp_path, name):
    for path in (write_csv_file(tmp_path, "keep me", name), str(tmp_path)):
        with pytest.raises(FileExistsError, match=name):
            write_csv(spark.range(1), path)
    assert (tmp_path / name).read_text() == "keep me"


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_reads_stdlib_csv_writer_output_exactly(spark, tmp_path, line_end, encoding):
    rows = [(text, i, text) for i, text in enumerate(TEXTS)]
    with open(tmp_path / "input.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("name", "year", "note"), *rows]
        )
    assert_same_rows(read_csv(spark, str(tmp_path), LAYOUT).collect(), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_can_be_split_across_partitions(spark, tmp_path, line_end):
    lines = ["name,year", *(f'"a, ""{i}""",{i}' for i in range(2000))]
    with settings(
        spark, {SPLIT_FILES_SETTING: True, "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        df = read_csv(spark, write_csv_file(tmp_path, line_end.join(lines)), LAYOUT)
        assert df.rdd.getNumPartitions() > 3
        assert_same_rows(df.collect(), [(f'a, "{i}"', i) for i in range(2000)])


def test_columns_are_matched_by_header_name(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path, "Year , v1.0`s,\tNAME\n1998.0,1,NA\n-2.9,,b\n2e3,,c\n"
        ),
        LAYOUT,
    )
    assert df.columns == ["year", "v1.0`s", "name"]
    assert df.collect() == [(1998, "1", "NA"), (-2, None, "b"), (2000, None, "c")]


def test_configured_null_tokens_are_read_as_null(spark, tmp_path):
    path = write_csv_file(tmp_path, "name,year\nNA,NA\n")
    assert read_csv(spark, path, LAYOUT, CsvOptions(null_tokens=("NA",))).collect() == [
        (None, None)
    ]


@pytest.mark.parametrize(
    ("header", "problem"),
    [("year,note", "missing"), ("name, Name", "several"), ("name,NAME", "several")],
)
def test_rejects_headers_with_missing_or_duplicate_columns(
    spark, tmp_path, header, problem
):
    with pytest.raises(ValueError, match=problem):
        read_csv(spark, write_csv_file(tmp_path, f"{header}\n"), LAYOUT)


def test_header_mismatch_between_files_fails(spark, tmp_path):
    write_csv_file(tmp_path, "name,note\na,b\n", "1.csv")
    write_csv_file(tmp_path, "note,name\nb,a\n", "2.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), LAYOUT).collect()


@pytest.mark.parametrize("content", [None, "", "name\n"])
def test_optional_file_may_be_missing_or_empty(spark, tmp_path, content):
    path = (
        str(tmp_path / "absent")
        if content is None
        else write_csv_file(tmp_path, content)
    )
    df = read_optional_csv(spark, path, LAYOUT)
    assert (df.dtypes, df.count()) == (
        [("name", "string"), ("year", "int"), ("note", "string")],
        0,
    )


def test_text_records_preserve_variable_field_counts(spark, tmp_path):
    text = 'a,b\n" x ",\n1\n"p,""q""\nr",,3, \n,\n'
    records_df = read_text_records(spark, write_csv_file(tmp_path, text))
    assert [row.fields for row in records_df.collect()] == list(
        csv.reader(text.splitlines(keepends=True))
    )


def test_type_inference_uses_all_rows(spark, tmp_path):
    header = "whole,late float,special,blank,spaces,suffixed\n"
    text = header + "1,1,NaN,,1,1\n" * 5000 + "-7,1.0,-Infinity,, ,85d\n,,,,,\n"
    column_profiles = ingest.describe_csv(
        spark, write_csv_file(tmp_path, text)
    ).table.collect()
    assert [row.inferred_type for row in column_profiles] == [
        "integer",
        "float",
        "float",
        "empty",
        "text",
        "text",
    ]
    assert column_profiles[1] == ("late float", 2, "float", 5002, 1)


def test_infers_schema_for_file_without_layout(spark, tmp_path):
    df = read_inferred_csv(
        spark,
        write_csv_file(tmp_path, "Id,Rate,Note,Blank\n9000000001,1,7,\n,-inf,x,\n"),
    )
    assert df.dtypes == [
        ("Id", "bigint"),
        ("Rate", "double"),
        ("Note", "string"),
        ("Blank", "double"),
    ]
    assert df.collect() == [
        (9_000_000_001, 1.0, "7", None),
        (None, float("-inf"), "x", None),
    ]


def test_hand_edited_squad_file_is_normalized_and_summarized(spark, tmp_path):
    text = " Team ,PLAYERS_LISTED,Year \n\xa0A b\t,23,2022.7\n ,-1,1998\n,,\n"
    result = ingest.load_squads(spark, write_csv_file(tmp_path, text))
    assert result.table.collect() == [
        ("A b", 23, 2022),
        (None, -1, 1998),
        (None, None, None),
    ]
    assert result.report == {
        "rows": 3,
        "columns": 3,
        "years": [1998, 2022],
        "years_count": 2,
        "years_table": ANY,
    }


@pytest.mark.parametrize(
    ("year", "ansi"),
    [("soon", True), ("2022d", False), ("NaN", False), ("1e12", False)],
)
def test_load_fails_on_invalid_year(spark, tmp_path, year, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match=f"'year'.*{year}"
    ):
        ingest.load_squads(
            spark, write_csv_file(tmp_path, f"team,players_listed,year\nA,23,{year}\n")
        )


def test_match_ingest_keeps_amended_rows_and_quarantines_rows_with_missing_team(
    spark, tmp_path
):
    header = "Year,kickoff_at,Home Team Name,Away Team Name,Home Team Goals,Away Team Goals\n"
    path = write_csv_file(
        tmp_path,
        header
        + "1998.0,1998-06-10 17:30:00,A,B,2.0,1.0\n" * 2
        + ",,A,B,2.0,\n1998.0,,A,,,\n",
    )
    for _ in range(2):
        clean_df = ingest.ingest_matches(spark, path, str(tmp_path / "out")).table
    kickoff = datetime(1998, 6, 10, 17, 30)
    assert_same_rows(
        clean_df.collect(),
        [(1998, kickoff, "A", "B", 2, 1), (None, None, "A", "B", 2, None)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/outcome=missing_team").collect() == [
        (1998, None, "A", None, None, None)
    ]
