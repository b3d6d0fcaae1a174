"""Tests that profiles and their reports have the same schema regardless of table size."""

import pytest

from tallyworks.jobs import ingest
from tallyworks.jobs.profiles import MAX_REPORT_VALUES, profile_table
from tallyworks.operators.profiling import column_profile, value_counts
from tests.support import assert_same_rows, settings
from tests.test_csv_files import write_csv_file


@pytest.mark.parametrize("years", [0, 3, MAX_REPORT_VALUES, 1500])
def test_report_keys_are_independent_of_year_count(spark, tmp_path, years):
    text = "team,players_listed,year\nno year,,\n" + "".join(
        f"A,23,{year}\nB,26,{year}\n" for year in range(years)
    )
    report = ingest.load_squads(spark, write_csv_file(tmp_path, text)).report
    assert list(report) == ["rows", "columns", "years", "years_count", "years_table"]
    assert (report["years"], report["years_count"]) == (
        list(range(years))[:MAX_REPORT_VALUES],
        years,
    )
    assert sorted(spark.read.parquet(report["years_table"]).collect()) == [
        (year, 2) for year in range(years)
    ]


@pytest.mark.parametrize("size", [0, 4, 3000])
def test_profile_counts_all_values_and_reports_most_frequent(spark, tmp_path, size):
    long_text = "x" * 500
    columns = [
        "id",
        f"if(id % 4 = 0, null, '{long_text}') AS `a.value`",
        "int(null) AS row_count",
    ]
    spark.range(size).selectExpr(*columns).write.parquet(str(tmp_path / "in"))
    result = profile_table(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), commonest=2
    )
    assert result.report == {
        "rows": size,
        "columns": 3,
        "non_null": {"id": size, "a.value": 3 * size // 4, "row_count": 0},
        "distinct_values": {"id": size, "a.value": min(size, 1), "row_count": 0},
        "commonest": {
            "id": ["0", "1"][:size],
            "a.value": ["x" * 80][:size],
            "row_count": [],
        },
    }
    repeated = [
        ("a.value", 2, long_text, 3 * size // 4),
        ("a.value", 2, None, size // 4),
        ("row_count", 3, None, size),
    ]
    assert_same_rows(
        result.table.collect(),
        [("id", 1, str(key), 1) for key in range(size)] + repeated[:size],
    )


def test_distinct_counts_compare_values_not_string_representations(spark):
    df = spark.sql(
        """VALUES (0.0D, array('a, b'), named_struct('x', 'null'), timestamp '2025-10-26 00:30:00Z', X'FF'),
                  (-0.0D, array('a', 'b'), named_struct('x', null), timestamp '2025-10-26 01:30:00Z', X'FE')"""
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert [
            row.distinct_values for row in sorted(column_profile(df).collect())
        ] == [1, 2, 2, 2, 2]
        assert len({row[:3] for row in value_counts(df).collect()}) == 9
