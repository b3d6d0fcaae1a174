"""Query plan tests: two-stage aggregation of skewed keys, single-pass reads and no full shuffle for rare cases."""

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import features
from tallyworks.operators import evaluation, medians, ordering, team_features
from tallyworks.plans.matches import HISTORY_TABLES, load_history
from tallyworks.sources import json_files, tables
from tallyworks.sources.csv_files import (
    MISSING_VALUE_MARKERS,
    CsvLayout,
    CsvOptions,
    csv_copies,
    read_csv,
)
from tests.support import assert_same_rows, final_plan


def get_hash_exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*)\)", final_plan(df))


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts them as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@pytest.fixture
def one_group(spark):
    df = spark.range(30_000, numPartitions=7)
    return df.selectExpr(
        "int(id < 0) AS g", "id / 3e4 AS score", "int(id % 2) AS label"
    )


def test_sketches_are_merged_in_two_stages(one_group):
    median_df = medians.approximate_medians(one_group, ["g"], ["score"])
    auc_df = evaluation.approximate_roc_auc(one_group, ["g"])
    assert all("_merger" in get_hash_exchanges(df)[-1] for df in (median_df, auc_df))
    assert median_df.first()[2:] == (30_000, pytest.approx(0.5, abs=0.001))
    assert auc_df.first()[1:] == (15_000, 15_000, pytest.approx(0.5, abs=0.004))


def test_large_top_k_prunes_rows_before_final_shuffle(one_group):
    top_df = ordering.top_k(one_group, ["g"], [F.desc("score")], 1024, "place")
    assert len(get_hash_exchanges(top_df)) == 2
    assert {row.place: round(row.score * 3e4) for row in top_df.collect()} == {
        n: 30_000 - n for n in range(1, 1025)
    }


def test_replicating_rows_does_not_shuffle_full_feature_table(spark, sample_dir):
    features_df = team_features.team_year_features(*load_history(spark, sample_dir))
    assert not any("win_rate" in keys for keys in get_hash_exchanges(features_df))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_report_scans_feature_file_once(spark, request, folder, tmp_path, monkeypatch):
    counters, original_write = [], features.write_csv

    def write_and_count_reads(df, path):
        counted_df, row_counter = with_row_counter(original_write(df, path))
        counters.append(row_counter)
        return counted_df

    monkeypatch.setattr(features, "write_csv", write_and_count_reads)
    with csv_copies(spark, request.getfixturevalue(folder), *HISTORY_TABLES) as inputs:
        result = features.build_team_features(spark, *inputs, str(tmp_path / "out"))
    rows_read = counters[0].value
    output_rows = result.table.collect()
    assert rows_read == result.report["rows"] == len(output_rows)
    preview_keys = sorted(row[:2] for row in output_rows)[: features.PREVIEW_ROWS]
    assert [row[:2] for row in result.report["first_rows"]] == preview_keys


def test_missing_value_markers_use_set_lookup(spark, tmp_path):
    null_lines = [f"{marker},{marker}" for marker in MISSING_VALUE_MARKERS]
    (tmp_path / "in.csv").write_text(
        "\n".join(
            ["team,size", *null_lines, ",", "na,1", "na,1", " NA,2.0", '"NA",3', ""]
        )
    )
    layout = CsvLayout("team string, size int")
    options = CsvOptions(MISSING_VALUE_MARKERS)
    df = read_csv(spark, str(tmp_path / "in.csv"), layout, options)
    populated_rows = [("na", 1), ("na", 1), (" NA", 2), (None, 3)]
    assert_same_rows(
        df.collect(), [(None, None)] * (len(null_lines) + 1) + populated_rows
    )
    assert "INSET" in final_plan(df)
    assert "= NA)" not in final_plan(df)


def test_json_file_listing_is_not_collected_to_python(spark, tmp_path, monkeypatch):
    for name, text in {"full.json": "[]", "empty.json": ""}.items():
        (tmp_path / name).write_text(text)
    with monkeypatch.context() as patch:
        for method_name in ("inputFiles", "collect", "toArrow", "toPandas"):
            patch.setattr(type(spark.range(0)), method_name, None)
        documents_df = json_files.read_json_documents(spark, str(tmp_path))
    assert documents_df.count() == 2
