"""Tests that the seeding stream detects changes from its state and writes only the changed rows."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import brackets
from tallyworks.sources.stored_table import StoredTable
from tallyworks.streaming import candidates, seeding
from tallyworks.streaming.runner import run_available_now
from tests.support import assert_same_rows

SCORED_SCHEMA = "candidate_id bigint, bracket_id bigint, team string, score double"


def run_micro_batch(df, base_dir, job):
    df.write.parquet(f"{base_dir}/in", mode="append")
    run_available_now(
        job(
            df.sparkSession.readStream.schema(df.schema).parquet(f"{base_dir}/in"),
            str(base_dir),
        )
    )


def test_seeding_writes_only_changed_matches_without_reading_target_table(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        (2**60 + n, 1, team, 1 - n / 10) for n, team in enumerate("abcde")
    ] + [(7, 2, "x", 0.5)]
    noop_rows = [initial_rows[0], initial_rows[5], (8, 2, "unscored", None)]
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "versions")
        for rows in (initial_rows * 2, noop_rows, [(9, 1, "late", 0.75)]):
            run_micro_batch(
                spark.createDataFrame(rows, SCORED_SCHEMA),
                tmp_path,
                candidates.keep_seeds,
            )
    updates_df = candidates.get_seeds_table(spark, str(tmp_path)).rows_after(0)
    assert sorted(
        map(
            tuple,
            updates_df.select(
                "load", "seed", "candidate_id", "team", "opponent"
            ).collect(),
        )
    ) == [
        (2, 3, 2**60 + 2, "c", "late"),
        (2, 4, 9, "late", "c"),
        (2, 5, 2**60 + 3, "d", "e"),
        (2, 6, 2**60 + 4, "e", "d"),
    ]


def test_skewed_bracket_with_ties_is_prefiltered_before_shuffle(spark, tmp_path):
    scored_df = spark.range(0, 90_000, 1, 3).select(
        F.col("id").alias("candidate_id"),
        F.when(F.col("id") % 1000 == 0, F.col("id") % 7)
        .otherwise(-1)
        .alias("bracket_id"),
        F.format_string("team %d", "id").alias("team"),
        (F.pmod(F.hash("id"), F.lit(50)) / 50).alias("score"),
    )
    assert (
        seeding._prefilter_top_entrants(scored_df, 16).filter("bracket_id = -1").count()
        <= 9 * 16
    )
    for predicate in ("candidate_id >= 45000", "candidate_id < 45000"):
        run_micro_batch(scored_df.filter(predicate), tmp_path, candidates.keep_seeds)
    actual_df = candidates.get_seeds_table(spark, str(tmp_path)).rows()
    expected_df = brackets.with_first_opponents(
        brackets.select_top_seeds(scored_df, 16)
    ).select(actual_df.columns)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_seeding_requires_at_least_one_seed(spark):
    with pytest.raises(ValueError, match="at least one seed"):
        seeding.compute_seed_updates(spark.createDataFrame([], SCORED_SCHEMA), 0)
