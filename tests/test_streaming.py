"""Tests that streaming jobs match their batch equivalents, including after a mid-batch failure and restart."""

import pytest
from pyspark.errors import StreamingQueryException
from tallyworks.operators import brackets, evaluation
from tallyworks.operators.preparation import category_or_unknown
from tallyworks.plans import brackets_sql, evaluation_sql, matches_sql, robots_sql
from tallyworks.plans.evaluation import FORECASTS
from tallyworks.sources import files
from tallyworks.sources.tables import load
from tallyworks.streaming import candidates, dust, matches
from tallyworks.streaming.runner import (
    run_available_now,
    foreach_batch,
    read_parquet_stream,
    replay,
)
from tests.support import assert_matches_sql, read_rows, settings, write_rows


class IncrementalJobRunner:
    """Writes an edge-case table as three files and runs a streaming job to completion after each one."""

    def __init__(self, spark, data_dir, folder, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = str(folder)
        self.monkeypatch = monkeypatch

    def run(self, table, job, failure_point=None):
        """Run `job` over `table` in three batches, optionally failing and retrying the second.

        `failure_point` pairs a stored table's name with whether to fail just "before" or "after" its commit.
        """
        rows = read_rows(self.data_dir, table)
        for batch_index in range(3):
            write_rows(
                f"{self.folder}/in/{batch_index}.parquet", table, rows[batch_index::3]
            )
            if failure_point and batch_index == 1:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(files, "touch", self.failing_touch(*failure_point))
                    run_available_now(
                        job(read_parquet_stream(self.spark, f"{self.folder}/in", table))
                    )
            run_available_now(
                job(read_parquet_stream(self.spark, f"{self.folder}/in", table))
            )

    def failing_touch(self, table_name, moment):
        original_touch = files.touch

        def touch_with_failure(spark, path):
            should_fail = path.startswith(f"{self.folder}/{table_name}/")
            if not should_fail or moment == "after":
                original_touch(spark, path)
            if should_fail:
                raise OSError("power cut")

        return touch_with_failure


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path, monkeypatch):
    return IncrementalJobRunner(spark, awkward_dir, tmp_path, monkeypatch)


def test_match_ingest(spark, awkward_dir, deliveries):
    base_dir = deliveries.folder
    deliveries.run(
        "match_results", lambda stream: matches.ingest_reports(stream, base_dir)
    )
    assert_matches_sql(
        matches.read_matches(spark, base_dir),
        awkward_dir,
        matches_sql.STREAM_MATCH_INGEST,
    )
    quarantined_rows = matches.read_matches(spark, base_dir, "missing_team").collect()
    assert quarantined_rows and all(
        None in (row.home_team, row.away_team) for row in quarantined_rows
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_team_totals(spark, awkward_dir, deliveries, moment):
    base_dir = deliveries.folder
    teams_df = load(spark, awkward_dir, "teams")
    deliveries.run(
        "match_results",
        lambda stream: matches.maintain_team_totals(stream, teams_df, base_dir),
        ("totals", moment),
    )
    totals_table = matches.get_team_totals_table(spark, base_dir)
    assert_matches_sql(
        totals_table.rows(), awkward_dir, matches_sql.STREAM_TEAM_YEAR_TOTALS
    )


def test_team_totals_join_shuffles_only_required_columns(spark, awkward_dir, tmp_path):
    teams_df = load(spark, awkward_dir, "teams")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with replay(spark, awkward_dir, "match_results") as stream:
            query = (
                matches.maintain_team_totals(stream, teams_df, str(tmp_path))
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
    totals_table = matches.get_team_totals_table(spark, str(tmp_path))
    assert_matches_sql(
        totals_table.rows(), awkward_dir, matches_sql.STREAM_TEAM_YEAR_TOTALS
    )

    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    while plan.nodeName() != "SortMergeJoin":
        plan = plan.children().head()
    shuffled_columns = [
        sorted(side.schema().fieldNames()) for side in (plan.left(), plan.right())
    ]
    assert shuffled_columns == [
        ["goals_against", "goals_for", "matches_played", "team", "wins", "year"],
        ["confederation", "team"],
    ]


def test_dust_totals(spark, awkward_dir, deliveries):
    base_dir = deliveries.folder
    targets_df = load(spark, awkward_dir, "floor_targets")
    deliveries.run(
        "robot_positions",
        lambda stream: dust.maintain_dust_totals(stream, targets_df, base_dir),
        ("totals", "before"),
    )
    assert_matches_sql(
        dust.get_dust_totals_table(spark, base_dir).rows(),
        awkward_dir,
        robots_sql.STREAM_DUST_COLLECTED,
    )


def test_model_metrics(spark, awkward_dir, deliveries):
    def job(stream):
        predictions_df = evaluation.unpivot_valid_predictions(
            stream, "made_finals", FORECASTS, [category_or_unknown()]
        )
        return candidates.maintain_metrics(predictions_df, deliveries.folder)

    deliveries.run("candidates", job, ("metrics", "after"))
    metrics_table = candidates.get_metrics_table(spark, deliveries.folder)
    assert_matches_sql(
        metrics_table.rows(), awkward_dir, evaluation_sql.STREAM_MODEL_METRICS
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_bracket_seeds(spark, awkward_dir, deliveries, moment):
    def job(stream):
        return candidates.keep_seeds(
            brackets.with_score(stream, "panel_prob"), deliveries.folder
        )

    deliveries.run("candidates", job, ("seeds", moment))
    seeds_table = candidates.get_seeds_table(spark, deliveries.folder)
    assert_matches_sql(
        seeds_table.rows(), awkward_dir, brackets_sql.STREAM_BRACKET_SEEDS
    )


def test_replay_emits_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    batch_sizes = []
    with replay(spark, awkward_dir, "squads") as stream:
        run_available_now(
            foreach_batch(
                stream,
                str(tmp_path),
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        len(read_rows(awkward_dir, "squads")),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
