"""Publish rankings, knockout results and head-to-head predictions from scored candidates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import brackets, head_to_head
from tallyworks.operators.ordering import sort_with_row_numbers
from tallyworks.sources import files, tables
from tallyworks.sources.csv_files import write_csv
from tallyworks.workspace import materialize, run_concurrently


def write_ranking(candidates: DataFrame, output_dir: str) -> JobResult:
    """Write a global ranking of all candidates, null scores last, sorted by `place` within and across files."""
    ranking_df = sort_with_row_numbers(
        candidates, [F.desc_nulls_last("score"), "candidate_id"], "place"
    )
    write_csv(ranking_df, f"{output_dir}/ranking")
    return finish_job("write_ranking", ranking_df)


def write_knockout(
    candidates: DataFrame, output_dir: str, size: int = brackets.FIELD_SIZE
) -> JobResult:
    """Write the knockout matches for each bracket's top `size` candidates, and the brackets with no matches."""
    unfilled_df = brackets.unfilled_brackets(candidates, size, fewest=2)
    return _write_bracket_results(
        "knockout_matches",
        brackets.build_match_report(candidates, size),
        unfilled_df,
        output_dir,
    )


def write_champion_flags(
    candidates: DataFrame, output_dir: str, size: int = brackets.FIELD_SIZE
) -> JobResult:
    """Write all candidates with each bracket's champion flagged, and the brackets with no champion."""
    unfilled_df = brackets.unfilled_brackets(candidates, size, fewest=1)
    return _write_bracket_results(
        "champion_flags",
        brackets.flag_champions(candidates, size),
        unfilled_df,
        output_dir,
    )


def write_tournament(
    candidates: DataFrame, output_dir: str, size: int = brackets.FIELD_SIZE
) -> JobResult:
    """Run `write_knockout` and write the champion flags concurrently. Return the knockout result."""
    write_flags = partial(
        write_csv,
        brackets.flag_champions(candidates, size),
        f"{output_dir}/champion_flags",
    )
    return run_concurrently(
        candidates.sparkSession,
        partial(write_knockout, candidates, output_dir, size),
        write_flags,
    )[0]


def _write_bracket_results(
    name: str, df: DataFrame, unfilled_df: DataFrame, output_dir: str
) -> JobResult:
    def write_results() -> DataFrame:
        result_df = materialize(df)
        write_csv(result_df, f"{output_dir}/{name}")
        return result_df

    result_df, unfilled_count = run_concurrently(
        df.sparkSession,
        write_results,
        lambda: write_csv(unfilled_df, f"{output_dir}/unfilled_brackets").count(),
    )
    return finish_job(name, result_df, unfilled_brackets=unfilled_count)


def predict_pairing_winners(
    reports: DataFrame, candidates: DataFrame, output_dir: str
) -> JobResult:
    """Predict the winner of each pairing in the match reports and quarantine pairings with an unscored team."""
    pairings_df = materialize(
        head_to_head.build_scored_pairings(
            reports, head_to_head.get_team_scores(candidates)
        )
    )
    tables.write_table(
        head_to_head.find_unscored_pairings(pairings_df),
        f"{output_dir}/unscored_pairings",
    )
    return finish_job("pick_pairings", head_to_head.predict_winners(pairings_df))


def resolve_brackets(
    spark: SparkSession,
    candidates_path: str,
    output_dir: str,
    probability: str = "panel_prob",
    size: int = brackets.FIELD_SIZE,
) -> JobResult:
    """Simulate the brackets of a candidates table, scored by the given probability column, and flag the champions."""
    files.require_disjoint_paths(spark, output_dir, candidates_path)
    return write_tournament(
        brackets.with_score(spark.read.parquet(candidates_path), probability),
        output_dir,
        size,
    )
