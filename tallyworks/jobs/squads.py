"""Scrape squad sizes from stored pages: as a full batch, upstream of the feature job, or incrementally."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.features import build_team_features
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import squad_pages
from tallyworks.sources import files, tables
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS, StoredTable
from tallyworks.workspace import materialize, run_concurrently


def scrape_squads(
    spark: SparkSession, pages_path: str, output_dir: str, newest_only: bool = False
) -> JobResult:
    """Write each team's heading and listed player count to `squads`, and fetch failures to `failed_fetches`."""
    files.require_disjoint_paths(spark, output_dir, pages_path)
    pages_df = tables.read_parquet(spark, pages_path, "squad_pages")

    def write_squads() -> DataFrame:
        summaries_df = materialize(squad_pages.summarize_pages(pages_df))
        squads_df = squad_pages.squad_rows(
            squad_pages.get_latest_per_url(summaries_df)
            if newest_only
            else summaries_df
        )
        write_csv(squads_df.select(*squad_pages.SQUAD_COLUMNS), f"{output_dir}/squads")
        return squads_df.select("page_id", "table_index", *squad_pages.SQUAD_COLUMNS)

    def write_failed_fetches() -> int:
        return tables.write_table(
            squad_pages.failed_fetches(pages_df), f"{output_dir}/failed_fetches"
        ).count()

    result_df, failure_count = run_concurrently(
        spark, write_squads, write_failed_fetches
    )
    return finish_job("scrape_squads", result_df, failed_fetches=failure_count)


def scrape_caps(spark: SparkSession, pages_path: str, output_path: str) -> JobResult:
    """Write a CSV of each squad's player count and average caps, parsed from the pages' player rows."""
    files.require_disjoint_paths(spark, output_path, pages_path)
    caps_df = materialize(
        squad_pages.squad_caps(tables.read_parquet(spark, pages_path, "squad_pages"))
    )
    write_csv(caps_df, output_path)
    return finish_job("scrape_caps", caps_df)


def scrape_then_build_features(
    spark: SparkSession,
    pages_path: str,
    matches_path: str,
    teams_path: str,
    output_dir: str,
    resume: bool = False,
) -> JobResult:
    """Scrape the latest page for each URL into a squad file, then build the feature table from that file.

    With `resume`, scraping is skipped if a previous run wrote the squad file successfully.
    """
    files.require_disjoint_paths(
        spark, output_dir, pages_path, matches_path, teams_path
    )
    squads_path = f"{output_dir}/squads"
    if not (resume and files.exists(spark, f"{squads_path}/_SUCCESS")):
        scrape_squads(spark, pages_path, output_dir, newest_only=True)
    return build_team_features(
        spark, matches_path, squads_path, teams_path, f"{output_dir}/features"
    )


def _open_pages_table(
    spark: SparkSession, store_dir: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StoredTable:
    return StoredTable(
        spark, f"{store_dir}/pages", squad_pages.SUMMARY_SCHEMA, ["url"], buckets
    )


def merge_fetches(
    pages: DataFrame, store_dir: str, load_no: int, buckets: int = DEFAULT_NUM_BUCKETS
) -> None:
    """Upsert fetched pages into the squad store. A newer valid fetch replaces all rows for its URL.

    A new store is hash-partitioned by URL into `buckets` buckets. Each load reads only the buckets its URLs hash to.
    """
    latest_df = squad_pages.get_latest_per_url(squad_pages.summarize_pages(pages))
    _open_pages_table(pages.sparkSession, store_dir, buckets).merge(
        load_no, latest_df, "fetched_at", "page_id"
    )


def read_stored_squads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored squad rows with each URL's change type in the latest load: "inserted", "replaced" or "kept"."""
    squads_df = squad_pages.squad_rows(
        _open_pages_table(spark, store_dir).rows_with_change("replaced")
    )
    return squads_df.select(
        "url", "table_index", "page_id", *squad_pages.SQUAD_COLUMNS, "change"
    )
