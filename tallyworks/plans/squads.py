"""Queries over stored squad pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import squads
from tallyworks.operators import squad_pages
from tallyworks.sources.csv_files import csv_copies
from tallyworks.sources.tables import load, table_path
from tallyworks.workspace import new_run_folder


def squad_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job and return the heading and player count of each table on each usable page."""
    return squads.scrape_squads(
        spark, table_path(data_dir, "squad_pages"), new_run_folder(spark, "scrape")
    ).table


def squad_caps_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the caps job and return the player count and average caps of each squad table that lists caps."""
    return squads.scrape_caps(
        spark, table_path(data_dir, "squad_pages"), new_run_folder(spark, "caps")
    ).table


def scraped_squad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table per year and team, using squad sizes scraped from the latest page for each URL."""
    pages_path = table_path(data_dir, "squad_pages")
    with csv_copies(spark, data_dir, "match_results", "teams") as csv_paths:
        return squads.scrape_then_build_features(
            spark, pages_path, *csv_paths, new_run_folder(spark, "scraped-features")
        ).table


def squad_rescrape_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2026-03-01"
) -> DataFrame:
    """Upsert squads in two loads, split by fetch time, and return each row with its change type in the second load."""
    folder = new_run_folder(spark, "squad-store")
    pages = load(spark, data_dir, "squad_pages")
    is_before_cutoff = F.col("fetched_at") < cutoff_date
    squads.merge_fetches(pages.filter(is_before_cutoff), folder, 1)
    squads.merge_fetches(pages.filter(~is_before_cutoff), folder, 2)
    return squads.read_stored_squads(spark, folder)


def scraped_heading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped headings that match no registered team, such as statistics sections, with their frequency."""
    squads_df = squad_pages.squad_rows(
        squad_pages.summarize_pages(load(spark, data_dir, "squad_pages"))
    )
    return squad_pages.find_unregistered_headings(
        squads_df, load(spark, data_dir, "teams")
    )
