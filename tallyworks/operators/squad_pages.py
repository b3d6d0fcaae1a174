"""Extract squad sizes from stored web pages.

Pages are summarized in the task that scans them, so their HTML never has to be joined or grouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.html_tables import table_columns, table_summaries
from tallyworks.functions.text import strip
from tallyworks.operators.ordering import explode_numbered, top_k
from tallyworks.operators.skew import repartition_if_small
from tallyworks.session import limit_python_batches

SUMMARY_SCHEMA = """
    url string, page_id bigint, fetched_at timestamp_ntz, year int,
    tables array<struct<heading: string, row_count: int>>"""
SQUAD_COLUMNS = ("team", "players_listed", "year")


def is_successful_fetch() -> Column:
    """Return a non-null boolean column that is true if the fetch returned a page."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False)) & F.isnotnull("html")


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Return the failed fetches with their HTTP status and failure `reason`."""
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .otherwise("no_content")
    )
    return pages.filter(~is_successful_fetch()).select(
        "page_id", "url", "fetched_at", "http_status", reason.alias("reason")
    )


def _prepare_for_parsing(pages: DataFrame) -> DataFrame:
    """Spread successful fetches across all cores and limit the session's Python batch size, as HTML rows are large."""
    limit_python_batches(pages.sparkSession)
    return repartition_if_small(pages.filter(is_successful_fetch()))


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one `SUMMARY_SCHEMA` row per successful fetch."""
    return _prepare_for_parsing(pages).select(
        "url",
        "page_id",
        "fetched_at",
        F.col("tournament_year").alias("year"),
        table_summaries("html").alias("tables"),
    )


def get_latest_per_url(summaries: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, breaking ties by the highest `page_id`."""
    return top_k(
        summaries, ["url"], [F.desc("fetched_at"), F.desc("page_id")], 1, "_age"
    ).drop("_age")


def squad_rows(summaries: DataFrame) -> DataFrame:
    """Return one row per table, with its heading as `team` and its non-header row count as `players_listed`."""
    tables = explode_numbered(summaries, "tables", "table_index", "table")
    columns = {
        "team": F.col("table.heading"),
        "players_listed": F.col("table.row_count") - 1,
    }
    return tables.withColumns(columns).drop("table")


def squad_caps(pages: DataFrame, header: str = "Caps") -> DataFrame:
    """Compute `player_count` and the column mean `avg_caps` for each table with a `header` cell in its first row.

    Each later row with a data cell counts as a player. Cells that are not one to nine digits are treated as unknown
    and excluded from the mean.
    """
    tables = table_columns("html", header).alias("tables")
    parsed = _prepare_for_parsing(pages).select("page_id", "tournament_year", tables)
    valid_caps = F.filter(
        "table.cells", lambda text: text.rlike(r"\A[0-9]{1,9}\z")
    ).cast("array<double>")
    mean = F.try_divide(
        F.aggregate("caps", F.lit(0.0), lambda total, caps: total + caps),
        F.size("caps"),
    )
    return (
        explode_numbered(parsed, "tables", "table_index", "table")
        .filter(F.isnotnull("table.cells"))
        .withColumn("caps", valid_caps)
        .select(
            "page_id",
            "table_index",
            "table.heading",
            "tournament_year",
            F.size("table.cells"),
            mean,
        )
        .toDF("page_id", "table_index", "team", "year", "player_count", "avg_caps")
    )


def find_unregistered_headings(squads: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the stripped `squad_rows` headings that match no registered team, with occurrence statistics."""
    return (
        squads.groupBy(strip("team").alias("heading"))
        .agg(
            F.count("*").alias("table_count"),
            F.countDistinct("page_id").alias("page_count"),
            F.countDistinct("url").alias("url_count"),
            F.min("players_listed").alias("min_players"),
            F.max("players_listed").alias("max_players"),
        )
        .join(teams.select(F.col("team").alias("heading")), "heading", "left_anti")
    )
