"""Tests that Python workers hold only a few pages in memory, regardless of partition size. All pages are synthetic."""

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.functions import html_tables
from tallyworks.operators import squad_pages
from tallyworks.plans import squads as queries
from tallyworks.session import PYTHON_BATCH_SETTING
from tests.support import settings, write_tables

NUM_PAGES = 80


@pytest.fixture
def default_batches(spark):
    with settings(spark, {PYTHON_BATCH_SETTING: 1}):
        spark.conf.unset(PYTHON_BATCH_SETTING)
        yield


@pytest.fixture(scope="module")
def megabyte_pages(tmp_path_factory):
    pages = [
        (n, f"page-{n}", 2022, datetime(2026, 1, 1), 200, "x" * 2**20)
        for n in range(NUM_PAGES)
    ]
    match = {"tournament_year": 2022, "home_team_name": "A", "away_team_name": "B"}
    return write_tables(
        tmp_path_factory.mktemp("pages"), squad_pages=pages, match_results=[match]
    )


def measure_batch_size(html):
    def get_batch_size(pages: pa.Array) -> pa.Array:
        return pa.array([len(pages)] * len(pages), pa.int32())

    return F.arrow_udf(get_batch_size, "int")(html)


def assert_small_batches(df, column):
    batch_sizes = [row[column] for row in df.collect()]
    assert len(batch_sizes) == NUM_PAGES and max(batch_sizes) <= 8


def test_arrow_batch_is_deserialized_one_page_at_a_time(spark, monkeypatch):
    page = f'<h2>A</h2><table class="wikitable"><tr><th>Caps<tr><td>7</table><!--{"x" * 100_000}-->'
    batch = pa.array([page] * 100 + [None])
    monkeypatch.setattr(F, "arrow_udf", lambda func, _type: lambda _column: func)
    parse_pages = html_tables.table_columns("html", "Caps")
    assert parse_pages(batch[:0]).to_pylist() == []
    tracemalloc.start()
    try:
        tables = parse_pages(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert tables.to_pylist() == [[{"heading": "A", "cells": ["7"]}]] * 100 + [[]]
    assert peak_bytes < 10 * len(page)


def test_caps_scrape_uses_small_batches(
    spark, default_batches, megabyte_pages, monkeypatch
):
    def fake_table_columns(html, _header):
        cells = F.array(measure_batch_size(html).cast("string"))
        return F.array(F.struct(F.lit("A").alias("heading"), cells.alias("cells")))

    monkeypatch.setattr(squad_pages, "table_columns", fake_table_columns)
    assert_small_batches(queries.squad_caps_scrape(spark, megabyte_pages), "avg_caps")


def test_configured_batch_size_is_not_overridden(spark, empty_dir):
    with settings(spark, {PYTHON_BATCH_SETTING: 12345}):
        queries.squad_caps_scrape(spark, empty_dir)
        assert spark.conf.get(PYTHON_BATCH_SETTING) == "12345"


@pytest.fixture
def batch_size_as_players(default_batches, monkeypatch):
    def fake_table_summaries(html):
        return F.array(
            F.struct(
                F.lit("A").alias("heading"),
                (measure_batch_size(html) + 1).alias("row_count"),
            )
        )

    monkeypatch.setattr(squad_pages, "table_summaries", fake_table_summaries)


def test_squad_scrape_uses_small_batches(spark, batch_size_as_players, megabyte_pages):
    assert_small_batches(queries.squad_scrape(spark, megabyte_pages), "players_listed")


def test_scraped_squad_features_use_small_batches(
    spark, batch_size_as_players, megabyte_pages
):
    assert_small_batches(
        queries.scraped_squad_features(spark, megabyte_pages).filter("team = 'A'"),
        "players_listed",
    )


def test_rescrape_upsert_uses_small_batches(
    spark, batch_size_as_players, megabyte_pages
):
    assert_small_batches(
        queries.squad_rescrape_upsert(spark, megabyte_pages), "players_listed"
    )
