"""Tests for scraping, checked against a reference element tree built with html.parser. All pages are synthetic."""

import random
import time
from collections import defaultdict
from datetime import datetime
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest

from tallyworks.functions.html_tables import summarize_tables
from tallyworks.jobs import squads
from tallyworks.operators.squad_pages import squad_caps
from tallyworks.plans import squads as queries
from tallyworks.plans.matches_sql import TEAM_YEAR_FEATURES
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.tables import SCHEMAS, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    read_csv_folder,
    read_rows,
    write_tables,
)

TABLE_START_TAG = '<table class="wikitable">'
HTML_ROW = "<tr><td>x</td></tr>"


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("#document")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta", "track"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data.strip()


def reference_tables(html):
    builder = TreeBuilder()
    builder.feed(html)
    summaries, heading = [], None
    for element in builder.path[0].iter():
        if element.tag in ("h2", "h3"):
            heading = "".join(element.itertext()).replace("[edit]", "")
        elif (
            element.tag == "table"
            and heading is not None
            and "wikitable" in element.get("class", "").split()
        ):
            summaries.append((heading, len(list(element.iter("tr")))))
    return summaries


def read_usable_pages(data_dir):
    pages = [
        p
        for p in read_rows(data_dir, "squad_pages")
        if (p["http_status"] or 999) < 400 and p["html"] is not None
    ]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def reference_scrape(page):
    tables = enumerate(reference_tables(page["html"]), start=1)
    return [
        (page["page_id"], index, team, num_rows - 1, page["tournament_year"])
        for index, (team, num_rows) in tables
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"{TABLE_START_TAG}{HTML_ROW}</table><h2>A</h2>{TABLE_START_TAG}</table>{TABLE_START_TAG}{HTML_ROW * 2}</table>",
            [("A", 0), ("A", 2)],
        ),
        (f"<h3>New <b>Land</b>[edit]</h3>{TABLE_START_TAG}", [("NewLand", 0)]),
        (f"<h3> A &amp; B [edit]</h3><h4>C</h4>{TABLE_START_TAG}", [("A & B ", 0)]),
        (
            f"<h2>A<script>var h = '<h2>B</h2>'</script><!-- {TABLE_START_TAG} --></h2>{TABLE_START_TAG}<track><!-- <tr>",
            [("A", 0)],
        ),
        (
            '<h2>A</h2><table class="Wikitable"><table class=wikitable-lite><table data-class="wikitable">',
            [],
        ),
        (
            f"<h2>A</h2><div>{TABLE_START_TAG}<tr><tr></div><table>{HTML_ROW}</table>",
            [("A", 2)],
        ),
        (
            f"<h2>&#{'9' * 5000};&#xD800;</h2>{TABLE_START_TAG}",
            [("\N{REPLACEMENT CHARACTER}" * 2, 0)],
        ),
        (f"<h2>A{TABLE_START_TAG}{HTML_ROW}</table>", [("Ax", 1)]),
        (
            f"<h2>1 < 2</h2><![if x]><![nonsense]>{TABLE_START_TAG}{HTML_ROW}<tr",
            [("1 < 2", 1)],
        ),
    ],
)
def test_summarize_tables_handles_edge_cases(html, expected):
    assert summarize_tables(html) == expected


def test_summarize_tables_matches_reference_on_fuzzed_html():
    fragments = [
        *[
            TABLE_START_TAG,
            "<TABLE CLASS=wikitable>",
            "<table title='>' class='a\twikitable'>",
            "<table>",
            "</table>",
        ],
        *[
            HTML_ROW,
            '<tr><th>h</th><td><a href="/x">y</a></td></tr>\n',
            "<tr>",
            "</tr>",
            "<TR/>",
            "<td>",
            "</td>",
        ],
        *[
            "<h2>",
            "</h2>",
            "<h3 id=x>",
            "</H3>",
            "<div>",
            "</div>",
            "<br>",
            "<a>",
            "</a>",
            " text ",
            "&lt;tr&gt;",
        ],
        *["[edit]", "<!-- <tr> -->", "<style>tr<h2></style>"],
    ]
    rng = random.Random(1)
    for _ in range(3000):
        html = "".join(rng.choices(fragments, k=rng.randint(1, 40))) + "<p>"
        assert summarize_tables(html) == reference_tables(html), html


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        '<a b="',
        '<a b=">" ',
        "<script>",
        "<script ",
        "<tr><td>",
        "</b>",
        "<b>",
        "<",
        "<h2>",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    summarize_tables(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_squad_scrape_matches_reference(spark, data_dir):
    expected = [
        row for page in read_usable_pages(data_dir) for row in reference_scrape(page)
    ]
    assert_same_rows(queries.squad_scrape(spark, data_dir).collect(), expected)


def test_heading_audit_parses_each_page_once(spark, data_dir):
    registered_teams = {team["team"] for team in read_rows(data_dir, "teams")}
    tables_by_heading = defaultdict(list)
    for page in read_usable_pages(data_dir):
        for page_id, _, team, squad_size, _ in reference_scrape(page):
            tables_by_heading[team.strip()].append((page_id, page["url"], squad_size))
    expected = []
    for heading in tables_by_heading.keys() - registered_teams:
        page_ids, urls, sizes = zip(*tables_by_heading[heading])
        expected.append(
            (
                heading,
                len(page_ids),
                len(set(page_ids)),
                len(set(urls)),
                min(sizes),
                max(sizes),
            )
        )
    audit_df = queries.scraped_heading_audit(spark, data_dir)
    assert_same_rows(audit_df.collect(), expected)
    assert final_plan(audit_df).count("ArrowEvalPython") == 1


def test_rescrape_keeps_latest_page_per_url(spark, data_dir):
    latest_pages, load_types = {}, defaultdict(set)
    for page in read_usable_pages(data_dir):
        latest_pages[page["url"]] = page
        load_types[page["url"]].add(
            "kept" if page["fetched_at"] < datetime(2026, 3, 1) else "inserted"
        )
    change_by_url = {
        url: "replaced" if len(types) == 2 else min(types)
        for url, types in load_types.items()
    }
    expected = [
        (url, index, page_id, *rest, change_by_url[url])
        for url, page in latest_pages.items()
        for page_id, index, *rest in reference_scrape(page)
    ]
    assert_same_rows(queries.squad_rescrape_upsert(spark, data_dir).collect(), expected)


def test_feature_table_is_built_from_scraped_squads(spark, data_dir, tmp_path):
    latest = {page["url"]: page for page in read_usable_pages(data_dir)}
    tables = {name: read_rows(data_dir, name) for name in ("match_results", "teams")}
    expected_dir = write_tables(
        tmp_path,
        squads=[row[2:] for p in latest.values() for row in reference_scrape(p)],
        **tables,
    )
    assert_matches_sql(
        queries.scraped_squad_features(spark, data_dir),
        expected_dir,
        TEAM_YEAR_FEATURES,
    )


def test_feature_stage_resumes_from_existing_squad_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    squads.scrape_squads(
        spark, table_path(awkward_dir, "squad_pages"), output, newest_only=True
    )
    assert list(read_csv_folder(f"{output}/squads")[0]) == [
        "team",
        "players_listed",
        "year",
    ]
    failures = (
        spark.read.parquet(f"{output}/failed_fetches")
        .groupBy("http_status", "reason")
        .count()
        .collect()
    )
    expected = [
        (404, "http_error", 8),
        (None, "no_response", 8),
        (200, "no_content", 2),
        (304, "no_content", 1),
    ]
    assert_same_rows(failures, expected)

    inputs = export_tables(
        spark, awkward_dir, str(tmp_path / "in"), "match_results", "teams"
    )
    df = squads.scrape_then_build_features(
        spark, str(tmp_path / "no-pages"), *inputs, output, resume=True
    ).table
    assert df.filter("players_listed IS NOT NULL").count() > 0


def test_merge_applies_only_newer_usable_fetches(spark, tmp_path):
    def merge(load_no, *fetches):
        rows = [
            (day, url, 2022, datetime(2026, 1, day), status, f"<h2>A</h2>{html}")
            for url, day, status, html in fetches
        ]
        squads.merge_fetches(
            spark.createDataFrame(rows, SCHEMAS["squad_pages"]), str(tmp_path), load_no
        )
        return sorted(
            squads.read_stored_squads(spark, str(tmp_path))
            .select("url", "page_id", "change")
            .collect()
        )

    two_tables = f"{TABLE_START_TAG}</table>" * 2
    merge(
        1,
        ("shrinks", 2, 200, two_tables),
        ("empties", 3, 200, TABLE_START_TAG),
        ("fails", 4, 200, TABLE_START_TAG),
        ("stale", 5, 200, TABLE_START_TAG),
    )
    updates = [
        ("shrinks", 6, 200, TABLE_START_TAG),
        ("empties", 7, 200, ""),
        ("fails", 8, 503, ""),
        ("stale", 1, 200, two_tables),
    ]
    expected = [("fails", 4, "kept"), ("shrinks", 6, "replaced"), ("stale", 5, "kept")]
    assert merge(2, *updates) == merge(2, *updates) == expected
    assert merge(3, *updates) == [
        (url, page_id, "kept") for url, page_id, _ in expected
    ]


def test_squad_caps_parses_each_page_once(spark, sample_dir):
    plan = final_plan(
        squad_caps(spark.read.parquet(table_path(sample_dir, "squad_pages")))
    )
    (python_node,) = [node for node in plan.splitlines() if "EvalPython" in node]
    assert python_node.count("pythonUDF") == 1
