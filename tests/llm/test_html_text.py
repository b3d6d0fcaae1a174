"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import math
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import html_lines, html_text
from tallyworks.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.support import generate_text, table
from tests.support import read_rows

BLOCKS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 80),
    "End.",
]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(6))
    + "</ul>"
)
ASIDE = f"<p>{generate_text(4, 25)}</p>"
COMMENT = f"<p>{generate_text(5, 400)}</p>"
ADVERT = f"<div class='inlineAd'>{generate_text(6, 70)}</div>"
WIDGET = "<div class='elementor-element elementor-widget'><div class=elementor-widget-container>{}</div></div>"
IDS = ["related-work", "binary-search", "cookies", "navigation", "discussion"]

LAYOUTS = {
    "landmarks": f"""<header>{LINKS}</header><main><article><h1>Title</h1>{BODY}</article></main>
        <aside>{ASIDE}</aside><section id=comments><article>{COMMENT}</article></section><footer>{ASIDE}</footer>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By somebody</p></header>{ADVERT.join(PARAGRAPHS)}{LINKS}
        <form><p>Sign up</p></form><script>"<p>no</p>"</script><p hidden>no</p><footer>Tags</footer></article>""",
    "named blocks": f"""<div class=cookie-notice>{ASIDE}</div><div class='page with-sidebar'><h1>Title</h1>
        <div class=text>{BODY}</div><div class=sidebar>{ASIDE}</div></div>""",
    "nameless blocks": f"<div>{LINKS}</div><div>{ASIDE}</div><div><h1>Title</h1>{BODY}</div><div>{ASIDE}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br><br>'.join(BLOCKS)}<td>{ASIDE}<tr><td>Imprint</table>",
    "sections": f"""<div><h1>Title</h1><section>{'</section><section>'.join(PARAGRAPHS)}</section></div>
        <div>{ASIDE}</div>""",
    "one form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1><p><b>{'<p>'.join(BLOCKS)}</div></form>",
    "teasers": f"<div><h1>Title</h1>{BODY}</div><div><article>{ASIDE}</article><article>{ASIDE}</article></div>",
    "plain siblings": f"<div><h1>Title</h1><div>{'</div><div>'.join(PARAGRAPHS)}</div></div><div>Imprint</div>",
    "siblings in main": f"<main><h1>Title</h1><div>{f'</div>{ADVERT}<div>'.join(PARAGRAPHS)}</div></main>{ASIDE}",
    "lead and body": f"""<div><h1>Title</h1><div class=lead>{PARAGRAPHS[0]}</div>
        <div class=body>{''.join(PARAGRAPHS[1:])}</div></div><div>{ASIDE}</div>""",
    "entries": f"<div><h1>Title</h1><article>{'</article><article>'.join(PARAGRAPHS)}</article></div>",
    "category in a class": f"{LINKS}<article class='post category-social-media'><h2>Title</h2>{BODY}</article>",
    "tag in a class": f"""<article class='post tag-cookies'><h1>Title</h1>{BODY}</article>
        <div class=comments>{COMMENT * 30}</div>""",
    "named like furniture": f"<div class=promo><h2>Title</h2>{BODY}</div><footer>{ASIDE}</footer>",
    "subjects as ids": f"<article><h1>Title</h1>{''.join(map('<section id={}>{}</section>'.format, IDS, PARAGRAPHS))}",
    "page builder": f"<nav>{LINKS}</nav><h1>Title</h1>{''.join(map(WIDGET.format, PARAGRAPHS))}",
    "form without h1": f"<form id=page>{LINKS}<div><h2>Title</h2>{BODY}</div><div class=footer>{ASIDE}</div></form>",
    "body beside the article": f"""<article><h1>Title</h1>{PARAGRAPHS[0]}</article><div>{''.join(PARAGRAPHS[1:])}</div>
        <footer>{ASIDE}</footer>""",
    "inline adverts": f"""<article><h1>Title</h1><span class=advert>{generate_text(7, 30)}</span>
        {BODY.replace('Short.', 'Short.<ins class=adsbygoogle>Buy now</ins>')}</article>""",
    "unmarked comments": f"<div><h2>Title</h2>{BODY}</div><div>{f'<div>{COMMENT}</div>' * 9}</div><p>&copy; 2020 Site",
    "unmarked short comments": f"<h1>Title</h1><div>{BODY}</div>{'<div><p>Well said!</p></div>' * 3}<p>&copy; Site",
    "headed comments": f"<main><h1>Title</h1><div>{BODY}</div><div><h3>2 Comments</h3>{COMMENT * 2}</div></main>",
    "signed comments": f"{LINKS}<h1>Title</h1><div>{BODY}</div><div>{f'<div><b>A reader</b>{COMMENT}</div>' * 2}</div>",
    "copyright line": f"<h1>Title</h1>{BODY}<p>Copyright 2020 Site</p>",
    "site name as h1": f"<header><h1>Site</h1>{LINKS}</header><div><h2>Title</h2>{BODY}</div>",
    "own header": f"{LINKS}<div><header class=entry-header><h1>Title</h1></header><div>{BODY}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert main_text(page) == "\n".join(["Title", *BLOCKS])


@pytest.mark.parametrize(
    "page",
    ["<div><h1>Title</h1>{}</div>", "<body><h1>Title</h1>{}", "<div><h2>Title</h2>{}"],
)
@pytest.mark.parametrize(
    "sizes", [(60, 70), (400, 30), (30, 400), (90, 2, 2, 2, 2, 2, 2, 2, 90, 2, 2, 2)]
)
def test_keeps_all_paragraphs_wrapped_in_separate_divs(page, sizes):
    blocks = [generate_text(seed, size) for seed, size in enumerate(sizes)]
    html = page.format("".join(f"<div><p>{block}</p></div>" for block in blocks))
    assert main_text(html) == "\n".join(["Title", *blocks])


def test_excludes_short_line_after_complete_article():
    assert (
        main_text(f"<div><h1>Title</h1>{PARAGRAPHS[0]}</div><div>Imprint</div>")
        == f"Title\n{BLOCKS[0]}"
    )


def test_layout_modifier_classes_are_not_treated_as_boilerplate():
    assert main_text(
        f"<div class='has-sidebar no-ads'>{BODY}{ADVERT}</div>"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("bylines", [0, 2, 3, 40])
def test_keeps_title_regardless_of_byline_count(bylines):
    page = f"{LINKS}<h1>Title</h1>{'<div>By somebody</div>' * bylines}<div>{BODY}</div>"
    assert main_text(page) == "\n".join(["Title", *["By somebody"] * bylines, *BLOCKS])


def test_selects_first_article_on_density_tie():
    articles = [
        f"<article><h1>{title}</h1>{BODY}</article>" for title in ("One", "Two")
    ]
    assert main_text(LINKS.join(["", *articles, ""])) == "\n".join(["One", *BLOCKS])


def test_keeps_heading_in_article_section_header():
    page = f"<article><h1>Title</h1>{BODY}<section><header><h2>More</h2></header>{BODY}</section></article>"
    assert main_text(page) == "\n".join(["Title", *BLOCKS, "More", *BLOCKS])


def test_keeps_comments_in_highlighted_code():
    assert (
        main_text("<pre>x = 1 <span class=comment># one</span></pre>") == "x = 1 # one"
    )


def test_decodes_character_references_with_thousands_of_digits():
    page = (
        f"<p title='&#{'9' * 5000};'>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};"
    )
    assert main_text(page) == "\N{REPLACEMENT CHARACTER} A \N{REPLACEMENT CHARACTER}"


@given(
    st.lists(
        st.tuples(st.integers(1, 600), st.integers(0, 4), st.integers(0, 30)),
        min_size=1,
        max_size=30,
    )
)
def test_dense_lines_match_reference(specs):
    page = "".join(
        f"<p>{'<i></i>' * pairs}{'x' * chars}<a>{'y' * linked}</a></p>"
        for chars, pairs, linked in specs
    )
    ratios = [min(chars / (4 + 2 * pairs), 100) for chars, pairs, _ in specs]
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    smoothed = [
        sum(kernel.get(j - i, 0) * ratio for j, ratio in enumerate(ratios))
        / sum(kernel.values())
        for i in range(len(ratios))
    ]
    cluster = smoothed
    while (
        updated := [
            value
            for value in cluster
            if abs(value - sum(cluster) / len(cluster)) <= value
        ]
    ) != cluster:
        cluster = updated
    threshold = sum(cluster) / len(cluster) / 2

    dense_mask = html_text.find_dense_lines(
        html_text.tag_ratios(html_lines.read_lines(page)[0]), sigma=1
    )
    for is_dense, value in zip(dense_mask, map(min, ratios, smoothed), strict=True):
        assert is_dense == (value >= threshold) or math.isclose(value, threshold)


@pytest.mark.parametrize(
    "step, stand_in",
    [("smooth", lambda values, _: values), ("cluster_threshold", lambda _: 0)],
)
def test_boilerplate_removal_requires_smoothing_and_clustering(
    monkeypatch, step, stand_in
):
    labels = "<div><b>A</b> <i>label</i></div>" * 5
    blocks = [generate_text(seed, 25) for seed in range(12)]
    page = f"{labels}<div>{generate_text(20, 40)}</div>{labels}<div><p>{'</p><p>'.join(blocks)}</p></div>{labels}"
    assert main_text(page) == "\n".join(blocks)
    monkeypatch.setattr(html_text, step, stand_in)
    assert generate_text(20, 40) in main_text(page)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_extracts_sample_articles_with_or_without_article_tag(sample_dir, tag):
    for row in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", row["html"], re.S)[1],
        )
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        assert main_text(row["html"].replace("article>", f"{tag}>")) == "\n".join(
            filter(None, lines)
        )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish&nbsp;&amp;amp;\n\t<i>ch</i>ips <!-- no --> &#x1F600;<a href=x>&lt;p&gt;</a> </p><li>x"
    assert main_text(page) == "Fish &amp; chips 😀<p>\nx"


def test_smoothing_and_clustering():
    kernel = [0.004, 0.054, 0.242, 0.399, 0.242, 0.054, 0.004]
    assert smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1) == pytest.approx(
        kernel, abs=1e-3
    )
    assert cluster_threshold(np.array([0, 1, 2, 90, 110, 3.0])) == 50


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&; x",
                *"<![ <!-- <p> </p> <td> <h1> </html> <nav> <a> <section>".split(),
            ]
        )
    )
)
def test_malformed_html_never_raises(parts):
    assert all(
        line == " ".join(line.split()) for line in main_text("".join(parts)).split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 3000 + BODY * 2000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>{ADVERT}"),
        (4, long_page),
        (None, "plain"),
        (None, "plain"),
    ]
    result_df = extract_main_text(
        table(spark, "page_id bigint, html string", rows, clashing="text n_chars")
    )
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "",
        "\n".join(BLOCKS * 2000),
        "plain",
        "plain",
    ]
    assert extract_main_text(table(spark, "html string", [])).collect() == []
