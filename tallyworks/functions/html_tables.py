"""Extract headings, row counts and cells from HTML tables. Malformed markup never raises an exception."""

import re
import sys
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.functions.text import WHITE_SPACE

# Wiki page conventions for data tables, section headings and the edit link inside a heading.
TABLE_CLASS = "wikitable"
HEADING_TAGS = ("h2", "h3")
EDIT_LINK = "[edit]"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>"
    rf"|[a-z]{_ATTRIBUTES}|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_PLAIN_ROWS = re.compile(
    r'(?:<tr>(?:<(t[dh])>(?:[^<]++|<a href="[^"<]*+">[^<]*+</a>)*+</\1>)*</tr>\s*+)*'
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _Span:
    """The index range an element covers: page rows for a table, or text fragments for a heading."""

    start: int
    end: int = sys.maxsize


@dataclass
class _Cell:
    tag: str
    pieces: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces).strip(WHITE_SPACE)


@dataclass
class _Table(_Span):
    """Parser state for a table: its own `rows` (only when reading cells) and the currently open `row` and `cell`."""

    rows: list[list[_Cell]] = field(default_factory=list)
    row: list[_Cell] | None = None
    cell: _Cell | None = None

    def open(self, tag: str) -> list[_Cell] | _Cell | None:
        """Open a row or cell, implicitly closing the previous one if it is still open."""
        if tag == "tr":
            self.row, self.cell = [], None
            self.rows.append(self.row)
            return self.row
        if self.row is not None:
            self.cell = _Cell(tag)
            self.row.append(self.cell)
        return self.cell

    def close(self, element: object) -> None:
        if element is self.row:
            self.row = self.cell = None
        elif element is self.cell:
            self.cell = None


def summarize_tables(
    html: str, table_class: str = TABLE_CLASS
) -> list[tuple[str, int]]:
    """Return the nearest preceding heading and the `tr` count for each table with `table_class`, in document order.

    Tables before the first heading are skipped, and rows of nested tables also count toward the outer table. An
    unclosed element ends with its parent. The contents of comments, scripts and styles are ignored.
    """
    return [
        (heading, table.end - table.start)
        for heading, table in _parse_tables(html, table_class, reads_cells=False)
    ]


def read_columns(
    html: str, header: str, table_class: str = TABLE_CLASS
) -> list[tuple[str, list[str | None] | None]]:
    """Return the heading and the `header` column of each table that `summarize_tables` reports.

    The column is located by the first cell in the first row that equals `header`, and is None if there is no match.
    It has one value per subsequent row with a `td`: the stripped text, or None if the row is too short. The rows,
    cells and text of nested tables are excluded from the outer table. An unclosed row or cell ends at the next one.
    """

    def extract_column(
        header_row: list[_Cell], *rows: list[_Cell]
    ) -> list[str | None] | None:
        if header not in (headers := [cell.text for cell in header_row]):
            return None
        index = headers.index(header)
        return [
            row[index].text if index < len(row) else None
            for row in rows
            if any(cell.tag == "td" for cell in row)
        ]

    return [
        (heading, extract_column(*table.rows or [[]]))
        for heading, table in _parse_tables(html, table_class, reads_cells=True)
    ]


def table_summaries(html: Column | str, table_class: str = TABLE_CLASS) -> Column:
    """Apply `summarize_tables` to a column of HTML pages, returning `array<struct<heading, row_count>>`."""
    result_type = "array<struct<heading: string, row_count: int>>"
    return _apply_page_udf(
        html, result_type, lambda page: summarize_tables(page, table_class)
    )


def table_columns(
    html: Column | str, header: str, table_class: str = TABLE_CLASS
) -> Column:
    """Apply `read_columns` to a column of HTML pages, returning `array<struct<heading, cells>>`."""
    result_type = "array<struct<heading: string, cells: array<string>>>"
    return _apply_page_udf(
        html, result_type, lambda page: read_columns(page, header, table_class)
    )


def _apply_page_udf(
    html: Column | str, result_type: str, parse_page: Callable[[str], list]
) -> Column:
    """Apply `parse_page` to each page in an Arrow UDF, passing nulls as empty strings.

    Only one page and its result are held as Python objects at a time.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def parse_pages(pages: pa.Array) -> pa.Array:
        results = [
            pa.array([parse_page(page.as_py() or "")], arrow_type) for page in pages
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(parse_pages, data_type)(F.make_valid_utf8(html))


def _parse_tables(
    html: str, table_class: str, reads_cells: bool
) -> list[tuple[str, _Table]]:
    matched_tables: list[tuple[_Span, _Table]] = []
    fragments: list[str] = []
    heading: _Span | None = None
    open_tables = [_Table(0)]
    open_elements: list[tuple[str, object]] = []
    open_tag_counts: Counter[str] = Counter()
    row_count = heading_depth = position = 0

    while True:
        markup = _MARKUP.search(html, position)
        if heading_depth or open_tables[-1].cell:
            text = _decode_entities(html[position : markup and markup.start()])
            if heading_depth:
                fragments.append(text.strip(WHITE_SPACE))
            if open_tables[-1].cell:
                open_tables[-1].cell.pieces.append(text)
        if not markup:
            break
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()

        if not markup["closes"]:
            # Fast path: most of a page is well-formed rows, which can be counted in one step.
            use_fast_path = tag == "tr" and not heading_depth and not reads_cells
            if use_fast_path and (
                plain_rows := _PLAIN_ROWS.match(html, markup.start())[0]
            ):
                row_count = row_count + plain_rows.count("<tr>")
                position = markup.start() + len(plain_rows)
                continue
            element = None
            row_count = row_count + (tag == "tr")
            if tag in HEADING_TAGS:
                element = heading = _Span(len(fragments))
                heading_depth += 1
            elif tag == "table":
                open_tables.append(element := _Table(row_count))
                if heading and table_class in _parse_classes(markup["attributes"]):
                    matched_tables.append((heading, element))
            elif reads_cells and tag in ("tr", "td", "th"):
                element = open_tables[-1].open(tag)
            open_elements.append((tag, element))
            open_tag_counts[tag] += 1

        if markup["closes"] or tag in _VOID_TAGS or markup["attributes"].endswith("/"):
            closed_tag = None
            while open_tag_counts[tag] and closed_tag != tag:
                closed_tag, closed_element = open_elements.pop()
                open_tag_counts[closed_tag] -= 1
                if closed_tag in HEADING_TAGS:
                    closed_element.end, heading_depth = (
                        len(fragments),
                        heading_depth - 1,
                    )
                elif closed_tag == "table":
                    open_tables.pop().end = row_count
                elif closed_element is not None:
                    open_tables[-1].close(closed_element)

    for table in open_tables:
        table.end = row_count
    return [
        ("".join(fragments[heading.start : heading.end]).replace(EDIT_LINK, ""), table)
        for heading, table in matched_tables
    ]


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are invalid and can make `unescape` raise, so replace them."""
    return (
        unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_classes(attributes: str) -> list[str]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    return _decode_entities(values.get("class", "")).split()
