"""Convert HTML parser events into lines of text. No DOM is built: each element only records its line range."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tallyworks.llm.html_hints import (
    NEUTRAL_WEIGHT,
    hint,
    is_advert,
    is_header,
    is_hidden,
)

# HTML tag names, grouped by how the parser handles them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = ("article", "main")
CONTAINERS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend".split()
    )
    | frozenset("li ol p pre summary table tbody tfoot th thead tr ul".split())
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_ENDED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Very long numeric references exceed Python's int conversion limit. They are either zero-padded or invalid anyway.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element spanning lines `first` to `end` (exclusive), with the hints derived from its markup."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    classes: str = ""
    hint: float = NEUTRAL_WEIGHT
    is_header: bool = False


class Line(NamedTuple):
    """A line of block text, with counts of tags since the previous line, links, and characters inside links."""

    text: str
    block: Element
    container: Element
    tags: int
    links: int
    link_chars: int


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and block elements in document order. Unclosed tags are closed as in a browser."""
    reader = _LineReader()
    reader.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    reader.close()
    return reader.lines, reader.elements


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self, convert_charrefs=True)
        self.block = Element("html", None, 0)
        self.elements = [self.block]
        self.containers = [self.block]
        self.lines: list[Line] = []
        self.open_tags: list[tuple[str, bool]] = []
        self.open_counts: Counter[str] = Counter()
        self.fragments: list[str] = []
        self.muted = self.tags = self.links = self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self._end_line()
            self.tags += 1
            return
        attributes = dict(attrs)
        skip_text = tag in _NON_PROSE_TAGS or bool(attrs) and is_hidden(attributes)
        if tag in _BLOCKS:
            self._end_line()
            while self.block.tag == "p" or tag in _ENDED_BY.get(self.block.tag, ()):
                self._close(self.block.tag)
            self._open_block(tag, attributes)
        elif attrs and is_advert(attributes):
            # Weights only apply to whole lines, so skip an inline advert's text as for a script.
            skip_text = True
        elif tag == "a":
            self.links += 1
        self.tags += 1
        self.muted += skip_text
        self.open_tags.append((tag, skip_text))
        self.open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.fragments.append(data)
            if self.open_counts["a"]:
                self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        HTMLParser.close(self)
        while self.open_tags:
            self._close(self.open_tags[-1][0])
        self._end_line()
        self.block.end = len(self.lines)

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        is_anchor = (tag == "section" or tag in HEADINGS) and any(
            self.open_counts[name] for name in LANDMARKS
        )
        hint_fields = {
            "hint": hint(tag, attributes, is_anchor),
            "is_header": is_header(tag, attributes),
        }
        self.block = Element(
            tag,
            self.block,
            len(self.lines),
            classes=attributes.get("class") or "",
            **hint_fields,
        )
        self.elements.append(self.block)
        if tag in CONTAINERS:
            self.containers.append(self.block)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed tags nested in it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, skip_text = self.open_tags.pop()
            self.open_counts[closed_tag] -= 1
            self.muted -= skip_text
            if closed_tag in _BLOCKS:
                self._end_line()
                self.block.end = len(self.lines)
                self.block = self.block.parent
                if closed_tag in CONTAINERS:
                    self.containers.pop()

    def _end_line(self) -> None:
        if self.fragments:
            if text := " ".join("".join(self.fragments).split()):
                link_chars = min(self.link_chars, len(text))
                self.lines.append(
                    Line(
                        text,
                        self.block,
                        self.containers[-1],
                        self.tags,
                        self.links,
                        link_chars,
                    )
                )
                self.tags = 0
            self.fragments.clear()
            self.links = self.link_chars = 0
