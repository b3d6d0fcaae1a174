"""Extract candidate PII spans from text. Every search runs in time linear in the text length."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

from tallyworks.llm.spans import Span, exclude_overlapping

CERTAIN_KINDS = ("email", "ip", "card", "phone")
# Leading digits of card numbers from the major networks.
ISSUER_DIGITS = "3456"

_STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Way|Place"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]*+[0-9]){7,14}(?![.-]?[0-9])")

# Permissive patterns for the kinds left to the classifier. The first character is matched before a lookbehind checks
# the preceding boundary, which lets the regex engine skip non-matching text quickly.
_FIRST_DIGIT = r"[0-9](?<![\w.+-][0-9])"
_FIRST_CAPITAL = r"[A-Z](?<!\w[A-Z])"
_NUMBER_END = r"(?![ -]?[0-9]|\w)"
_MONTH = rf"(?:[./][0-9]{{1,2}}[./]| (?:{_MONTHS}) )"
_NUMERIC_SHAPES = {
    "local_phone": rf"(?:\([0-9]{{2,5}}\) ?|{_FIRST_DIGIT}[0-9]{{1,4}}[ ./-])[0-9]{{3,4}}[ .-]?[0-9]{{4}}{_NUMBER_END}",
    "national_id": rf"{_FIRST_DIGIT}[0-9]{{2}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END}",
    "short_card": rf"{_FIRST_DIGIT}(?<![0-9] [0-9])(?:[ -]?[0-9]){{12,14}}{_NUMBER_END}",
    "iban": rf"{_FIRST_CAPITAL}[A-Z][0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?\b",
    "birth_date": rf"{_FIRST_DIGIT}(?:[0-9]{{3}}-[01][0-9]-[0-3][0-9]|[0-9]?{_MONTH}[0-9]{{4}})\b",
    "address": rf"{_FIRST_DIGIT}[0-9]{{0,4}}(?: [A-Z][a-z]{{1,20}}){{1,3}} (?:{_STREET_TYPES})\b",
}
_NUMERIC_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _NUMERIC_SHAPES.items()
}
# Sixteen digits, contiguous or in groups of four. Matches may overlap, since a preceding number may also end in a
# four-digit group.
_CARD_LAYOUT = re.compile(
    rf"{_FIRST_DIGIT}(?=([0-9]{{3}}([ -]?)[0-9]{{4}}(?:\2[0-9]{{4}}){{2}})(?![.-]?[0-9]|\w))"
)
_SPELLED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
)
_CAPITALIZED_PAIR = re.compile(
    rf"{_FIRST_CAPITAL}[a-zß-ÿ]{{1,20}} (?=([A-ZÀ-Þ][a-zß-ÿ]{{1,24}})\b)"
)

KINDS = (
    *CERTAIN_KINDS,
    *_NUMERIC_SHAPES,
    "adjoining_card",
    "adjoining_phone",
    "spelled_email",
    "name",
)


def candidates(text: str) -> list[Span]:
    """Return the format-validated spans of `CERTAIN_KINDS`, plus possible PII spans that do not overlap them."""
    validated = list(_find_emails(text))
    possible = [
        Span("name", match.start(), match.end(1))
        for match in _CAPITALIZED_PAIR.finditer(text)
    ]
    if "[at]" in text or "(at)" in text:
        possible += [
            Span("spelled_email", *match.span())
            for match in _SPELLED_EMAIL.finditer(text)
        ]
    if any(digit in text for digit in string.digits):
        formats = (
            ("ip", _DOTTED_QUAD, _is_ip),
            ("card", _DIGIT_GROUPS, _is_card),
            ("phone", _PLUS_NUMBER, _is_phone),
        )
        for kind, pattern, is_valid in formats:
            validated += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
        for kind, pattern in _NUMERIC_PATTERNS.items():
            possible += [Span(kind, *match.span()) for match in pattern.finditer(text)]
        possible += _find_adjoining_numbers(text, validated)
    return (
        validated + exclude_overlapping(possible, validated) if possible else validated
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Domains are matched first, since searching for the local part would retry at every letter."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_adjoining_numbers(text: str, validated: list[Span]) -> Iterator[Span]:
    """Yield card and phone numbers adjacent to another number, where the combined digits fail format validation."""
    matches = (
        match
        for match in _CARD_LAYOUT.finditer(text)
        if match[2] != " " or match[0] in ISSUER_DIGITS
    )
    cards = [
        Span("adjoining_card", match.start(), match.end(1))
        for match in matches
        if _is_card(match[0] + match[1])
    ]
    yield from cards
    starts = [*sorted(span.start for span in validated + cards), len(text)]
    for run in _PLUS_NUMBER.finditer(text):
        if phone := _LEADING_PHONE.match(
            text, run.start(), starts[bisect_right(starts, run.start())]
        ):
            yield Span("adjoining_phone", *phone.span())


def _is_ip(value: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
