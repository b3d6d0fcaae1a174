"""Weak supervision labeling functions for PII. Each votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate."""

import re
from typing import NamedTuple

from tallyworks.llm.pii_candidates import (
    CERTAIN_KINDS,
    ISSUER_DIGITS,
    KINDS,
    extract_digits,
    passes_luhn,
)
from tallyworks.llm.spans import Span

_CONTEXT_CHARACTERS = 40

# Gazetteers: common English, German, French and Spanish names, and words that indicate a non-person entity.
GIVEN_NAMES = frozenset("""
    alice andreas anna antonio barbara bob carlos carmen charles claire daniel david elizabeth emily emma francisco
    george hans isabel jacques james jane javier jean jennifer john jose josé joseph juan julia karen klaus laura linda
    lisa lucia luis manuel maria maría marie mark mary michael michel nathalie patricia paul pedro peter petra philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
FAMILY_NAMES = frozenset("""
    anderson becker bernard brown clark davis doe dubois durand fernandez fischer garcia garcía gonzalez gonzález
    hoffmann jackson johnson jones laurent lee leroy lopez lópez martin martinez martínez meyer miller moore moreau
    müller perez pérez petit rodriguez rodríguez sanchez sánchez schmidt schneider schulz smith taylor thompson wagner
    walker weber white williams wilson
    """.split())
TITLES = frozenset(
    "doña dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
NON_NAME_WORDS = TITLES | frozenset("""
    airport avenue bank city college commons company contact customer dear foundation general hospital hotel inc
    institute license limited ltd museum park public road saint san school sir street team the university
    """.split())
SHARED_MAILBOXES = frozenset(
    "admin contact info mail no-reply noreply office sales support webmaster".split()
)

# Context keywords that indicate each PII kind, followed by those that indicate non-personal data.
_KIND_CUES = {
    "email spelled_email": "e-?mail|write to|contact",
    "ip": "ip|address|host|logged in",
    "card short_card adjoining_card": "card|visa|amex|mastercard",
    "phone local_phone adjoining_phone": "phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née? le|nacid[oa]",
    "address": "address|lives?|resides?|ship to|deliver to",
    "name": "name|dear|signed|regards|sincerely|patient|contact",
}
_CUES = {
    kind: re.compile(rf"\b(?:{cue})\b")
    for kinds, cue in _KIND_CUES.items()
    for kind in kinds.split()
}
_IMPERSONAL_CUE = re.compile(
    r"\b(?:build|invoice|isbn|order|part|published|release|serial|sku|tracking|version)\b"
)
_POSSESSIVE = re.compile(r"\b(?:my|me|his|her|your)\b")

_STANDARD_FORMATS = {
    "local_phone": re.compile(
        r"\([0-9]+\) ?[0-9]+[ .-][0-9]+|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "short_card": re.compile(r"3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}"),
    "adjoining_card": re.compile("[0-9-]+"),
    "adjoining_phone": re.compile(
        r"\+(?:[1-9][0-9]{0,2}[ (-]+[0-9][0-9 )-]+|[1-9][0-9]{7,14})"
    ),
    "address": re.compile(r".* (?:Street|Road|Avenue|Lane|Boulevard)"),
    "spelled_email": re.compile(r".*\b[a-z]{2,4}"),
}


class Candidate(NamedTuple):
    """A span's text, its lowercased left context on the same line, and the character that follows it."""

    kind: str
    value: str
    before: str
    after: str


def usual_form(candidate: Candidate) -> int:
    """Regex labeler: vote 1 if the value matches the standard format for its kind."""
    pattern = _STANDARD_FORMATS.get(candidate.kind)
    return int(
        candidate.kind in CERTAIN_KINDS
        or bool(pattern and pattern.fullmatch(candidate.value))
    )


def check_digits(candidate: Candidate) -> int:
    """Regex labeler: validate IBAN and card checksums. Luhn often passes by chance, so cards need an issuer digit."""
    if candidate.kind == "iban":
        iban = candidate.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    if candidate.kind in ("card", "short_card", "adjoining_card"):
        return (
            int(candidate.value[0] in ISSUER_DIGITS)
            if passes_luhn(extract_digits(candidate.value))
            else -1
        )
    return 0


def placeholder(candidate: Candidate) -> int:
    """Regex labeler: vote -1 if the digits are identical, sequential, or in a range that is never issued."""
    digits = extract_digits(candidate.value)
    is_unissued = candidate.kind == "national_id" and re.match(
        "000|666|9|...00|.{5}0000", digits
    )
    return -int(
        bool(is_unissued)
        or len(digits) >= 7
        and (len(set(digits)) == 1 or digits in "01234567890")
    )


def known_person(candidate: Candidate) -> int:
    """Gazetteer labeler: vote 1 if a name or email local part has both a known given name and a known family name."""
    words = set(re.findall(r"[^\W\d_]+", candidate.value.partition("@")[0].lower()))
    return int(bool(words & GIVEN_NAMES and words & FAMILY_NAMES))


def known_thing(candidate: Candidate) -> int:
    """Gazetteer labeler: vote -1 for place names, organization names and shared mailboxes."""
    value = candidate.value.lower()
    if candidate.kind == "name":
        return -int(not NON_NAME_WORDS.isdisjoint(value.split()))
    return -int(value.partition("@")[0] in SHARED_MAILBOXES)


def announced(candidate: Candidate) -> int:
    """Context labeler: vote 1 if a keyword for its kind precedes the value. For names, check only the last two words."""
    if candidate.kind != "name":
        return int(bool(_CUES[candidate.kind].search(candidate.before)))
    last_words = re.findall(r"\w+", candidate.before)[-2:]
    return int(
        bool(
            TITLES.intersection(last_words[-1:])
            or _CUES["name"].search(" ".join(last_words))
        )
    )


def whose(candidate: Candidate) -> int:
    """Context labeler: vote 1 if the value is attributed to a person, or -1 if to a product or document."""
    if candidate.kind == "name":
        return 0
    if _IMPERSONAL_CUE.search(candidate.before):
        return -1
    return int(
        candidate.kind != "birth_date" and bool(_POSSESSIVE.search(candidate.before))
    )


LABELERS = (
    usual_form,
    check_digits,
    placeholder,
    known_person,
    known_thing,
    announced,
    whose,
)
EVIDENCE_WIDTH = len(LABELERS) + len(KINDS) + 3


def evidence(text: str, span: Span) -> list[int]:
    """Build a span's feature vector: the `LABELERS` votes, then kind and line layout flags that no labeler reads."""
    left_context = (
        text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        .rpartition("\n")[2]
        .lower()
    )
    candidate = Candidate(
        span.kind,
        text[span.start : span.end],
        left_context,
        text[span.end : span.end + 1],
    )
    layout_flags = (
        left_context.rstrip().endswith((":", "=")),
        not left_context.strip(),
        candidate.after in ("", "\n"),
    )
    flags = [*(span.kind == kind for kind in KINDS), *layout_flags]
    return [*(labeler(candidate) for labeler in LABELERS), *map(int, flags)]
