"""Detect credentials, using regexes for known formats and low compressibility for the rest.

A string near a keyword such as "key" is appended to its context and compressed with Zstandard, using a dictionary of
identifiers. Names, prose and placeholders add few bytes because the dictionary or the context predicts them, whereas
a random key adds about one byte per character. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_texts
from tallyworks.llm.expressions import expand_struct
from tallyworks.llm.spans import SPANS_TYPE, Span, exclude_overlapping, mask_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Words commonly used in source code identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application auth authentication authorization backend base bucket buffer
    builder cache callback certificate change client cluster config configuration connection container content context
    controller cookie create credentials current database default delete development directory dummy encrypted
    encryption endpoint environment error example exception expiration factory field file filter format from function
    generate generator get handler header here identifier index insert instance interface internal invalid key length
    load local location login manager message metadata method middleware model module name number object options
    parameter password path placeholder primary private production profile project properties provider public read
    redacted refresh region registry replace repository request required resolver resource response sample secret
    security server service session set settings signature signing storage store string system template temporary test
    timeout token type update user username validate validator value variable verification version with your
""".split()

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    re.A | re.I,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_RUN = re.compile("[0-9a-f]{32,}")
_MIN_ASSIGNED_VALUE_LENGTH = 8

_SENSITIVE_WORDS = (
    "passw",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
    "pwd",
    "session",
    "signature",
)
_SENSITIVE_WORD = re.compile("|".join(_SENSITIVE_WORDS), re.A | re.I)
_ISSUER_PREFIXES = (
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_URL_PASSWORD_PREFIX = re.compile(r"://[^\s/:@]*:$")
_PRIVATE_KEY_BODY = re.compile(r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])")
_OPAQUE_STRING = re.compile(
    r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+(?!\w)={0,2}"
)
_PREFILTER_KEYWORDS = tuple(
    keyword.lower().encode()
    for keyword in (*_SENSITIVE_WORDS, *_ISSUER_PREFIXES, "://")
)
_HEX_MASK_TABLE = bytes(code in b"0123456789abcdef" for code in range(256))
_CONSTANT_NAME = re.compile("[A-Z_-]+")

_KEYWORD_WINDOW_CHARS = 48
_CONTEXT_CHARACTERS = 512
_CHUNK_BYTES = 32
_PADDING = (
    b"\n" * 16
)  # Zstandard does not search for matches in the last bytes of its input.


class SecretScanner:
    """Scans one text at a time. A string is novel if it adds at least `min_novelty` compressed bytes per character."""

    def __init__(
        self, min_novelty: float = 0.87, identifiers: Sequence[str] = IDENTIFIER_WORDS
    ):
        self.min_novelty = min_novelty
        self._sample = "_".join(identifiers).encode()
        styles = (
            "".join(map(str.capitalize, identifiers)),
            "_".join(identifiers).upper(),
            "0123456789",
        )
        self._dictionary = "\n".join(styles).encode()

    def find(self, text: str) -> list[Span]:
        """Return secret spans scored by novelty, sorted by start offset and then by `KINDS` order."""
        data = text.encode()
        lowercased = data.lower()
        spans, candidates = [
            Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)
        ], []
        if b"\1" * 32 in data.translate(_HEX_MASK_TABLE):
            spans += [Span("hex", *match.span()) for match in _HEX_RUN.finditer(text)]
        if any(keyword in lowercased for keyword in _PREFILTER_KEYWORDS):
            matches = (
                match
                for match in _ASSIGNMENT.finditer(text)
                if len(match["value"]) >= _MIN_ASSIGNED_VALUE_LENGTH
            )
            spans += [Span("assign", *match.span()) for match in matches]
            candidates = exclude_overlapping(_find_contextual_secrets(text), spans)
        scored = [
            span._replace(score=self.novelty(text, span.start, span.end))
            for span in spans + candidates
        ]
        findings = [
            span
            for span in scored
            if span.kind in PATTERN_KINDS or span.score >= self.min_novelty
        ]
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context, ignoring copies of the span.

        Long spans are compressed in chunks so that the compressor cannot adapt to their alphabet. Uppercase constant
        names are lowercased first.
        """
        value = text[start:end]
        context = (
            text[max(0, start - _CONTEXT_CHARACTERS) : start]
            + text[end : end + _CONTEXT_CHARACTERS]
        )
        prefix = self._sample + context.replace(value, "").encode()
        data = (value.lower() if _CONSTANT_NAME.fullmatch(value) else value).encode()
        chunks = [
            data[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(data), _CHUNK_BYTES)
        ]
        baseline_size, *sizes = (
            len(self._compressor.compress(prefix + chunk + _PADDING))
            for chunk in (b"", *chunks)
        )
        return max(0, sum(sizes) - baseline_size * len(chunks)) / len(value)

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(
            self._dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=9, dict_data=zstd_dict, write_content_size=False
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressor"
        }


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a `spans` column with the secrets detected anywhere in `text`.

    Assignments of 8 or more characters to a password, secret, token or API key, access key IDs, and hex strings of 32
    or more characters are always reported. Other strings are reported only if they are novel. A null or empty text has
    no spans. All rows, including duplicates, and all columns are preserved, except that an existing `spans` column is
    replaced. Empty input gives empty output.
    """
    return expand_struct(
        docs,
        F.struct(
            map_texts("text", SPANS_TYPE, (scanner or SecretScanner()).find).alias(
                "spans"
            )
        ),
    )


def mask_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Replace each span `find_secrets` detects with its kind, e.g. `[HEX]`. Other text and nulls are unchanged."""
    return mask_texts(docs, (scanner or SecretScanner()).find)


def _find_contextual_secrets(text: str) -> Iterator[Span]:
    """Yield private key bodies, and long opaque strings that follow a sensitive keyword or have an issuer prefix."""
    bodies = [
        Span("novel", *match.span(1))
        for match in _PRIVATE_KEY_BODY.finditer(text)
        if len(match[1]) >= 16
    ]
    yield from bodies
    for span in exclude_overlapping(
        (Span("novel", *match.span()) for match in _OPAQUE_STRING.finditer(text)),
        bodies,
    ):
        left_context = text[
            max(0, span.start - _KEYWORD_WINDOW_CHARS) : span.start
        ].rpartition("\n")[2]
        has_issuer_prefix = text.startswith(_ISSUER_PREFIXES, span.start)
        if (
            has_issuer_prefix
            or _SENSITIVE_WORD.search(left_context)
            or _URL_PASSWORD_PREFIX.search(left_context)
        ):
            yield span
