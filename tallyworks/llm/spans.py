"""Text spans as (kind, start, end). Offsets are in code points, and the end is exclusive."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_texts


class Span(NamedTuple):
    """A detected span of text. `score` is the detector's confidence."""

    kind: str
    start: int
    end: int
    score: float = 0.0


SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def exclude_overlapping(spans: Iterable[Span], others: Sequence[Span]) -> list[Span]:
    """Return the spans that do not overlap any of `others`."""
    others = sorted(others, key=lambda other: other.start)
    starts = [other.start for other in others]
    running_max_end = list(accumulate((other.end for other in others), max, initial=0))
    return [
        span
        for span in spans
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. `[EMAIL]`. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_texts(docs: DataFrame, detect: Callable[[str], list[Span]]) -> DataFrame:
    """Mask the spans that `detect` returns for `text`. Null texts and texts with no spans are unchanged."""
    masked = map_texts(
        "text",
        "string",
        lambda text: mask_spans(text, spans) if (spans := detect(text)) else None,
    )
    return docs.withColumn("text", F.coalesce(masked, "text"))
