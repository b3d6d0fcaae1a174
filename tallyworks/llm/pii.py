"""Detect and mask personally identifiable information (PII) using weak supervision.

Labeling functions vote on every candidate span. A single aggregation counts the distinct evidence patterns in the
corpus; their number is bounded by the few flags in a pattern, not by the data size. Expectation-maximization estimates
each labeler's reliability from those counts, and a span classifier is trained on the resulting soft labels.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_texts
from tallyworks.llm.expressions import expand_struct
from tallyworks.llm.pii_candidates import CERTAIN_KINDS, KINDS, candidates
from tallyworks.llm.pii_labelers import EVIDENCE_WIDTH, LABELERS, evidence
from tallyworks.llm.pu_learning import sigmoid
from tallyworks.llm.spans import SPANS_TYPE, Span, mask_texts
from tallyworks.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_labels,
    log_odds,
)


class SpanClassifier(NamedTuple):
    """Estimated labeler `reliabilities` and logistic regression `coefficients` for span evidence (intercept last)."""

    reliabilities: dict[str, float]
    coefficients: np.ndarray

    def find(self, text: str) -> list[Span]:
        """Return spans that score above 0.5 or belong to `CERTAIN_KINDS`, sorted by `KINDS` order and then by start."""
        if not (spans := candidates(text)):
            return []
        logits = (
            np.array([evidence(text, span) for span in spans]) @ self.coefficients[:-1]
            + self.coefficients[-1]
        )
        scored = [
            span._replace(score=score)
            for span, score in zip(spans, sigmoid(logits).tolist())
        ]
        accepted = [
            span for span in scored if span.kind in CERTAIN_KINDS or span.score > 0.5
        ]
        return sorted(accepted, key=lambda span: (KINDS.index(span.kind), span.start))


def train_span_classifier(docs: DataFrame, base_rate: float = 0.25) -> SpanClassifier:
    """Train a span classifier on the unlabeled `text` column.

    `base_rate` is the prior probability that a candidate with no votes is PII. If there are no candidates, the
    classifier reduces to an equally weighted vote among the labelers.
    """
    patterns = map_texts(
        "text",
        "array<array<tinyint>>",
        lambda text: [evidence(text, s) for s in candidates(text)],
    )
    pattern_counts = sorted(
        docs.select(F.explode_outer(patterns).alias("pattern"))
        .dropna()
        .groupBy("pattern")
        .count()
        .collect()
    )
    features = np.array(
        [[*pattern, 1] for pattern, _ in pattern_counts], float
    ).reshape(-1, EVIDENCE_WIDTH + 1)
    counts = np.array([count for _, count in pattern_counts], float)

    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], counts, base_rate
    )
    initial_coefs = np.concatenate(
        [
            log_odds(reliabilities),
            np.zeros(EVIDENCE_WIDTH - len(LABELERS)),
            [log_odds(base_rate)],
        ]
    )
    reliability_by_name = {
        labeler.__name__: value
        for labeler, value in zip(LABELERS, reliabilities.tolist())
    }
    return SpanClassifier(
        reliability_by_name,
        fit_soft_labels(features, counts, soft_labels, initial_coefs),
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add a `spans` column with the PII that `SpanClassifier.find` detects in each full `text`.

    The classifier is trained on `docs` by default. Well-formed emails, IP addresses, card numbers and international
    phone numbers are always reported. Null or empty texts have no spans. All rows are preserved, including duplicates,
    as are all columns except an existing `spans`. Empty input gives empty output.
    """
    find_spans = (classifier or train_span_classifier(docs)).find
    return expand_struct(
        docs, F.struct(map_texts("text", SPANS_TYPE, find_spans).alias("spans"))
    )


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Everything else is unchanged, including null texts.
    """
    return mask_texts(docs, (classifier or train_span_classifier(docs)).find)
