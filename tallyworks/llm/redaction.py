"""Redact PII and credentials in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.pii import train_span_classifier
from tallyworks.llm.secret_scan import SecretScanner
from tallyworks.llm.spans import mask_texts


def redact(docs: DataFrame) -> DataFrame:
    """Train the PII classifier, then replace all PII and secret spans in `text` with their kind in a single pass.

    Both detectors scan the original text, so one's placeholders cannot hide the other's matches. Overlapping spans are
    merged. The `n_chars` column is recomputed if present. A null text stays null and keeps its `n_chars`. All rows,
    including duplicates, and all other columns are preserved. Empty input gives empty output.
    """
    classifier = train_span_classifier(docs)
    scanner = SecretScanner()
    redacted = mask_texts(docs, lambda text: classifier.find(text) + scanner.find(text))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
