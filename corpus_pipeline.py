"""Clean raw documents and pack them into training sequences.

Run with `python corpus_pipeline.py DATA_DIR OUTPUT` or through `spark-submit`. `DATA_DIR` contains the Parquet tables
`documents`, `labels` and `benchmark`.

Every stage processes texts without truncation and returns an empty table for empty input. The stages require only
`doc_id` and `text`; all but the last pass any other columns through, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import decontamination, jaccard_join, packing, redaction, toxicity
from tallyworks.llm.batches import use_small_batches
from tallyworks.llm.tables import load, load_texts
from tallyworks.session import build_session
from tallyworks.workspace import scratch_folder, materialize_parquet

# Config key for the fraction of the corpus that is toxic. If unset, the prior is estimated from the documents.
TOXIC_PRIOR_SETTING = "spark.tallyworks.toxicPrior"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier from the documents labelled toxic and drop every document it flags.

    Negative (0) labels are not required. Null and empty texts are kept, duplicate rows get the same prediction, and a
    score equal to the threshold counts as toxic. Nothing is dropped if there are no toxic labels. A prior high enough
    to drop every text is rejected.
    """
    use_small_batches(spark)
    prior = spark.conf.get(TOXIC_PRIOR_SETTING, None)
    model = toxicity.train_toxicity(
        docs, load(spark, sf_dir, "labels"), float(prior) if prior else None
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on the Jaccard similarity of five-word shingles.

    Documents are linked at a similarity of 0.8 or higher. The smallest id in each cluster is kept, only once even if
    its row is duplicated. Texts with no words and rows with a null id are always kept.
    """
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Each row is checked on its own text, regardless of id, so null and empty texts are kept. Nothing is dropped if the
    benchmark is empty.
    """
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders, and update `n_chars` if the column exists.

    All rows are kept, including duplicates. Overlapping matches are merged into one placeholder, and `n_chars` is left
    unchanged for null text.
    """
    use_small_batches(spark)
    return redaction.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a 2,048-token sequence.

    Null or empty text yields only the end token, and duplicate rows are packed separately. Chunks of equal length are
    ordered by a hash of their id and content, so packing is deterministic.
    """
    use_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents, materializing each stage's output as Parquet in shared storage."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = load_texts(spark, sf_dir)
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = materialize_parquet(stage(spark, docs, sf_dir), name, scratch_dir)
        return materialize_parquet(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--toxic-prior",
        type=float,
        help="the toxic share of the corpus; default: estimated",
    )
    arguments = parser.parse_args()
    settings = (
        {}
        if arguments.toxic_prior is None
        else {TOXIC_PRIOR_SETTING: str(arguments.toxic_prior)}
    )
    run(build_session("corpus-pipeline", settings), arguments.data_dir).write.parquet(
        arguments.output
    )
