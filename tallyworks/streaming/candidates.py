"""Streaming jobs that score bracket candidates, monitor prediction metrics, and update seeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators import brackets, classifiers, evaluation
from tallyworks.sources.stored_table import StoredTable
from tallyworks.streaming.runner import append_files, upsert_aggregates
from tallyworks.streaming.seeding import compute_seed_updates

SCORES_SCHEMA = (
    "candidate_id bigint, bracket_id bigint, probability double, prediction int"
)
METRIC_KEYS = ("model", "confederation")


def append_scores(
    candidates: DataFrame, model_path: str, folder: str
) -> DataStreamWriter:
    """Score incoming candidates with a saved model, which includes its fitted medians, scaling and categories."""
    scored_df = classifiers.score(classifiers.load_model(model_path), candidates)
    return append_files(
        scored_df.select("candidate_id", "bracket_id", "probability", "prediction"),
        folder,
        "scores",
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores from micro-batches committed by `append_scores`."""
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{folder}/scores")


def get_metrics_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the metrics table written by `maintain_metrics`."""
    schema = """
        model string, confederation string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double,
        precision double, recall double, f1 double"""
    return StoredTable(spark, f"{folder}/metrics", schema, METRIC_KEYS)


def maintain_metrics(labeled_predictions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain confusion matrix counts and metrics per model and confederation from a stream of labeled predictions."""
    metrics = evaluation.threshold_metrics(labeled_predictions, METRIC_KEYS)
    return upsert_aggregates(
        metrics, folder, get_metrics_table(labeled_predictions.sparkSession, folder)
    )


def get_seeds_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the seeds table written by `keep_seeds`."""
    schema = """
        bracket_id bigint, seed int, candidate_id bigint, team string, score double, match_no int, opponent string"""
    return StoredTable(spark, f"{folder}/seeds", schema, ["bracket_id", "seed"])


def keep_seeds(
    candidates: DataFrame, folder: str, size: int = brackets.FIELD_SIZE
) -> DataStreamWriter:
    """Maintain the top `size` candidates by score in each bracket, along with their first-round opponents.

    Each micro-batch is ranked against the seeds in the state store, without reading the stored table. Seed numbers are
    never removed from a bracket, so upserting by seed number overwrites any displaced candidate.
    """
    return upsert_aggregates(
        compute_seed_updates(candidates, size),
        folder,
        get_seeds_table(candidates.sparkSession, folder),
    )
