"""Queries that evaluate the two external forecasts in the candidates table against actual outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.operators import evaluation
from tallyworks.operators.preparation import category_or_unknown
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.tables import load
from tallyworks.streaming.candidates import maintain_metrics, get_metrics_table
from tallyworks.streaming.runner import run_available_now, replay
from tallyworks.workspace import new_run_folder

FORECASTS = {"panel": "panel_prob", "market": "market_prob"}


def _build_predictions(candidates: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return evaluation.unpivot_valid_predictions(
        candidates, "made_finals", FORECASTS, extra_cols
    )


def _count_by_score(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return evaluation.count_by_score(
        _build_predictions(load(spark, data_dir, "candidates"), *group_cols),
        ["model", *group_cols],
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC for each forecast and write them as CSV."""
    metrics = evaluation.compare_models(
        _count_by_score(spark, data_dir), list(FORECASTS)
    )
    return write_csv(metrics, new_run_folder(spark, "metrics"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecast's rows by actual and predicted class."""
    return evaluation.confusion_matrix(
        _build_predictions(load(spark, data_dir, "candidates")), list(FORECASTS)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's full ROC curve."""
    return evaluation.roc_curve(_count_by_score(spark, data_dir), ["model"])


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's ROC curve, dropping intermediate points that do not affect the plot."""
    return evaluation.roc_curve(
        _count_by_score(spark, data_dir), ["model"], thinned=True
    )


def roc_auc_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per forecast and bracket."""
    return evaluation.roc_auc(
        _count_by_score(spark, data_dir, "bracket_id"), ["model", "bracket_id"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per forecast and confederation using quantile sketches."""
    predictions = _build_predictions(
        load(spark, data_dir, "candidates"), category_or_unknown()
    )
    return evaluation.approximate_roc_auc(predictions, ["model", "confederation"])


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all candidates as a stream and return the stored metrics per forecast and confederation."""
    folder = new_run_folder(spark, "metrics-stream")
    with replay(spark, data_dir, "candidates") as candidates:
        run_available_now(
            maintain_metrics(
                _build_predictions(candidates, category_or_unknown()), folder
            )
        )
    return get_metrics_table(spark, folder).rows()
