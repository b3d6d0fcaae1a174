"""Evaluate predicted probabilities against binary labels, for any number of models and groups at once.

Prediction rows have a 0/1 `label`, a `score` in [0, 1], and the `keys` that the results are grouped by.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_probability, ratio_or_zero
from tallyworks.operators.medians import weighted_quantiles
from tallyworks.operators.ordering import with_row_numbers, with_running_sums
from tallyworks.sources.generated import from_parallel_lists
from tallyworks.workspace import materialize

THRESHOLD = 0.5

# Confusion matrix cells as (actual class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predicted_class(score: Column) -> Column:
    """Return 1 for a score strictly above the threshold, else 0."""
    return (score > THRESHOLD).cast("int")


def unpivot_valid_predictions(
    df: DataFrame,
    label_col: str,
    score_cols: Mapping[str, str],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot `score_cols` (model name to column) into `model` and `score`, keeping 0/1 labels with valid scores."""
    score_structs = [
        F.struct(F.lit(model).alias("model"), F.col(score_col).alias("score"))
        for model, score_col in score_cols.items()
    ]
    return (
        df.filter(F.col(label_col).isin(0, 1))
        .select(
            *keep, F.col(label_col).alias("label"), F.inline(F.array(score_structs))
        )
        .filter(is_probability(F.col("score")))
    )


def _with_class_indicators(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {"positives": F.col("label"), "negatives": 1 - F.col("label")}
    )


def count_by_score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize `positives` and `negatives` counts per distinct score. All exact metrics derive from these."""
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return materialize(
        _with_class_indicators(predictions).groupBy(*keys, "score").agg(*sum_exprs)
    )


def _confusion_count_exprs() -> list[Column]:
    def cell_count_expr(actual: int, predicted: int) -> Column:
        class_count = F.col("positives" if actual else "negatives")
        return F.sum(
            F.when(predicted_class(F.col("score")) == predicted, class_count).otherwise(
                0
            )
        )

    return [
        cell_count_expr(*classes).alias(name)
        for name, classes in CONFUSION_CELLS.items()
    ]


def _metric_exprs() -> list[Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return [
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def _pad_missing_models(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add a placeholder row per model, so that a model without predictions still forms a group."""
    placeholders = from_parallel_lists(
        df.sparkSession, {"model": list(models)}, "model string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def threshold_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1; 0/0 gives 0. Supports streaming."""
    return (
        _with_class_indicators(predictions)
        .groupBy(*keys)
        .agg(*_confusion_count_exprs())
        .select("*", *_metric_exprs())
    )


def confusion_matrix(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the `row_count` per model, `actual` class and `predicted` class, including empty cells."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("row_count"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    confusion_counts = (
        _pad_missing_models(_with_class_indicators(predictions), models)
        .groupBy("model")
        .agg(*_confusion_count_exprs())
    )
    return confusion_counts.select("model", F.inline(F.array(cells)))


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    positives = F.col("positives")
    negatives = F.col("negatives")
    return with_running_sums(
        counts,
        keys,
        [-F.col("score")],
        {
            "point_no": F.lit(1),
            "true_positives": positives,
            "false_positives": negatives,
        },
        {"all_positives": positives, "all_negatives": negatives},
    )


def _auc_expr() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("roc_auc")


def roc_auc(
    counts: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute class counts and exact ROC AUC per group from `count_by_score`. AUC is null if a class is missing."""
    class_counts = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        _with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*class_counts, _auc_expr(), *extra)
    )


def compare_models(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute `row_count`, accuracy, precision, recall, F1 and exact ROC AUC per model from `count_by_score`."""
    model_stats = (
        _pad_missing_models(_with_cumulative_counts(counts, ["model"]), models)
        .groupBy("model")
        .agg(*_confusion_count_exprs(), _auc_expr())
    )
    return model_stats.select(
        "model",
        sum(map(F.col, CONFUSION_CELLS)).alias("row_count"),
        *_metric_exprs(),
        "roc_auc",
    )


def roc_curve(
    counts: DataFrame, keys: Sequence[str], thinned: bool = False
) -> DataFrame:
    """Return one ROC point per distinct score, numbered by descending score, plus point 0 at the origin.

    If `thinned` is set, drop intermediate points between two equal steps, as they are collinear with their neighbours.
    """
    points = _with_cumulative_counts(counts, keys)
    if thinned:
        points = with_row_numbers(
            _drop_intermediate_points(points, keys), keys, [-F.col("score")], "point_no"
        )
    zero = F.lit(0).cast("bigint")
    point = F.struct(
        "point_no",
        F.col("score").alias("threshold"),
        "false_positives",
        "true_positives",
    )
    origin = F.struct(
        zero.alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        zero.alias("false_positives"),
        zero.alias("true_positives"),
    )
    points_with_origin = F.when(
        F.col("point_no") == 1, F.array(origin, point)
    ).otherwise(F.array(point))
    return (
        points.select(
            *keys, "all_negatives", "all_positives", F.inline(points_with_origin)
        )
        .withColumn("fpr", F.try_divide("false_positives", "all_negatives"))
        .withColumn("tpr", F.try_divide("true_positives", "all_positives"))
        .drop("all_negatives", "all_positives")
    )


def _drop_intermediate_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop points, except the first, whose step equals the next point's. Uses an anti join to avoid a window."""
    points = materialize(points)
    next_steps = points.filter(F.col("point_no") > 2).select(
        *keys, (F.col("point_no") - 1).alias("point_no"), "positives", "negatives"
    )
    return materialize(
        points.join(next_steps, next_steps.columns, "left_anti").drop("point_no")
    )


def approximate_roc_auc(
    predictions: DataFrame, keys: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Compute exact class counts and estimate ROC AUC within `max_error`, in one pass without sorting the input.

    Each class is summarized by evenly spaced quantiles of its scores. The error in its CDF is at most half a
    quantile step plus the sketch's rank error. The AUC error is bounded by the sum of the two classes' CDF errors,
    however tightly the scores cluster.
    """
    num_steps = round(2 / max_error)
    quantiles = weighted_quantiles(predictions, [*keys, "label"], "score", num_steps)
    weights = {
        "positives": F.col("label") * F.col("weight"),
        "negatives": (1 - F.col("label")) * F.col("weight"),
    }
    counts = (
        quantiles.groupBy(*keys, "score")
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .withColumn(
            "true_positives",
            F.sum("positives").over(Window.partitionBy(*keys).orderBy(F.desc("score"))),
        )
    )
    class_counts = F.struct(
        *[F.expr(f"sum({name}) div {num_steps}").alias(name) for name in weights]
    )
    return (
        counts.groupBy(*keys)
        .agg(class_counts.alias("sizes"), _auc_expr())
        .select(*keys, "sizes.*", "roc_auc")
    )
