"""DuckDB reference SQL for the evaluation queries. ROC AUC is computed from rank sums."""

_PREDICTIONS_CTE = """
judged AS (
    SELECT model, bracket_id, coalesce(confederation, 'UNKNOWN') AS confederation, made_finals AS actual,
           abs(score) AS score, (score > 0.5)::INT AS predicted
    FROM (SELECT *, unnest(['panel', 'market']) AS model, unnest([panel_prob, market_prob]) AS score FROM candidates)
    WHERE made_finals IN (0, 1) AND score BETWEEN 0 AND 1)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn"""

_CLASSIFICATION_METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""

_AUC_AGGREGATES = """
    count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc"""


def _build_ranked_cte(partition_by: str) -> str:
    return f"""
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
    FROM judged)"""


def _build_roc_curve_query(point_filter: str) -> str:
    return f"""
WITH {_PREDICTIONS_CTE},
steps AS (SELECT model, score, sum(actual) AS up, sum(1 - actual) AS across FROM judged GROUP BY ALL),
points AS (
    SELECT model, score AS threshold, (sum(across) OVER down)::BIGINT AS false_positives,
           (sum(up) OVER down)::BIGINT AS true_positives,
           row_number() OVER down = 1 OR lead((up, across)) OVER down IS DISTINCT FROM (up, across) AS is_corner
    FROM steps WINDOW down AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL SELECT DISTINCT model, NULL, 0, 0, true FROM steps)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold,
       false_positives, true_positives,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model), 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY model), 0) AS tpr
FROM points WHERE {point_filter}
"""


COMPARE_MODELS = f"""
WITH {_PREDICTIONS_CTE}, {_build_ranked_cte("model")},
sums AS (
    SELECT model, {_CONFUSION_COUNTS}, {_AUC_AGGREGATES}
    FROM (SELECT unnest(['panel', 'market']) AS model) LEFT JOIN ranked USING (model) GROUP BY model)
SELECT model, positives + negatives AS row_count, {_CLASSIFICATION_METRICS}, roc_auc FROM sums
"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE},
cells AS (
    SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT unnest(['panel', 'market']) AS model))
SELECT model, actual, predicted, count(score) AS row_count
FROM cells LEFT JOIN judged USING (model, actual, predicted) GROUP BY ALL
"""

ROC_CURVE = _build_roc_curve_query("true")

ROC_CURVE_THINNED = _build_roc_curve_query("is_corner")

ROC_AUC_BY_BRACKET = f"""
WITH {_PREDICTIONS_CTE}, {_build_ranked_cte("model, bracket_id")}
SELECT model, bracket_id, {_AUC_AGGREGATES} FROM ranked GROUP BY model, bracket_id
"""

STREAM_MODEL_METRICS = f"""
WITH {_PREDICTIONS_CTE} SELECT *, {_CLASSIFICATION_METRICS} FROM (SELECT model, confederation, {_CONFUSION_COUNTS} FROM judged GROUP BY ALL)
"""
