"""Tests that sketch-based estimates and generated noise stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.jobs.lines import recover_line
from tallyworks.operators import evaluation, medians
from tallyworks.operators.profiling import approximate_distinct_counts
from tallyworks.plans import evaluation as evaluation_queries
from tallyworks.plans import lines, models
from tallyworks.sources.generated import NoisyLine, generate_line_points
from tests.support import assert_same_rows, pairwise_auc, read_rows, settings


def category(row):
    return "UNKNOWN" if row["confederation"] is None else row["confederation"]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr("0 AS year", "id AS a", "id + 100000 AS b")
    count_specs = {"either": [["a"], ["b"]], "pairs": [["a", "b"]]}
    baseline = approximate_distinct_counts(
        df.coalesce(1), ["year"], count_specs
    ).first()
    duplicated = approximate_distinct_counts(
        df.union(df).repartition(5), ["year"], count_specs
    ).first()
    assert (
        (baseline.either, baseline.pairs)
        == (duplicated.either, duplicated.pairs)
        == pytest.approx((300_000, 200_000), rel=0.03)
    )


def test_approx_roc_auc_matches_pairwise_reference(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "candidates"):
        for model, column in evaluation_queries.FORECASTS.items():
            if (
                row["made_finals"] in (0, 1)
                and row[column] is not None
                and 0 <= row[column] <= 1
            ):
                groups[model, category(row)].append((row["made_finals"], row[column]))
    expected = [
        (
            *key,
            sum(label for label, _ in rows),
            sum(1 - label for label, _ in rows),
            pairwise_auc(rows),
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(
        evaluation_queries.approx_roc_auc(spark, data_dir).collect(),
        expected,
        tolerance=0.004,
    )


def test_approx_roc_auc_is_accurate_for_clustered_and_tied_scores(spark):
    df = spark.range(60_000).select(
        (F.col("id") % 9 == 0).cast("int").alias("label"), F.rand(1).alias("noise")
    )
    signal = (F.col("noise") + F.col("label") * 0.3) / 1.3
    score_cols = {
        "clustered": 0.5 + signal * 1e-9,
        "tied": F.round(signal, 1),
        "flat": F.lit(0.5),
    }
    score_cols["one_class"] = F.when(F.col("label") == 1, signal)
    predictions_df = evaluation.unpivot_valid_predictions(
        df.withColumns(score_cols), "label", {name: name for name in score_cols}
    )
    exact_df = evaluation.roc_auc(
        evaluation.count_by_score(predictions_df, ["model"]), ["model"]
    )
    assert_same_rows(
        evaluation.approximate_roc_auc(predictions_df, ["model"]).collect(),
        exact_df.collect(),
        tolerance=0.004,
    )


def test_approx_medians_are_within_rank_error_bound(spark, data_dir):
    candidates = read_rows(data_dir, "candidates")
    result = models.approx_group_medians(spark, data_dir).collect()
    assert len(result) == 5 * len(set(map(category, candidates)))
    for confederation, feature, count, median in result:
        values = [
            row[feature]
            for row in candidates
            if category(row) == confederation and row[feature] is not None
        ]
        values = list(filter(math.isfinite, values))
        assert (count, median is None) == (len(values), not values)
        assert (
            max(
                sum(value < median for value in values),
                sum(value > median for value in values),
            )
            <= 0.505 * count
        )


def test_approx_medians_are_accurate_across_group_sizes(spark):
    sizes = F.explode(F.lit([*range(1, 300), 999, 1000, 1001, 2500, 120_000])).alias(
        "size"
    )
    df = (
        spark.range(1)
        .select(sizes)
        .withColumn("value", F.explode(F.sequence(F.lit(1), "size")))
        .repartition(5)
    )
    for size, _, _, median in medians.approximate_medians(
        df, ["size"], ["value"]
    ).collect():
        assert max(median - 1, size - median) <= 0.505 * size


def test_generated_noise_is_normal_and_independent(spark):
    points = generate_line_points(spark, 50_000).toPandas()
    noise = (points["y"] - points["y_line"]).to_numpy()
    margin = 4 / math.sqrt(50_000)
    assert np.allclose(points["x"], np.linspace(-10, 10, 50_000))
    assert np.allclose(points["y_line"], 2.5 * points["x"] - 1)
    assert abs(noise.mean()) < 2 * margin and abs(noise.std() - 2) < 1.5 * margin
    assert abs(np.corrcoef(noise, points["x"])[0, 1]) < margin
    assert abs(np.corrcoef(noise[1:], noise[:-1])[0, 1]) < margin
    assert np.mean(np.abs(noise) < 2) == pytest.approx(0.6827, abs=0.01)


def test_series_has_at_least_100_points_and_is_independent_of_partitioning(
    spark, empty_dir
):
    points = lines.linear_series(spark, empty_dir).collect()
    assert (len(points), points[0].x, points[-1].x) == (100, -10.0, 10.0)
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 7}):
        assert lines.linear_series(spark, empty_dir).collect() == points


def test_recovered_line_matches_least_squares_fit(spark, sample_dir):
    points = lines.linear_series(spark, sample_dir).toPandas()
    slope, intercept = np.polyfit(points["x"], points["y"], 1)
    mse = np.mean((slope * points["x"] + intercept - points["y"]) ** 2)
    equation = f"y = {slope:.2f}x + {intercept:.2f}"
    expected = (
        len(read_rows(sample_dir, "line_points")),
        slope,
        intercept,
        mse,
        equation,
    )
    assert_same_rows(lines.line_fit_recovery(spark, sample_dir).collect(), [expected])


def test_line_without_noise_is_recovered_exactly(spark, tmp_path):
    result = recover_line(spark, str(tmp_path / "out"), 50, NoisyLine(noise=0.0))
    assert_same_rows(
        result.table.collect(), [(50, 2.5, -1.0, 0.0, "y = 2.50x + -1.00")]
    )
    written_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(written_rows) == 50 and all(
        row.fitted == pytest.approx(row.y) for row in written_rows
    )
