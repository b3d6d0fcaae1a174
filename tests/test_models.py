"""Tests for train/test splitting, model fitting and scoring, using a NumPy reference model and holdout data."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import forecasting, sampling
from tallyworks.operators.preparation import NUMERIC_FEATURES
from tallyworks.plans import finalists, finalists_sql, matches
from tallyworks.plans import models as queries
from tallyworks.sources.generated import from_parallel_lists
from tallyworks.sources.tables import load
from tests.support import (
    assert_same_rows,
    data_folder,
    pairwise_auc,
    read_rows,
    run_sql,
)


class ReferenceLogisticRegression:
    """Single-node logistic regression with balanced class weights and L2 regularization, fitted by Newton's method."""

    def __init__(self, rows: pd.DataFrame, label_col: str):
        train_pdf = rows[rows[label_col].isin([0, 1])]
        self.medians = (
            self.numbers(train_pdf).dropna(axis="columns", how="all").median()
        )
        imputed_pdf = self.filled(train_pdf)
        self.means = imputed_pdf.mean()
        self.deviations = imputed_pdf.std(ddof=0).replace(0, 1)
        self.categories = sorted(set(train_pdf["confederation"].fillna("UNKNOWN")))
        self.names = [
            *self.medians.index,
            *(f"confederation_{name}" for name in self.categories),
            "intercept",
        ]

        x = self.inputs(train_pdf)
        y = train_pdf[label_col].to_numpy(float)
        weights = len(y) / 2 / np.where(y == 1, y.sum(), len(y) - y.sum())
        penalty = np.diag([1.0] * (len(self.names) - 1) + [0.0])
        self.coefficients = np.zeros(len(self.names))
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.coefficients))
            gradient = x.T @ (weights * (p - y)) + penalty @ self.coefficients
            self.coefficients -= np.linalg.solve(
                (x.T * weights * p * (1 - p)) @ x + penalty, gradient
            )

    def numbers(self, rows):
        return (
            rows[list(NUMERIC_FEATURES)]
            .astype(float)
            .replace([np.inf, -np.inf], np.nan)
        )

    def filled(self, rows):
        return self.numbers(rows)[self.medians.index].fillna(self.medians)

    def inputs(self, rows):
        indicators = [
            rows["confederation"].fillna("UNKNOWN") == name for name in self.categories
        ]
        return np.column_stack(
            [
                (self.filled(rows) - self.means) / self.deviations,
                *indicators,
                np.ones(len(rows)),
            ]
        )

    def probabilities(self, rows) -> list[float]:
        return [
            1 / (1 + math.exp(-math.fsum(row * self.coefficients)))
            for row in self.inputs(rows)
        ]


def read_candidates_pdf(data_dir):
    return pd.DataFrame(read_rows(data_dir, "candidates"))


def run_sql_to_pandas(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).withColumn(
        "label", (F.col("id") >= num_negatives).cast("int")
    )


def held_out(split_df):
    return {row.id: row.label for row in split_df.where("is_test").collect()}


@pytest.mark.parametrize(
    ("sizes", "share", "expected"),
    [
        ((121, 40), 0.2, (25, 8)),
        ((10, 0), 0.2, (2, 0)),
        ((4, 1), 0.2, (1, 0)),
        ((3, 2), 1.0, (3, 2)),
        ((0, 0), 0.2, (0, 0)),
    ],
)
def test_split_has_exact_class_counts(spark, sizes, share, expected):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, *sizes), "label", ["id"], share
    )
    counts = Counter(held_out(split_df).values())
    assert (counts[0], counts[1]) == expected


def test_split_is_deterministic_per_seed_and_uniform_over_ids(spark):
    df = make_labelled_df(spark, 150_001, 50_000)
    holdout = held_out(sampling.stratified_split(df, "label", ["id"]))
    assert Counter(holdout.values()) == {0: 30_001, 1: 10_000}
    assert sum(row_id < 75_000 for row_id in holdout) == pytest.approx(15_000, rel=0.03)
    assert holdout == held_out(
        sampling.stratified_split(df.repartition(7), "label", ["id"])
    )
    assert holdout != held_out(sampling.stratified_split(df, "label", ["id"], seed=1))


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.stratified_split(make_labelled_df(spark, 10, 0), "label", ["label"])


def test_split_query_excludes_unlabelled_rows(spark, data_dir):
    labelled = sorted(
        row["candidate_id"]
        for row in read_rows(data_dir, "candidates")
        if row["made_finals"] in (0, 1)
    )
    rows = queries.stratified_split(spark, data_dir).collect()
    assert sorted(row.candidate_id for row in rows) == labelled
    assert sum(row.is_test for row in rows) == math.ceil(len(labelled) / 5)


def test_logistic_coefficients_match_reference_model(spark, data_dir):
    model = ReferenceLogisticRegression(read_candidates_pdf(data_dir), "made_finals")
    assert_same_rows(
        queries.fit_logistic(spark, data_dir).collect(),
        zip(model.names, model.coefficients),
        1e-5,
    )


@pytest.mark.parametrize(
    "query", [queries.logistic_scores, queries.stream_candidate_scoring]
)
def test_candidate_scores_match_reference_model(spark, awkward_dir, query):
    candidates_pdf = read_candidates_pdf(awkward_dir)
    probabilities = ReferenceLogisticRegression(
        candidates_pdf, "made_finals"
    ).probabilities(candidates_pdf)
    expected = [
        (key, p, int(p > 0.5))
        for key, p in zip(candidates_pdf["candidate_id"], probabilities)
    ]
    scores_df = query(spark, awkward_dir).select(
        "candidate_id", "probability", "prediction"
    )
    assert_same_rows(scores_df.collect(), expected, 1e-6)


def test_random_forest_exceeds_auc_threshold_on_holdout(spark):
    data_dir = data_folder("sf0.01")
    labels = {
        row["candidate_id"]: row["made_finals"]
        for row in read_rows(data_dir, "candidates")
    }
    rows = queries.forest_scores(spark, data_dir).collect()
    num_labelled = sum(label in (0, 1) for label in labels.values())
    num_test = math.ceil(num_labelled / 5)
    expected_counts = {
        "test": num_test,
        "train": num_labelled - num_test,
        "unlabelled": len(labels) - num_labelled,
    }
    assert Counter(row.role for row in rows) == expected_counts
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert (
        pairwise_auc(
            (labels[row.candidate_id], row.probability)
            for row in rows
            if row.role == "test"
        )
        > 0.78
    )


def test_model_save_and_load_preserves_scores(spark, awkward_dir):
    rows = queries.model_save_load(spark, awkward_dir).collect()
    model_names = ("LogisticRegression", "RandomForest")
    assert Counter(row.model for row in rows) == dict.fromkeys(
        model_names, len(read_candidates_pdf(awkward_dir))
    )
    assert all(
        row.prob_fitted == pytest.approx(row.prob_loaded, abs=1e-12) for row in rows
    )


def test_backtest_trains_on_earlier_years_and_evaluates_later_years(spark, sample_dir):
    pdf = run_sql_to_pandas(sample_dir, finalists_sql.MODELLING_TABLE)
    model = ReferenceLogisticRegression(pdf[pdf["year"] <= 2014], "is_finalist")
    expected = []
    for year, rows in pdf[pdf["year"] > 2014].groupby("year"):
        labels = rows["is_finalist"].tolist()
        scores = model.probabilities(rows)
        expected.append(
            (
                year,
                len(rows),
                sum(labels),
                sum(scores) / len(rows),
                pairwise_auc(zip(labels, scores)),
            )
        )
    assert expected
    assert_same_rows(
        finalists.later_years_backtest(spark, sample_dir).collect(), expected, 1e-5
    )


def test_prior_form_backtest_evaluates_only_returning_teams(spark, sample_dir):
    pdf = run_sql_to_pandas(sample_dir, finalists_sql.MODELLING_TABLE)
    returning_pdf = pdf[
        (pdf["year"] > 2014)
        & (pdf["year"] > pdf.groupby("team")["year"].transform("min"))
    ]
    result = finalists.prior_form_backtest(spark, sample_dir).collect()
    assert {row.year: row.row_count for row in result} == Counter(returning_pdf["year"])


def test_prior_form_backtest_matches_reference_model_on_lagged_features(
    spark, sample_dir
):
    pdf = run_sql_to_pandas(sample_dir, finalists_sql.MODELLING_TABLE)
    form_cols = ["goal_diff", "win_rate"]
    seasons_pdf = (
        pdf[["team", "year", *form_cols]].drop_duplicates().sort_values("year")
    )
    seasons_pdf[form_cols] = seasons_pdf.groupby("team")[form_cols].shift()
    pdf = pdf.drop(columns=form_cols).merge(seasons_pdf.dropna())
    model = ReferenceLogisticRegression(pdf[pdf["year"] <= 2014], "is_finalist")
    expected = []
    for year, rows in pdf[pdf["year"] > 2014].groupby("year"):
        labels = rows["is_finalist"].tolist()
        scores = model.probabilities(rows)
        expected.append(
            (
                year,
                len(rows),
                sum(labels),
                sum(scores) / len(rows),
                pairwise_auc(zip(labels, scores)),
            )
        )
    assert_same_rows(
        finalists.prior_form_backtest(spark, sample_dir).collect(), expected, 1e-5
    )


def test_forecast_is_predictive_and_calibrated_on_holdout_year(spark):
    data_dir = data_folder("sf0.01")
    form = forecasting.form_by_year(
        load(spark, data_dir, "match_results"), load(spark, data_dir, "teams")
    )
    last_year = form.agg(F.max("next_year")).first()[0]
    scores_df = forecasting.forecast(
        form.where(f"next_year < {last_year}"), form.where(f"next_year = {last_year}")
    )
    labels, probabilities = zip(
        *scores_df.select("makes_next_final", "probability_finalist").collect()
    )
    assert pairwise_auc(zip(labels, probabilities)) > 0.7
    assert sum(probabilities) == pytest.approx(sum(labels), rel=0.3)


def test_next_tournament_forecast_ranks_each_reconciled_team_once(spark, sample_dir):
    name_mappings = matches.team_name_reconciliation(spark, sample_dir).collect()
    rows = finalists.next_tournament_forecast(spark, sample_dir).collect()
    assert any(mapping.team not in (None, mapping.name) for mapping in name_mappings)
    assert sorted(row.team for row in rows) == sorted(
        {mapping.team or mapping.name for mapping in name_mappings}
    )
    rows.sort(key=lambda row: (-row.probability_finalist, row.team))
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))


def test_from_parallel_lists_requires_equal_lengths(spark):
    df = from_parallel_lists(
        spark, {"b": [1, None], "a": ["x", "y"]}, "a string, b double"
    )
    assert df.collect() == [("x", 1.0), ("y", None)]
    with pytest.raises(ValueError, match="differ in length"):
        from_parallel_lists(spark, {"a": ["x"], "b": [1, 2]}, "a string, b int")
