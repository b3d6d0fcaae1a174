"""Queries that train models on match history to predict which teams reach the final."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import features, finalists
from tallyworks.operators import classifiers, forecasting, team_features
from tallyworks.operators.ordering import sort_with_row_numbers
from tallyworks.operators.preparation import FEATURES
from tallyworks.operators.skew import repartition_if_small
from tallyworks.operators.team_features import (
    HOME_ONLY_RULES,
    MODELLING_COLUMNS,
    ModellingRules,
)
from tallyworks.plans.matches import HISTORY_TABLES, load_aliases, load_history
from tallyworks.sources.csv_files import csv_copies
from tallyworks.sources.tables import load
from tallyworks.workspace import materialize, new_run_folder


def _build_modelling_table(
    spark: SparkSession, data_dir: str, rules: ModellingRules
) -> DataFrame:
    with csv_copies(spark, data_dir, *HISTORY_TABLES) as input_paths:
        result = features.build_modelling_table(
            spark, *input_paths, new_run_folder(spark, "modelling-table"), rules
        )
    return result.table.select(*MODELLING_COLUMNS)


def _load_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_features.build_modelling_rows(*load_history(spark, data_dir))


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job on CSV copies of the tables and return labelled, imputed features per year and team."""
    return _build_modelling_table(spark, data_dir, ModellingRules())


def modelling_table_home_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table from raw reports, with home totals only and any final round as a positive label."""
    return _build_modelling_table(spark, data_dir, HOME_ONLY_RULES)


def finalist_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on CSV copies of the tables and return both models' metrics on the holdout set."""
    with csv_copies(spark, data_dir, *HISTORY_TABLES) as input_paths:
        return finalists.train_finalist_models(
            spark, *input_paths, new_run_folder(spark, "training")
        ).table


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and both models' predicted class and probability for each holdout year and team."""
    split = finalists.split_train_test(_load_modelling_rows(spark, data_dir))
    return finalists.write_predictions(
        split,
        classifiers.fit_both(split.training),
        new_run_folder(spark, "predictions"),
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's share of the impurity reduction in the finalist random forest."""
    training_set = finalists.split_train_test(
        _load_modelling_rows(spark, data_dir)
    ).training
    return finalists.write_importances(
        training_set,
        classifiers.fit_forest(training_set),
        new_run_folder(spark, "importances"),
    )


def finalist_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's random forest probability of reaching the final and its rank within its bracket."""
    forest_model = classifiers.fit_forest(
        finalists.split_train_test(_load_modelling_rows(spark, data_dir)).training
    )
    candidates_df = repartition_if_small(load(spark, data_dir, "candidates"))
    return finalists.write_forecast(
        forest_model, candidates_df, new_run_folder(spark, "forecast")
    ).drop(*FEATURES, "prediction")


def train_rank_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on CSV copies of the tables: train, rank candidates and return all knockout matches."""
    with csv_copies(spark, data_dir, *HISTORY_TABLES, "candidates") as input_paths:
        return finalists.forecast_champions(
            spark, *input_paths, new_run_folder(spark, "champions")
        ).table.drop("match_label")


def later_years_backtest(
    spark: SparkSession, data_dir: str, last_training_year: int = 2014
) -> DataFrame:
    """Backtest the logistic regression model: train up to `last_training_year` and evaluate on each later year."""
    return finalists.backtest_by_year(
        _load_modelling_rows(spark, data_dir), last_training_year
    )


def prior_form_backtest(
    spark: SparkSession, data_dir: str, last_training_year: int = 2014
) -> DataFrame:
    """Run the yearly backtest using only lagged features from each team's previous appearance.

    The modelling table's features include the matches that took a team to the final. This target leakage
    inflates any model's metrics.
    """
    lagged_df = materialize(
        team_features.with_prior_form(_load_modelling_rows(spark, data_dir))
    )
    return finalists.backtest_by_year(lagged_df, last_training_year)


def next_tournament_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams, under their reconciled names, by probability of reaching the final at their next appearance.

    The model is trained to predict the outcome of a team's next appearance from its record up to a given year.
    """
    reports_df, _, teams_df = load_history(spark, data_dir)
    form_df = forecasting.form_by_year(
        reports_df, teams_df, load_aliases(spark, data_dir)
    )
    latest_form_df = form_df.filter(F.isnull("next_year")).drop(
        "next_year", "makes_next_final"
    )
    scored_df = materialize(
        forecasting.forecast(
            form_df, latest_form_df.withColumnRenamed("year", "latest_year")
        )
    )
    return sort_with_row_numbers(
        scored_df, [F.desc("probability_finalist"), "team"], "place"
    )
