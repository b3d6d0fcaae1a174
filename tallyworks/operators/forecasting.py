"""Build year-end team form features and forecast whether a team reaches the final in its next appearance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators import classifiers, matches, team_names
from tallyworks.operators.team_features import (
    REGISTRY_DEFAULTS,
    select_registry_features,
)
from tallyworks.workspace import materialize

FORM_FEATURES = ("goal_diff", "win_rate", "career_win_rate", "appearances")


def form_by_year(
    reports: DataFrame, teams: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Compute point-in-time `FORM_FEATURES`, `next_year` and `makes_next_final` per reconciled `team` and `year`.

    `appearances` counts the years played to date. `next_year` and `makes_next_final` are null in a team's latest year.
    """
    in_final = matches.played_in_stage(matches.FINAL_PATTERN).alias("in_final")
    raw_name_totals = materialize(
        matches.sum_team_stats(
            matches.explode_team_stats(matches.clean_dated_matches(reports)),
            extra=[in_final],
        )
    )
    reconciled_totals = team_names.with_registered_names(
        raw_name_totals, team_names.reconcile_names(raw_name_totals, teams, aliases)
    )
    team_window = Window.partitionBy("team").orderBy("year")
    form = matches.sum_team_stats(
        reconciled_totals, extra=[F.max("in_final").alias("in_final")]
    ).select(
        "team",
        "year",
        "goal_diff",
        "win_rate",
        (
            F.sum("wins").over(team_window) / F.sum("matches_played").over(team_window)
        ).alias("career_win_rate"),
        F.row_number().over(team_window).alias("appearances"),
        F.lead("year").over(team_window).alias("next_year"),
        F.lead("in_final").over(team_window).alias("makes_next_final"),
    )
    return materialize(
        form.join(
            select_registry_features(teams).drop("appearances"), "team", "left"
        ).fillna(REGISTRY_DEFAULTS)
    )


def forecast(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit a logistic model on `train_df` and add `probability_finalist` to `inference_df`, both from `form_by_year`.

    The model uses balanced class weights, so its odds are rescaled to the observed proportion of finalists.
    """
    training = classifiers.training_set(train_df, "makes_next_final", FORM_FEATURES)
    scored = classifiers.score(classifiers.fit_logistic(training), inference_df)
    positive_weight = F.col("probability") * training.class_counts[1]
    negative_weight = (1 - F.col("probability")) * training.class_counts[0]
    return scored.select(
        *inference_df.columns,
        (positive_weight / (positive_weight + negative_weight)).alias(
            "probability_finalist"
        )
    )
