"""Queries that preprocess candidate features and fit classifiers on the labelled candidates."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.validation import validate_table
from tallyworks.operators import classifiers, medians, preparation, sampling
from tallyworks.operators.classifiers import TrainingSet
from tallyworks.operators.preparation import FEATURES, NUMERIC_FEATURES
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources.tables import load, table_path
from tallyworks.streaming.candidates import append_scores, read_scores
from tallyworks.streaming.runner import run_available_now, replay
from tallyworks.workspace import new_run_folder, run_concurrently

LABEL = "made_finals"
KEY = "candidate_id"
CANDIDATE_RULES = (
    "win_rate=0..1",
    "appearances=0..",
    "players_listed=0..",
    "panel_prob!=0..1",
    "market_prob!=0..1",
)


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "candidates")


def _load_labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.filter_labelled(_load_candidates(spark, data_dir), LABEL)


def build_candidate_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a training set from all labelled candidates."""
    return classifiers.training_set(_load_candidates(spark, data_dir), LABEL)


def candidate_value_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range rates, counts and forecasts, and missing forecasts, in the manually entered candidate data."""
    validation_result = validate_table(
        spark,
        table_path(data_dir, "candidates"),
        new_run_folder(spark, "checked"),
        CANDIDATE_RULES,
    )
    violations_df = validation_result.table.filter("outcome = 'rejected'").select(
        KEY, F.inline("problems")
    )
    return violations_df.select(
        KEY, "column_name", "status", F.col("cell").cast("double").alias("value")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and non-finite numeric features with the exact medians of the labelled rows."""
    feature_medians = preparation.fit_medians(
        _load_labelled_candidates(spark, data_dir)
    )
    return preparation.fill_missing(
        _load_candidates(spark, data_dir), feature_medians
    ).select(KEY, *NUMERIC_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features so the labelled rows have mean 0 and population standard deviation 1."""
    feature_scales = preparation.fit_scales(_load_labelled_candidates(spark, data_dir))
    return preparation.standardize(
        _load_candidates(spark, data_dir), feature_scales
    ).select(KEY, *NUMERIC_FEATURES)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the confederation using the labelled rows' categories; unseen categories encode as all zeros."""
    categories = preparation.fit_categories(_load_labelled_candidates(spark, data_dir))
    encoded_df = preparation.one_hot_encode(
        _load_candidates(spark, data_dir), categories
    )
    return encoded_df.select(KEY, "category", "slot", "indicators")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, scaled and encoded features in long format, one row per candidate and feature."""
    preprocessor = preparation.fit_preprocessor(
        _load_labelled_candidates(spark, data_dir)
    )
    return preprocessor.named_inputs(
        repartition_if_small(_load_candidates(spark, data_dir)), [KEY]
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric columns per confederation in a single pass."""
    candidates_df = _load_candidates(spark, data_dir).withColumn(
        "confederation", preparation.category_or_unknown()
    )
    return medians.approximate_medians(
        candidates_df, ["confederation"], [*NUMERIC_FEATURES, "market_prob"]
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled candidates to the test set, stratified by label."""
    return sampling.stratified_split(
        _load_labelled_candidates(spark, data_dir).select(KEY, LABEL), LABEL, [KEY]
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled candidates so both classes have the same total weight."""
    labelled_df = _load_labelled_candidates(spark, data_dir)
    return labelled_df.select(
        KEY,
        LABEL,
        sampling.balanced_weight(
            LABEL, sampling.class_counts(labelled_df, LABEL)
        ).alias("weight"),
    )


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted, class-balanced 10% sample of the labelled candidates.

    Random forest training downsamples large inputs the same way.
    """
    labelled_df = _load_labelled_candidates(spark, data_dir).select(
        KEY, *FEATURES, LABEL
    )
    return sampling.balanced_sample(
        labelled_df, LABEL, max(len(sampling.CLASSES), labelled_df.count() // 10)
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named coefficients of a class-balanced, L2-regularized logistic regression on all labelled candidates."""
    training_set = build_candidate_training_set(spark, data_dir)
    return classifiers.coefficients(
        spark, classifiers.fit_logistic(training_set), training_set.preparation.names
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's probability and predicted class from the logistic regression model."""
    model = classifiers.fit_logistic(build_candidate_training_set(spark, data_dir))
    return classifiers.score(
        model, repartition_if_small(_load_candidates(spark, data_dir))
    ).select(KEY, "probability", "prediction")


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all candidates with a random forest trained without the rows whose `role` is "test"."""
    is_test = F.col("is_test")
    split_df = sampling.stratified_split(
        _load_candidates(spark, data_dir), LABEL, [KEY]
    )
    forest_model = classifiers.fit_forest(
        classifiers.training_set(split_df.filter(~is_test), LABEL)
    )
    role_col = F.when(is_test, "test").when(~is_test, "train").otherwise("unlabelled")
    return classifiers.score(forest_model, repartition_if_small(split_df)).select(
        KEY, role_col.alias("role"), "probability", "prediction"
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predicted probabilities before and after a save/load round trip."""
    run_dir = new_run_folder(spark, "models")
    training_set = build_candidate_training_set(spark, data_dir)
    candidates_df = repartition_if_small(
        _load_candidates(spark, data_dir).select(KEY, *FEATURES)
    )

    def score_round_trip(model_name: str, model: PipelineModel) -> DataFrame:
        classifiers.save_model(spark, model, f"{run_dir}/{model_name}")
        fitted_scores_df = classifiers.score(model, candidates_df, "prob_fitted").drop(
            "prediction"
        )
        comparison_df = classifiers.score(
            classifiers.load_model(f"{run_dir}/{model_name}"),
            fitted_scores_df,
            "prob_loaded",
        )
        return comparison_df.select(
            F.lit(model_name).alias("model"), KEY, "prob_fitted", "prob_loaded"
        )

    scoring_tasks = [
        partial(score_round_trip, *named_model)
        for named_model in classifiers.fit_both(training_set).items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *scoring_tasks))


def stream_candidate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all candidates through the saved logistic regression model and return the scores from the sink."""
    run_dir = new_run_folder(spark, "score-stream")
    classifiers.save_model(
        spark,
        classifiers.fit_logistic(build_candidate_training_set(spark, data_dir)),
        f"{run_dir}/model",
    )
    with replay(spark, data_dir, "candidates") as candidates_stream:
        run_available_now(append_scores(candidates_stream, f"{run_dir}/model", run_dir))
    return read_scores(spark, run_dir)
