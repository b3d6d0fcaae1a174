"""Train the finalist classifiers on match history, rank candidates with the random forest, and simulate brackets."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import rankings
from tallyworks.jobs.features import build_modelling_table
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import brackets, classifiers, evaluation
from tallyworks.operators.classifiers import (
    FOREST,
    LOGISTIC,
    ForestSettings,
    TrainingSet,
)
from tallyworks.operators.ordering import with_row_numbers
from tallyworks.operators.preparation import FEATURES
from tallyworks.operators.sampling import SEED, balanced_sample, stratified_split
from tallyworks.sources import files
from tallyworks.sources.csv_files import CsvLayout, CsvOptions, read_csv, write_csv
from tallyworks.sources.tables import SCHEMAS, write_table
from tallyworks.workspace import (
    materialize,
    run_concurrently,
    scratch_folder,
    materialize_parquet,
)

CANDIDATE_CSV_LAYOUT = CsvLayout(
    SCHEMAS["candidates"],
    required=("candidate_id", "bracket_id", "team", *FEATURES),
    keeps_empty_text=True,
)
SHORTLIST_SIZE = 10

_LABEL = "is_finalist"
_ROW_KEYS = ("year", "team", "players_listed", "filled_from", "copy_no")
_COLUMN_SUFFIXES = {LOGISTIC: "logreg", FOREST: "rf"}


class Split(NamedTuple):
    """A train/test split of the modelling table. All fitting uses the training set only."""

    training: TrainingSet
    held_out: DataFrame


def prepare_training_set(df: DataFrame) -> TrainingSet:
    """Build a training set from modelling rows, with `is_finalist` as the label."""
    return classifiers.training_set(df, _LABEL)


def split_train_test(df: DataFrame) -> Split:
    """Hold out a stratified 20% of the modelling rows and build a training set from the rest."""
    split_df = stratified_split(df, _LABEL, _ROW_KEYS)
    return Split(
        prepare_training_set(split_df.filter(~F.col("is_test"))),
        split_df.filter("is_test"),
    )


def backtest_by_year(df: DataFrame, last_training_year: int) -> DataFrame:
    """Fit logistic regression on the years through `last_training_year` and evaluate it on each later year."""
    is_train = F.col("year") <= last_training_year
    scored_df = classifiers.score(
        classifiers.fit_logistic(prepare_training_set(df.filter(is_train))),
        df.filter(~is_train),
    )
    eval_df = evaluation.unpivot_valid_predictions(
        scored_df, _LABEL, {LOGISTIC: "probability"}, keep=["year"]
    )
    row_count = F.col("positives") + F.col("negatives")
    mean_probability = (F.sum(F.col("score") * row_count) / F.sum(row_count)).alias(
        "mean_probability"
    )
    return evaluation.roc_auc(
        evaluation.count_by_score(eval_df, ["year"]), ["year"], extra=[mean_probability]
    ).select(
        "year",
        row_count.alias("row_count"),
        F.col("positives").alias("finalists"),
        "mean_probability",
        "roc_auc",
    )


def write_predictions(
    split: Split, models: Mapping[str, PipelineModel], output_dir: str
) -> DataFrame:
    """Write each test row with its raw features, its label, and every model's predicted class and probability."""
    df = split.held_out.select("year", "team", *FEATURES, F.col(_LABEL).alias("y_true"))
    for name, model in models.items():
        prob_col = f"prob_{_COLUMN_SUFFIXES[name]}"
        pred_col = f"pred_{_COLUMN_SUFFIXES[name]}"
        df = classifiers.score(model, df, prob_col, pred_col).select(
            *df.columns, pred_col, prob_col
        )
    return write_csv(df, f"{output_dir}/predictions")


def write_importances(
    training: TrainingSet, forest: PipelineModel, output_dir: str
) -> DataFrame:
    """Write the random forest's feature importances in descending order and return them with their ranks."""
    ranked_df = classifiers.importances(
        training.distinct_rows.sparkSession, forest, training.preparation.names
    )
    write_csv(ranked_df.drop("place"), f"{output_dir}/importances")
    return ranked_df


def _write_evaluation(
    split: Split, models: Mapping[str, PipelineModel], output_dir: str
) -> DataFrame:
    """Write the predictions, then the metrics, confusion matrices and ROC curves computed from those files."""
    predictions_df = write_predictions(split, models, output_dir)
    eval_df = evaluation.unpivot_valid_predictions(
        predictions_df,
        "y_true",
        {name: f"prob_{_COLUMN_SUFFIXES[name]}" for name in models},
    )
    counts_df = evaluation.count_by_score(eval_df, ["model"])
    metrics_df = evaluation.compare_models(counts_df, list(models))
    train_rows = F.lit(split.training.size).cast("bigint").alias("train_rows")
    outputs = {
        "metrics": metrics_df.select(
            "model",
            train_rows,
            F.col("row_count").alias("test_rows"),
            *metrics_df.columns[2:],
        ),
        "confusion": evaluation.confusion_matrix(eval_df, list(models)),
        "roc_points": evaluation.roc_curve(counts_df, ["model"]),
    }
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in outputs.items()
    ]
    return run_concurrently(predictions_df.sparkSession, *write_tasks)[0]


def _write_training_outputs(
    split: Split, models: Mapping[str, PipelineModel], output_dir: str
) -> DataFrame:
    """Write the evaluation results, feature importances and fitted models, and return the metrics."""
    spark = split.held_out.sparkSession
    metrics_df, *_ = run_concurrently(
        spark,
        partial(_write_evaluation, split, models, output_dir),
        partial(write_importances, split.training, models[FOREST], output_dir),
        *[
            partial(
                classifiers.save_model,
                spark,
                models[name],
                f"{output_dir}/models/{name}",
            )
            for name in models
        ],
    )
    return metrics_df


def write_forecast(
    model: PipelineModel, candidates_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write all candidates ranked by descending probability within each bracket, plus each bracket's shortlist."""
    features_df = candidates_df.select("candidate_id", "bracket_id", "team", *FEATURES)
    with scratch_folder(candidates_df.sparkSession, "forecast") as scratch_dir:
        scored_df = materialize_parquet(
            classifiers.score(model, features_df, "probability_finalist"),
            "scored",
            scratch_dir,
        )
        numbered_df = with_row_numbers(
            scored_df,
            ["bracket_id"],
            [-F.col("probability_finalist"), "candidate_id"],
            "place",
        )
        ranked_df = materialize(
            numbered_df.withColumn("place", F.col("place").cast("int")).orderBy(
                "bracket_id", "place"
            )
        )
    output_df = ranked_df.drop("prediction")
    write = partial(write_csv, keep_empty_text=True)
    run_concurrently(
        candidates_df.sparkSession,
        partial(write, output_df, f"{output_dir}/ranked_candidates"),
        partial(
            write,
            output_df.filter(F.col("place") <= SHORTLIST_SIZE),
            f"{output_dir}/shortlists",
        ),
    )
    return ranked_df


def score_candidates(
    spark: SparkSession,
    model_path: str,
    candidates_path: str,
    output_dir: str,
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Score and rank a candidate CSV file with a saved model, without refitting or reading training data."""
    files.require_disjoint_paths(spark, output_dir, model_path, candidates_path)
    candidates_df = read_csv(spark, candidates_path, CANDIDATE_CSV_LAYOUT, csv)
    return finish_job(
        "score_candidates",
        write_forecast(classifiers.load_model(model_path), candidates_df, output_dir),
    )


def sample_training_rows(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    label: str,
    size: int,
    seed: int = SEED,
) -> JobResult:
    """Write a class-balanced, weighted sample of an exact size from the rows of a Parquet table with a 0/1 label."""
    files.require_disjoint_paths(spark, output_path, table_path)
    sample_df = write_table(
        balanced_sample(spark.read.parquet(table_path), label, size, seed), output_path
    )
    return finish_job(
        "sample_training_rows",
        sample_df,
        rows_by_class=dict(sample_df.groupBy(label).count().collect()),
    )


def _split_history(
    spark: SparkSession, history_paths: Sequence[str], output_dir: str, csv: CsvOptions
) -> Split:
    files.require_disjoint_paths(spark, output_dir, *history_paths)
    return split_train_test(
        build_modelling_table(
            spark, *history_paths, f"{output_dir}/modelling_table", csv=csv
        ).table
    )


def train_finalist_models(
    spark: SparkSession,
    matches_path: str,
    squads_path: str,
    teams_path: str,
    output_dir: str,
    forest: ForestSettings = ForestSettings(),
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Train logistic regression and a random forest from raw CSV files, compare them on the test set, and save both."""
    split = _split_history(
        spark, (matches_path, squads_path, teams_path), output_dir, csv
    )
    metrics_df = _write_training_outputs(
        split, classifiers.fit_both(split.training, forest), output_dir
    )
    return finish_job("train_finalist_models", metrics_df, metrics=metrics_df.collect())


def forecast_champions(
    spark: SparkSession,
    matches_path: str,
    squads_path: str,
    teams_path: str,
    candidates_path: str,
    output_dir: str,
    forest: ForestSettings = ForestSettings(),
    csv: CsvOptions = CsvOptions(),
) -> JobResult:
    """Train as in `train_finalist_models`, rank the candidates with the random forest, and simulate every bracket."""
    files.require_disjoint_paths(spark, output_dir, candidates_path)
    candidates_df = read_csv(spark, candidates_path, CANDIDATE_CSV_LAYOUT, csv).fillna(
        {"team": ""}
    )
    split = _split_history(
        spark, (matches_path, squads_path, teams_path), output_dir, csv
    )
    models = classifiers.fit_both(split.training, forest)

    def simulate_brackets() -> JobResult:
        ranked_df = write_forecast(models[FOREST], candidates_df, output_dir)
        return rankings.write_tournament(
            brackets.with_score(ranked_df, "probability_finalist"), output_dir
        )

    knockout, metrics_df = run_concurrently(
        spark,
        simulate_brackets,
        partial(_write_training_outputs, split, models, output_dir),
    )
    return finish_job(
        "forecast_champions",
        knockout.table,
        metrics=metrics_df.collect(),
        **knockout.report,
    )
