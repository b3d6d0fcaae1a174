"""Simple linear regression queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import lines as line_jobs
from tallyworks.operators import lines
from tallyworks.sources.generated import generate_line_points
from tallyworks.sources.tables import load, table_path
from tallyworks.workspace import new_run_folder

MIN_POINTS = 100


def _get_point_count(spark: SparkSession, data_dir: str) -> int:
    return max(load(spark, data_dir, "line_points").count(), MIN_POINTS)


def linear_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible noisy points on a known line, one per input row and at least `MIN_POINTS`."""
    return generate_line_points(spark, _get_point_count(spark, data_dir))


def line_fit_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fit by recovering a known line from noisy synthetic data sized to match the input."""
    return line_jobs.recover_line(
        spark, new_run_folder(spark, "line"), _get_point_count(spark, data_dir)
    ).table


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares line and mean squared error for each series."""
    points_df = load(spark, data_dir, "line_points")
    return lines.summarize_fits(
        lines.with_min_mse(points_df, lines.fit_lines(points_df))
    )


def predict_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's fitted value from its series' line, including points with a missing `y`."""
    points_df = load(spark, data_dir, "line_points")
    return lines.predict(points_df, lines.fit_lines(points_df)).drop("x", "y")


def line_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' coefficients and mean squared error after 1, 10 and 100 epochs of gradient descent."""
    return line_jobs.train_lines(
        spark, table_path(data_dir, "line_points"), new_run_folder(spark, "descent")
    ).table
