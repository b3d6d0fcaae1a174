"""Linear regression jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import lines
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources import files, tables
from tallyworks.sources.generated import NoisyLine, generate_line_points


def recover_line(
    spark: SparkSession,
    output_path: str,
    count: int = 100,
    line: NoisyLine = NoisyLine(),
    seed: int = 42,
) -> JobResult:
    """Generate noisy points from a known line, fit a regression to them, and write each point's fitted value."""
    points_df = generate_line_points(spark, count, line, seed).select(
        F.lit(0).alias("series_id"), "x", "y"
    )
    fit_df = lines.summarize_fits(
        lines.with_min_mse(points_df, lines.fit_lines(points_df))
    )
    summary_df = fit_df.drop("series_id").withColumn("equation", lines.equation())
    fitted_line = summary_df.first()
    fitted_y = fitted_line.slope * F.col("x") + fitted_line.intercept
    tables.write_table(
        points_df.select("x", "y", fitted_y.alias("fitted")), output_path
    )
    return finish_job("recover_line", summary_df, equation=fitted_line.equation)


def train_lines(
    spark: SparkSession, points_path: str, output_dir: str, learning_rate: float = 0.01
) -> JobResult:
    """Fit a line to each series by gradient descent, and write the series that cannot be trained, with the reason."""
    files.require_disjoint_paths(spark, output_dir, points_path)
    points_df = tables.read_parquet(spark, points_path, "line_points")
    fits_df = lines.with_min_mse(points_df, lines.fit_lines(points_df))
    reason = (
        F.when(F.col("points") == 0, "no_usable_points")
        .otherwise("could_diverge")
        .alias("reason")
    )
    untrained_df = fits_df.filter(~lines.is_convergent(learning_rate)).select(
        "series_id", "points", "mean_square_x", reason
    )
    untrained_count = tables.write_table(
        untrained_df, f"{output_dir}/untrained_series"
    ).count()
    history_df = lines.gradient_descent(
        repartition_if_small(fits_df), learning_rate=learning_rate
    )
    return finish_job("train_lines", history_df, untrained_series=untrained_count)
