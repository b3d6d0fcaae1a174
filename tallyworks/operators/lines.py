"""Fit a simple linear regression to each series of (`series_id`, `x`, `y`) points.

Fits are derived from a few moments per series, which Spark merges with numerically stable updates. The points
are therefore read once and never collected, regardless of series length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import finite_or_null, format_fixed_point, is_finite
from tallyworks.operators.skew import broadcast_if_small, join_lookup
from tallyworks.workspace import materialize

EQUATION_FORMAT = "y = %sx + %s"
NEGLIGIBLE_ERROR = 1e-9

# If a fit leaves less than this fraction of y's variance unexplained, its MSE is recomputed from the residuals.
_NEAR_PERFECT_FIT_TOLERANCE = 1e-5


def is_finite_point() -> Column:
    """Return whether both coordinates are finite. Never null."""
    return F.coalesce(is_finite("x") & is_finite("y"), F.lit(False))


def fit_lines(points: DataFrame) -> DataFrame:
    """Compute each series' number of finite `points`, their moments, and the least-squares `slope` and `intercept`.

    Slope and intercept are null if the finite points have fewer than two distinct x values.
    """
    masked_points = points.select(
        "series_id",
        *[F.when(is_finite_point(), F.col(name)).alias(name) for name in ("x", "y")]
    )
    slope = F.when(
        F.min("x") < F.max("x"), F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    )
    fits = masked_points.groupBy("series_id").agg(
        F.count("x").alias("points"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.avg(F.col("x") * F.col("x")).alias("mean_square_x"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        slope.alias("slope"),
    )
    return fits.withColumn(
        "intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x")
    )


def _fitted_value() -> Column:
    """Compute the fitted value from mean-centred x, to avoid losing precision when x has a large offset."""
    return F.col("mean_y") + F.col("slope") * (
        finite_or_null(F.col("x")) - F.col("mean_x")
    )


def _select_centred_params(fits: DataFrame) -> DataFrame:
    return fits.select("series_id", "mean_x", "mean_y", "slope")


def with_min_mse(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Add `least_error`, the minimum mean squared error of any line, to the result of `fit_lines`.

    This is the total variance minus the explained variance. The subtraction suffers catastrophic cancellation
    for near-perfect fits, so only those series get a second pass that computes the MSE from their residuals.
    """
    explained_variance = F.coalesce(F.col("slope") ** 2 * F.col("var_x"), F.lit(0.0))
    is_exact_fit = F.isnotnull("slope") & (F.col("points") == 2)
    fits = materialize(
        fits.withColumn(
            "least_error",
            F.when(is_exact_fit, 0.0).otherwise(F.col("var_y") - explained_variance),
        )
    )
    near_perfect_fits = _select_centred_params(
        fits.filter(
            ~is_exact_fit
            & (F.col("least_error") < _NEAR_PERFECT_FIT_TOLERANCE * F.col("var_y"))
        )
    )
    near_perfect_count = near_perfect_fits.count()
    if near_perfect_count == 0:
        return fits
    recomputed_mse = (
        join_lookup(
            points.filter(is_finite_point()),
            broadcast_if_small(near_perfect_fits, near_perfect_count),
            ["series_id"],
            "inner",
        )
        .groupBy("series_id")
        .agg(F.avg((F.col("y") - _fitted_value()) ** 2).alias("measured"))
    )
    return (
        fits.join(recomputed_mse, "series_id", "left")
        .withColumn("least_error", F.coalesce("measured", "least_error"))
        .drop("measured")
    )


def _zero_if_negligible(error: Column) -> Column:
    return F.when(error < NEGLIGIBLE_ERROR, 0.0).otherwise(error)


def summarize_fits(fits: DataFrame) -> DataFrame:
    """Return `points`, `slope`, `intercept` and `mse` per series, from the result of `with_min_mse`."""
    mse = F.when(F.isnotnull("slope"), _zero_if_negligible(F.col("least_error")))
    return fits.select("series_id", "points", "slope", "intercept", mse.alias("mse"))


def equation() -> Column:
    """The line as text, such as "y = 2.50x + -1.00"."""
    return F.format_string(
        EQUATION_FORMAT,
        format_fixed_point("slope", 2),
        format_fixed_point("intercept", 2),
    )


def predict(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Add the `usable` flag and the `fitted` value to every point, including those without an observed y."""
    return join_lookup(points, _select_centred_params(fits), ["series_id"]).select(
        *points.columns,
        is_finite_point().alias("usable"),
        _fitted_value().alias("fitted")
    )


def is_convergent(learning_rate: float) -> Column:
    """Return whether gradient descent at this rate is guaranteed to converge for a `fit_lines` row. Never null."""
    return F.coalesce(F.col("mean_square_x") < 1 / learning_rate - 1, F.lit(False))


def gradient_descent(
    fits: DataFrame, epochs: Sequence[int] = (1, 10, 100), learning_rate: float = 0.01
) -> DataFrame:
    """Run full-batch gradient descent from zero and return the slope, intercept and MSE after each of `epochs`.

    `fits` is the result of `with_min_mse`. The gradient of the squared error is a function of a series'
    moments, so the epochs run on one row per series and need no further pass over the points.
    """
    mean_x = F.col("mean_x")
    var_x = F.col("var_x")
    ols_slope = F.coalesce("slope", F.lit(0.0))

    def mean_error(params: Column) -> Column:
        return params["slope"] * mean_x + params["intercept"] - F.col("mean_y")

    def update_params(params: Column, _: Column) -> Column:
        slope_gradient = 2 * (
            var_x * (params["slope"] - ols_slope) + mean_x * mean_error(params)
        )
        return F.struct(
            (params["slope"] - learning_rate * slope_gradient).alias("slope"),
            (params["intercept"] - learning_rate * 2 * mean_error(params)).alias(
                "intercept"
            ),
        )

    initial_params = F.struct(F.lit(0.0).alias("slope"), F.lit(0.0).alias("intercept"))
    params = F.col("line")
    mse = (
        F.col("least_error")
        + var_x * (params["slope"] - ols_slope) ** 2
        + mean_error(params) ** 2
    )
    return (
        fits.filter(is_convergent(learning_rate))
        .withColumn("epoch", F.explode(F.lit(list(epochs))))
        .withColumn(
            "line",
            F.aggregate(
                F.array_repeat(F.lit(0), F.col("epoch")), initial_params, update_params
            ),
        )
        .select("series_id", "epoch", "line.*", _zero_if_negligible(mse).alias("mse"))
    )
