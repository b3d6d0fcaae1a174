"""Feature preprocessing: median imputation, scaling and one-hot encoding, fitted on training data only.

Spark's `Imputer` approximates the median and its `StandardScaler` divides by n - 1, so those statistics are computed
here. The fitted pipeline uses only built-in stages, so a saved model can be loaded without this package.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import finite_or_null
from tallyworks.functions.text import quoted
from tallyworks.operators.medians import exact_medians
from tallyworks.workspace import run_concurrently

# Input features of the finalist models, and the placeholder for a missing category.
NUMERIC_FEATURES = ("goal_diff", "win_rate", "appearances", "players_listed")
CATEGORY_FEATURE = "confederation"
FEATURES = (*NUMERIC_FEATURES, CATEGORY_FEATURE)
UNKNOWN = "UNKNOWN"

INPUT_VECTOR = "_features"

# Cap the cardinality: each category adds a model input, and the model must fit in each task's memory.
MAX_CATEGORIES = 100_000


class ScalingParams(NamedTuple):
    """The mean and standard deviation used to standardize a feature."""

    mean: float
    deviation: float


def fit_medians(
    train_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    weight: str | None = None,
) -> dict[str, float]:
    """Compute the exact median of each feature's finite values. Features with no finite values are omitted."""
    finite_values = F.array([finite_or_null(train_df[name]) for name in features])
    unpivoted = train_df.select(
        F.posexplode(finite_values).alias("index", "value"), *filter(None, [weight])
    )
    medians = exact_medians(unpivoted, ["index"], "value", weight)
    return {features[index]: median for index, median in sorted(medians.collect())}


def fill_missing(
    df: DataFrame,
    medians: Mapping[str, float],
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Impute null, NaN and infinite values with the median. Features without a median are set to null."""
    return _replace(
        df,
        features,
        {name: _impute_sql(name, median) for name, median in medians.items()},
    )


def fit_scales(
    train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, ScalingParams]:
    """Compute the mean and population standard deviation of each feature's finite values.

    Features with no finite values are omitted. A constant feature uses its value as the mean and a standard deviation
    of 1, so that it scales to exactly 0.
    """

    def scaling_stats(value: Column) -> Column:
        varies = F.min(value) < F.max(value)
        return F.when(varies, F.array(F.avg(value), F.stddev_pop(value))).otherwise(
            F.array(F.min(value), F.lit(1.0))
        )

    stats = (
        train_df.select(
            [scaling_stats(finite_or_null(train_df[name])) for name in features]
        ).first()
        if features
        else []
    )
    return {
        name: ScalingParams(*pair)
        for name, pair in zip(features, stats)
        if pair[0] is not None
    }


def _fit_weighted_scales(
    imputed: DataFrame, medians: Mapping[str, float], weight: str
) -> dict[str, ScalingParams]:
    """Like `fit_scales`, with frequency weights. Moments are taken about the median for numerical stability."""

    def scaling_stats(name: str) -> Column:
        centered = F.col(quoted(name)) - medians[name]
        moment1, moment2 = (
            F.sum(F.col(weight) * centered**power) / F.sum(weight) for power in (1, 2)
        )
        return F.array(
            medians[name] + moment1,
            F.when(moment2 > 0, F.sqrt(moment2 - moment1**2)).otherwise(1.0),
        )

    stats = (
        imputed.select([scaling_stats(name) for name in medians]).first()
        if medians
        else []
    )
    return {name: ScalingParams(*pair) for name, pair in zip(medians, stats)}


def standardize(
    df: DataFrame,
    scales: Mapping[str, ScalingParams],
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Standardize the features. Missing values and features without scaling parameters are set to null."""
    return _replace(
        df,
        features,
        {
            name: _scale_sql(_impute_sql(name, None), scale)
            for name, scale in scales.items()
        },
    )


def _impute_sql(name: str, default: float | None) -> str:
    expr = f"double({quoted(name)})"
    return f"if(abs({expr}) <= {sys.float_info.max!r}D, {expr}, {'NULL' if default is None else f'{default!r}D'})"


def _scale_sql(expr: str, scale: ScalingParams) -> str:
    return f"({expr} - {scale.mean!r}D) / {scale.deviation!r}D"


def _replace(
    df: DataFrame, features: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    return df.withColumns(
        {name: F.expr(exprs.get(name, "double(NULL)")) for name in features}
    )


def category_or_unknown(feature: str = CATEGORY_FEATURE) -> Column:
    """Return the category string unchanged, or `UNKNOWN` if it is null."""
    return F.coalesce(feature, F.lit(UNKNOWN)).alias(feature)


def fit_categories(
    train_df: DataFrame,
    feature: str = CATEGORY_FEATURE,
    max_categories: int = MAX_CATEGORIES,
) -> list[str]:
    """Return the distinct training categories in code point order. Raises if there are more than `max_categories`."""
    rows = (
        train_df.select(category_or_unknown(feature))
        .distinct()
        .limit(max_categories + 1)
        .collect()
    )
    if len(rows) > max_categories:
        raise ValueError(
            f"{feature} has more than {max_categories} categories, too many for one input each"
        )
    return sorted(row[0] for row in rows)


def one_hot_encode(
    df: DataFrame, categories: Sequence[str], feature: str = CATEGORY_FEATURE
) -> DataFrame:
    """Add `category`, its 1-based index `slot` (null if unseen) and one-hot `indicators` as a string of 0s and 1s."""
    category_lookup = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(categories)).cast("array<string>")).alias(
            "_index", "category"
        )
    )
    zeros = F.lit("0" * len(categories))
    return (
        df.withColumn("category", category_or_unknown(feature))
        .join(F.broadcast(category_lookup), "category", "left")
        .withColumn("slot", F.col("_index") + 1)
        .withColumn(
            "indicators", F.coalesce(F.overlay(zeros, F.lit("1"), "slot"), zeros)
        )
        .drop("_index")
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted pipeline that adds the `INPUT_VECTOR` column, and the feature `names` in vector order."""

    model: PipelineModel
    names: Sequence[str]

    def named_inputs(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Transform `df` and explode each feature vector into rows of 1-based `slot`, `feature` and `feature_value`."""
        feature_array = (
            vector_to_array(F.col(INPUT_VECTOR))
            if self.names
            else F.array().cast("array<double>")
        )
        exploded = self.model.transform(df).select(
            *passthrough_cols, F.posexplode(feature_array)
        )
        return exploded.select(
            *passthrough_cols,
            (F.col("pos") + 1).alias("slot"),
            F.lit(list(self.names))
            .cast("array<string>")[F.col("pos")]
            .alias("feature"),
            F.col("col").alias("feature_value"),
        )


def fit_preprocessor(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    category_col: str = CATEGORY_FEATURE,
    weight: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> Preprocessor:
    """Fit a pipeline that imputes and then scales the numeric features, and appends the one-hot encoded category.

    Numeric features with no finite training values are dropped, and unseen categories are encoded as all zeros.
    `weight` names an optional frequency weight column.
    """

    def fit_numeric_features() -> dict[str, str]:
        medians = fit_medians(train_df, numeric_cols, weight)
        imputed = fill_missing(train_df, medians, numeric_cols)
        scales = (
            _fit_weighted_scales(imputed, medians, weight)
            if weight
            else fit_scales(imputed, list(medians))
        )
        return {
            name: _scale_sql(_impute_sql(name, medians[name]), scale)
            for name, scale in scales.items()
        }

    numeric_exprs, categories = run_concurrently(
        train_df.sparkSession,
        fit_numeric_features,
        lambda: fit_categories(train_df, category_col, max_categories),
    )
    if not categories:
        return Preprocessor(PipelineModel([]), [])

    scaled = {
        f"_scaled_{index}": expr for index, expr in enumerate(numeric_exprs.values())
    }
    columns = {
        **scaled,
        "_category": f"array(concat('{category_col}_', coalesce({quoted(category_col)}, '{UNKNOWN}')))",
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    vocabulary = [f"{category_col}_{value}" for value in categories]
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        # Count-vectorizing a single token with a fixed vocabulary gives a one-hot encoding that ignores unseen values.
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_category", outputCol="_indicators"
        ),
        VectorAssembler(inputCols=[*scaled, "_indicators"], outputCol=INPUT_VECTOR),
    ]
    return Preprocessor(PipelineModel(stages), [*numeric_exprs, *vocabulary])
