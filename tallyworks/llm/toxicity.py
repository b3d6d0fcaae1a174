"""Score toxicity with a positive-unlabelled (PU) model trained on confirmed toxic documents and unlabelled text.

Features are the words and stems that are significantly more frequent in the labelled positives than in the whole corpus
(see `term_choice`). Identical feature rows are aggregated, and their counts are used to estimate the class prior. The
rows are then partitioned into shards of bounded size, a classifier is trained on each shard against the positives, and
the classifiers are averaged.

Training scans the corpus three times, regardless of its contents, and collects only the model and the keys of
`families` to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import pu_learning, term_choice
from tallyworks.llm.batches import map_text_slices
from tallyworks.llm.expressions import expand_struct
from tallyworks.llm.families import WEIGHT_STEP, Families, find_families
from tallyworks.llm.terms import extract_terms, term_indices
from tallyworks.workspace import scratch_folder, materialize_parquet

THRESHOLD = 0.3

_COUNT_COLUMNS = ("confirmed", "unlabelled")
_PENALTY = 0.03
_MIN_PRIOR = 1e-6
_SHARD_COUNTS = [2**power for power in range(25)]


class ToxicityModel(NamedTuple):
    """Linear model: a text's log-odds are `intercept` plus the `weights` of the `terms` it contains.

    `prior` is the toxic fraction of the corpus.
    """

    terms: list[str]
    weights: list[float]
    intercept: float
    prior: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 50_000,
    shard_rows: int = 100_000,
) -> ToxicityModel:
    """Train on (`doc_id`, `text`) rows and (`doc_id`, `toxic`) labels. All documents serve as the unlabelled set.

    The positive examples are the documents labelled 1, or a hash-based sample of `max_positives` of them. A label of 0
    is treated as unlabelled, so the labels may be balanced or all 1. Each task trains on about `shard_rows` distinct
    feature rows.

    `prior` is the toxic fraction of the corpus. By default it is estimated from the unlabelled texts, assuming that the
    labelled positives are representative of all toxic documents; a text with no matching terms then scores at most half
    of `THRESHOLD`. The estimate tolerates duplicates and near-duplicates of one text being labelled at a much higher
    rate than the rest. Pass `prior` explicitly if that bias affects whole categories of unrelated texts.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows count as additional unlabelled
    texts. Label rows with a null are ignored, and a document is toxic if any of its labels is 1. Other columns are
    never read. If there are no positives or no significant terms, all texts get the same score, and the estimated
    prior is the fraction labelled positive.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"The prior lies between 0 and 1, not at {prior}")
    with scratch_folder(docs.sparkSession, "toxicity") as folder:
        examples = materialize_parquet(
            _sample_examples(docs, labels, max_positives, folder), "examples", folder
        )
        model = _train(examples, docs.select("text"), prior, shard_rows, folder)
    return (
        model
        if prior
        else model._replace(intercept=min(model.intercept, _log_odds(THRESHOLD / 2)))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, computed only from the full, untruncated `text`.

    Null and empty texts score the same as a text with no matching terms. All rows, including duplicates, and all
    columns are preserved, except that an existing `score` is replaced. Empty input produces empty output.
    """
    return expand_struct(docs, F.struct(_score("text", model).alias("score")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged. Raise ValueError if no text could pass."""
    if (min_score := float(pu_learning.sigmoid(model.intercept))) >= threshold:
        raise ValueError(
            f"Even a text without any term scores {min_score:.3f}; lower the prior or raise the threshold"
        )
    return docs.filter(_score("text", model) < threshold)


def _score(text_col: str, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> np.ndarray:
        text_ids, term_ids = extract_terms(texts, model.terms)[1:]
        return pu_learning.sigmoid(
            np.bincount(text_ids, np.array(model.weights)[term_ids], len(texts))
            + model.intercept
        )

    return map_text_slices(text_col, "double", score_batch)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, folder: str
) -> DataFrame:
    """Sample at most `max_examples` distinct positive texts, even if many texts share a `doc_id`."""
    positive_ids = (
        labels.filter("toxic = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    )
    positive_ids = positive_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    toxic_docs = docs.select("doc_id", "text").join(
        F.broadcast(positive_ids), "doc_id", "left_semi"
    )
    text_counts = toxic_docs.groupBy("text").agg(
        F.countDistinct("doc_id").alias("copies")
    )
    examples = materialize_parquet(
        text_counts.withColumn("example", F.xxhash64("text")), "toxic", folder
    )
    return examples.join(
        F.broadcast(examples.select("example").orderBy("example").limit(max_examples)),
        "example",
        "left_semi",
    )


def _train(
    examples: DataFrame,
    texts: DataFrame,
    prior: float | None,
    shard_rows: int,
    folder: str,
) -> ToxicityModel:
    if examples.isEmpty():
        return _init_model([], prior or 0)
    families = find_families(examples)
    counts = term_choice.count_terms(examples, texts, families, folder)
    candidates = counts.candidates(prior or counts.rough_prior())
    matches = term_choice.match_candidate_terms(
        examples, candidates.select("key", "share", "evidence"), folder
    )
    significant = candidates.join(
        term_choice.select_significant_keys(examples, matches, counts.tried, folder),
        "key",
        "left_semi",
    )
    terms = sorted(significant.select("term").toArrow()["term"].to_pylist())
    if not terms:
        return _init_model([], prior or counts.n_examples / counts.n_texts)

    group_cols = [
        term_indices("text", terms).alias("features"),
        map_text_slices("text", "int", families.numbers).alias("family"),
    ]
    unlabelled = texts.select(
        *group_cols, F.lit(1).alias("unlabelled"), F.lit(0).alias("confirmed")
    )
    feature_counts = unlabelled.union(
        examples.select(*group_cols, F.lit(0), "copies")
    ).groupBy("features", "family")
    feature_counts = materialize_parquet(
        feature_counts.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]),
        "rows",
        folder,
    )
    if prior is None:
        feature_counts, prior = _correct_label_bias(feature_counts, families)
    initial_model = _init_model(terms, prior)
    *weights, intercept = _fit_and_average_shards(
        feature_counts,
        initial_model.prior,
        np.array([*initial_model.weights, initial_model.intercept]),
        shard_rows,
    )
    return initial_model._replace(weights=weights, intercept=intercept)


def _init_model(terms: list[str], prior: float) -> ToxicityModel:
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    return ToxicityModel(terms, [0.0] * len(terms), _log_odds(prior), prior)


def _correct_label_bias(
    feature_counts: DataFrame, families: Families
) -> tuple[DataFrame, float]:
    """Downweight families labelled more often than other toxic texts. Return the adjusted counts and class prior."""
    weights = pa.table(
        {"family": [*range(len(families.keys)), -1], "weight": families.row_weights()}
    )
    family_label_rates = feature_counts.groupBy("family").agg(
        F.try_divide(F.sum("confirmed"), F.sum("unlabelled")).alias("share")
    )
    # Safe to broadcast: there is one row per family, and `max_positives` bounds the number of families.
    feature_counts = feature_counts.join(
        F.broadcast(
            family_label_rates.join(
                feature_counts.sparkSession.createDataFrame(weights), "family"
            )
        ),
        "family",
    )
    label_frequency = _estimate_label_frequency(
        feature_counts.withColumns(
            {name: F.col(name) * F.col("weight") for name in _COUNT_COLUMNS}
        )
    )

    is_overrepresented = (F.col("family") >= 0) & (F.col("share") > label_frequency)
    discount = F.when(
        is_overrepresented,
        F.ceil(label_frequency / F.col("share") / WEIGHT_STEP) * WEIGHT_STEP,
    ).otherwise(1)
    feature_counts = feature_counts.withColumn(
        "confirmed", F.col("confirmed") * discount
    )
    n_positives, n_unlabelled = feature_counts.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    return feature_counts, n_positives / label_frequency / n_unlabelled


def _estimate_label_frequency(feature_counts: DataFrame) -> float:
    """Estimate the fraction of toxic texts that are labelled, from the texts that score highest by number of terms.

    The terms were selected from the labelled positives, so those are overrepresented at the very top. To limit this
    bias, the initial estimate must cover at least half of the positives that contain a term. The final estimate covers
    all scores that the initial one classifies as mostly toxic.
    """
    counts_by_score = feature_counts.groupBy(F.size("features").alias("score")).sum(
        *_COUNT_COLUMNS
    )
    scores, positive_counts, unlabelled_counts = np.array(
        sorted(counts_by_score.collect(), reverse=True)
    ).T
    cum_positives = np.cumsum(positive_counts[scores > 0])
    cum_totals = np.cumsum(unlabelled_counts[scores > 0])
    has_min_coverage = 2 * cum_positives >= cum_positives[-1]
    cutoff_index = np.argmax(
        cum_positives
        - cum_totals
        * pu_learning.estimate_label_frequency(
            cum_positives[has_min_coverage], cum_totals[has_min_coverage]
        )
        / 2
    )
    return float(cum_positives[cutoff_index] / cum_totals[cutoff_index])


def _fit_and_average_shards(
    feature_counts: DataFrame,
    prior: float,
    initial_coefficients: np.ndarray,
    shard_rows: int,
) -> list[float]:
    """Fit one classifier per shard and return the averaged coefficients.

    Each row's unlabelled count is distributed round-robin, starting at a shard chosen by hash. Positive rows are
    replicated to every shard.
    """
    rows_per_shard = [
        F.sum(F.least("unlabelled", F.lit(n_shards))) / n_shards
        for n_shards in _SHARD_COUNTS
    ]
    n_positives, *shard_sizes = feature_counts.agg(
        F.sum("confirmed"), *rows_per_shard
    ).first()
    n_shards = next(
        (
            n_shards
            for n_shards, size in zip(_SHARD_COUNTS, shard_sizes)
            if size <= shard_rows
        ),
        _SHARD_COUNTS[-1],
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        subsets = (
            shard.filter(pc.field("is_confirmed") == is_positive)
            for is_positive in (True, False)
        )
        subsets = (
            pu_learning.examples(
                subset["features"].to_pylist(), subset["copies"].to_pylist()
            )
            for subset in subsets
        )
        coefficients = pu_learning.fit(
            *subsets, prior, initial_coefficients, _PENALTY * prior / n_positives
        )
        return pa.table(
            {"position": np.arange(len(coefficients)), "value": coefficients}
        )

    shard_offsets = F.explode(
        F.sequence(F.lit(0), F.least("unlabelled", F.lit(n_shards)) - 1)
    ).alias("turn")
    sharded = feature_counts.select("*", shard_offsets).select(
        F.pmod(F.hash("features") + F.col("turn"), F.lit(n_shards)).alias("shard"),
        "features",
        F.expr(f"(unlabelled - turn - 1) div {n_shards} + 1").alias("copies"),
        F.lit(False).alias("is_confirmed"),
    )
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    positives = feature_counts.filter("confirmed > 0").repartition(n_shards, "features")
    sharded = sharded.union(
        positives.select(all_shard_ids, "features", "confirmed", F.lit(True))
    )
    shard_coefficients = (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "position bigint, value double")
    )
    return [
        value
        for _, value in sorted(
            shard_coefficients.groupBy("position").avg("value").collect()
        )
    ]
