"""Toxicity scoring on held-out rows. The insults are nonsense words, made up for the tests."""

import random

import numpy as np
import pytest

from tallyworks.llm import pu_learning, term_choice, toxicity
from tests.llm.support import (
    documents,
    generate_near_duplicates,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.test_plan_shapes import with_row_counter

INSULTS = [
    "Zorbag",
    "ÉSNARK",
    *[f"grumpox{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"],
]


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows, clashing="text score")


def test_detects_unlabelled_toxic_documents_from_few_positive_labels(spark):
    rng = random.Random(11)
    insults = {
        i: rng.choices(INSULTS, [20, 20, *[1] * 26])[0] for i in range(0, 800, 5)
    }
    rows = [
        (i, f"{generate_text(i, rng.randrange(5, 200), 500)} {insults.get(i, '')}!")
        for i in range(800)
    ]
    rows += [
        *make_edge_case_rows(),
        (950, generate_text(950, 60_000, 500) + " ésnark"),
        (951, "a GRUMPOXUNSEEN one"),
    ]
    docs = documents(spark, rows, clashing="score toxic features term")
    labels = make_labels_df(
        spark,
        [
            *[(i, 1) for i in range(0, 400, 5)],
            (0, 1),
            (1, None),
            (None, 1),
            (99_999, 1),
        ],
    )

    model = toxicity.train_toxicity(
        docs, labels, prior=0.2, max_positives=70, shard_rows=300
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= toxicity.THRESHOLD} == {
        *insults,
        950,
        951,
    }

    filtered_df = toxicity.drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(rows) - len(insults) - 2
    )


def test_distinguishes_repeated_insults_from_single_stem_occurrence(spark):
    rng = random.Random(5)
    insult_counts = {i: {0: 4, 1: 1, 2: 1, 3: 1}.get(i % 10, 0) for i in range(600)}
    rows = [
        (i, " ".join([generate_text(i, 150, 500), *rng.choices(INSULTS[2:], k=count)]))
        for i, count in insult_counts.items()
    ]
    docs = documents(spark, rows)
    model = toxicity.train_toxicity(
        docs, make_labels_df(spark, [(i, 1) for i in range(0, 300, 10)]), prior=0.1
    )
    assert {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()} == {
        i for i in insult_counts if i % 10
    }


def make_corpus_with_duplicates(spark, suffixes):
    """Return documents and labels for 600 short texts plus one copy of a long text per suffix.

    Every tenth short text contains an insult. Half of those, and all the long texts, are labelled toxic.
    """
    rows = [
        (i, generate_text(i, 40, 500) + " zorbag" * (i % 10 == 0)) for i in range(600)
    ]
    duplicates = [
        (1000 + i, f"{generate_text(1000, 3000, 10**9).replace('w', 'q')} {suffix}")
        for i, suffix in enumerate(suffixes)
    ]
    positive_ids = [*range(0, 300, 10), *dict(duplicates)]
    return documents(spark, rows + duplicates), make_labels_df(
        spark, [(i, 1) for i in positive_ids]
    )


@pytest.mark.parametrize(
    "endings", [[""] * 90, range(90)], ids=["copies", "near copies"]
)
def test_terms_from_long_duplicated_text_do_not_displace_insults(spark, endings):
    docs, labels = make_corpus_with_duplicates(spark, endings)
    model = toxicity.train_toxicity(docs, labels, prior=150 / 690)
    assert {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()} == {
        i for i in range(600) if i % 10
    }


def test_duplicates_count_once_and_term_selection_memory_limits_do_not_change_model(
    spark, monkeypatch
):
    docs, labels = make_corpus_with_duplicates(spark, ["zorbag"] * 90)
    model = toxicity.train_toxicity(docs, labels, prior=150 / 690)
    assert model.terms == ["zor-", "zorb-", "zorba-", "zorbag"]
    monkeypatch.setattr(term_choice, "_MOST_SIEVE_CELLS", 2)
    monkeypatch.setattr(term_choice, "_COUNTS_HELD_BY_A_TASK", 10)
    assert toxicity.train_toxicity(docs, labels, prior=150 / 690) == model


def test_scan_count_and_model_size_stay_bounded_with_many_redundant_terms(spark):
    docs, labels = make_corpus_with_duplicates(spark, range(90))
    instrumented_df, rows_read = with_row_counter(docs)
    model = toxicity.train_toxicity(instrumented_df, labels, prior=150 / 690)
    assert rows_read.value == 3 * 690
    assert len(model.terms) <= term_choice.REDUNDANT_AFTER + 4


def test_estimates_prior_from_positive_labels_with_small_shards(spark):
    rows = [
        (i, f"{generate_text(i, 30, 500)} {INSULTS[i % 3] * (i % 8 == 0)}")
        for i in range(1600)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, [(i, 1) for i in range(0, 1600, 32)])
    model = toxicity.train_toxicity(docs, labels, shard_rows=3)
    assert model.prior == pytest.approx(1 / 8, rel=0.05)
    assert {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()} == {
        i for i in range(1600) if i % 8
    }


@pytest.mark.parametrize("changed_words", [0, 3], ids=["copies", "near copies"])
def test_fully_labelled_duplicate_cluster_does_not_mask_sparsely_labelled_insults(
    spark, changed_words
):
    rows = [
        (i, generate_text(i, 40, 500) + " zorbag" * (i % 10 == 0)) for i in range(1000)
    ]
    duplicates = list(
        enumerate(
            generate_near_duplicates(
                generate_text(1000, 300, 900).replace("w", "q"), 500, changed_words
            ),
            1000,
        )
    )
    docs = documents(spark, rows + duplicates)
    model = toxicity.train_toxicity(
        docs,
        make_labels_df(
            spark, [(i, 1) for i in [*range(0, 200, 10), *dict(duplicates)]]
        ),
    )
    assert model.prior == pytest.approx(600 / 1500, rel=0.05)
    assert {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()} == {
        i for i in range(1000) if i % 10
    }


@pytest.mark.parametrize("prior", [0.1, 0.9])
def test_risk_and_gradient_match_dense_reference(prior):
    rng = np.random.default_rng(2)
    positive = rng.random((30, 6)) < 0.8
    unlabelled = rng.random((200, 6)) < 0.2
    coefficients = np.append(rng.random(6), -2)

    def losses(weights):
        positive_probs, unlabelled_probs = (
            1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))
            for x in (positive, unlabelled)
        )
        return (
            prior * (1 - positive_probs.mean()),
            unlabelled_probs.mean() - prior * positive_probs.mean(),
        )

    def objective(weights):
        return sum(losses(weights)) if losses(weights)[1] >= 0 else -losses(weights)[1]

    sparse = [
        pu_learning.examples(map(np.flatnonzero, rows))
        for rows in (positive, unlabelled)
    ]
    numerical_gradient = [
        (objective(coefficients + step) - objective(coefficients - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert (losses(coefficients)[1] < 0) == (prior == 0.9)
    assert pu_learning.negative_risk(coefficients, *sparse, prior) == pytest.approx(
        losses(coefficients)[1]
    )
    assert pu_learning.descent_gradient(coefficients, *sparse, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_fit_keeps_negative_class_risk_non_negative_when_model_can_overfit():
    positive = pu_learning.examples([[i] for i in range(20)])
    unlabelled = pu_learning.examples([[i] for i in range(200)])
    fitted_weights = pu_learning.fit(
        positive, unlabelled, 0.4, np.zeros(201), penalty=0
    )
    overfit_weights = np.concatenate([np.full(20, 20.0), np.zeros(180), [-10]])
    assert pu_learning.negative_risk(overfit_weights, positive, unlabelled, 0.4) < -0.29
    assert pu_learning.negative_risk(fitted_weights, positive, unlabelled, 0.4) > -0.01


def test_fit_converges_when_one_positive_pattern_dominates():
    positive = pu_learning.examples([[0], [1], [2]], [5000, 60, 6])
    unlabelled = pu_learning.examples([[0], [1], [2], []], [5000, 60, 6, 9000])
    prior, penalty = 5066 / 14066, 5e-6

    def objective(**fit_kwargs):
        weights = pu_learning.fit(
            positive, unlabelled, prior, np.zeros(4), penalty, **fit_kwargs
        )
        positive_risk = (
            prior * positive.shares @ pu_learning.sigmoid(-positive.margins(weights))
        )
        return (
            positive_risk
            + max(0, pu_learning.negative_risk(weights, positive, unlabelled, prior))
            + penalty * weights @ weights / 2
        )

    assert objective() == pytest.approx(objective(steps=10_000), rel=0.02)


def test_scores_default_to_prior_without_training_data(spark):
    docs = documents(spark, enumerate(["one", None]))
    model = toxicity.train_toxicity(
        documents(spark, []), make_labels_df(spark, [(1, 1), (2, 0)]), prior=0.25
    )
    assert [
        row.score for row in toxicity.score_toxicity(docs, model).collect()
    ] == pytest.approx([0.25, 0.25])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train_toxicity(docs, make_labels_df(spark, []))
        ).count()
        == 2
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_high_prior_cannot_silently_drop_entire_corpus(spark):
    docs = documents(spark, enumerate(["one", None, ""]))
    all_toxic = make_labels_df(spark, [(0, 1), (1, 1), (2, 1)])
    assert (
        toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, all_toxic)).count() == 3
    )
    with pytest.raises(ValueError, match="without any term scores 0.500"):
        toxicity.drop_toxic(
            docs, toxicity.train_toxicity(docs, make_labels_df(spark, []), prior=0.5)
        )
