"""End-to-end tests that the finalist job's output files are consistent with each other."""

import math
from collections import Counter, defaultdict

import pytest

from tallyworks.jobs import finalists
from tallyworks.operators.preparation import FEATURES
from tallyworks.plans import finalists as queries
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.tables import load
from tests.support import assert_same_rows, pairwise_auc, read_csv_folder, read_rows

SUFFIXES = {"LogisticRegression": "logreg", "RandomForest": "rf"}


@pytest.fixture(scope="module")
def output(spark, sample_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("forecast")
    inputs = export_tables(
        spark,
        sample_dir,
        str(base_dir / "in"),
        "match_results",
        "squads",
        "teams",
        "candidates",
    )
    for stale_file in ("metrics/part-stale.csv", "models/RandomForest/stages/stale"):
        (base_dir / "out" / stale_file).parent.mkdir(parents=True)
        (base_dir / "out" / stale_file).write_text("model\nof a run that stopped\n")
    finalists.forecast_champions(spark, *inputs, str(base_dir / "out"))
    return base_dir / "out"


@pytest.fixture(scope="module")
def ranked(output):
    brackets = defaultdict(list)
    for row in read_csv_folder(output / "ranked_candidates"):
        brackets[row["bracket_id"]].append(
            {**row, "score": float(row["probability_finalist"])}
        )
    return brackets


def test_holdout_is_stratified_20_percent_of_modelling_table(output):
    def count_rows(name, label):
        columns = ("year", "team", *FEATURES, label)
        return Counter(
            tuple(row[column] for column in columns)
            for row in read_csv_folder(output / name)
        )

    all_rows = count_rows("modelling_table", "is_finalist")
    test_rows = count_rows("predictions", "y_true")
    assert test_rows <= all_rows and test_rows.total() == math.ceil(
        all_rows.total() / 5
    )
    positives, test_positives = (
        sum(n for row, n in rows.items() if row[-1] == "1")
        for rows in (all_rows, test_rows)
    )
    assert abs(test_positives - positives * test_rows.total() / all_rows.total()) < 1


def test_metrics_confusion_matrix_and_roc_points_match_predictions(output):
    metrics = read_csv_folder(output / "metrics")
    predictions = read_csv_folder(output / "predictions")
    assert sorted(row["model"] for row in metrics) == sorted(SUFFIXES)
    for row in metrics:
        scores = [
            (int(p["y_true"]), float(p[f"prob_{SUFFIXES[row['model']]}"]))
            for p in predictions
        ]
        counts = Counter((label, int(score > 0.5)) for label, score in scores)
        assert int(row["train_rows"]) + int(row["test_rows"]) == len(
            read_csv_folder(output / "modelling_table")
        )
        assert float(row["accuracy"]) == pytest.approx(
            (counts[0, 0] + counts[1, 1]) / len(scores)
        )
        assert float(row["recall"]) == pytest.approx(
            counts[1, 1] / (counts[1, 0] + counts[1, 1])
        )
        assert 0.85 < float(row["roc_auc"]) == pytest.approx(pairwise_auc(scores))

        confusion = [
            cell
            for cell in read_csv_folder(output / "confusion")
            if cell["model"] == row["model"]
        ]
        assert (
            Counter(
                {
                    (int(c["actual"]), int(c["predicted"])): int(c["row_count"])
                    for c in confusion
                }
            )
            == counts
        )
        points = [
            point
            for point in read_csv_folder(output / "roc_points")
            if point["model"] == row["model"]
        ]
        assert len(points) == len({score for _, score in scores}) + 1


def test_form_features_have_highest_importance(output):
    rows = read_csv_folder(output / "importances")
    importances = [float(row["importance"]) for row in rows]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert {row["feature"] for row in rows[:2]} == {"goal_diff", "win_rate"} and sum(
        importances[:2]
    ) > 0.5


def test_knockout_results_match_candidate_ranking(sample_dir, output, ranked):
    expected, champions = [], {}
    for bracket_id, rows in ranked.items():
        remaining, round_no = rows[:16], 1
        while len(remaining) in (2, 4, 8, 16):
            pairs = list(zip(remaining[::2], remaining[1::2]))
            remaining = [
                team1 if team1["score"] > team2["score"] else team2
                for team1, team2 in pairs
            ]
            for match_no, ((team1, team2), winner) in enumerate(
                zip(pairs, remaining), start=1
            ):
                expected.append(
                    (
                        bracket_id,
                        str(round_no),
                        str(match_no),
                        team1["team"],
                        team2["team"],
                        winner["team"],
                    )
                )
            round_no += 1
        if len(remaining) == 1:
            champions[bracket_id] = remaining[0]["team"]

    columns = ("bracket_id", "round_no", "match_no", "team1", "team2", "winner")
    assert_same_rows(
        [
            [row[c] for c in columns]
            for row in read_csv_folder(output / "knockout_matches")
        ],
        expected,
    )
    flags = read_csv_folder(output / "champion_flags")
    assert len(flags) == len(read_rows(sample_dir, "candidates"))
    assert all(
        int(row["predicted_champion"])
        == (champions.get(row["bracket_id"]) == row["team"])
        for row in flags
    )
    unfilled_ids = {
        row["bracket_id"] for row in read_csv_folder(output / "unfilled_brackets")
    }
    assert unfilled_ids == ranked.keys() - {match[0] for match in expected}


@pytest.mark.parametrize(
    ("query", "written", "key", "value"),
    [
        (queries.finalist_model_training, "metrics", "model", "roc_auc"),
        (queries.holdout_predictions, "predictions", "team", "prob_rf"),
        (queries.feature_importances, "importances", "feature", "importance"),
        (
            queries.finalist_forecast,
            "ranked_candidates",
            "candidate_id",
            "probability_finalist",
        ),
        (queries.train_rank_resolve, "knockout_matches", "winner", "prob_team1"),
    ],
)
def test_split_and_models_are_deterministic(
    spark, sample_dir, output, query, written, key, value
):
    expected = [
        (row[key], float(row[value])) for row in read_csv_folder(output / written)
    ]
    assert_same_rows(
        [(str(row[key]), row[value]) for row in query(spark, sample_dir).collect()],
        expected,
    )
