"""Tests that the catalog's model training queries are consistent with each other and the input games."""

import math
from collections import Counter

import pytest

from courtcast.concurrency import map_concurrently
from courtcast.queries.catalog import QUERIES
from courtcast.queries.common import train_untuned_model
from courtcast.queries.features import HOME_WIN_LABEL_SQL
from courtcast.queries.profiles import TEAM_WIN_PCT_SQL
from tests.support import assert_same_rows, pairwise_auc, run_sql

PER_GAME_QUERIES = (
    "train_model_untuned",
    "model_save_load",
    "score_batch",
    "out_of_fold_scores",
)


@pytest.fixture(scope="module")
def results(spark, small_dir) -> dict[str, list]:
    query_names = (*PER_GAME_QUERIES, "evaluate_model", "model_operating_points")
    query_results = map_concurrently(
        spark, lambda name: QUERIES[name](spark, small_dir).collect(), query_names
    )
    return dict(zip(query_names, query_results, strict=True))


@pytest.mark.parametrize("name", PER_GAME_QUERIES)
def test_scores_every_game_with_valid_predictive_probabilities(
    small_dir, results, name
):
    rows = results[name]
    assert_same_rows(
        [row[:4] for row in rows], run_sql(small_dir, HOME_WIN_LABEL_SQL)[1]
    )
    for column in (column for column in rows[0].asDict() if "prob" in column):
        probs = [row[column] for row in rows]
        assert 0 <= min(probs) <= max(probs) <= 1
        assert pairwise_auc(probs, (row.home_team_won for row in rows)) > 0.7


def test_training_is_deterministic_across_runs(results):
    expected = [(*row[:4], row.home_win_prob) for row in results["train_model_untuned"]]
    assert_same_rows(results["score_batch"], expected)
    assert_same_rows(results["model_save_load"], [(*row, row[-1]) for row in expected])


def test_confusion_matrix_matches_holdout_predictions(results):
    games, (summary,) = results["train_model_untuned"], results["evaluate_model"]
    confusion_matrix = Counter(
        (g.home_team_won, g.home_win_prob >= 0.5) for g in games if g.split == "test"
    )
    assert summary.test_games == math.ceil(len(games) / 5)
    assert [summary.tn, summary.fp, summary.fn, summary.tp] == [
        confusion_matrix[key] for key in sorted(confusion_matrix)
    ]
    (operating_point,) = (
        row for row in results["model_operating_points"] if row.threshold_pct == 50
    )
    assert operating_point[1:6] == summary[:5]


@pytest.fixture(scope="module")
def run_with_model(spark, medium_dir, tmp_path_factory):
    model_path = train_untuned_model(spark, medium_dir)

    def run_job(job, table):
        input_paths = (f"{medium_dir}/{name}.parquet" for name in ("team_games", table))
        return job(
            spark, *input_paths, model_path, str(tmp_path_factory.mktemp("output"))
        ).toPandas()

    return run_job


@pytest.fixture(scope="module")
def win_rates(medium_dir):
    return dict(
        run_sql(medium_dir, f"SELECT team, team_win_pct FROM ({TEAM_WIN_PCT_SQL})")[1]
    )
