"""Test team and forecaster comparisons against small, hand-calculated examples."""

from datetime import date

import pytest

from courtcast.operators.forecasters import compare_forecasters
from courtcast.operators.history import pregame_profiles
from courtcast.operators.rivals import common_opponents, peer_results
from tests.support import (
    assert_same_rows,
    box_scores,
    collect_by_key,
    make_df,
    make_game_rows,
)


@pytest.fixture(scope="module")
def league(spark):
    return box_scores(
        spark,
        make_game_rows("g1", "ash", "oak", 70, 60, "1/1/2024", ast=10),
        make_game_rows("g2", "oak", "elm", 66, 60, "1/2/2024"),
        make_game_rows("g3", "elm", "ash", 62, 60, "1/3/2024", ast=20),
        make_game_rows("g4", "oak", "ash", 60, 64, "1/4/2024"),
        make_game_rows("g5", "fir", "oak", 50, 58, "11/1/2024"),
    )


def make_matchups_df(spark, *pairs):
    schema = {"matchup_pos": "bigint", "team_home": "string", "team_away": "string"}
    return make_df(spark, schema, [(i, *pair) for i, pair in enumerate(pairs)])


def test_each_common_opponent_counts_once(spark, league):
    matchups = make_matchups_df(
        spark, ("ash", "fir"), ("elm", "ash"), ("ash", "ash"), ("ash", None)
    )
    expected = [
        (0, "ash", "fir", 1, 7.0, -8.0),
        (1, "elm", "ash", 1, -6.0, 7.0),
        (2, "ash", "ash", 0, None, None),
        (3, "ash", None, 0, None, None),
    ]
    assert_same_rows(common_opponents(league, matchups).collect(), expected)


def test_peer_results_deduplicate_peers_and_include_all_their_games(spark, league):
    peers = [("fir", "ash"), ("fir", "ash"), ("fir", "elm"), ("oak", "ash")]
    similar_teams = make_df(spark, {"team": "string", "similar_team": "string"}, peers)
    (row,) = peer_results(
        league, make_matchups_df(spark, ("fir", "oak")), similar_teams
    ).collect()
    assert row[3:] == (3, 2, pytest.approx((10 + 4 - 6) / 3), 0, 0, None)


def test_pregame_profiles_use_only_earlier_dates_in_same_season(league):
    columns = [
        "team",
        "game_date",
        "prior_games",
        "avg_ast",
        "team_win_pct",
        "team_sos",
    ]
    profiles = collect_by_key(
        pregame_profiles(league).select(columns), "team", "game_date"
    )
    assert profiles["ash", date(2024, 1, 1)][2:] == (0, None, None, None)
    # Strength of schedule uses oak's record as of this date (1-1), not when it played ash (0 wins).
    assert profiles["ash", date(2024, 1, 3)][2:] == (1, 10, 1, 0.5)
    assert profiles["ash", date(2024, 1, 4)][2:] == (2, 15, 0.5, 0.5)
    assert profiles["oak", date(2024, 11, 1)][2:] == (0, None, None, None)


def test_forecaster_comparison_uses_latest_forecasts_for_shared_games(spark):
    schema = {"forecast_id": "bigint", "forecaster": "string", "game_id": "string"}
    rows = [
        (1, "b", "g1", 0.1, 1),
        (2, "b", "g1", 0.5, 1),
        (3, "a", "g1", 0.9, 1),
        (4, "a", "g2", 0.6, 0),
        (5, "b", "g2", 0.2, 0),
        (6, "a", "g3", 0.0, 1),
        (7, "c", "g4", 0.5, 1),
    ]
    forecasts = make_df(
        spark, schema | {"home_win_prob": "double", "home_team_won": "int"}, rows
    )
    # The squared-error differences are -0.24 and 0.32, so the standard error is half their range.
    assert_same_rows(
        compare_forecasters(forecasts).collect(), [("a", "b", 2, 0.185, 0.145, 0.28, 1)]
    )
