"""Tests for pregame profile values and intermediate materialization, using synthetic games."""

import datetime
from unittest import mock

from courtcast.operators import history, leakage
from courtcast.schemas import AVERAGE_COLUMNS
from courtcast.sources.scratch import materialize
from tests.support import box_scores, collect_by_key, make_game_rows


def test_pregame_games_does_not_materialize_average_columns(spark):
    box_scores_df = box_scores(
        spark,
        make_game_rows("1", "a", "b", 2, 1, "1/1/2024", ast=4),
        make_game_rows("2", "a", "c", 1, 2, "1/1/2024", ast=None),
        make_game_rows("3", "b", "c", 2, 1, "1/2/2024", ast=8),
        make_game_rows("4", "a", "b", 2, 1, "1/3/2024", ast=9),
    )
    materialize_spy = mock.Mock(side_effect=materialize)
    with (
        mock.patch.object(history, "materialize", materialize_spy),
        mock.patch.object(leakage, "materialize", materialize_spy),
    ):
        games = collect_by_key(leakage.pregame_games(box_scores_df), "game_id")
    first, last = games["1"], games["4"]
    assert (first.home_avg_ast, first.home_team_sos) == (None, None)
    assert (last.home_avg_ast, last.home_team_win_pct, last.home_team_sos) == (
        4,
        0.5,
        0.5,
    )
    assert (last.away_avg_ast, last.away_game_date) == (6, datetime.date(2024, 1, 3))
    assert not [
        call
        for call in materialize_spy.call_args_list
        if set(AVERAGE_COLUMNS) & set(call.args[0].columns)
    ]
