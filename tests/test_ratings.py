import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtcast.operators.components import schedule_components
from courtcast.operators.fixed_point import solve_fixed_point
from courtcast.queries import sql_parts
from tests.support import assert_same_rows, box_scores, make_df, make_game_rows, run_sql


@pytest.fixture(scope="module")
def results(odd_dir) -> dict[str, list[tuple]]:
    """Return each team's games as (opponent, margin, day) tuples."""
    games_by_team = defaultdict(list)
    for team, *result in run_sql(odd_dir, f"WITH {sql_parts.RESULTS_CTE} FROM results")[
        1
    ]:
        games_by_team[team].append(tuple(result))
    return games_by_team


def outcome_from_margin(margin: int) -> float:
    return (margin > 0) + (margin == 0) / 2


def test_solver_raises_if_not_converged_within_max_passes(spark):
    initial_df = make_df(spark, {"team": "string", "games": "bigint"}, [("ash", 1)])
    non_converging_columns = {"step": F.lit(1.0), "error": F.lit(1.0)}
    with pytest.raises(RuntimeError, match="2 passes"):
        solve_fixed_point(
            initial_df,
            lambda df: df.withColumns(non_converging_columns),
            0.1,
            max_passes=2,
        )


def test_connected_components_span_long_chains(spark):
    chain = [f"team_{i:03}" for i in random.Random(3).sample(range(200), 200)]
    chain_games = (
        make_game_rows(home, home, away, None, None)
        for home, away in zip(chain, chain[1:])
    )
    home_only_rows = [
        make_game_rows("unplayed", team, None, 1, 0)[0]
        for team in ("team_000", "apart")
    ]
    components_df = schedule_components(
        box_scores(
            spark, *chain_games, home_only_rows, make_game_rows("g", "y", "x", 1, 0)
        )
    )
    other_components = [("apart", "apart", 1), ("x", "x", 2), ("y", "x", 2)]
    assert_same_rows(
        components_df.collect(),
        [*((team, "team_000", 200) for team in chain), *other_components],
    )
