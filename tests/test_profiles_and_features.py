import math

import pytest

from courtcast.operators.features import FeatureSet, training_features
from courtcast.operators.games import filter_valid_dates, labelled_games
from courtcast.operators.profiles import (
    strength_of_schedule,
    team_averages,
    team_profiles,
)
from courtcast.operators.scoring import prepare_matchups
from courtcast.schemas import MATCHUP_SCHEMA, STATS
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    box_scores,
    collect_by_key,
    make_df,
    make_game_rows,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def short_season(spark):
    """Return box scores for a home win, an away win, a tie, a rematch, a home-only game and a neutral row."""
    rows = [
        *make_game_rows("g1", "A", "B", 70, 60),
        *make_game_rows("g2", "B", "C", 55, 65),
        *make_game_rows("g3", "C", "A", 50, 50),
        *make_game_rows("g4", "A", "B", 80, 40),
        make_game_rows("g5", "D", None, 90, 30)[0],
        make_game_rows("g6", "C", None, 61, 60, home_away="neutral")[0],
    ]
    assists = [10, 8, 12, None, 14, 20, 15, 10, 9, 16]
    return box_scores(
        spark, [row | {"ast": n} for row, n in zip(rows, assists, strict=True)]
    )


@pytest.fixture(scope="module")
def one_game(spark):
    """Return one game's box scores and profiles. Home stats count up from 100, away stats from 1."""
    home, away = make_game_rows("g", "ash", "oak", 62, 68)
    home |= dict(
        zip(STATS, range(100, 113), strict=True), rest_days=9.0, travel_dist=math.nan
    )
    away |= dict(
        zip(STATS, range(1, 14), strict=True), rest_days=3.0, travel_dist=824.0
    )
    box_scores_df = box_scores(spark, [home, away])
    return box_scores_df, materialize(team_profiles(box_scores_df))


def test_profiles_match_hand_computed_values(short_season):
    profiles_df = team_profiles(short_season).select(
        "team", "avg_ast", "team_win_pct", "team_sos"
    )
    expected = [
        ("A", 15.0, 2 / 3, 2 / 9),
        ("B", 10.0, 0.0, 2 / 3),
        ("C", 15.0, 2 / 3, 1 / 3),
        ("D", 9.0, 1.0, None),
    ]
    assert_same_rows(profiles_df.collect(), expected)


def test_profiles_prune_columns_in_schedule_scans(spark, small_dir):
    plan = get_physical_plan(
        team_profiles(read_dataset(spark, small_dir, "team_games"))
    )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "game_id" in line
    ]
    assert len(scans) == 2
    assert all(
        "struct<game_id:string,team:string,home_away:string>" in scan for scan in scans
    )


def test_labelled_games_drops_unpaired_rows_and_labels_ties_as_zero(short_season):
    games_df = labelled_games(short_season).select(
        "game_id", "home_team_won", "point_diff"
    )
    assert_same_rows(
        games_df.collect(), [("g1", 1, 10), ("g2", 0, -10), ("g3", 0, 0), ("g4", 1, 40)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_profiles_are_identical_under_any_partitioning(spark, odd_dir):
    df = read_dataset(spark, odd_dir, "team_games")
    assert collect_by_key(team_profiles(df), "team") == collect_by_key(
        team_profiles(df.repartition(7)), "team"
    )


@pytest.mark.parametrize("by", [[], ["season"]])
def test_skewed_game_does_not_change_other_teams_schedule_strength(
    spark, small_dir, by
):
    baseline_df = filter_valid_dates(read_dataset(spark, small_dir, "team_games"))
    skewed_df = baseline_df.union(
        filter_valid_dates(
            box_scores(spark, make_game_rows("g", "ash", "oak", 2, 1) * 20)
        )
    )
    before, after = (
        set(strength_of_schedule(df, team_averages(df, by), by).collect())
        for df in (baseline_df, skewed_df)
    )
    assert before < after
    assert {(row.team, row.team_sos) for row in after - before} == {
        ("ash", 0.0),
        ("oak", 1.0),
    }


def test_default_feature_set_has_64_features_in_stable_order():
    names = FeatureSet().names
    assert len(set(names)) == 64
    assert [names[i] for i in (0, 13, 26, 29, 30, 33, 34, 63)] == [
        "home_avg_fga_2",
        "away_avg_fga_2",
        "home_team_win_pct",
        "away_team_sos",
        "home_rest_days",
        "away_travel_dist",
        "diff_fga_2",
        "ratio_team_sos",
    ]


def test_named_pairing_compares_matching_stats(one_game):
    row = training_features(*one_game).first()
    assert {row[f"diff_{stat}"] for stat in STATS} == {99.0}
    assert row.ratio_team_sos == pytest.approx((1 + 1e-6) / 1e-6)
    assert row.home_travel_dist is None


def test_positional_pairing_is_offset_by_two_columns(one_game):
    row = training_features(*one_game, FeatureSet("positional")).first()
    assert (row.diff_fga_2, row.diff_oreb, row.diff_team_sos) == (
        100 - 3,
        111 - 0,
        2 - 0,
    )


def test_missing_column_defaults_to_zero(one_game):
    box_scores_df, profiles_df = one_game
    row = training_features(
        box_scores_df.drop("rest_days"), profiles_df, FeatureSet(stats=("ast",))
    ).first()
    assert (row.home_rest_days, row.away_rest_days, row.diff_ast) == (0.0, 0.0, 99.0)


def test_matchup_features_match_training_features(spark, one_game):
    matchup = {
        "team_home": "ash",
        "team_away": "oak",
        "rest_days_home": 9.0,
        "rest_days_away": 3.0,
    }
    matchups_df = make_df(
        spark, MATCHUP_SCHEMA, [matchup | {"travel_dist_away": 824.0}]
    )
    feature_set = FeatureSet()
    scoring_df = feature_set.add_to(prepare_matchups(matchups_df, one_game[1])).select(
        feature_set.names
    )
    assert (
        scoring_df.first()
        == training_features(*one_game).select(feature_set.names).first()
    )


@pytest.mark.parametrize("options", [{"pairing": "shifted"}, {"stats": ("dunks",)}])
def test_rejects_unknown_feature_options(options):
    with pytest.raises(ValueError):
        FeatureSet(**options)
