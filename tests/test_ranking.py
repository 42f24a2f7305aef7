import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtcast.operators import ranking
from courtcast.operators.brackets import bracket_odds
from courtcast.operators.profiles import PROFILE_COLUMNS
from courtcast.operators.scoring import formula_scorer
from courtcast.operators.titles import region_title_odds
from courtcast.queries import rankings
from courtcast.schemas import PROB, ROSTER_SCHEMA
from tests.support import assert_same_rows, collect_by_key, make_df


def make_constant_scorer(prob):
    return lambda games_df: games_df.withColumn(PROB, F.lit(prob))


@pytest.fixture(scope="module")
def rosters(spark):
    roster_rows = [
        (1, "B", "North"),
        (1, "A", "North"),
        (1, "C", "West"),
        (1, "B", "West"),
        (1, "D", None),
        (1, "D", "East"),
        (1, "stranger", "East"),
        (1, None, "East"),
        (2, "A", "South"),
    ]
    return make_df(
        spark,
        ROSTER_SCHEMA,
        [(position, *row) for position, row in enumerate(roster_rows)],
    )


@pytest.fixture(scope="module")
def field(spark, rosters):
    schema = {"team": "string", **dict.fromkeys(PROFILE_COLUMNS, "double")}
    return ranking.get_eligible_teams(
        rosters, make_df(spark, schema, [{"team": team} for team in "ABCD"])
    )


@pytest.mark.parametrize(
    ("prob", "both_venues", "expected"),
    [
        (0.6, False, [("B", 0.6, 1), ("A", 0.5, 2), ("C", 0.4, 1)]),
        (0.5, False, [("B", 0.5, 1), ("A", 0.5, 2), ("C", 0.5, 1)]),
        (0.6, True, [("B", 0.5, 2), ("A", 0.5, 1), ("C", 0.5, 1)]),
    ],
    ids=["earlier teams gain", "ties go by position", "both venues cancel the order"],
)
def test_rankings_of_equal_teams(field, prob, both_venues, expected):
    ranked_df = ranking.rank_eligible_teams(
        field, make_constant_scorer(prob), both_venues
    )
    single_team_roster_row = ("A", 0.0, 1)
    rows = ranked_df.select("team", "win_percentage", "region_rank").collect()
    assert_same_rows(rows, [*expected, single_team_roster_row])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("both_venues", [False, True])
def test_interpolated_expected_wins_match_full_round_robin(spark, both_venues):
    rng = random.Random(9)
    profiles = [(0.0, 0.0), (1.0, 1.0), (0.0, None), (1.0, None)]
    profiles += [
        (rng.random(), rng.choice([None, rng.random(), rng.random()]))
        for _ in range(300)
    ]
    schema = {**ROSTER_SCHEMA, "team_win_pct": "double", "team_sos": "double"}
    teams = [
        (n, n // 300, f"team {n}", "West", *profile)
        for n, profile in enumerate(profiles)
    ]
    eligible_df = make_df(spark, schema, teams)
    exact, interpolated = (
        collect_by_key(
            ranking.rank_eligible_teams(
                eligible_df, formula_scorer, both_venues, interpolate
            ),
            "team",
        )
        for interpolate in (False, True)
    )
    assert interpolated.keys() == exact.keys()
    for team, row in exact.items():
        assert interpolated[team].games == row.games
        assert interpolated[team].expected_wins == pytest.approx(
            row.expected_wins, rel=1e-12
        )


def test_excluded_roster_rows_include_reason(rosters, field):
    excluded_df = ranking.get_excluded_roster_rows(rosters, field).select(
        "team", "region", "reason"
    )
    expected = [
        ("D", None, "missing_region"),
        ("D", "East", "missing_region"),
        ("stranger", "East", "unknown_team"),
        (None, "East", "missing_team"),
    ]
    assert_same_rows(excluded_df.collect(), expected)


def test_rankings_are_sorted_by_roster_region_and_descending_win_percentage(
    spark, small_dir
):
    rows = rankings.rankings_sorted(spark, small_dir).collect()
    assert rows == sorted(
        rows, key=lambda row: (row.roster_id, row.region, -row.win_percentage)
    )


def reference_bracket_odds(teams: list[dict]) -> dict[tuple[str, int], float]:
    def compute_home_win_prob(home: dict, away: dict) -> float:
        has_sos = None not in (home["team_sos"], away["team_sos"])
        sos_diff = home["team_sos"] - away["team_sos"] if has_sos else 0
        win_pct_diff = home["team_win_pct"] - away["team_win_pct"]
        return 1 / (1 + math.exp(-(0.5 + 5 * win_pct_diff + 2 * sos_diff)))

    bracket_size = max(size for size in (1, 2, 4, 8, 16) if size <= len(teams))
    slots, odds = [{seed: 1.0} for seed in range(bracket_size)], {}
    for round_no in range(1, bracket_size.bit_length()):
        next_slots = [defaultdict(float) for _ in range(len(slots) // 2)]
        for slot, advance_probs in enumerate(next_slots):
            for a, a_reach_prob in slots[slot].items():
                for b, b_reach_prob in slots[-1 - slot].items():
                    home_win_prob = compute_home_win_prob(
                        teams[min(a, b)], teams[max(a, b)]
                    )
                    advance_probs[min(a, b)] += (
                        a_reach_prob * b_reach_prob * home_win_prob
                    )
                    advance_probs[max(a, b)] += (
                        a_reach_prob * b_reach_prob * (1 - home_win_prob)
                    )
            odds |= {
                (teams[seed]["team"], round_no): prob
                for seed, prob in advance_probs.items()
            }
        slots = next_slots
    return odds


def test_bracket_odds_match_reference_implementation(spark):
    regions = [
        [
            {
                "roster_id": 1,
                "region": f"of {size}",
                "team": f"{rank} of {size}",
                "region_rank": rank,
                "team_win_pct": rank * 7 % 10 / 10,
                "team_sos": None if rank % 5 == 2 else rank % 3 / 3,
            }
            for rank in range(1, size + 1)
        ]
        for size in (1, 2, 3, 4, 15, 16, 40)
    ]
    schema = {
        **ROSTER_SCHEMA,
        "region_rank": "bigint",
        "team_win_pct": "double",
        "team_sos": "double",
    }
    ranked_df = make_df(spark, schema, [team for teams in regions for team in teams])
    odds = collect_by_key(bracket_odds(ranked_df, ranked_df), "team", "round_no")
    expected = {
        key: p for teams in regions for key, p in reference_bracket_odds(teams).items()
    }
    assert {key: row.advance_prob for key, row in odds.items()} == pytest.approx(
        expected
    )


def test_each_bracket_round_halves_remaining_teams(spark, odd_dir):
    by_round = rankings.bracket_odds(spark, odd_dir).groupBy(
        "roster_id", "region", "round_no"
    )
    totals = by_round.agg(
        F.count("*").alias("teams"), F.sum("advance_prob").alias("left")
    ).collect()
    assert totals
    for row in totals:
        assert row.left == pytest.approx(row.teams / 2**row.round_no)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_teams", [2, 128])
def test_title_odds_match_exhaustive_enumeration(spark, block_teams):
    win_rates = [0.3, 0.6, 0.5, 0.9, 0.5, 0.7]
    regions = "NNNSNN"
    schema = {**ROSTER_SCHEMA, "team_win_pct": "double", "team_sos": "double"}
    teams = [
        (10 * n, 1, str(n), regions[n], rate, None) for n, rate in enumerate(win_rates)
    ]
    eligible_df = make_df(spark, schema, [*teams, (99, 2, "alone", "N", 0.1, None)])

    matchups = list(itertools.combinations(range(6), 2))
    exact_odds = defaultdict(lambda: [0, 0])
    home_win_probs = [
        1 / (1 + math.exp(-0.5 - 5 * (win_rates[h] - win_rates[a])))
        for h, a in matchups
    ]
    for outcomes in itertools.product((0, 1), repeat=len(matchups)):
        season_prob = math.prod(
            abs(away_won - p) for away_won, p in zip(outcomes, home_win_probs)
        )
        winners = [pair[away_won] for pair, away_won in zip(matchups, outcomes)]
        for rank, team in enumerate(
            sorted([0, 1, 2, 4, 5], key=lambda t: -winners.count(t))[:4]
        ):
            exact_odds[str(team)][0] += season_prob * (rank == 0)
            exact_odds[str(team)][1] += season_prob

    odds, repartitioned_odds = (
        collect_by_key(
            region_title_odds(df, formula_scorer, block_teams=block_teams), "team"
        )
        for df in (eligible_df, eligible_df.repartition(3))
    )
    assert odds == repartitioned_odds and odds["3"][3:] == odds["alone"][3:] == (1, 1)
    for team, expected in exact_odds.items():
        assert odds[team][3:] == pytest.approx(expected, abs=0.035)
    assert [sum(odds[team][n] for team in exact_odds) for n in (3, 4)] == pytest.approx(
        [1, 4]
    )
