import random
from collections import Counter

from courtcast.operators.names import candidate_pairs, resolve_team_names
from courtcast.schemas import MATCHUP_SCHEMA, ROSTER_SCHEMA
from tests.support import assert_same_rows, box_scores, make_df


def distance(source, target):
    source, target = (name.lower().strip(" ") for name in (source, target))
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_suggestions_match_brute_force(spark):
    rng = random.Random(0)

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *"aBé 😀"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    teams = [
        "".join(rng.choices("abé", k=length))
        for length in (*range(9), *range(29, 37), 70)
    ]
    teams += ["İzmir", "ΟΔΟΣ", "οδος"]
    box_score_names = [
        None,
        *teams,
        *teams[::2],
        *map(add_typos, teams),
        *map(str.upper, teams[::3]),
    ]
    mentioned_names = [None, *(add_typos(team) for team in teams * 12), None]
    pairs = zip(mentioned_names[::2], mentioned_names[1::2], strict=True)
    matchup_rows = [{"team_home": home, "team_away": away} for home, away in pairs]
    roster_rows = [{"team": team} for team in mentioned_names[:40]]
    box_score_counts = Counter(box_score_names[1:])
    mention_counts = Counter(mentioned_names + mentioned_names[:40])

    expected = []
    for name in (box_score_counts | mention_counts).keys() - {None}:
        candidates = (
            (distance(name, team), -count, team)
            for team, count in box_score_counts.items()
        )
        matches = [
            candidate
            for candidate in candidates
            if candidate[0] <= (0 if box_score_counts[name] else 2)
        ]
        edit_distance, _, team = min(matches, default=(None, None, None))
        if team != name:
            expected.append(
                (
                    name,
                    box_score_counts[name],
                    mention_counts[name],
                    team,
                    edit_distance,
                )
            )
    resolved_df = resolve_team_names(
        box_scores(spark, [{"team": team} for team in box_score_names]),
        make_df(spark, MATCHUP_SCHEMA, matchup_rows),
        make_df(spark, ROSTER_SCHEMA, roster_rows),
    )
    assert {row[-1] for row in expected} == {None, 0, 1, 2}
    assert_same_rows(resolved_df.collect(), expected)


def test_candidate_pairs_prunes_shared_prefix_names_without_losing_matches(spark):
    rng = random.Random(1)
    teams = {"club_of_" + "".join(rng.choices("abcdefghijkl", k=7)) for _ in range(400)}
    typos = {
        team[:pos] + "?" + team[pos + 1 :]
        for team in sorted(teams)
        for pos in (1, 6, 12)
    }
    names_df = make_df(spark, {"plain": "string"}, zip(typos))
    candidates_df = make_df(spark, {"offer": "string"}, zip(teams))
    pairs_df = candidate_pairs(names_df, candidates_df, 2, length=4)
    match_condition = "levenshtein(plain, offer) <= 2"
    assert pairs_df.count() < len(typos) * len(teams) / 50
    expected_df = names_df.join(candidates_df).filter(match_condition)
    assert_same_rows(
        pairs_df.filter(match_condition).distinct().collect(), expected_df.collect()
    )
