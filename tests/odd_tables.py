"""Edge-case rows for every standard table. All data, including corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtcast.schemas import STATS
from courtcast.sources.datasets import TABLE_SCHEMAS
from tests.support import make_arrow_table, make_game_rows

FIRST_ID = 10**9

TEAMS = ["ash", "Ash", "ash ", "élm", "élm", "￮", "\U0001f3c0", "", "fir", "oak", None]
DATES = [
    "1/5/2024",
    "01/05/2024",
    "1/6/2024",
    "2/2/2024",
    "2/3/2024",
    "6/30/2024",
    "7/1/2024",
]
INVALID_DATES = [
    "2/29/2023",
    "1/5/2024\n",
    " 1/5/2024",
    "2024-01-05",
    "1/5/24",
    "1/1/0000",
    None,
]
MEASURE_VALUES = [
    0.0,
    1.0,
    2.5,
    3.0,
    7.0,
    27.0,
    500.0,
    -4.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
SCORES = [50, 50, 60, 70, -1, None]
PROBABILITIES = [
    0.0,
    0.05,
    0.3,
    0.5,
    0.6,
    0.7,
    0.95,
    1.0,
    1e-300,
    -1.0,
    55.0,
    math.nan,
    math.inf,
    None,
]
GAME_IDS = [*(f"odd_{i}" for i in range(40)), "", None]

BOX_SCORE_HEADER = "game_id,team,home_away,team_score,opponent_team_score," + ",".join(
    STATS
)
MATCHUP_HEADER = (
    "game_id,description,team_home,team_away,"
    "rest_days_Home,rest_days_Away,travel_dist_Home,travel_dist_Away"
)
STAT_VALUES_CSV = ",".join(["1"] * len(STATS))

CSV_FILES = {
    "games/minimal.csv": [
        BOX_SCORE_HEADER,
        f"g,ash,home,12.0,-0,{STAT_VALUES_CSV}",
        f"g,ash,home,12.0,-0,{STAT_VALUES_CSV}",
        f"g,ash,home,1,2,{STAT_VALUES_CSV},",
        "",
        "   ",
        "g, ash ,away",
        *(
            f"g,ash,home,{text}"
            for text in ("7.5", "1O", "--", "+1", "1e3", "1.", ".5", "1 ", "١")
        ),
        "g,ash,home,9223372036854775807,-9223372036854775808",
        "g,ash,home,9223372036854775808",
    ],
    "games/deep/spaced.csv": [
        f" Game_Date,NOTD1_incomplete,rest_days,{BOX_SCORE_HEADER.upper()},team,x".replace(
            ",", ", "
        ),
        f" 1/5/2024, True, 2.50, g, first, home, 1, 2, {STAT_VALUES_CSV}, second, y",
        "2/30/2024, False, , g",
        "1/5/2024, true",
        "1/5/2024, True, NaN",
    ],
    "games/no_side.csv": [BOX_SCORE_HEADER.replace("home_away", "home_away "), "g,ash"],
    "games/blank_header.csv": ["", BOX_SCORE_HEADER],
    "games/header_only.csv": [BOX_SCORE_HEADER],
    "matchups/quoted.csv": [
        f"{MATCHUP_HEADER},seed_home",
        'm,"a, ""b"", c",ash,oak,1,2.5,"3",-4,not a seed',
        f'm,"{"long, " * 5000}",ash, oak ,,,,',
        'm,"",ash',
        'm,"""",",",oak',
        "",
        ",",
        "m,x,ash,oak, 1,2,3,4",
        "m,x,ash,oak,1,2,3,4,5,6",
    ],
    "matchups/lower_case.csv": [MATCHUP_HEADER.lower(), "m,x,ash,oak,1,2,3,4"],
    "rosters/repeats.csv": [
        "region,team,region",
        ",ash,West",
        "North,oak",
        "South,ash",
        "North",
        "",
        "East,fir,x,y",
        " East, fir",
    ],
    "rosters/spaced.csv": ["team, region", "ash,North"],
    "notes/games/other.csv": ["team,region", "ash,North"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the standard tables to `target_dir`, appending edge-case rows to each."""
    for table, rows in _generate_edge_case_rows(random.Random(7)).items():
        edge_cases = make_arrow_table(TABLE_SCHEMAS[table], rows)
        source_table = pq.read_table(f"{source_dir}/{table}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]),
            target_dir / f"{table}.parquet",
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def make_box_score() -> dict:
        return {
            "game_id": choice(GAME_IDS),
            "game_date": choice(DATES * 4 + INVALID_DATES),
            "team": choice(TEAMS),
            "home_away": choice(
                ["home", "away"] * 5 + ["Home", " away", "neutral", None]
            ),
            "home_away_ns": choice([1, -1, 0, 2, None]),
            **{name: choice(SCORES) for name in ("team_score", "opponent_team_score")},
            **{
                name: choice(MEASURE_VALUES)
                for name in ("rest_days", "travel_dist", "attendance")
            },
            **{stat: choice([0, 0, 3, 8, 20, -1, None]) for stat in STATS},
        }

    def make_timestamp() -> datetime:
        return datetime(2024, 1, 29) + timedelta(
            days=choice([0, 3, 7]), seconds=choice([-1, 0])
        )

    def make_forecast(
        id_offset: int, forecaster: str, probs: list, scores: list
    ) -> tuple:
        metadata = (
            FIRST_ID + id_offset,
            forecaster,
            choice(GAME_IDS),
            make_timestamp(),
        )
        return (*metadata, choice(probs), choice(scores), choice(scores))

    def make_matchup(id_offset: int) -> tuple:
        teams = (choice([*TEAMS, "unheard_of", "hermit"]) for _ in range(2))
        measures = (choice(MEASURE_VALUES) for _ in range(5))
        return (
            FIRST_ID + id_offset,
            "again",
            ' a,"b"\nc ',
            *teams,
            1,
            None,
            0,
            *measures,
        )

    identical_teams = [f"twin_{i}" for i in range(8)]
    updates = [
        {
            "update_id": FIRST_ID + id_offset,
            "received_at": make_timestamp(),
            "change_kind": choice(["upsert", "upsert", "delete", "Delete"]),
            **make_box_score(),
        }
        for id_offset in rng.sample(range(500), 120)
    ]
    updates[0] |= {"change_kind": "delete", "game_id": "solo", "team": "hermit"}
    updates[1] |= {"change_kind": "upsert", "game_id": "odd_1", "team": "newcomer"}
    forecasts = [
        *(
            make_forecast(n, choice(["wren", "Wren", "￮"]), PROBABILITIES, SCORES)
            for n in range(300)
        ),
        *(
            make_forecast(n, "never_judged", PROBABILITIES, [None])
            for n in range(300, 310)
        ),
        *(make_forecast(n, "one_chance", [0.3], SCORES) for n in range(310, 330)),
        *(make_forecast(n, "only_ties", PROBABILITIES, [50]) for n in range(330, 350)),
    ]
    team_regions = [
        *(
            (100, choice(TEAMS), choice(["North", "North", "West", "north", None]))
            for _ in range(30)
        ),
        *(
            (101, team, "East")
            for team in [*identical_teams, "hermit", "oak", "unheard_of"]
        ),
        (102, "oak", "South"),
        (103, None, None),
    ]
    csv_lines = [(path, line) for path, lines in CSV_FILES.items() for line in lines]
    box_scores = [make_box_score() for _ in range(250)]
    return {
        "team_games": [
            *box_scores,
            *box_scores[:20],
            *make_game_rows("mirror", "oak", "oak", 60, 50),
            make_game_rows("solo", "hermit", None, 60, 50)[0],
            *(
                make_game_rows(team, team, None, 1, 0, **dict.fromkeys(STATS, 5))[0]
                for team in identical_teams
            ),
        ],
        "box_score_updates": updates + updates[:10],
        "matchups": [make_matchup(n) for n in range(80)],
        "team_regions": [(FIRST_ID + n, *row) for n, row in enumerate(team_regions)],
        "outside_forecasts": forecasts + forecasts[:30],
        "csv_lines": [(FIRST_ID + n, *line) for n, line in enumerate(csv_lines)][::-1],
    }
