"""Input schemas and column names shared across jobs."""

from collections.abc import Mapping

SIDES = ("home", "away")
LABEL = "home_team_won"
PROB = "home_win_prob"
MARGIN = "point_diff"
SEED = 42

# The box-score statistics that a team profile averages, in feature order.
STATS = (
    "fga_2",
    "fgm_2",
    "fga_3",
    "fgm_3",
    "fta",
    "ftm",
    "ast",
    "blk",
    "stl",
    "tov",
    "dreb",
    "oreb",
    "f_personal",
)
AVERAGE_COLUMNS = tuple(f"avg_{stat}" for stat in STATS)
STRENGTH_COLUMNS = ("team_win_pct", "team_sos")
CONTEXT_COLUMNS = ("rest_days", "travel_dist")

BOX_SCORE_SCHEMA = {
    "game_id": "string",
    "game_date": "string",
    "team": "string",
    "fga_2": "bigint",
    "fgm_2": "bigint",
    "fga_3": "bigint",
    "fgm_3": "bigint",
    "fta": "bigint",
    "ftm": "bigint",
    "ast": "bigint",
    "blk": "bigint",
    "stl": "bigint",
    "tov": "bigint",
    "tov_team": "bigint",
    "dreb": "bigint",
    "oreb": "bigint",
    "f_tech": "bigint",
    "f_personal": "bigint",
    "team_score": "bigint",
    "opponent_team_score": "bigint",
    "largest_lead": "double",
    "notd1_incomplete": "boolean",
    "ot_length_min_tot": "double",
    "rest_days": "double",
    "attendance": "double",
    "tz_dif_h_e": "double",
    "prev_game_dist": "double",
    "home_away": "string",
    "home_away_ns": "bigint",
    "travel_dist": "double",
}

BOX_SCORE_UPDATE_SCHEMA = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    "change_kind": "string",
    **BOX_SCORE_SCHEMA,
}

MATCHUP_SCHEMA = {
    "matchup_pos": "bigint",
    "game_id": "string",
    "description": "string",
    "team_home": "string",
    "team_away": "string",
    "seed_home": "bigint",
    "seed_away": "bigint",
    "home_away_ns": "bigint",
    "rest_days_home": "double",
    "rest_days_away": "double",
    "travel_dist_home": "double",
    "travel_dist_away": "double",
    "winning_pct": "double",
}

ROSTER_SCHEMA = {
    "roster_pos": "bigint",
    "roster_id": "bigint",
    "team": "string",
    "region": "string",
}

FORECAST_SCHEMA = {
    "forecast_id": "bigint",
    "forecaster": "string",
    "game_id": "string",
    "issued_at": "timestamp_ntz",
    "home_win_prob": "double",
    "home_score": "bigint",
    "away_score": "bigint",
}

CSV_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
