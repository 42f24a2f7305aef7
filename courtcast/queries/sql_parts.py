"""Common table expressions and fragments used to build the `_SQL` statements."""

from courtcast.schemas import AVERAGE_COLUMNS, SIDES, STATS, STRENGTH_COLUMNS


def finite_or_null(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def parse_date_or_null(column: str) -> str:
    """Return a SQL expression that parses an M/d/yyyy date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {column} NOT LIKE '%/0000' THEN try_strptime({column}, '%m/%d/%Y')::DATE END"""


def baseline_probability_sql(
    home_prefix: str, away_prefix: str, context: bool = False
) -> str:
    """Return a SQL expression for the baseline home win probability, given each side's column prefix."""
    weights = {"team_win_pct": "5e0", "team_sos": "2e0"}
    if context:
        weights |= {"rest_days": "1e-2", "travel_dist": "-5e-5"}
    terms = (
        f"{weight} * coalesce({finite_or_null(home_prefix + name)} - {finite_or_null(away_prefix + name)}, 0)"
        for name, weight in weights.items()
    )
    return f"1 / (1 + exp(-(5e-1 + {' + '.join(terms)})))"


WIN_FLAG_EXPR = "coalesce(team_score > opponent_team_score, false)::INT"
STAT_AVERAGE_EXPRS = ", ".join(f"avg({stat}) AS avg_{stat}" for stat in STATS)


def build_profiles_cte(
    source_table: str = "team_games", cte_name: str = "profiles"
) -> str:
    """Build the CTEs that compute team profiles from `source_table` and expose them as `cte_name`."""
    return f"""
{cte_name}_means AS (
    SELECT team, {STAT_AVERAGE_EXPRS}, avg({WIN_FLAG_EXPR}) AS team_win_pct
    FROM {source_table} WHERE team IS NOT NULL GROUP BY ALL
), {cte_name}_sos AS (
    SELECT own.team, avg(rates.team_win_pct) AS team_sos
    FROM {source_table} own JOIN {source_table} other USING (game_id)
    JOIN {cte_name}_means rates ON rates.team = other.team
    WHERE (own.home_away, other.home_away) IN (('home', 'away'), ('away', 'home'))
    GROUP BY ALL
), {cte_name} AS (SELECT * FROM {cte_name}_means LEFT JOIN {cte_name}_sos USING (team))"""


PROFILES_CTE = build_profiles_cte()

HOME_AWAY_PROFILE_COLUMNS = ", ".join(
    f"{side}.{name} AS {side}_{name}"
    for side in SIDES
    for name in (*AVERAGE_COLUMNS, *STRENGTH_COLUMNS)
)

DATED_BOX_SCORES_CTE = f"""
dated AS (
    SELECT *, year(game_date + INTERVAL 6 MONTH)::INT AS season
    FROM (SELECT * REPLACE ({parse_date_or_null("game_date")} AS game_date) FROM team_games)
    WHERE game_date IS NOT NULL
)"""

GAMES_CTE = f"""
games AS (
    SELECT game_id, h.team AS home_team, a.team AS away_team,
        {parse_date_or_null("h.game_date")} AS game_date, {parse_date_or_null("a.game_date")} AS away_date,
        h.team_score AS home_score, a.team_score AS away_score,
        {finite_or_null("h.rest_days")} AS home_rest_days, {finite_or_null("h.travel_dist")} AS home_travel_dist,
        {finite_or_null("a.rest_days")} AS away_rest_days, {finite_or_null("a.travel_dist")} AS away_travel_dist,
        coalesce(h.team_score > a.team_score, false)::INT AS home_team_won,
        h.team_score - a.team_score AS point_diff
    FROM team_games h JOIN team_games a USING (game_id)
    WHERE h.home_away = 'home' AND a.home_away = 'away'
)"""

PROFILED_GAMES_CTE = f"""{PROFILES_CTE}, {GAMES_CTE},
profiled AS (
    SELECT games.*, {HOME_AWAY_PROFILE_COLUMNS} FROM games
    LEFT JOIN profiles home ON home.team = home_team
    LEFT JOIN profiles away ON away.team = away_team
)"""

PROFILED_MATCHUPS_CTE = f"""{PROFILES_CTE},
profiled AS (
    SELECT matchups.*, {HOME_AWAY_PROFILE_COLUMNS},
        {finite_or_null("rest_days_home")} AS home_rest_days,
        {finite_or_null("rest_days_away")} AS away_rest_days,
        {finite_or_null("travel_dist_home")} AS home_travel_dist,
        {finite_or_null("travel_dist_away")} AS away_travel_dist
    FROM matchups
    LEFT JOIN profiles home ON home.team = team_home
    LEFT JOIN profiles away ON away.team = team_away
)"""

RESULTS_CTE = f"""{GAMES_CTE},
decided AS (SELECT * FROM games WHERE home_team <> away_team AND point_diff IS NOT NULL),
results AS (
    SELECT home_team AS team, away_team AS opponent, point_diff AS margin, game_date FROM decided
    UNION ALL SELECT away_team, home_team, -point_diff, game_date FROM decided
)"""

FORECAST_OUTCOMES_CTE = """
cases AS (
    SELECT *, home_win_prob AS p, (home_score > away_score)::INT AS y,
        (home_win_prob >= 0.5)::INT AS pick, home_score - away_score AS margin
    FROM outside_forecasts
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_win_prob BETWEEN 0 AND 1
)"""

LOG_LOSS_EXPR = "-ln(greatest(CASE WHEN y = 1 THEN p ELSE 1 - p END, pow(2, -52)))"

MERGED_BOX_SCORES_CTE = """
deciding AS (
    SELECT * FROM box_score_updates
    WHERE game_id IS NOT NULL AND team IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY update_id DESC) = 1
), merged AS (
    SELECT *, NULL::BIGINT AS last_update_id
    FROM team_games ANTI JOIN deciding USING (game_id, team)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, received_at, change_kind), update_id AS last_update_id
    FROM deciding WHERE change_kind = 'upsert'
)"""
