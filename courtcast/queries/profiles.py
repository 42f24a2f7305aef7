"""Queries for team profiles, their intermediate steps, and time-based aggregates."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import games, history, profiles, summaries
from courtcast.plans.maintain import store_season_profiles
from courtcast.queries import sql_parts as sql
from courtcast.schemas import AVERAGE_COLUMNS
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import new_scratch_path


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a win indicator for each box score."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return box_scores.select("game_id", "team", games.win_indicator().alias("win"))


WIN_FLAG_SQL = f"SELECT game_id, team, {sql.WIN_FLAG_EXPR} AS win FROM team_games"


def split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game, team and side of each box score marked home or away."""
    box_scores = games.filter_by_side(read_dataset(spark, data_dir, "team_games"))
    return box_scores.select("game_id", "team", "home_away")


SPLIT_SIDES_SQL = "SELECT game_id, team, home_away FROM team_games WHERE home_away IN ('home', 'away')"


def game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away team for each game."""
    return games.pair_sides(read_dataset(spark, data_dir, "team_games"))


GAME_PAIRS_SQL = f"WITH {sql.GAMES_CTE} SELECT game_id, home_team, away_team FROM games"


def team_opponent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each game into two (team, opponent) rows, one per side."""
    return games.explode_sides(game_pairs(spark, data_dir)).select(
        "game_id", "team", "opponent"
    )


TEAM_OPPONENT_EDGES_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT game_id, home_team AS team, away_team AS opponent FROM games
UNION ALL SELECT game_id, away_team, home_team FROM games
"""


def opponent_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent and opponent win rate per game, the inputs to `team_sos`."""
    return profiles.opponent_schedule(read_dataset(spark, data_dir, "team_games"))


OPPONENT_SCHEDULE_SQL = f"""
WITH {sql.PROFILED_GAMES_CTE}
SELECT game_id, 'home' AS side, home_team AS team, away_team AS opponent,
    away_team_win_pct AS opponent_win_pct
FROM profiled
UNION ALL SELECT game_id, 'away', away_team, home_team, home_team_win_pct FROM profiled
"""


def team_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each of the 13 box score statistics by team."""
    averages = profiles.team_averages(read_dataset(spark, data_dir, "team_games"))
    return averages.select("team", *AVERAGE_COLUMNS)


TEAM_AVERAGES_SQL = f"SELECT team, {sql.STAT_AVERAGE_EXPRS} FROM team_games WHERE team IS NOT NULL GROUP BY team"


def team_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate."""
    averages = profiles.team_averages(read_dataset(spark, data_dir, "team_games"))
    return averages.select("team", "team_win_pct")


TEAM_WIN_PCT_SQL = f"WITH {sql.PROFILES_CTE} SELECT team, team_win_pct FROM profiles"


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean opponent win rate for each team with at least one opponent."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return profiles.strength_of_schedule(box_scores, profiles.team_averages(box_scores))


STRENGTH_OF_SCHEDULE_SQL = f"WITH {sql.PROFILES_CTE} SELECT team, team_sos FROM profiles WHERE team_sos IS NOT NULL"


def team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's profile: 13 stat averages, win rate and strength of schedule."""
    return profiles.team_profiles(read_dataset(spark, data_dir, "team_games"))


TEAM_PROFILES_SQL = f"WITH {sql.PROFILES_CTE} SELECT * FROM profiles"


def season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return profiles by team and season, with season-over-season win rate change."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return store_season_profiles(
        spark, box_scores, new_scratch_path(spark, "season-profiles")
    )


SEASON_PROFILES_SQL = f"""
WITH {sql.DATED_BOX_SCORES_CTE}, means AS (
    SELECT team, season, count(*) AS games, {sql.STAT_AVERAGE_EXPRS}, avg({sql.WIN_FLAG_EXPR}) AS team_win_pct
    FROM dated WHERE team IS NOT NULL GROUP BY ALL
), schedules AS (
    SELECT own.team, own.season, avg(means.team_win_pct) AS team_sos
    FROM dated own JOIN dated other USING (game_id, season)
    JOIN means ON means.team = other.team AND means.season = other.season
    WHERE (own.home_away, other.home_away) IN (('home', 'away'), ('away', 'home'))
    GROUP BY ALL
)
SELECT means.*, team_sos, means.team_win_pct - earlier.team_win_pct AS win_pct_change
FROM means LEFT JOIN schedules USING (team, season)
LEFT JOIN means earlier ON earlier.team = means.team AND earlier.season = means.season - 1
"""


def pregame_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time profile per team and game date from the season's earlier games."""
    return history.pregame_profiles(read_dataset(spark, data_dir, "team_games"))


PREGAME_PROFILES_SQL = f"""
WITH {sql.DATED_BOX_SCORES_CTE}, past AS (
    SELECT dated.*, eve FROM (SELECT DISTINCT season, game_date AS eve FROM dated)
    JOIN dated USING (season) WHERE game_date < eve
), means AS (
    SELECT team, eve, count(*) AS games, {sql.STAT_AVERAGE_EXPRS}, avg({sql.WIN_FLAG_EXPR}) AS team_win_pct
    FROM past GROUP BY ALL
), schedules AS (
    SELECT own.team, own.eve, avg(means.team_win_pct) AS team_sos
    FROM past own JOIN past other USING (game_id, eve)
    JOIN means ON means.team = other.team AND means.eve = other.eve
    WHERE (own.home_away, other.home_away) IN (('home', 'away'), ('away', 'home'))
    GROUP BY ALL
)
SELECT team, eve AS game_date, coalesce(games, 0) AS prior_games,
    means.* EXCLUDE (team, eve, games), team_sos
FROM (SELECT DISTINCT team, game_date AS eve FROM dated WHERE team IS NOT NULL)
LEFT JOIN means USING (team, eve) LEFT JOIN schedules USING (team, eve)
"""


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's results and travel over the 28-day window before each game date."""
    return history.recent_form(read_dataset(spark, data_dir, "team_games"))


RECENT_FORM_SQL = f"""
WITH {sql.DATED_BOX_SCORES_CTE}
SELECT days.team, days.game_date, count(past.team) AS games,
    avg({sql.WIN_FLAG_EXPR}) FILTER (past.team IS NOT NULL) AS win_pct,
    avg(team_score - opponent_team_score) AS mean_margin,
    coalesce(sum({sql.finite_or_null("travel_dist")}), 0) AS miles
FROM (SELECT DISTINCT team, game_date FROM dated WHERE team IS NOT NULL) days
LEFT JOIN dated past ON past.team = days.team AND days.game_date - past.game_date BETWEEN 1 AND 28
GROUP BY ALL
"""


def home_court_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record by venue and its home-court advantage in points."""
    return summaries.home_court_advantage(read_dataset(spark, data_dir, "team_games"))


_VENUE_MEASURES = ", ".join(
    f"""count(*) FILTER (home_away_ns = {code}) AS {venue}_games,
    avg({sql.WIN_FLAG_EXPR}) FILTER (home_away_ns = {code}) AS {venue}_win_pct,
    avg(team_score - opponent_team_score) FILTER (home_away_ns = {code}) AS {venue}_margin"""
    for venue, code in summaries.VENUES.items()
)
HOME_COURT_ADVANTAGE_SQL = f"""
SELECT *, (home_margin - away_margin) / 2 AS home_edge FROM (
    SELECT team, {_VENUE_MEASURES} FROM team_games
    WHERE team IS NOT NULL AND team_score IS NOT NULL AND opponent_team_score IS NOT NULL
        AND home_away_ns BETWEEN -1 AND 1
    GROUP BY team
)
"""


def rest_travel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate win rate and mean margin over a cube of side, rest band and travel band."""
    return summaries.rest_travel_effects(read_dataset(spark, data_dir, "team_games"))


REST_TRAVEL_EFFECTS_SQL = """
WITH banded AS (
    SELECT home_away, team_score - opponent_team_score AS margin,
        CASE WHEN isfinite(rest_days) IS NOT TRUE THEN 'unknown' WHEN rest_days < 3 THEN 'short'
            WHEN rest_days < 7 THEN 'normal' ELSE 'long' END AS rest,
        CASE WHEN isfinite(travel_dist) IS NOT TRUE THEN 'unknown' WHEN travel_dist <= 0 THEN 'none'
            WHEN travel_dist < 500 THEN 'near' ELSE 'far' END AS travel
    FROM team_games WHERE home_away IN ('home', 'away') AND margin IS NOT NULL
)
SELECT coalesce(home_away, 'all') AS side, coalesce(rest, 'all') AS rest_band,
    coalesce(travel, 'all') AS travel_band, count(*) AS games, avg((margin > 0)::INT) AS win_pct,
    avg(margin) AS mean_margin
FROM banded GROUP BY CUBE (home_away, rest, travel) HAVING games > 0
"""


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the box score and context columns by season."""
    return summaries.season_quantiles(read_dataset(spark, data_dir, "team_games"))
