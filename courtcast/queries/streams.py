"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.scoring import PREDICTED_PROB, PREDICTED_WINNER, formula_scorer
from courtcast.queries import sql_parts as sql
from courtcast.queries.common import materialize_profiles
from courtcast.queries.predictions import PREDICT_GAMES_BY_FORMULA_SQL
from courtcast.sources.datasets import read_dataset, stream_dataset
from courtcast.sources.scratch import new_scratch_path
from courtcast.sources.tables import VersionedTable
from courtcast.streaming.box_scores import apply_update_feed, keep_profiles, pair_games
from courtcast.streaming.forecasts import monitor_forecasters, settle_forecasts
from courtcast.streaming.matchups import start_prediction_stream


def stream_team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update team profiles from a stream of box scores."""
    output_path = new_scratch_path(spark, "profile-stream")
    keep_profiles(
        stream_dataset(spark, data_dir, "team_games"), output_path
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/profiles").read()


STREAM_TEAM_PROFILES_SQL = f"""
WITH {sql.PROFILES_CTE}
SELECT * FROM (SELECT team, count(*) AS games FROM team_games GROUP BY team)
JOIN profiles USING (team)
"""


def stream_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair streaming box scores into labelled games, emitting each game once."""
    output_path = new_scratch_path(spark, "game-stream")
    pair_games(
        stream_dataset(spark, data_dir, "team_games"), output_path
    ).awaitTermination()
    return VersionedTable(spark, f"{output_path}/games").read()


STREAM_GAME_PAIRS_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT DISTINCT game_id, home_team, away_team, home_score, away_score, home_team_won FROM games
"""


def stream_matchup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions for a stream of matchups between known teams."""
    matchups = stream_dataset(spark, data_dir, "matchups")
    profiles = materialize_profiles(spark, data_dir)
    output_path = new_scratch_path(spark, "submissions")
    start_prediction_stream(
        matchups, profiles, formula_scorer, output_path
    ).awaitTermination()
    predictions = VersionedTable(spark, f"{output_path}/predictions").read()
    return predictions.select(
        "matchup_pos",
        "game_id",
        "team_home",
        "team_away",
        PREDICTED_PROB,
        PREDICTED_WINNER,
    )


STREAM_MATCHUP_PREDICTIONS_SQL = f"""
SELECT matchup_pos, game_id, team_home, team_away, predicted_home_win_prob, predicted_winner
FROM ({PREDICT_GAMES_BY_FORMULA_SQL}) WHERE predicted_winner IS NOT NULL
"""


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's weekly accuracy and calibration from a stream of forecasts."""
    forecasts = stream_dataset(spark, data_dir, "outside_forecasts")
    output_path = new_scratch_path(spark, "forecast-monitor")
    monitor_forecasters(forecasts, output_path).awaitTermination()
    return VersionedTable(spark, f"{output_path}/weeks").read().drop("log_loss")


STREAM_FORECAST_MONITOR_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}
SELECT forecaster, date_trunc('week', issued_at)::DATE AS week_start, count(*) AS cases,
    avg(p) AS mean_prob, avg(y) AS home_win_rate, avg((pick = y)::INT) AS accuracy,
    avg(pow(p - y, 2)) AS brier
FROM (SELECT DISTINCT * FROM cases) GROUP BY ALL
"""


def stream_box_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of updates into the stored box scores and return the result."""
    updates = stream_dataset(spark, data_dir, "box_score_updates")
    box_scores = read_dataset(spark, data_dir, "team_games")
    output_path = new_scratch_path(spark, "update-stream")
    apply_update_feed(updates, box_scores, output_path).awaitTermination()
    return VersionedTable(spark, f"{output_path}/box_scores").read()


STREAM_BOX_SCORE_UPDATES_SQL = f"WITH {sql.MERGED_BOX_SCORES_CTE} SELECT * FROM merged"


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle pending forecasts using a stream-stream join with box scores."""
    forecasts = stream_dataset(spark, data_dir, "outside_forecasts")
    box_scores = stream_dataset(spark, data_dir, "team_games")
    output_path = new_scratch_path(spark, "settlement")
    settle_forecasts(forecasts, box_scores, output_path).awaitTermination()
    return spark.read.parquet(f"{output_path}/settled")


STREAM_SETTLE_FORECASTS_SQL = """
SELECT DISTINCT forecast_id, team_score AS home_score, opponent_team_score AS away_score,
    forecaster, game_id,
    CASE WHEN home_win_prob BETWEEN 0 AND 1
        THEN pow(home_win_prob - (team_score > opponent_team_score)::INT, 2) END AS squared_error
FROM outside_forecasts forecast JOIN team_games USING (game_id)
WHERE (forecast.home_score IS NULL OR forecast.away_score IS NULL)
    AND home_away = 'home' AND team_score IS NOT NULL AND opponent_team_score IS NOT NULL
"""
