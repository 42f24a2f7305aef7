"""Data quality audits and updates for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import audits, names
from courtcast.plans.ingest import audit_box_scores
from courtcast.plans.maintain import merge_updates, refresh_profiles
from courtcast.queries import sql_parts as sql
from courtcast.schemas import STATS
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import new_scratch_path


def unknown_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all references to teams that have no box scores and therefore cannot be scored."""
    tables = ("team_games", "matchups", "team_regions")
    return audits.find_unknown_teams(
        *(read_dataset(spark, data_dir, name) for name in tables)
    )


UNKNOWN_TEAMS_SQL = """
SELECT * FROM (
    SELECT 'matchup_home' AS found_in, matchup_pos AS row_pos, team_home AS team FROM matchups
    UNION ALL SELECT 'matchup_away', matchup_pos, team_away FROM matchups
    UNION ALL SELECT 'roster', roster_pos, team FROM team_regions
) ANTI JOIN team_games USING (team)
"""


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely misspelt team names, each with its best match."""
    tables = ("team_games", "matchups", "team_regions")
    return names.resolve_team_names(
        *(read_dataset(spark, data_dir, name) for name in tables)
    )


def game_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that the home/away join would drop, duplicate or mislabel."""
    return audits.find_pairing_errors(read_dataset(spark, data_dir, "team_games"))


GAME_PAIRING_AUDIT_SQL = """
SELECT game_id, count(*) FILTER (home_away = 'home') AS home_rows,
    count(*) FILTER (home_away = 'away') AS away_rows,
    count(*) - home_rows - away_rows AS other_rows,
    CASE WHEN home_rows = 0 OR away_rows = 0 THEN 'unpaired'
        WHEN count(*) > 2 THEN 'extra_rows'
        WHEN count(DISTINCT team) < 2 THEN 'bad_teams'
        WHEN count(team_score) + count(opponent_team_score) < 4
            OR list(team_score ORDER BY home_away)
                <> list(opponent_team_score ORDER BY home_away DESC)
            THEN 'bad_scores'
    END AS fault
FROM team_games WHERE game_id IS NOT NULL GROUP BY game_id HAVING fault IS NOT NULL
"""


def box_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid box scores with the validation rules they fail."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    quarantined = audit_box_scores(spark, box_scores, new_scratch_path(spark, "audit"))
    return quarantined.select("game_id", "team", "faults")


BOX_SCORE_AUDIT_SQL = f"""
SELECT game_id, team, [fault FOR fault IN [
    CASE WHEN game_id IS NULL OR team IS NULL THEN 'missing_key' END,
    CASE WHEN coalesce(home_away, '') NOT IN ('home', 'away') THEN 'bad_side' END,
    CASE WHEN {sql.parse_date_or_null("game_date")} IS NULL THEN 'bad_date' END,
    CASE WHEN {" OR ".join(f"{stat} < 0" for stat in STATS)} THEN 'negative_count' END,
    CASE WHEN fgm_2 > fga_2 OR fgm_3 > fga_3 OR ftm > fta THEN 'made_over_attempts' END,
    CASE WHEN team_score <> 2::HUGEINT * fgm_2 + 3::HUGEINT * fgm_3 + ftm THEN 'wrong_total' END
] IF fault IS NOT NULL] AS faults
FROM team_games WHERE len(faults) > 0
"""


def rest_days_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's reported `rest_days` with the value derived from its game dates."""
    return audits.audit_rest_days(read_dataset(spark, data_dir, "team_games"))


REST_DAYS_AUDIT_SQL = f"""
WITH {sql.DATED_BOX_SCORES_CTE}, rests AS (
    SELECT team, game_date,
        (game_date - lag(game_date) OVER (PARTITION BY team, season ORDER BY game_date))::INT
            AS derived_rest
    FROM (SELECT DISTINCT team, season, game_date FROM dated)
)
SELECT team, game_date, derived_rest, count(*) AS rows_seen,
    count(*) FILTER (isfinite(rest_days) AND rest_days <> derived_rest) AS rows_wrong
FROM dated JOIN rests USING (team, game_date) GROUP BY ALL
"""


def merge_box_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored box scores after merging all updates, deletes and late-arriving rows."""
    box_scores, updates = (
        read_dataset(spark, data_dir, name)
        for name in ("team_games", "box_score_updates")
    )
    return merge_updates(spark, box_scores, updates, new_scratch_path(spark, "merge"))


MERGE_BOX_SCORE_UPDATES_SQL = (
    f"WITH {sql.MERGED_BOX_SCORES_CTE} SELECT * EXCLUDE (last_update_id) FROM merged"
)


def refresh_team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles after box score updates, with the previous win rate and strength of schedule."""
    box_scores, updates = (
        read_dataset(spark, data_dir, name)
        for name in ("team_games", "box_score_updates")
    )
    return refresh_profiles(
        spark, box_scores, updates, new_scratch_path(spark, "profiles")
    )


REFRESH_TEAM_PROFILES_SQL = f"""
WITH {sql.MERGED_BOX_SCORES_CTE}, {sql.PROFILES_CTE}, {sql.build_profiles_cte("merged", "refreshed")}
SELECT refreshed.*, profiles.team_win_pct AS old_win_pct, profiles.team_sos AS old_sos
FROM refreshed LEFT JOIN profiles USING (team)
"""
