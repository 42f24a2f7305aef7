"""Round robins, regional rankings and knockout odds."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import brackets, ranking, titles
from courtcast.operators.scoring import formula_scorer
from courtcast.plans import evaluate
from courtcast.plans.rank import RANKING_COLUMNS, RANKING_ORDER, rank, rank_by_formula
from courtcast.queries import sql_parts as sql
from courtcast.queries.common import read_published_csv, train_untuned_model
from courtcast.queries.profiles import team_profiles
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import materialize, new_scratch_path

_LISTED = """
listed AS (
    SELECT roster_id, team, region, roster_pos FROM team_regions WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY roster_id, team ORDER BY roster_pos) = 1
)"""


def _build_ranking_sql(
    meet: str = "<", order: str = "win_percentage DESC, roster_pos"
) -> str:
    return f"""{sql.PROFILES_CTE}, {_LISTED},
entrants AS (SELECT * FROM listed JOIN profiles USING (team) WHERE region IS NOT NULL),
fixtures AS (
    SELECT roster_id, h.team AS home_team, a.team AS away_team, {sql.baseline_probability_sql("h.", "a.")} AS p
    FROM entrants h JOIN entrants a USING (roster_id) WHERE h.roster_pos {meet} a.roster_pos
), earnings AS (
    SELECT roster_id, home_team AS team, p FROM fixtures
    UNION ALL SELECT roster_id, away_team, 1 - p FROM fixtures
), standings AS (
    SELECT roster_id, team, region, roster_pos, count(p) AS games,
        coalesce(sum(p), 0) AS expected_wins, coalesce(avg(p), 0) AS win_percentage
    FROM entrants LEFT JOIN earnings USING (roster_id, team) GROUP BY ALL
), ranked AS (
    SELECT * EXCLUDE (roster_pos),
        row_number() OVER (PARTITION BY roster_id, region ORDER BY {order}) AS region_rank
    FROM standings
)"""


def _load_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    rosters = read_dataset(spark, data_dir, "team_regions")
    return ranking.get_eligible_teams(rosters, team_profiles(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each roster's teams, keeping the region and position of the first occurrence."""
    return ranking.deduplicate_roster_teams(
        read_dataset(spark, data_dir, "team_regions")
    )


DISTINCT_TEAMS_SQL = f"WITH {_LISTED} SELECT * FROM listed"


def round_robin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fixture per pair of teams in each roster, with the earlier-listed team at home."""
    fixtures = ranking.round_robin(distinct_teams(spark, data_dir))
    return fixtures.select(
        "roster_id", "home_team", "away_team", "home_region", "away_region"
    )


ROUND_ROBIN_PAIRS_SQL = f"""
WITH {_LISTED}
SELECT roster_id, h.team AS home_team, a.team AS away_team, h.region AS home_region,
    a.region AS away_region
FROM listed h JOIN listed a USING (roster_id) WHERE h.roster_pos < a.roster_pos
"""


def expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count and baseline expected wins for each eligible team with an opponent."""
    return ranking.expected_wins(_load_entrants(spark, data_dir), formula_scorer)


EXPECTED_WINS_SQL = f"WITH {_build_ranking_sql()} SELECT roster_id, team, games, expected_wins FROM standings WHERE games > 0"


def expected_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible team's expected win percentage using the baseline formula."""
    eligible_teams = _load_entrants(spark, data_dir)
    return ranking.compute_standings(
        eligible_teams, ranking.expected_wins(eligible_teams, formula_scorer)
    )


EXPECTED_WIN_PCT_SQL = f"WITH {_build_ranking_sql()} SELECT * FROM standings"


def region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible teams within each region using the baseline formula."""
    return ranking.rank_regions(expected_win_pct(spark, data_dir)).select(
        *RANKING_COLUMNS
    )


REGION_RANK_SQL = (
    f"WITH {_build_ranking_sql()} SELECT * EXCLUDE (games, expected_wins) FROM ranked"
)


def rankings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the baseline rankings for publication by roster, region and rank."""
    return region_rank(spark, data_dir).orderBy(*RANKING_ORDER)


RANKINGS_SORTED_SQL = f"{REGION_RANK_SQL} ORDER BY roster_id, region, region_rank"


def rank_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then run the ranking job with it."""
    box_scores, rosters = (
        read_dataset(spark, data_dir, name) for name in ("team_games", "team_regions")
    )
    model_path = train_untuned_model(spark, data_dir)
    output_path = new_scratch_path(spark, "ranking")
    return rank(spark, box_scores, rosters, model_path, output_path).select(
        *RANKING_COLUMNS
    )


def rank_teams_by_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job with the baseline formula."""
    box_scores, rosters = (
        read_dataset(spark, data_dir, name) for name in ("team_games", "team_regions")
    )
    return rank_by_formula(
        spark, box_scores, rosters, new_scratch_path(spark, "ranking")
    )


RANK_TEAMS_BY_FORMULA_SQL = f"WITH {_build_ranking_sql()} SELECT * FROM ranked"


def backtest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season's regional rankings against the next season's results and win rates."""
    box_scores, rosters = (
        read_dataset(spark, data_dir, name) for name in ("team_games", "team_regions")
    )
    return evaluate.backtest_rankings(
        spark, box_scores, rosters, new_scratch_path(spark, "backtest")
    )


BACKTEST_RANKINGS_SQL = f"""
WITH {sql.DATED_BOX_SCORES_CTE}, {_LISTED},
rates AS (
    SELECT season, team, avg({sql.WIN_FLAG_EXPR}) AS team_win_pct FROM dated WHERE team NOTNULL GROUP BY ALL
), played AS (
    SELECT season, own.team, other.team AS opponent, own.team_score > other.team_score AS won
    FROM dated own JOIN dated other USING (season, game_id)
    WHERE (own.home_away, other.home_away) IN (('home', 'away'), ('away', 'home'))
), schedules AS (
    SELECT played.season, played.team, avg(team_win_pct) AS team_sos
    FROM played JOIN rates ON rates.season = played.season AND rates.team = opponent GROUP BY ALL
), entrants AS (
    SELECT * REPLACE (season + 1 AS season)
    FROM listed JOIN rates USING (team) LEFT JOIN schedules USING (season, team)
    WHERE region IS NOT NULL AND season + 1 IN (SELECT season FROM rates)
), standings AS (
    SELECT season, roster_id, own.region, own.team, own.roster_pos, coalesce(avg(CASE
        WHEN own.roster_pos < other.roster_pos THEN {sql.baseline_probability_sql("own.", "other.")}
        WHEN own.roster_pos > other.roster_pos THEN 1 - {sql.baseline_probability_sql("other.", "own.")}
        END), 0) AS win_percentage
    FROM entrants own JOIN entrants other USING (season, roster_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, roster_id, region
        ORDER BY round(win_percentage, 9) DESC, roster_pos) AS place
    FROM standings LEFT JOIN rates USING (season, team)
), results AS (
    SELECT winner.season, winner.roster_id, winner.region, count(*) AS decided_games,
        count(*) FILTER (winner.place < loser.place) AS favourite_wins
    FROM ranked winner JOIN ranked loser USING (season, roster_id, region)
    JOIN played ON played.season = winner.season AND played.team = winner.team
        AND opponent = loser.team
    WHERE won AND winner.team <> loser.team GROUP BY ALL
), pairs AS (
    SELECT season, roster_id, region, count(DISTINCT a.team) AS entrants,
        count(*) FILTER (a.place < b.place AND a.team_win_pct > b.team_win_pct) AS concordant,
        count(*) FILTER (a.place < b.place AND a.team_win_pct < b.team_win_pct) AS discordant,
        count(*) FILTER (a.place < b.place AND a.team_win_pct = b.team_win_pct) AS tied
    FROM ranked a JOIN ranked b USING (season, roster_id, region) GROUP BY ALL
)
SELECT season, roster_id, region, entrants, coalesce(decided_games, 0) AS decided_games,
    coalesce(favourite_wins, 0) AS favourite_wins, concordant, discordant, tied,
    (concordant - discordant) / nullif(concordant + discordant + tied, 0) AS rank_agreement
FROM pairs LEFT JOIN results USING (season, roster_id, region)
"""


def write_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the baseline rankings as CSV and read them back."""
    box_scores, rosters = (
        read_dataset(spark, data_dir, name) for name in ("team_games", "team_regions")
    )
    output_path = new_scratch_path(spark, "ranking")
    rankings = rank_by_formula(spark, box_scores, rosters, output_path)
    return read_published_csv(spark, f"{output_path}/rankings", dict(rankings.dtypes))


WRITE_RANKINGS_SQL = f"""
SELECT * REPLACE (nullif(team, '') AS team, nullif(region, '') AS region) FROM ({REGION_RANK_SQL})
"""


def rank_teams_both_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline rankings from a home-and-away round robin, independent of roster order."""
    rankings = ranking.rank_eligible_teams(
        _load_entrants(spark, data_dir), formula_scorer, both_venues=True
    )
    return rankings.select(*RANKING_COLUMNS)


RANK_TEAMS_BOTH_VENUES_SQL = f"""
WITH {_build_ranking_sql(meet="<>", order="round(win_percentage, 9) DESC, team")}
SELECT * EXCLUDE (games, expected_wins) FROM ranked
"""


def region_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each roster's baseline rankings as numbered leaderboard lines, grouped by region."""
    rankings = materialize(
        ranking.rank_eligible_teams(_load_entrants(spark, data_dir), formula_scorer)
    )
    return ranking.build_leaderboard(
        read_dataset(spark, data_dir, "team_regions"), rankings
    )


REGION_LEADERBOARD_SQL = f"""
WITH {_build_ranking_sql()}, sections AS (
    SELECT DISTINCT roster_id, unnest(['West', 'East', 'North', 'South']) AS region,
        unnest([1, 2, 3, 4]) AS place
    FROM team_regions
)
SELECT roster_id, row_number() OVER (PARTITION BY roster_id ORDER BY place, region_rank) AS line_no,
    upper(region) AS heading, region_rank, team, printf('%.3f', win_percentage) AS win_pct_text
FROM sections LEFT JOIN ranked USING (roster_id, region)
"""


def bracket_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seeded team's probability of advancing past each round of its regional bracket."""
    eligible_teams = _load_entrants(spark, data_dir)
    return brackets.bracket_odds(
        ranking.rank_eligible_teams(eligible_teams, formula_scorer), eligible_teams
    )


def region_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible team's title and top-four probabilities in its regional round robin."""
    return titles.region_title_odds(_load_entrants(spark, data_dir), formula_scorer)
