"""Queries for game labels, feature engineering, and train/test splits."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from courtcast.learning.training_data import VECTOR, with_feature_vector
from courtcast.operators import correlations, drift, features, games, joins, leakage
from courtcast.operators.features import FeatureSet
from courtcast.operators.games import GAME_COLUMNS
from courtcast.operators.sampling import FOLDS, assign_splits
from courtcast.operators.scoring import (
    has_both_profiles,
    formula_scorer,
    prepare_matchups,
)
from courtcast.queries import sql_parts as sql
from courtcast.queries.common import materialize_profiles
from courtcast.queries.profiles import PREGAME_PROFILES_SQL
from courtcast.schemas import (
    BOX_SCORE_SCHEMA,
    LABEL,
    MARGIN,
    SIDES,
    STATS,
    STRENGTH_COLUMNS,
)
from courtcast.sources.datasets import read_dataset

_NAMED = FeatureSet("named")
_POSITIONAL = FeatureSet("positional")
_GAME_AND_LABEL = "game_id, home_team, away_team, home_team_won"
_BASE = ", ".join(_NAMED.base)
_IDENTIFYING = ("game_id", "game_date", "team", "home_away")
_MEASURED = [name for name in BOX_SCORE_SCHEMA if name not in _IDENTIFYING]


def _comparisons(left_cols: list[str], right_cols: list[str]) -> str:
    return ", ".join(
        f"{a} - {b} AS diff_{name}, ({a} + 1e-6) / nullif({b} + 1e-6, 0) AS ratio_{name}"
        for name, a, b in zip(
            (*STATS, *STRENGTH_COLUMNS), left_cols, right_cols, strict=True
        )
    )


_NAMED_COMPARISONS = _comparisons(
    _NAMED.base[0:13] + _NAMED.base[26:28], _NAMED.base[13:26] + _NAMED.base[28:30]
)
_POSITIONAL_COMPARISONS = _comparisons(_NAMED.base[0:15], _NAMED.base[15:30])


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union home and away box scores with side-prefixed stats; the other side's columns are null."""
    box_scores = read_dataset(spark, data_dir, "team_games").select(
        *_IDENTIFYING, *_MEASURED
    )
    home, away = (
        joins.prefix_columns(
            games.filter_by_side(box_scores, [side]), side, _IDENTIFYING
        )
        for side in SIDES
    )
    return home.unionByName(away, allowMissingColumns=True)


PREFIX_COLUMNS_SQL = "UNION ALL BY NAME".join(f"""
    SELECT {", ".join(_IDENTIFYING)}, {", ".join(f"{n} AS {side}_{n}" for n in _MEASURED)}
    FROM team_games WHERE home_away = '{side}'
    """ for side in SIDES)


def home_win_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game with whether the home team won."""
    return games.labelled_games(read_dataset(spark, data_dir, "team_games")).select(
        *GAME_COLUMNS, LABEL
    )


HOME_WIN_LABEL_SQL = f"WITH {sql.GAMES_CTE} SELECT {_GAME_AND_LABEL} FROM games"


def point_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's point differential (home score minus away score)."""
    return games.labelled_games(read_dataset(spark, data_dir, "team_games")).select(
        *GAME_COLUMNS, MARGIN
    )


POINT_DIFF_SQL = (
    f"WITH {sql.GAMES_CTE} SELECT game_id, home_team, away_team, point_diff FROM games"
)


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the home and away team profiles to each game."""
    pairs = games.pair_sides(read_dataset(spark, data_dir, "team_games"))
    return features.join_profiles(pairs, materialize_profiles(spark, data_dir))


ATTACH_PROFILES_SQL = f"""
WITH {sql.PROFILED_GAMES_CTE}
SELECT game_id, home_team, away_team, COLUMNS('_avg_|_win_pct$|_sos$') FROM profiled
"""


def training_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's date, label and margin with both teams' full box scores and profiles."""
    wide_games = games.games_with_all_columns(
        read_dataset(spark, data_dir, "team_games")
    )
    return features.join_profiles(wide_games, materialize_profiles(spark, data_dir))


TRAINING_GAMES_SQL = f"""
WITH {sql.PROFILES_CTE}
SELECT game_id,
    h.team AS home_team, h.game_date, {", ".join(f"h.{n} AS home_{n}" for n in _MEASURED)},
    a.team AS away_team, {", ".join(f"a.{n} AS away_{n}" for n in _MEASURED)},
    coalesce(h.team_score > a.team_score, false)::INT AS home_team_won,
    h.team_score - a.team_score AS point_diff, {sql.HOME_AWAY_PROFILE_COLUMNS}
FROM team_games h JOIN team_games a USING (game_id)
LEFT JOIN profiles home ON home.team = h.team
LEFT JOIN profiles away ON away.team = a.team
WHERE h.home_away = 'home' AND a.home_away = 'away'
"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's label and all 64 features."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return features.training_features(box_scores, materialize_profiles(spark, data_dir))


TRAINING_FEATURES_SQL = f"""
WITH {sql.PROFILED_GAMES_CTE} SELECT {_GAME_AND_LABEL}, {_BASE}, {_NAMED_COMPARISONS} FROM profiled
"""


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's label and the 34 base features, excluding differences and ratios."""
    return training_features(spark, data_dir).drop(*_NAMED.derived)


BASE_FEATURES_SQL = (
    f"WITH {sql.PROFILED_GAMES_CTE} SELECT {_GAME_AND_LABEL}, {_BASE} FROM profiled"
)


def diff_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's label and 30 difference and ratio features, pairing columns by name."""
    return training_features(spark, data_dir).drop(*_NAMED.base)


DIFF_RATIO_FEATURES_SQL = f"WITH {sql.PROFILED_GAMES_CTE} SELECT {_GAME_AND_LABEL}, {_NAMED_COMPARISONS} FROM profiled"


def training_features_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's label and 30 difference and ratio features, pairing columns by position."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    profiles = materialize_profiles(spark, data_dir)
    return features.training_features(box_scores, profiles, _POSITIONAL).drop(
        *_POSITIONAL.base
    )


TRAINING_FEATURES_POSITIONAL_SQL = f"WITH {sql.PROFILED_GAMES_CTE} SELECT {_GAME_AND_LABEL}, {_POSITIONAL_COMPARISONS} FROM profiled"


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each game's 64-element feature vector into columns, with missing values imputed."""
    labelled = games.labelled_games(read_dataset(spark, data_dir, "team_games"))
    games_with_profiles = features.join_profiles(
        labelled, materialize_profiles(spark, data_dir)
    )
    feature_exprs = (
        f"{VECTOR}[{index}] AS {name}" for index, name in enumerate(_NAMED.names)
    )
    return with_feature_vector(games_with_profiles, _NAMED).selectExpr(
        *GAME_COLUMNS, LABEL, *feature_exprs
    )


FEATURE_VECTOR_SQL = f"""
SELECT {_GAME_AND_LABEL}, {", ".join(f"coalesce({name}, -1) AS {name}" for name in _NAMED.base)},
    {", ".join(f"coalesce({name}, {i % 2}) AS {name}" for i, name in enumerate(_NAMED.derived))}
FROM ({TRAINING_FEATURES_SQL})
"""


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 64 features for each upcoming matchup."""
    matchups = read_dataset(spark, data_dir, "matchups")
    features_df = _NAMED.add_to(
        prepare_matchups(matchups, materialize_profiles(spark, data_dir))
    )
    return features_df.selectExpr(
        "matchup.matchup_pos", "home_team", "away_team", *_NAMED.names
    )


MATCHUP_FEATURES_SQL = f"""
WITH {sql.PROFILED_MATCHUPS_CTE}
SELECT matchup_pos, team_home AS home_team, team_away AS away_team, {_BASE}, {_NAMED_COMPARISONS}
FROM profiled
"""


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated game's label and 64 features, using only earlier dates in its season."""
    games_with_profiles = leakage.pregame_games(
        read_dataset(spark, data_dir, "team_games")
    )
    return _NAMED.add_to(games_with_profiles).selectExpr(
        *GAME_COLUMNS, LABEL, *_NAMED.names
    )


PREGAME_FEATURES_SQL = f"""
WITH eves AS MATERIALIZED ({PREGAME_PROFILES_SQL}), {sql.GAMES_CTE}, profiled AS (
    SELECT games.*, {sql.HOME_AWAY_PROFILE_COLUMNS} FROM games
    LEFT JOIN eves home ON home.team = home_team AND home.game_date = games.game_date
    LEFT JOIN eves away ON away.team = away_team AND away.game_date = away_date
    WHERE games.game_date IS NOT NULL AND away_date IS NOT NULL
)
SELECT {_GAME_AND_LABEL}, {_BASE}, {_NAMED_COMPARISONS} FROM profiled
"""


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline formula's metrics with full-dataset and point-in-time profiles."""
    return leakage.leakage_report(
        read_dataset(spark, data_dir, "team_games"), formula_scorer
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, summary statistics and label correlation for each feature."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    profiles = materialize_profiles(spark, data_dir)
    return features.feature_summary(
        features.training_features(box_scores, profiles, counted=True)
    )


FEATURE_SUMMARY_SQL = f"WITH features AS MATERIALIZED ({TRAINING_FEATURES_SQL})" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS feature, {index} AS slot, count(x) AS known, count(*) - count(x) AS missing,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
        CASE WHEN min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) = 2
            THEN corr(x, y) END AS label_corr
    FROM (SELECT {name} AS x, home_team_won AS y FROM features)
    """ for index, name in enumerate(_NAMED.names)
)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over games where both values are non-null."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    profiles = materialize_profiles(spark, data_dir)
    features_df = features.training_features(box_scores, profiles, counted=True)
    return correlations.pairwise_correlations(features_df, _NAMED.names)


FEATURE_CORRELATIONS_SQL = f"""
WITH pairs AS (
    SELECT a, b, {_NAMED.names}[a] AS feature_a, {_NAMED.names}[b] AS feature_b
    FROM range(1, 65) first(a), range(1, 65) second(b) WHERE a < b
), known AS (
    SELECT a, b, vector[a] AS x, vector[b] AS y
    FROM (SELECT [{", ".join(_NAMED.names)}] AS vector FROM ({TRAINING_FEATURES_SQL})), pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT feature_a, feature_b, count(x) AS games,
    CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN known USING (a, b) GROUP BY ALL
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between historical games and upcoming matchups."""
    box_scores, matchups = (
        read_dataset(spark, data_dir, name) for name in ("team_games", "matchups")
    )
    profiles = materialize_profiles(spark, data_dir)
    upcoming_features = _NAMED.add_to(
        prepare_matchups(matchups, profiles).filter(has_both_profiles())
    )
    return drift.feature_drift(
        features.training_features(box_scores, profiles, counted=True),
        upcoming_features,
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign games to a deterministic 80/20 train/test split, exactly stratified by label."""
    labelled = games.labelled_games(
        read_dataset(spark, data_dir, "team_games"), counted=True
    )
    return assign_splits(labelled).select(*GAME_COLUMNS, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign games to stratified folds for tuning and stacking, with no holdout set."""
    labelled = games.labelled_games(
        read_dataset(spark, data_dir, "team_games"), counted=True
    )
    return assign_splits(labelled, test_share=Fraction(0)).select(
        *GAME_COLUMNS, LABEL, *FOLDS
    )
