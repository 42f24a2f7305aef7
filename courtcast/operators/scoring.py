"""Home-win probabilities for future matchups, from any scorer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import finite_or_null
from courtcast.functions.probability import THRESHOLD, logistic
from courtcast.operators.features import join_profiles
from courtcast.schemas import CONTEXT_COLUMNS, PROB, SIDES

# A scorer takes games with both sides' profiles, rest and travel, and adds `home_win_prob`.
Scorer = Callable[[DataFrame], DataFrame]

PREDICTED_PROB = "predicted_home_win_prob"
PREDICTED_WINNER = "predicted_winner"

# Baseline formula, in log odds: a home-court intercept and weights on home-minus-away differences.
HOME_LOG_ODDS = 0.5
FORMULA_WEIGHTS = {
    "team_win_pct": 5.0,
    "team_sos": 2.0,
    "rest_days": 0.01,
    "travel_dist": -0.00005,
}


def baseline_probability(**diffs: Column) -> Column:
    """Compute baseline home-win probability from home-minus-away differences; nulls count as 0."""
    terms = (
        FORMULA_WEIGHTS[name] * F.coalesce(diff, F.lit(0.0))
        for name, diff in diffs.items()
    )
    return logistic(sum(terms, F.lit(HOME_LOG_ODDS)))


def formula_scorer(games: DataFrame) -> DataFrame:
    """Score games with the untrained baseline, which a trained model should at least match."""
    diffs = {
        name: finite_or_null(f"home_{name}") - finite_or_null(f"away_{name}")
        for name in FORMULA_WEIGHTS
    }
    return games.withColumn(PROB, baseline_probability(**diffs))


def prepare_matchups(matchups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Convert matchups to the scorer input schema, keeping each input row in a `matchup` struct."""
    rename_exprs = (
        f"{name}_{side} AS {side}_{name}"
        for side in SIDES
        for name in ("team", *CONTEXT_COLUMNS)
    )
    return join_profiles(
        matchups.selectExpr("struct(*) AS matchup", *rename_exprs), profiles
    )


def has_both_profiles() -> Column:
    """Return a predicate that is true when the profile join matched both teams."""
    return (
        F.col("home_team_win_pct").isNotNull() & F.col("away_team_win_pct").isNotNull()
    )


def predict_matchups(
    matchups: DataFrame,
    profiles: DataFrame,
    scorer: Scorer,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the home-win probability and predicted winner to every matchup.

    Both are null if either team has no profile. Existing prediction columns are overwritten.
    """
    prob = F.col(PREDICTED_PROB)
    home = F.col("team_home")
    away = F.col("team_away")
    winner = F.when(prob >= threshold, home).when(prob < threshold, away)
    return (
        scorer(
            prepare_matchups(matchups.drop(PREDICTED_PROB, PREDICTED_WINNER), profiles)
        )
        .select(
            "matchup.*", F.when(has_both_profiles(), F.col(PROB)).alias(PREDICTED_PROB)
        )
        .withColumn(PREDICTED_WINNER, winner)
    )


def unscored_matchups(predictions: DataFrame) -> DataFrame:
    """Return the matchups that `predict_matchups` could not score, with the `reason`."""
    has_null_team = F.col("team_home").isNull() | F.col("team_away").isNull()
    return (
        predictions.filter(F.col(PREDICTED_PROB).isNull())
        .drop(PREDICTED_PROB, PREDICTED_WINNER)
        .withColumn(
            "reason", F.when(has_null_team, "missing_team").otherwise("unknown_team")
        )
    )
