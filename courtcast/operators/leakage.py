"""Games as they could be known beforehand, and how much hindsight flatters a scorer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.curves import classification_metrics
from courtcast.operators.features import join_profiles
from courtcast.operators.games import filter_valid_dates, labelled_games
from courtcast.operators.history import pregame_profiles
from courtcast.operators.joins import union_all
from courtcast.operators.profiles import team_profiles
from courtcast.operators.scoring import Scorer
from courtcast.schemas import LABEL, PROB
from courtcast.sources.scratch import materialize


def pregame_games(box_scores: DataFrame, counted: bool = False) -> DataFrame:
    """The labelled games with valid dates, with each side's profile as of the eve of its row."""
    games = labelled_games(filter_valid_dates(box_scores), ["game_date"], counted)
    # Left unstored, the profiles are shuffled with only the columns that the caller goes on to use.
    return join_profiles(games, pregame_profiles(box_scores), by=["game_date"])


def leakage_report(box_scores: DataFrame, scorer: Scorer) -> DataFrame:
    """A scorer's quality on the same games with 'whole_table' and with 'pregame' `profiles`.

    Only the second row is what the scorer can achieve on games that are still to be played.
    """
    games = labelled_games(filter_valid_dates(box_scores), counted=True)
    views = {
        "whole_table": join_profiles(games, materialize(team_profiles(box_scores))),
        "pregame": pregame_games(box_scores, counted=True),
    }
    cases = union_all(
        scorer(profiled).select(F.lit(name).alias("profiles"), PROB, LABEL, "copies")
        for name, profiled in views.items()
    )
    return classification_metrics(cases, ["profiles"]).selectExpr(
        "profiles", "cases AS games", "accuracy", "brier", "log_loss", "roc_auc"
    )
