"""Evaluation jobs for saved models, the baseline formula and walk-forward backtests."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.concurrency import map_concurrently
from courtcast.functions.numbers import correlation
from courtcast.functions.probability import THRESHOLD
from courtcast.learning.backtest import walk_forward_scores
from courtcast.learning.importance import permutation_importance
from courtcast.learning.learners import Learner, RandomForest
from courtcast.learning.learning_curve import SHARES, learning_curve
from courtcast.learning.store import SavedModel, saved_model
from courtcast.learning.training_data import build_sampled_games
from courtcast.operators import curves, metrics, ranking_backtest
from courtcast.operators.features import join_profiles
from courtcast.operators.games import GAME_COLUMNS, labelled_games
from courtcast.operators.joins import union_all
from courtcast.operators.profiles import team_profiles
from courtcast.operators.scoring import formula_scorer
from courtcast.schemas import LABEL, MARGIN, PROB
from courtcast.sources.inputs import (
    Source,
    read_box_scores,
    read_profiles,
    read_rosters,
)
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import write_table

SCORED_GAME_COLUMNS = (*GAME_COLUMNS, LABEL, PROB, MARGIN)
METRIC_COLUMNS = (*metrics.CONFUSION_CELLS, "accuracy", "brier", "log_loss", "roc_auc")
OPERATING_PERCENTAGES = (30, 40, 50, 60, 70)

# Computes one published table from the scored hold-out set.
Diagnostic = Callable[[DataFrame], DataFrame]


def holdout_summary(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row with `test_games`, `METRIC_COLUMNS` and the probability-margin correlation."""
    (margin_corr,) = (
        scored.dropna(subset=[MARGIN]).agg(correlation(PROB, MARGIN)).first()
    )
    return curves.classification_metrics(scored, threshold=threshold).select(
        F.col("cases").alias("test_games"),
        *METRIC_COLUMNS,
        F.lit(margin_corr).cast("double").alias("margin_corr"),
    )


def evaluate(
    spark: SparkSession,
    box_scores: Source,
    model_path: str,
    output: str,
    threshold: float = THRESHOLD,
) -> dict[str, DataFrame]:
    """Evaluate the model at `model_path` on its hold-out set; see `publish_diagnostics`."""
    model = saved_model(spark, model_path)
    return publish_diagnostics(
        model, read_profiles(spark, box_scores), output, threshold
    )


def publish_diagnostics(
    model: SavedModel, profiles_df: DataFrame, output: str, threshold: float = THRESHOLD
) -> dict[str, DataFrame]:
    """Publish `scored_holdout` and every diagnostic table under `output`, and return them.

    Uses the hold-out games saved with the model, with features rebuilt from `profiles_df`. They
    remain disjoint from the training set even if box scores have been added since training.
    """
    diagnostics = {
        "summary": partial(holdout_summary, threshold=threshold),
        "confusion_matrix": partial(metrics.confusion_matrix, threshold=threshold),
        "classification_report": partial(
            metrics.classification_report, threshold=threshold
        ),
        "calibration_bins": metrics.calibration_bins,
        "probability_histogram": metrics.probability_histogram,
        "roc_curve": curves.roc_curve,
        "precision_recall_curve": curves.precision_recall_curve,
    }
    return _publish(model, profiles_df, output, diagnostics)


def operating_points(
    spark: SparkSession,
    box_scores: Source,
    model_path: str,
    output: str,
    percentages: Sequence[int] = OPERATING_PERCENTAGES,
) -> DataFrame:
    """Evaluate a saved model on its hold-out set at several thresholds, given in percent.

    Publishes the result as `<output>/operating_points`, alongside `confusion_matrices` and
    `classification_reports` tables with rows for each threshold.
    """
    model, percentages = saved_model(spark, model_path), sorted(set(percentages))
    if not percentages or not 0 <= percentages[0] <= percentages[-1] <= 100:
        raise ValueError("Give one or more thresholds between 0 and 100 percent")

    def sweep_thresholds(metric_fn: Callable[..., DataFrame]) -> Diagnostic:
        return lambda scored: union_all(
            metric_fn(scored, threshold=pct / 100).select(
                F.lit(pct).alias("threshold_pct"), "*"
            )
            for pct in percentages
        )

    diagnostics = {
        "operating_points": partial(metrics.operating_points, percentages=percentages),
        "confusion_matrices": sweep_thresholds(metrics.confusion_matrix),
        "classification_reports": sweep_thresholds(metrics.classification_report),
    }
    profiles_df = read_profiles(spark, box_scores)
    return _publish(model, profiles_df, output, diagnostics)["operating_points"]


def _publish(
    model: SavedModel,
    profiles_df: DataFrame,
    output: str,
    diagnostics: dict[str, Diagnostic],
) -> dict[str, DataFrame]:
    holdout_df = model.load().score(join_profiles(model.table("holdout"), profiles_df))
    scored = write_table(
        holdout_df.select(*SCORED_GAME_COLUMNS), f"{output}/scored_holdout"
    )

    def write_diagnostic(name: str) -> tuple[str, DataFrame]:
        return name, write_table(diagnostics[name](scored), f"{output}/{name}")

    return {
        "scored_holdout": scored,
        **dict(map_concurrently(model.spark, write_diagnostic, diagnostics)),
    }


def explain(
    spark: SparkSession, box_scores: Source, model_path: str, output: str
) -> DataFrame:
    """Publish a saved model's permutation feature importance as `<output>/feature_importance`."""
    model = saved_model(spark, model_path)
    holdout_df = join_profiles(model.table("holdout"), read_profiles(spark, box_scores))
    importance_df = permutation_importance(model.load(), holdout_df)
    return write_table(importance_df, f"{output}/feature_importance")


def evaluate_formula(spark: SparkSession, box_scores: Source, output: str) -> DataFrame:
    """Return the baseline formula's metrics on all games, and publish `<output>/scored_games`."""
    box_scores_df = read_box_scores(spark, box_scores)
    games_df = join_profiles(
        labelled_games(box_scores_df), materialize(team_profiles(box_scores_df))
    )
    scored = write_table(
        formula_scorer(games_df).select(*SCORED_GAME_COLUMNS), f"{output}/scored_games"
    )
    return curves.classification_metrics(scored).select(
        F.col("cases").alias("games"), *METRIC_COLUMNS
    )


def measure_learning(
    spark: SparkSession, box_scores: Source, output: str, shares: Sequence[int] = SHARES
) -> DataFrame:
    """Fit the stacked model at increasing training sizes, and publish `<output>/learning_curve`."""
    box_scores_df = read_box_scores(spark, box_scores)
    sampled_df = build_sampled_games(
        labelled_games(box_scores_df, counted=True), read_profiles(spark, box_scores_df)
    )
    return write_table(learning_curve(sampled_df, shares), f"{output}/learning_curve")


def backtest_rankings(
    spark: SparkSession, box_scores: Source, rosters: Source, output: str
) -> DataFrame:
    """Backtest each season's baseline rankings on the next; publish `<output>/ranking_backtest`."""
    box_scores_df = read_box_scores(spark, box_scores)
    rosters_df = read_rosters(spark, rosters)
    backtest_df = ranking_backtest.backtest_rankings(box_scores_df, rosters_df)
    return write_table(backtest_df, f"{output}/ranking_backtest")


def backtest(
    spark: SparkSession,
    box_scores: Source,
    output: str,
    learner: Learner = RandomForest(),
) -> DataFrame:
    """Predict each season from earlier ones (walk-forward), and return the scored games.

    Publishes the games as `<output>/scored_games` and their metrics as `<output>/season_metrics`.
    """
    games_df = walk_forward_scores(read_box_scores(spark, box_scores), learner)
    scored = write_table(games_df, f"{output}/scored_games")
    season_metrics_df = curves.classification_metrics(
        scored, ["season"]
    ).withColumnRenamed("cases", "games")
    write_table(
        season_metrics_df.select("season", "games", *METRIC_COLUMNS),
        f"{output}/season_metrics",
    )
    return scored
