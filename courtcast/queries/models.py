"""Queries for model training, tuning, persistence and evaluation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from courtcast.learning import stacking
from courtcast.learning.fitting import fit_and_score
from courtcast.learning.growth import growth_curves
from courtcast.learning.importance import permutation_importance
from courtcast.learning.margins import predict_margins
from courtcast.learning.search import BOOSTED_SPACE, FOREST_SPACE
from courtcast.learning.store import saved_model
from courtcast.learning.training_data import (
    build_sampled_games,
    build_training_set,
    build_training_views,
)
from courtcast.operators.features import training_features
from courtcast.operators.games import GAME_COLUMNS, labelled_games
from courtcast.operators.sampling import STACK_FOLD, TEST_FRACTION
from courtcast.plans import evaluate, republish, season, train
from courtcast.queries import sql_parts as sql
from courtcast.queries.common import materialize_profiles, train_untuned_model
from courtcast.schemas import LABEL, MARGIN, PROB
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import new_scratch_path

_SCORED = (*GAME_COLUMNS, LABEL, "split", PROB)


def _load_split_games(
    spark: SparkSession, data_dir: str, test_share: Fraction = TEST_FRACTION
) -> DataFrame:
    games = labelled_games(read_dataset(spark, data_dir, "team_games"), counted=True)
    return build_sampled_games(games, materialize_profiles(spark, data_dir), test_share)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training split and score all games."""
    learner = stacking.DEFAULT_LEARNERS[stacking.BOOSTED_PROB]
    return fit_and_score(_load_split_games(spark, data_dir), learner).select(*_SCORED)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score all games."""
    learner = stacking.DEFAULT_LEARNERS[stacking.FOREST_PROB]
    return fit_and_score(_load_split_games(spark, data_dir), learner).select(*_SCORED)


def ensemble_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tree size and ensemble metrics as each tree is added, for both base learners."""
    return growth_curves(_load_split_games(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size and metrics of the stacked and base models using 5%, 25% and 100% of games."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return evaluate.measure_learning(
        spark, box_scores, new_scratch_path(spark, "learning")
    )


def search_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten cross-validated hyperparameter search trials for boosted trees."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return train.tune(
        spark, box_scores, BOOSTED_SPACE, new_scratch_path(spark, "boosted-search")
    )


def search_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five cross-validated hyperparameter search trials for the random forest."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return train.tune(
        spark, box_scores, FOREST_SPACE, new_scratch_path(spark, "forest-search")
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base learners' out-of-fold predictions for each game."""
    games = build_training_set(
        _load_split_games(spark, data_dir, test_share=Fraction(0))
    )
    scores = stacking.out_of_fold_scores(games)
    return scores.selectExpr(
        *GAME_COLUMNS, LABEL, f"{STACK_FOLD} AS fold", *stacking.DEFAULT_LEARNERS
    )


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's probabilities from the stacked ensemble and both base models."""
    split_games = _load_split_games(spark, data_dir)
    train_games, ordered_games = build_training_views(split_games)
    model = stacking.fit_stack(train_games, ordered=ordered_games)
    return model.score(split_games).select(*_SCORED, *model.base_models)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, train and save the stacked model, and return its holdout metrics."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return train.train(spark, box_scores, new_scratch_path(spark, "model")).metrics


def train_model_untuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the stacked model without hyperparameter tuning, then score all games."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    result = train.train(
        spark, box_scores, new_scratch_path(spark, "model"), search=False
    )
    return result.model.score(result.games).select(*_SCORED)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all games with the same model before and after a save/load round trip."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    model_path = new_scratch_path(spark, "model")
    result = train.train(spark, box_scores, model_path, search=False)
    loaded_model = train.load_or_train(spark, box_scores, model_path)
    scored = loaded_model.score(
        result.model.score(result.games).withColumnRenamed(PROB, "prob_trained")
    )
    return scored.selectExpr(
        *GAME_COLUMNS, LABEL, "prob_trained", f"{PROB} AS prob_loaded"
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on a feature table with a model loaded from storage."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    features_df = training_features(box_scores, materialize_profiles(spark, data_dir))
    model = saved_model(spark, train_untuned_model(spark, data_dir)).load()
    return model.score(features_df).select(*GAME_COLUMNS, LABEL, PROB)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, run the evaluation job, and return its summary."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    output_path = new_scratch_path(spark, "evaluation")
    return evaluate.evaluate(
        spark, box_scores, train_untuned_model(spark, data_dir), output_path
    )["summary"]


def model_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then compute its confusion counts at five decision thresholds."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    output_path = new_scratch_path(spark, "thresholds")
    return evaluate.operating_points(
        spark, box_scores, train_untuned_model(spark, data_dir), output_path
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and compute permutation feature importance on the holdout set."""
    split_games = _load_split_games(spark, data_dir)
    train_games, ordered_games = build_training_views(split_games)
    model = stacking.fit_stack(train_games, ordered=ordered_games)
    return permutation_importance(model, split_games.filter("split = 'test'"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by predicting each season's games from earlier seasons only."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return evaluate.backtest(spark, box_scores, new_scratch_path(spark, "backtest"))


def point_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted home point margin for each game."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    scored = predict_margins(box_scores, materialize_profiles(spark, data_dir))
    return scored.select(*GAME_COLUMNS, MARGIN, "split", "predicted_diff")


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, from profiles to rankings, and return summary metrics per stage."""
    tables = (
        read_dataset(spark, data_dir, n)
        for n in ("team_games", "matchups", "team_regions")
    )
    return season.refresh_season(spark, *tables, new_scratch_path(spark, "season"))


def republish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved model's predictions and rankings before and after box score corrections."""
    table_names = ("team_games", "box_score_updates", "matchups", "team_regions")
    tables = (read_dataset(spark, data_dir, name) for name in table_names)
    output_paths = (
        new_scratch_path(spark, output_name)
        for output_name in ("prediction", "ranking")
    )
    return republish.republish(
        spark, *tables, train_untuned_model(spark, data_dir), *output_paths
    )


def evaluate_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline formula on all historical games."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return evaluate.evaluate_formula(
        spark, box_scores, new_scratch_path(spark, "evaluation")
    )


EVALUATE_FORMULA_SQL = f"""
WITH {sql.PROFILED_GAMES_CTE}, scored AS (
    SELECT home_team_won AS y, {sql.baseline_probability_sql("home_", "away_", context=True)} AS p FROM profiled
), ranked AS (
    SELECT *, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS place
    FROM scored
)
SELECT count(*) AS games,
    count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp,
    avg((y = (p >= 0.5)::INT)::INT) AS accuracy, avg(pow(p - y, 2)) AS brier,
    avg({sql.LOG_LOSS_EXPR}) AS log_loss,
    (sum(place * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM ranked
"""
