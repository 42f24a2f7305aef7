"""Training job that fits a stacked home-win model on box scores and saves it."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.learning import search as tuning
from courtcast.learning.fitting import GrowthLimits, fit_model
from courtcast.learning.learners import Learner
from courtcast.learning.snapshots import SNAPSHOT_SECONDS, SnapshotConfig
from courtcast.learning.stacking import (
    BOOSTED_PROB,
    DEFAULT_LEARNERS,
    FOREST_PROB,
    StackedModel,
    fit_stack,
)
from courtcast.learning.store import (
    describe_trees,
    has_model,
    save_model,
    saved_model,
    tree_tables,
)
from courtcast.learning.training_data import (
    build_sampled_games,
    build_training_set,
    build_training_views,
)
from courtcast.learning.trials import SHARD_ROWS
from courtcast.operators.curves import classification_metrics
from courtcast.operators.features import FeatureSet
from courtcast.operators.games import labelled_games
from courtcast.operators.profiles import team_profiles
from courtcast.schemas import SEED
from courtcast.sources.inputs import Source, read_box_scores
from courtcast.sources.scratch import materialize, limit_whole_stage_codegen
from courtcast.sources.versions import publishing

logger = logging.getLogger(__name__)

DEFAULT_SEARCH_SPACES = {
    BOOSTED_PROB: tuning.BOOSTED_SPACE,
    FOREST_PROB: tuning.FOREST_SPACE,
}

_CHECKPOINT_DIR = "_progress"


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration.

    Hyperparameter search samples each named learner from `spaces`; otherwise `learners` is used.
    Search trials train on about `shard_rows` games, or on all games if None. The final model always
    uses the full training set. Trees in progress are checkpointed every `snapshot_seconds`.
    """

    features: FeatureSet = FeatureSet()
    learners: Mapping[str, Learner] = field(default_factory=DEFAULT_LEARNERS.copy)
    spaces: Mapping[str, tuning.SearchSpace] = field(
        default_factory=DEFAULT_SEARCH_SPACES.copy
    )
    seed: int = SEED
    shard_rows: int | None = SHARD_ROWS
    limits: GrowthLimits = GrowthLimits()
    snapshot_seconds: float = field(default=SNAPSHOT_SECONDS, repr=False)


@dataclass(frozen=True)
class TrainingResult:
    """The model, its hyperparameters, the games with their split, and the hold-out metrics."""

    model: StackedModel
    learners: Mapping[str, Learner]
    games: DataFrame
    metrics: DataFrame


def train(
    spark: SparkSession,
    box_scores: Source,
    model_path: str,
    search: bool = True,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingResult:
    """Hold out 20% of the games, tune and stack the learners on the rest, and save the model.

    Replaces any existing model. The hold-out games, their metrics, the selected hyperparameters and
    all search trials are saved with it. If the job is interrupted, rerun it: passes over the full
    dataset resume from their last snapshot under `<model_path>/_progress`.
    """
    box_scores_df = read_box_scores(spark, box_scores)
    return train_on_profiles(
        box_scores_df,
        materialize(team_profiles(box_scores_df)),
        model_path,
        search,
        options,
    )


def train_on_profiles(
    box_scores_df: DataFrame,
    profiles_df: DataFrame,
    model_path: str,
    search: bool = True,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingResult:
    """Train and save a model as `train` does, using precomputed team profiles."""
    spark = box_scores_df.sparkSession
    games_df = labelled_games(box_scores_df, counted=True)
    sampled_df = build_sampled_games(games_df, profiles_df, seed=options.seed)
    learners, tables = dict(options.learners), {}

    limits = options.limits
    snapshot_config = SnapshotConfig(
        f"{model_path}/{_CHECKPOINT_DIR}", options.snapshot_seconds
    )
    if search:
        train_df = ordered_df = build_training_set(sampled_df, options.features)
        spaces = list(options.spaces.values())
        results = tuning.search(
            train_df, spaces, options.seed, options.shard_rows, limits, snapshot_config
        )
        for name, result in zip(options.spaces, results, strict=True):
            logger.info("Best settings for %s: %s", name, result.best)
            learners[name] = result.best
            tables[f"{name}_trials"] = result.table(spark)
    else:
        train_df, ordered_df = build_training_views(sampled_df, options.features)
    model = fit_stack(
        train_df,
        options.features,
        learners,
        options.seed,
        limits,
        snapshot_config,
        ordered_df,
    )

    holdout_df = sampled_df.filter(F.col("split") == "test")
    tables["holdout"] = holdout_df.select(*games_df.drop("copies").columns, "game_no")
    tables["metrics"] = classification_metrics(model.score(holdout_df)).select(
        F.lit(train_df.count()).cast("long").alias("train_games"),
        F.col("cases").alias("test_games"),
        "accuracy",
        "roc_auc",
        "log_loss",
        "brier",
    )
    with limit_whole_stage_codegen(spark):
        save_model(spark, model, model_path, tables, seed=options.seed)
    return TrainingResult(
        model, learners, sampled_df, saved_model(spark, model_path).table("metrics")
    )


def load_or_train(
    spark: SparkSession,
    box_scores: Source,
    model_path: str,
    search: bool = True,
    options: TrainingOptions = TrainingOptions(),
) -> StackedModel:
    """Load the model at `model_path`, training it first if it does not exist."""
    if not has_model(spark, model_path):
        train(spark, box_scores, model_path, search, options)
    return saved_model(spark, model_path).load()


def tune(
    spark: SparkSession,
    box_scores: Source,
    space: tuning.SearchSpace,
    output: str,
    features: FeatureSet = FeatureSet(),
    seed: int = SEED,
    shard_rows: int | None = SHARD_ROWS,
    limits: GrowthLimits = GrowthLimits(),
    snapshot_seconds: float = SNAPSHOT_SECONDS,
) -> DataFrame:
    """Tune one learner's hyperparameters on the training set, and return the trials.

    Trials train on about `shard_rows` games, or on all games if None. They are published at
    `output` together with the best model, which is refitted on the full training set. An
    interrupted job resumes in the same way as `train`.
    """
    box_scores_df = read_box_scores(spark, box_scores)
    profiles_df = materialize(team_profiles(box_scores_df))
    sampled_df = build_sampled_games(
        labelled_games(box_scores_df, counted=True), profiles_df, seed=seed
    )
    train_df = build_training_set(sampled_df, features)
    snapshot_config = SnapshotConfig(f"{output}/{_CHECKPOINT_DIR}", snapshot_seconds)
    (result,) = tuning.search(
        train_df, [space], seed, shard_rows, limits, snapshot_config
    )
    model = fit_model(train_df, result.best, seed, limits, snapshot_config)
    tables = tree_tables(spark, model, "model") | {"trials": result.table(spark)}
    with publishing(
        spark, output, **describe_trees(model), **asdict(features)
    ) as version_dir:
        for name, df in tables.items():
            df.write.parquet(f"{version_dir}/{name}")
    return spark.read.parquet(f"{version_dir}/trials")
