"""The stacked model: boosted trees and a random forest combined by a logistic blender."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.concurrency import map_concurrently
from courtcast.learning.binning import FitSpec
from courtcast.learning.blending import Blender, fit_blender
from courtcast.learning.fitting import GrowthLimits, fit_models
from courtcast.learning.learners import BoostedTrees, Learner, RandomForest
from courtcast.learning.snapshots import SnapshotConfig
from courtcast.learning.training_data import VECTOR
from courtcast.learning.tree_model import (
    TreeModel,
    score_games,
    with_group_probabilities,
    with_probability,
)
from courtcast.operators.features import FeatureSet
from courtcast.operators.joins import union_all
from courtcast.operators.sampling import FOLDS, STACK_FOLD
from courtcast.schemas import LABEL, PROB, SEED
from courtcast.sources.scratch import materialize, limit_whole_stage_codegen

# Base learners are named after the column that holds their probability.
BOOSTED_PROB = "boosted_prob"
FOREST_PROB = "forest_prob"

# Presets for training without a hyperparameter search, each with 100 trees per learner. Standard
# full-size trees overfit individual teams and do clearly worse on held-out games than shallow ones.
LEARNER_SIZES = {
    "shallow": {
        BOOSTED_PROB: BoostedTrees(max_depth=3, learning_rate=0.05),
        FOREST_PROB: RandomForest(max_depth=6),
    },
    "full": {BOOSTED_PROB: BoostedTrees(), FOREST_PROB: RandomForest()},
}
DEFAULT_LEARNERS = LEARNER_SIZES["shallow"]

_FOLDS = range(FOLDS[STACK_FOLD])

# Models keyed by held-out fold, then by name; None means that no fold was held out.
_FoldModels = dict[int | None, dict[str, TreeModel]]


@dataclass(frozen=True)
class StackedModel:
    """Fitted base models, the blender over their probabilities, and the features they expect."""

    features: FeatureSet
    base_models: Mapping[str, TreeModel]
    blender: Blender

    def score(self, games: DataFrame) -> DataFrame:
        """Like `score_vectors`, but for games joined to both team profiles. Implements `Scorer`."""
        scored = score_games(games, self.features, self.base_models).drop(VECTOR)
        return scored.withColumn(PROB, self.blender.probability())

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Add each base model's probability and their blend to rows with the feature vector."""
        scored = _with_probabilities(df, self.base_models)
        return scored.withColumn(PROB, self.blender.probability())


def out_of_fold_scores(
    train: DataFrame,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
    snapshot_config: SnapshotConfig | None = None,
) -> DataFrame:
    """Score each row from `build_training_set` with learners fitted on all the other folds."""
    (models,) = _fit_fold_models(
        train, ["true"], learners, _FOLDS, seed, limits, snapshot_config
    )
    return materialize(_score_folds(train, models))


def fit_stack(
    train: DataFrame,
    features: FeatureSet = FeatureSet(),
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
    snapshot_config: SnapshotConfig | None = None,
    ordered: DataFrame | None = None,
) -> StackedModel:
    """Fit the learners on the full training set, and the blender on their out-of-fold scores.

    In-sample scores would be too optimistic and bias the blender towards the learner that overfits.
    The final fits and the per-fold fits share each pass over the games. Pass either the output of
    `build_training_set` as `train`, or that of `build_training_views` as `train` and `ordered`.
    """
    return fit_stacks(
        train, ["true"], features, learners, seed, limits, snapshot_config, ordered
    )[0]


def fit_stacks(
    train: DataFrame,
    subsets: Sequence[str],
    features: FeatureSet = FeatureSet(),
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
    snapshot_config: SnapshotConfig | None = None,
    ordered: DataFrame | None = None,
) -> list[StackedModel]:
    """Fit one stack per subset of games (a SQL predicate), sharing passes. See `fit_stack`."""

    def build_stack(subset: str, models: _FoldModels) -> StackedModel:
        with limit_whole_stage_codegen(train.sparkSession):
            oof_scores = materialize(
                _score_folds(train.filter(subset), models).select(LABEL, *learners)
            )
        return StackedModel(
            features, models[None], fit_blender(oof_scores, list(learners))
        )

    folds = [None, *_FOLDS]
    fitted = _fit_fold_models(
        train, subsets, learners, folds, seed, limits, snapshot_config, ordered
    )
    pairs = zip(subsets, fitted, strict=True)
    return map_concurrently(train.sparkSession, lambda pair: build_stack(*pair), pairs)


def _fit_fold_models(
    train: DataFrame,
    subsets: Sequence[str],
    learners: Mapping[str, Learner],
    folds: Sequence[int | None],
    seed: int,
    limits: GrowthLimits,
    snapshot_config: SnapshotConfig | None,
    ordered: DataFrame | None = None,
) -> list[_FoldModels]:
    """Fit every learner once per subset and held-out fold."""
    if train.filter(F.col(STACK_FOLD) > 0).isEmpty():
        raise ValueError("Stacking needs at least two games with the same outcome")

    fit_specs = [
        FitSpec(
            learner,
            subset if fold is None else f"({subset}) AND {STACK_FOLD} <> {fold}",
        )
        for subset, fold, learner in itertools.product(
            subsets, folds, learners.values()
        )
    ]
    fitted = iter(fit_models(train, fit_specs, seed, limits, snapshot_config, ordered))
    return [
        {fold: {name: next(fitted) for name in learners} for fold in folds}
        for _ in subsets
    ]


def _score_folds(train: DataFrame, models: _FoldModels) -> DataFrame:
    by_fold = {fold: models[fold] for fold in _FOLDS}
    if all(
        model.branches is None
        for fold_models in by_fold.values()
        for model in fold_models.values()
    ):
        df = train.filter(F.col(STACK_FOLD).isin(*_FOLDS))
        return with_group_probabilities(df, STACK_FOLD, by_fold).drop(VECTOR)
    return union_all(
        _with_probabilities(train.filter(F.col(STACK_FOLD) == fold), models[fold])
        for fold in _FOLDS
    ).drop(VECTOR)


def _with_probabilities(df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    for name, model in models.items():
        df = with_probability(df, model, name)
    return df
