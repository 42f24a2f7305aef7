"""Predict the home team's winning margin from the features of the win model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.learning.training_data import (
    VECTOR,
    partition_training_games,
    build_sampled_games,
    with_feature_vector,
)
from courtcast.operators.features import FeatureSet
from courtcast.operators.games import labelled_games
from courtcast.schemas import MARGIN, SEED
from courtcast.sources.scratch import checkpoint, limit_whole_stage_codegen


def predict_margins(
    box_scores: DataFrame,
    profiles: DataFrame,
    features: FeatureSet = FeatureSet(),
    trees: int = 20,
    max_depth: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Fit gradient-boosted regression trees on 80% of the games with a known margin.

    Returns every game with a known margin, with its `split` and `predicted_diff`.
    """
    games = labelled_games(box_scores, counted=True).filter(F.col(MARGIN).isNotNull())
    sampled = build_sampled_games(games, profiles, seed=seed)
    regressor = GBTRegressor(
        featuresCol=VECTOR,
        labelCol=MARGIN,
        predictionCol="predicted_diff",
        maxIter=trees,
        maxDepth=max_depth,
        seed=seed,
    )
    # Derived features are cheaper to recompute than to store, so checkpoint only the base features.
    base_columns = [name for name in features.base if name in sampled.columns]
    with limit_whole_stage_codegen(sampled.sparkSession):
        checkpointed = checkpoint(
            partition_training_games(sampled).select(MARGIN, *base_columns)
        )
    train, all_games = (
        with_feature_vector(df, features).withColumn(
            VECTOR, array_to_vector(F.col(VECTOR))
        )
        for df in (checkpointed, sampled)
    )
    return regressor.fit(train).transform(all_games).drop(VECTOR)
