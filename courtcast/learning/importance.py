"""Permutation importance: how much the stacked model degrades when a feature is permuted."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.learning.paths import make_tree_evaluator
from courtcast.learning.stacking import StackedModel
from courtcast.learning.training_data import VECTOR, as_matrix, with_feature_vector
from courtcast.learning.tree_model import TreeModel
from courtcast.operators.metrics import per_case_metrics
from courtcast.operators.ordering import SlicedWindow
from courtcast.operators.tallies import roc_aucs
from courtcast.schemas import LABEL, PROB, SEED
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

_UNPERMUTED = -1


def permutation_importance(
    model: StackedModel, holdout: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the degradation in holdout metrics per feature, ranked by increase in log loss.

    `holdout` contains test rows from `build_sampled_games`. For each game, one feature at a time is
    replaced with its value from a random donor game, and all variants are scored in a single pass.
    Correlated features compensate for each other, so low importance can mean that a feature is
    redundant rather than uninformative.
    """
    feature_names = model.features.names
    original_vector = F.col(VECTOR).cast("array<float>").alias("own")
    games = with_feature_vector(holdout, model.features).select(
        "game_no", LABEL, original_vector
    )
    random_order = SlicedWindow([], [F.xxhash64(F.lit(seed), "game_no"), "game_no"])
    numbered_games = materialize(random_order.accumulate(games, place=F.lit(1)))
    donors = numbered_games.selectExpr(
        "place % all_place + 1 AS place", "own AS donated"
    )

    # Each game is scored many times, so set the partition count explicitly rather than by data size.
    partitioned = numbered_games.repartition(
        get_shuffle_partitions(holdout.sparkSession), "place"
    )
    scored = materialize(_score_permutations(model, partitioned.join(donors, "place")))

    feature_index = F.col("slot")
    row_metrics = per_case_metrics(F.col(PROB), F.col(LABEL))
    feature_metrics = (
        scored.select(LABEL, F.posexplode(PROB).alias("slot", PROB))
        .groupBy("slot")
        .agg(*(F.avg(row_metrics[name]).alias(name) for name in ("log_loss", "brier")))
        .join(roc_aucs(scored, F.col(PROB)), "slot")
        .withColumn("slot", feature_index + _UNPERMUTED)
    )

    # There is now one row per feature plus the baseline, so unpartitioned windows are safe.
    baseline_window = Window.orderBy("slot")
    deltas = {
        name: F.col(name) - F.first(name).over(baseline_window)
        for name in ("log_loss", "brier", "roc_auc")
    }
    return (
        feature_metrics.select(
            F.get(F.lit(feature_names), feature_index).alias("feature"),
            "slot",
            deltas["log_loss"].alias("log_loss_increase"),
            deltas["brier"].alias("brier_increase"),
            (-deltas["roc_auc"]).alias("auc_drop"),
        )
        .filter(feature_index != _UNPERMUTED)
        .withColumn(
            "importance_rank",
            F.row_number().over(
                Window.orderBy(F.desc("log_loss_increase"), feature_index)
            ),
        )
    )


def _score_permutations(model: StackedModel, games: DataFrame) -> DataFrame:
    """Return each game's label and probabilities: the baseline, then one per permuted feature."""
    if all(base.branches is None for base in model.base_models.values()):
        base_probs = {
            name: _permutation_probabilities(base)
            for name, base in model.base_models.items()
        }
        blended_probs = F.transform(
            F.arrays_zip(*base_probs),
            lambda probs: model.blender.probability(probs.getField),
        )
        return games.withColumns(base_probs).select(LABEL, blended_probs.alias(PROB))

    # Branches stored in a DataFrame require a join, so each variant needs its own row.
    feature_index = F.col("slot")
    num_features = len(model.features.names)
    permuted = F.concat(
        F.slice("own", 1, feature_index),
        F.slice("donated", feature_index + 1, 1),
        F.slice("own", feature_index + 2, num_features),
    )
    variant = F.when(feature_index == _UNPERMUTED, F.col("own")).otherwise(permuted)
    exploded = games.withColumn(
        "slot", F.explode(F.sequence(F.lit(_UNPERMUTED), F.lit(num_features - 1)))
    )
    return (
        model.score_vectors(
            exploded.select("place", "slot", LABEL, variant.alias(VECTOR))
        )
        .groupBy("place", LABEL)
        .agg(F.sort_array(F.collect_list(F.struct("slot", PROB)))[PROB].alias(PROB))
        .drop("place")
    )


def _permutation_probabilities(model: TreeModel) -> Column:
    """Score all variants with a base model, building them in a UDF from `own` and `donated`."""
    learner = model.learner
    num_trees = len(model.trees)
    evaluate_trees = make_tree_evaluator(model.trees)

    @F.arrow_udf("array<double>")
    def score_variants(original_vectors: pa.Array, donor_vectors: pa.Array) -> pa.Array:
        original = as_matrix(original_vectors)
        donor = as_matrix(donor_vectors)
        variant = original.copy("F")
        raw_scores = [sum(evaluate_trees(original))]
        for feature_index in range(original.shape[1]):
            variant[:, feature_index] = donor[:, feature_index]
            raw_scores.append(sum(evaluate_trees(variant)))
            variant[:, feature_index] = original[:, feature_index]
        offsets = np.arange(len(original_vectors) + 1, dtype=np.int32) * len(raw_scores)
        probs = learner.probability(np.column_stack(raw_scores).ravel(), num_trees)
        return pa.ListArray.from_arrays(offsets, probs)

    return score_variants("own", "donated")
