"""Fitted tree ensembles and functions for scoring DataFrames with a feature vector column."""

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.learning.branch_scores import score_with_branches
from courtcast.learning.learners import Learner
from courtcast.learning.paths import make_tree_evaluator
from courtcast.learning.training_data import (
    as_matrix,
    feature_matrix,
    single_precision_vector,
    with_feature_vector,
)
from courtcast.learning.trees import group_indices, leaf_count, tree_depth
from courtcast.operators.features import FeatureSet
from courtcast.schemas import PROB
from courtcast.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A fitted tree ensemble and the learner configuration used to train it.

    An unpruned forest grows with the training set. If it is too large to broadcast, `trees` holds
    only the upper levels, and the `branches` DataFrame holds the subtrees below their leaves.
    """

    learner: Learner
    trees: Sequence[np.ndarray]
    branches: DataFrame | None = None

    def shapes(self) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree."""
        shapes = [(tree_depth(tree), leaf_count(tree)) for tree in self.trees]
        if self.branches is not None:
            stats_df = self.branches.groupBy("tree_no").agg(
                F.max("depth"), F.sum(F.col("leaves") - 1)
            )
            for tree_no, depth, extra_leaves in stats_df.collect():
                shapes[tree_no] = (
                    max(shapes[tree_no][0], depth),
                    shapes[tree_no][1] + extra_leaves,
                )
        return shapes


def with_probability(
    df: DataFrame, model: TreeModel, output_col: str = PROB
) -> DataFrame:
    """Add a column with the model's home-win probability."""
    learner = model.learner
    num_trees = len(model.trees)

    def to_probability(leaf_values: Iterable[np.ndarray]) -> pa.Array:
        return pa.array(learner.probability(sum(leaf_values), num_trees))

    return _with_score(df, model, output_col, to_probability, "double")


def with_probabilities(
    df: DataFrame, models: Sequence[TreeModel], output_col: str
) -> DataFrame:
    """Add an array of per-model probabilities, serializing each vector only once where possible."""
    if any(model.branches is not None for model in models):
        temp_cols = [f"_{output_col}_{i}" for i in range(len(models))]
        for temp_col, model in zip(temp_cols, models, strict=True):
            df = with_probability(df, model, temp_col)
        return df.withColumn(output_col, F.array(temp_cols)).drop(*temp_cols)

    scorer = _make_scorer(models)

    @F.arrow_udf("array<double>")
    def tree_scores(vectors: pa.Array) -> pa.Array:
        return scorer(as_matrix(vectors))

    return df.withColumn(output_col, tree_scores(single_precision_vector()))


def with_group_probabilities(
    df: DataFrame, group_col: str, models: Mapping[int, Mapping[str, TreeModel]]
) -> DataFrame:
    """Add a probability column per model name, scoring each row with its group's models.

    Every value of `group_col` must have models. All groups must list the same model names in the
    same order, and no model may have `branches`.
    """
    scorers = {
        key: _make_scorer(list(by_name.values())) for key, by_name in models.items()
    }

    @F.arrow_udf("array<double>")
    def group_scores(group_keys: pa.Array, vectors: pa.Array) -> pa.Array:
        groups = dict(group_indices(group_keys.to_numpy()))
        scores = [
            scorers[key](as_matrix(vectors.take(indices)))
            for key, indices in groups.items()
        ]
        return pa.concat_arrays(scores).take(
            np.concatenate(list(groups.values())).argsort()
        )

    output_cols = next(iter(models.values()))
    return _with_score_columns(
        df, output_cols, group_scores(group_col, single_precision_vector())
    )


def score_games(
    games: DataFrame, features: FeatureSet, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Add the feature vector and each model's probability to games with both team profiles.

    The UDF receives only the base features and compares them column by column, so Spark does not
    build the vector unless the caller selects it or a model has a `branches` DataFrame.
    """
    df = with_feature_vector(games, features)
    if any(model.branches is not None for model in models.values()):
        for name, model in models.items():
            df = with_probability(df, model, name)
        return df

    scorer = _make_scorer(list(models.values()))

    @F.arrow_udf("array<double>")
    def game_scores(*base_features: pa.Array) -> pa.Array:
        return scorer(feature_matrix(base_features, features))

    scores = game_scores(*(F.expr(f"double({name})") for name in features.base))
    return _with_score_columns(df, models, scores)


def with_staged_probabilities(
    df: DataFrame, model: TreeModel, output_col: str
) -> DataFrame:
    """Add an array of staged probabilities, where element i uses the first i + 1 trees."""
    learner = model.learner
    tree_counts = np.arange(len(model.trees)) + 1

    def to_probabilities(values: Iterable[np.ndarray]) -> pa.Array:
        return pa.array(
            list(learner.probability(np.cumsum(list(values), axis=0).T, tree_counts))
        )

    return _with_score(df, model, output_col, to_probabilities, "array<double>")


def _with_score_columns(
    df: DataFrame, output_cols: Iterable[str], scores: Column
) -> DataFrame:
    score_cols = {name: F.col("_scores")[i] for i, name in enumerate(output_cols)}
    return df.withColumn("_scores", scores).withColumns(score_cols).drop("_scores")


def _make_scorer(models: Sequence[TreeModel]) -> Callable[[np.ndarray], pa.Array]:
    """Build a function mapping feature rows to per-model probabilities (no `branches` support)."""
    evaluate_trees = make_tree_evaluator(
        [tree for model in models for tree in model.trees]
    )

    def score(matrix: np.ndarray) -> pa.Array:
        leaf_values = evaluate_trees(matrix)
        probabilities = []
        for model in models:
            totals = sum(itertools.islice(leaf_values, len(model.trees)))
            probabilities.append(model.learner.probability(totals, len(model.trees)))
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, np.column_stack(probabilities).ravel())

    return score


def _with_score(
    df: DataFrame,
    model: TreeModel,
    output_col: str,
    combine: Callable[[Iterable[np.ndarray]], pa.Array],
    return_type: str,
) -> DataFrame:
    """Add a score column by applying `combine` to each batch's leaf values, in tree order."""
    trees = model.trees
    evaluate_trees = make_tree_evaluator(model.trees)

    @F.arrow_udf(return_type)
    def tree_score(vectors: pa.Array) -> pa.Array:
        return combine(evaluate_trees(as_matrix(vectors)))

    if model.branches is None:
        return df.withColumn(output_col, tree_score(single_precision_vector()))
    keyed_df = materialize(
        df.drop(output_col).withColumn("_row", F.monotonically_increasing_id())
    )
    vectors_df = keyed_df.select("_row", single_precision_vector()).toDF("id", "vector")
    scores_df = score_with_branches(
        vectors_df, trees, model.branches, combine, return_type
    )
    return keyed_df.join(scores_df.toDF("_row", output_col).hint("merge"), "_row").drop(
        "_row"
    )
