"""Build feature vectors and training sets from games."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.operators.features import RATIO_SMOOTHING, FeatureSet, join_profiles
from courtcast.operators.sampling import TEST_FRACTION, assign_splits
from courtcast.schemas import SEED
from courtcast.sources.scratch import checkpoint, materialize, limit_whole_stage_codegen

VECTOR = "features"

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000


def build_sampled_games(
    games: DataFrame,
    profiles: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign splits and folds to labelled games, join both profiles, and materialize for reuse."""
    with limit_whole_stage_codegen(games.sparkSession):
        return materialize(
            join_profiles(assign_splits(games, test_fraction, seed), profiles)
        )


def with_feature_vector(games: DataFrame, features: FeatureSet) -> DataFrame:
    """Add the feature vector to games joined to both team profiles.

    The trees do not support nulls. A null comparison is imputed as equal teams (difference 0,
    ratio 1). Any other null feature becomes -1, below real values, so trees can split it off.
    """
    fill_values = _get_fill_values(features)
    elements_sql = ", ".join(
        f"coalesce({name}, {value}D)" for name, value in fill_values.items()
    )
    vector = F.expr(f"array({elements_sql})")
    return features.add_to(games).withColumn(VECTOR, vector).drop(*features.derived)


def feature_matrix(
    base_columns: Sequence[pa.Array], features: FeatureSet
) -> np.ndarray:
    """Build a float32 matrix matching `with_feature_vector` from a batch's float64 base features."""
    values = dict(zip(features.base, base_columns, strict=True))
    for name, pair in features.compared.items():
        left, right = (values[operand] for operand in pair)
        numerator = pc.add(left, RATIO_SMOOTHING)
        denominator = pc.add(right, RATIO_SMOOTHING)
        values[f"diff_{name}"] = pc.subtract(left, right)
        values[f"ratio_{name}"] = pc.divide(
            numerator, pc.if_else(pc.equal(denominator, 0.0), None, denominator)
        )
    filled = (
        values[name].fill_null(float(value))
        for name, value in _get_fill_values(features).items()
    )
    return np.array([column.to_numpy() for column in filled], np.float32).T


def _get_fill_values(features: FeatureSet) -> dict[str, int]:
    derived_defaults = {
        name: int(name.startswith("ratio_")) for name in features.derived
    }
    return dict.fromkeys(features.base, -1) | derived_defaults


def single_precision_vector() -> Column:
    """Cast the feature vector to single precision, which trees use for both fitting and scoring."""
    return F.col(VECTOR).cast("array<float>")


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to a column-major matrix with one row per array."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.asfortranarray(flat.reshape(len(vectors), -1))


def num_training_partitions(num_rows: int) -> int:
    """Return the number of partitions to train on.

    A fit makes many short passes, so tiny partitions cost more than they save. The count depends
    only on the data, which keeps a seeded fit reproducible on clusters of any size.
    """
    return math.ceil(
        max(1, math.sqrt(num_rows / _MIN_ROWS_PER_TASK), num_rows / _MAX_ROWS_PER_TASK)
    )


def build_training_set(
    sampled: DataFrame, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return the train split of `build_sampled_games` with feature vectors, in deterministic order.

    The result is checkpointed to truncate its lineage, so a fit's many tasks do not each carry the
    upstream plan. The vectors are stored in single precision, as used by the trees.
    """
    with limit_whole_stage_codegen(sampled.sparkSession):
        return checkpoint(
            _to_training_vectors(partition_training_games(sampled), features)
        )


def build_training_views(
    sampled: DataFrame, features: FeatureSet = FeatureSet()
) -> tuple[DataFrame, DataFrame]:
    """Return two lazy views of the `build_training_set` rows: one unordered and one ordered.

    Trees train on binned features, so one round of fits reads the vectors too rarely to justify
    materializing them. Only the bin edges need the deterministic order, which costs a shuffle on
    every read.
    """
    train = sampled.filter(F.col("split") == "train")
    return _to_training_vectors(train, features), _to_training_vectors(
        partition_training_games(sampled), features
    )


def partition_training_games(sampled: DataFrame) -> DataFrame:
    """Partition and sort the train split of `build_sampled_games` identically on any cluster."""
    train = sampled.filter(F.col("split") == "train")
    num_games = train.count()
    if not num_games:
        raise ValueError("There are no games to learn from")
    return train.repartition(
        num_training_partitions(num_games), "game_no"
    ).sortWithinPartitions("game_no")


def _to_training_vectors(games: DataFrame, features: FeatureSet) -> DataFrame:
    df = with_feature_vector(games, features).drop(*features.base)
    return df.withColumn(VECTOR, single_precision_vector())
