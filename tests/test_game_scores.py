"""Compare scoring from base features with scoring from full feature vectors on synthetic games."""

import numpy as np
import pyarrow as pa
import pytest
from courtcast.learning.training_data import (
    as_matrix,
    feature_matrix,
    single_precision_vector,
    with_feature_vector,
)
from courtcast.operators.features import RATIO_SMOOTHING, FeatureSet


def make_games_table(values):
    rng = np.random.default_rng(0)
    base_cols = {
        name: pa.array(list(rng.choice(values, 400))) for name in FeatureSet().base
    }
    return pa.table(
        {"game_no": range(400), "home_team_won": rng.integers(2, size=400), **base_cols}
    )


@pytest.mark.parametrize(
    "features", [FeatureSet(), FeatureSet("positional", ("ast", "blk"))]
)
def test_feature_matrix_matches_spark_feature_vectors_exactly(spark, features):
    games = spark.createDataFrame(
        make_games_table([None, 0.0, -RATIO_SMOOTHING, 0.1, 7.3, np.nan, np.inf])
    )
    features_df = with_feature_vector(games, features).select(
        single_precision_vector(), *features.base
    )
    vectors, *base_cols = (
        column.combine_chunks() for column in features_df.toArrow().columns
    )
    np.testing.assert_array_equal(
        feature_matrix(base_cols, features), as_matrix(vectors), strict=True
    )
