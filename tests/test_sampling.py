import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtcast.operators.games import labelled_games
from courtcast.operators.sampling import (
    FOLDS,
    TEST_FRACTION,
    assign_splits,
    allocate_holdout_sizes,
)
from courtcast.queries import features
from courtcast.sources.datasets import read_dataset
from tests.support import assert_same_rows, get_physical_plan, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_holdout_sizes_are_proportional_to_class_counts(losses, wins):
    holdout_sizes = allocate_holdout_sizes({0: losses, 1: wins}, TEST_FRACTION)
    expected_total = -(-(losses + wins) // 5)
    assert sum(holdout_sizes.values()) == expected_total
    assert abs(
        holdout_sizes[1] - Fraction(expected_total * wins, losses + wins)
    ) <= Fraction(1, 2)


def test_holdout_allocation_breaks_ties_by_lower_label():
    assert allocate_holdout_sizes({1: 2, 0: 2}, TEST_FRACTION) == {0: 1, 1: 0}


def test_stratified_split_preserves_all_games_and_class_proportions(spark, odd_dir):
    rows = features.stratified_split(spark, odd_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql(odd_dir, features.HOME_WIN_LABEL_SQL)[1]
    )
    holdout_counts = Counter(row.home_team_won for row in rows if row.split == "test")
    assert holdout_counts.total() == math.ceil(len(rows) / 5)
    assert holdout_counts == allocate_holdout_sizes(
        Counter(row.home_team_won for row in rows), TEST_FRACTION
    )

    first_half = sorted(rows, key=lambda row: row.game_id)[: len(rows) // 2]
    assert (
        0.13 < sum(row.split == "test" for row in first_half) / len(first_half) < 0.27
    )


def test_folds_are_balanced_within_each_label(spark, odd_dir):
    rows = features.stratified_folds(spark, odd_dir).collect()
    for fold_column, num_folds in FOLDS.items():
        for label in (0, 1):
            fold_sizes = Counter(
                row[fold_column] for row in rows if row.home_team_won == label
            )
            assert set(fold_sizes) == set(range(num_folds))
            assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_splits_depend_on_seed_but_not_on_order_or_partitioning(spark, odd_dir):
    games_df = labelled_games(read_dataset(spark, odd_dir, "team_games"))
    baseline, repartitioned, reseeded = (
        Counter(map(repr, assign_splits(df, seed=seed).collect()))
        for df, seed in ((games_df, 42), (games_df.repartition(5), 42), (games_df, 43))
    )
    assert baseline == repartitioned != reseeded


def test_split_sizes_are_exact_for_heavily_duplicated_game(spark):
    games_df = spark.range(25_000).selectExpr("'same' AS game_id", "1 AS home_team_won")
    splits_df = assign_splits(games_df)
    fold_sizes = dict(splits_df.groupBy("stack_fold").count().collect())
    assert fold_sizes == {None: 5000, **dict.fromkeys(range(5), 4000)}
    assert splits_df.select("game_no").distinct().count() == 25_000


def test_assign_splits_avoids_second_shuffle_for_single_copy_games(
    spark, many_partitions
):
    games_df = spark.range(3000).selectExpr(
        "if(id % 50 = 0, NULL, string(id % 2400)) AS game_id",
        "int(id % 3 > 0) AS home_team_won",
    )
    single_copy_df = assign_splits(games_df.selectExpr("*", "1L AS copies"))
    assert "Exchange" not in get_physical_plan(single_copy_df)
    assert_same_rows(single_copy_df.collect(), assign_splits(games_df).collect())
