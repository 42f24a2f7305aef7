"""Tests that operators stay correct and balance work across tasks on skewed keys."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtcast.operators import features, games, profiles
from courtcast.operators.joins import (
    TILE_KEYS,
    find_common_neighbours,
    skew_join,
    assign_tiles,
    tiled_self_join,
)
from courtcast.operators.leakage import leakage_report
from courtcast.operators.ordering import SLICE_COLUMN, SlicedWindow, top_n_per_group
from courtcast.operators.sampling import assign_splits
from courtcast.operators.scoring import formula_scorer
from courtcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    box_scores,
    collect_by_key,
    get_final_plan,
    make_df,
    make_game_rows,
    settings,
    measure_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

# Disable broadcast joins and lower the AQE thresholds so small tables trigger skew handling.
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed, how):
    key_counts_df = skewed.groupBy("key").count()
    total = F.sum("id") if how == "semi" else F.sum(F.col("id") * F.col("count"))
    with settings(spark, SKEW_JOIN_CONFIG):
        actual_df = (
            skew_join(skewed, key_counts_df, ["key"], how).groupBy("key").agg(total)
        )
        assert "skew=true" in get_final_plan(actual_df)
    expected_df = skewed.join(key_counts_df, "key", how).groupBy("key").agg(total)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_skew_join_matches_int_and_bigint_keys(spark, skewed):
    int_keys_df = make_df(spark, {"key": "int"}, [(1,), (None,)])
    assert skew_join(int_keys_df, skewed, ["key"], "inner").count() == 20


@pytest.mark.parametrize("groups", [["key"], []])
def test_sliced_window_matches_native_window(spark, groups):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.randrange(9))
        for n in range(400)
    ]
    df = make_df(
        spark,
        {"key": "string", "n": "int", "amount": "int"},
        [*rows, ("alone", 400, 1)],
    )
    window = SlicedWindow(groups, [F.desc("n")])
    amount = F.col("amount")
    sliced_df = window.slice(df)
    actual_df = window.look_ahead(window.running_sums(sliced_df, total=amount), amount)

    ordered_window = Window.partitionBy(*groups).orderBy(F.desc("n"))
    partition_window = Window.partitionBy(*groups)
    expected_df = df.select(
        "*",
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(partition_window),
        F.row_number().over(ordered_window) == 1,
        F.lead(amount).over(ordered_window),
    )
    assert_same_rows(actual_df.drop(SLICE_COLUMN).collect(), expected_df.collect())
    assert (
        max(row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        < 100
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert [row.id for row in top_df.where("key = 0").orderBy("place").collect()] == [
        29_997,
        29_994,
    ]


def test_tiled_self_join_emits_each_pair_once_with_bounded_tiles(spark):
    rows = [("big", n) for n in range(60)] + [("small", 0), ("small", 1), ("alone", 0)]
    members_df = make_df(spark, {"club": "string", "n": "int"}, rows)
    pairs_df = tiled_self_join(members_df, ["club"], "n", ["a", "b"], block_size=8)
    expected = [
        (a[0], a[1], b[1]) for a, b in itertools.product(rows, rows) if a[0] == b[0]
    ]
    assert_same_rows(pairs_df.select("club", "a_n", "b_n").collect(), expected)

    left_df, _ = assign_tiles(members_df, members_df, ["club"], "n", block_size=8)
    assert (
        max(
            row["count"]
            for row in left_df.groupBy("club", *TILE_KEYS).count().collect()
        )
        <= 16
    )


def test_finds_common_neighbours_in_either_pair_order(spark):
    edges = [("hub", f"t{n}") for n in range(50)] + [
        ("leaf", "t1"),
        ("leaf", "elsewhere"),
    ]
    edges_df = make_df(spark, {"first": "string", "via": "string"}, edges)
    pairs = [("hub", "leaf"), ("leaf", "hub"), ("hub", "unlinked"), (None, "hub")]
    pairs_df = make_df(spark, {"first": "string", "second": "string"}, pairs)
    actual_df = find_common_neighbours(
        pairs_df, edges_df, edges_df.toDF("second", "via")
    ).select("first", "second", "via")
    assert_same_rows(
        actual_df.collect(), [("hub", "leaf", "t1"), ("leaf", "hub", "t1")]
    )


def test_aggregates_heavily_duplicated_game_without_join_explosion(spark):
    num_copies = 200_000
    duplicated_df = box_scores(
        spark, make_game_rows("g", "ash", "oak", 2, 1)
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies))))
    assert (
        collect_by_key(profiles.team_profiles(duplicated_df), "team")["oak"].team_sos
        == 1.0
    )
    assert (
        collect_by_key(
            games.aggregate_head_to_head(games.decided_games(duplicated_df)), "team"
        )["ash"].wins
        == num_copies**2
    )


@pytest.mark.parametrize("teams", [1, 2000], ids=["copies", "different teams"])
def test_pair_sides_distributes_skewed_game_across_tasks(spark, teams):
    copy_index = F.explode(
        F.sequence(F.lit(1), F.when(F.col("game_id") == "hot", 2000).otherwise(1))
    )
    box_scores_df = (
        box_scores(
            spark,
            make_game_rows("hot", "ash", "oak", 2, 1),
            make_game_rows("calm", "elm", "fir", 1, 2),
        )
        .withColumn("copy", copy_index)
        .withColumn("team", F.concat("team", F.col("copy") % teams))
    )
    coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with settings(spark, coalesce_config | {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = games.pair_sides(box_scores_df).withColumn(
            "task", F.spark_partition_id()
        )
        pair_counts = pairs_df.groupBy("task", "home_team").count().toPandas()
    per_task, per_team = (
        pair_counts.groupby(column)["count"].sum() for column in ("task", "home_team")
    )
    assert len(per_task) >= 8 and per_task.max() < per_task.sum() / 4
    assert Counter(per_team) == {2000**2 // teams: teams, 1: 1}


def test_assign_splits_matches_for_counted_and_expanded_games(spark):
    home, away = make_game_rows("hot", "ash", "oak", 2, 1)
    other_games = (make_game_rows(f"g{i}", "elm", "fir", i % 3, 1) for i in range(30))
    box_scores_df = box_scores(
        spark, [home] * 1500, [away] * 3, [away | {"team": None}], *other_games
    )
    counted_df, expanded_df = (
        games.labelled_games(box_scores_df, counted=flag) for flag in (True, False)
    )
    assert (counted_df.count(), expanded_df.count()) == (2 + 30, 1500 * 4 + 30)
    assert_same_rows(
        assign_splits(counted_df).collect(), assign_splits(expanded_df).collect()
    )


def test_summaries_weight_duplicate_games_without_expanding_them(spark):
    copy_index = F.explode(
        F.sequence(F.lit(1), F.expr("if(game_id = 'won', 100000, 200000)"))
    )
    won = make_game_rows("won", "a", "b", 2, 1, rest_days=6)
    lost = make_game_rows("lost", "a", "b", 1, 2, rest_days=1)
    box_scores_df = box_scores(spark, won, lost).withColumn("copy", copy_index)
    counted_df = features.training_features(
        box_scores_df, profiles.team_profiles(box_scores_df), counted=True
    )
    rest_days_summary = collect_by_key(features.feature_summary(counted_df), "feature")[
        "home_rest_days"
    ]
    assert rest_days_summary[2:] == pytest.approx((5e10, 0, 1, 6, 2, 2, 1))
    assert [
        row.games for row in leakage_report(box_scores_df, formula_scorer).collect()
    ] == [5e10] * 2


def test_slice_rows_bounds_slice_size_regardless_of_shuffle_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sliced_df = SlicedWindow(["key"], ["id"]).slice(skewed, slice_rows=1000)
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect()
    ]
    assert sum(slice_sizes) == 30_000 and max(slice_sizes) < 1500


def test_unskewed_profiles_give_same_result_with_less_shuffle(spark):
    df = box_scores(spark, make_game_rows("g", "ash", "oak", 2, 1)).crossJoin(
        spark.range(20_000)
    )
    column_exprs = {
        "game_id": "if(id % 97 = 0, NULL, concat(game_id, id % 19900))",
        "team": "if(id % 89 = 0, NULL, concat('team', pmod(hash(id, team), 20)))",
        "home_away": "if(pmod(hash(team, id), 83) = 0, 'neutral', home_away)",
    }
    df = materialize(
        df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_df = profiles.with_schedule_strength(
            profiles.team_averages(df), df
        ).drop("games")
        expected, baseline_bytes = measure_shuffle_bytes(spark, baseline_df.collect)
        actual, actual_bytes = measure_shuffle_bytes(
            spark, lambda: profiles.team_profiles(df).collect()
        )
    assert sorted(actual) == sorted(expected) and actual_bytes < 0.8 * baseline_bytes
