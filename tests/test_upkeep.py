"""Stored tables end up the same whether their jobs run once, twice, or stop halfway."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast.operators.games import filter_valid_dates
from courtcast.plans.maintain import (
    merge_updates,
    refresh_profiles,
    store_season_profiles,
)
from courtcast.queries.upkeep import MERGE_BOX_SCORE_UPDATES_SQL
from courtcast.schemas import BOX_SCORE_UPDATE_SCHEMA
from courtcast.sources.datasets import read_dataset
from courtcast.sources.tables import VersionedTable
from courtcast.sources.versions import get_current_version
from tests.support import (
    assert_same_rows,
    box_scores,
    make_df,
    make_game_rows,
    run_sql,
    stop_before_commit,
)


def test_merging_feeds_out_of_order_with_stops_equals_one_merge(
    spark, odd_dir, tmp_path
):
    rows, updates = (
        read_dataset(spark, odd_dir, n) for n in ("team_games", "box_score_updates")
    )
    even, odd = (updates.filter(f"update_id % 2 = {rest}") for rest in (0, 1))
    output = str(tmp_path)

    halfway = merge_updates(spark, rows, even, output).collect()
    with stop_before_commit(f"{output}/box_scores"):
        merge_updates(spark, rows, odd, output)
    assert_same_rows(
        VersionedTable(spark, f"{output}/box_scores").read().collect(), halfway
    )
    with stop_before_commit(f"{output}/applied"):
        merge_updates(spark, rows, odd, output)

    _, expected = run_sql(odd_dir, MERGE_BOX_SCORE_UPDATES_SQL)
    assert_same_rows(merge_updates(spark, rows, odd, output).collect(), expected)
    assert_same_rows(merge_updates(spark, rows, updates, output).collect(), expected)
    reasons = {
        row.reason
        for row in VersionedTable(spark, f"{output}/quarantine").read().collect()
    }
    assert reasons == {"missing_key", "unknown_change_kind"}


def test_updates_take_the_shape_of_a_table_loaded_from_files(spark, tmp_path):
    rows = box_scores(spark, make_game_rows("g", "ash", "oak", 2, 1))
    loaded = filter_valid_dates(rows).withColumn("line_id", F.lit(7))
    corrected, _ = make_game_rows("g", "ash", "oak", 3, 1, "1/6/2024")
    change = {"update_id": 1, "change_kind": "upsert", **corrected}
    merged = merge_updates(
        spark, loaded, make_df(spark, BOX_SCORE_UPDATE_SCHEMA, [change]), str(tmp_path)
    )
    expected = [("ash", date(2024, 1, 6), None), ("oak", date(2024, 1, 5), 7)]
    assert_same_rows(merged.select("team", "game_date", "line_id").collect(), expected)


@pytest.mark.parametrize(
    "other_games", [1, 500], ids=["sweeping change", "local change"]
)
def test_a_refresh_rewrites_only_affected_teams_and_can_be_repeated(
    spark, tmp_path, other_games
):
    rows = box_scores(
        spark,
        make_game_rows("g1", "ash", "oak", 2, 1),
        make_game_rows("g2", "gone", "fir", 2, 1),
        make_game_rows("g3", "same", None, 2, 1),
        *(
            make_game_rows(f"other {number}", "far", "off", 2, 1)
            for number in range(other_games)
        ),
    )
    changes = [
        {
            "update_id": 1,
            "change_kind": "upsert",
            **make_game_rows("g4", "ash", "new", 1, 2)[0],
        },
        {
            "update_id": 2,
            "change_kind": "upsert",
            **make_game_rows("g4", "ash", "new", 1, 2)[1],
        },
        {"update_id": 3, "change_kind": "delete", "game_id": "g2", "team": "gone"},
        {
            "update_id": 4,
            "change_kind": "delete",
            "game_id": "never played",
            "team": "same",
        },
    ]
    updates = make_df(spark, BOX_SCORE_UPDATE_SCHEMA, changes)
    output = str(tmp_path)
    expected = [
        ("ash", 0.5, 0.5, 1.0, 0.0),
        ("oak", 0.0, 0.5, 0.0, 1.0),
        ("new", 1.0, 0.5, None, None),
        ("fir", 0.0, None, 0.0, 1.0),
        ("same", 1.0, None, 1.0, None),
        ("far", 1.0, 0.0, 1.0, 0.0),
        ("off", 0.0, 1.0, 0.0, 1.0),
    ]
    with stop_before_commit(f"{output}/v000002"):
        refresh_profiles(spark, rows, updates, output)
    for _ in range(2):
        refreshed = refresh_profiles(spark, rows, updates, output)
        rates = refreshed.select(
            "team", "team_win_pct", "team_sos", "old_win_pct", "old_sos"
        )
        assert_same_rows(rates.collect(), expected)
    rewritten = spark.read.parquet(
        f"{get_current_version(spark, output).path}/rows"
    ).collect()
    assert {row.team for row in rewritten} == {"ash", "oak", "new", "fir"}


def test_a_refresh_ignores_an_older_update_in_a_later_feed(spark, tmp_path):
    rows = box_scores(spark, make_game_rows("g", "ash", "oak", 1, 2))
    output = str(tmp_path / "profiles")
    newer, older = (
        make_df(
            spark,
            BOX_SCORE_UPDATE_SCHEMA,
            [{"update_id": n, "change_kind": "upsert", **values}],
        )
        for n in (20, 10)
        for values in make_game_rows("g", "ash", "oak", n, 15)[:1]
    )
    with stop_before_commit(f"{output}/applied"):
        refresh_profiles(spark, rows, newer, output)
    refresh_profiles(spark, rows, newer, output)
    merged = merge_updates(spark, rows, newer, str(tmp_path))
    refreshed = refresh_profiles(spark, merged, older, output)
    expected = [("ash", 1.0, 1.0), ("oak", 1.0, 1.0)]
    assert_same_rows(
        refreshed.select("team", "team_win_pct", "team_sos").collect(), expected
    )


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [
        (
            make_game_rows("g1", "ash", "oak", 1, 2, "1/5/2023"),
            [(2023, 0.0, None), (2024, 1.0, 1.0)],
        ),
        ([], [(2024, 1.0, None)]),
    ],
    ids=["result reversed", "season withdrawn"],
)
def test_rebuilding_one_season_leaves_the_others(spark, tmp_path, corrected, expected):
    seasons = (
        make_game_rows(f"g{n}", "ash", "oak", 2, 1, f"1/5/{2022 + n}") for n in (1, 2)
    )
    store_season_profiles(spark, box_scores(spark, *seasons), str(tmp_path))
    later = box_scores(
        spark, corrected, make_game_rows("g2", "ash", "oak", 0, 9, "1/5/2024")
    )
    stored = store_season_profiles(spark, later, str(tmp_path), seasons=[2023])
    rates = stored.filter("team = 'ash'").select(
        "season", "team_win_pct", "win_pct_change"
    )
    assert_same_rows(rates.collect(), expected)
