"""Monte Carlo estimates of each team's regional title and top-four odds in the round robin.

All seasons are simulated together for each tile of fixtures (a home block and an away block).
Tasks emit only per-team win counts and the top teams of each block, so a roster of any size can be
distributed across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.ordering import SlicedWindow, top_n_per_group
from courtcast.operators.ranking import score_fixtures
from courtcast.operators.scoring import Scorer
from courtcast.schemas import PROB, SEED, SIDES
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

NUM_SIMULATED_SEASONS = 2500
TOP_PLACES = 4
TEAMS_PER_BLOCK = 128


def region_title_odds(
    teams_df: DataFrame,
    scorer: Scorer,
    num_seasons: int = NUM_SIMULATED_SEASONS,
    seed: int = SEED,
    block_teams: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Estimate `title_prob` and `top_four_prob` for each team from `get_eligible_teams`.

    Each probability is a fraction of the simulated seasons. Teams are ranked by wins within their
    region, with ties broken by roster order. The standard error is at most
    0.5 / sqrt(`num_seasons`). The random draws depend only on the seed and the roster.
    """
    numbered_df = SlicedWindow(["roster_id"], ["roster_pos"]).number(teams_df, "seat")
    team_blocks_df = materialize(
        numbered_df.withColumn("block", F.expr(f"(seat - 1) DIV {block_teams}"))
    )
    # Initialize every team with zero wins so that teams without fixtures are still ranked.
    zero_wins = F.array_repeat(F.lit(0), num_seasons).alias("wins")
    initial_wins_df = team_blocks_df.select(
        "roster_id", "block", "seat", "region", zero_wins
    )
    tile_keys = ["roster_id", "home_block", "away_block"]
    # Tiles are small but compute-heavy, so set the partition count explicitly, not by data size.
    wins_df = (
        score_fixtures(team_blocks_df, scorer)
        .select(
            *tile_keys, "home_seat", "away_seat", "home_region", "away_region", PROB
        )
        .withColumn("seed", F.xxhash64(F.lit(seed), *tile_keys))
        .repartition(get_shuffle_partitions(teams_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda fixtures: _simulate_wins(fixtures, num_seasons),
            initial_wins_df.schema.toNullable(),
        )
        .unionByName(initial_wins_df)
    )
    candidates_df = wins_df.groupBy("roster_id", "block", "region").applyInArrow(
        _top_teams_in_block,
        "roster_id long, region string, season long, seat long, wins long",
    )
    order_by = [F.desc("wins"), "seat"]
    odds_df = (
        top_n_per_group(
            candidates_df,
            ["roster_id", "region", "season"],
            order_by,
            TOP_PLACES,
            "place",
        )
        .groupBy("roster_id", "seat")
        .agg(
            (F.count_if(F.col("place") == 1) / num_seasons).alias("title_prob"),
            (F.count("*") / num_seasons).alias("top_four_prob"),
        )
    )
    return (
        team_blocks_df.join(odds_df, ["roster_id", "seat"], "left")
        .select("roster_id", "team", "region", "title_prob", "top_four_prob")
        .fillna(0.0, ["title_prob", "top_four_prob"])
    )


def _simulate_wins(fixtures: pa.Table, num_seasons: int) -> pa.Table:
    """Simulate one tile's fixtures and return per-season `wins` for its home and away teams."""
    fixtures = fixtures.sort_by([(f"{side}_seat", "ascending") for side in SIDES])
    rng = np.random.default_rng(abs(fixtures["seed"][0].as_py()))
    home_win_probs = fixtures[PROB].to_numpy().astype(np.float32)
    (_, home_indices, _), (_, away_indices, away_inverse) = (
        np.unique(fixtures[f"{side}_seat"], return_index=True, return_inverse=True)
        for side in SIDES
    )
    home_wins = []
    away_wins = np.zeros((len(away_indices), num_seasons), np.int32)
    for fixture_indices in np.split(np.arange(len(fixtures)), home_indices[1:]):
        home_won = (
            rng.random((len(fixture_indices), num_seasons), np.float32)
            < home_win_probs[fixture_indices, None]
        )
        home_wins.append(home_won.sum(axis=0, dtype=np.int32))
        away_wins[away_inverse[fixture_indices]] += ~home_won

    def build_wins_table(
        side: str, row_indices: np.ndarray, wins: list[np.ndarray]
    ) -> pa.Table:
        column_mapping = {
            f"{side}_{name}": name for name in ("block", "seat", "region")
        }
        teams = (
            fixtures.select(["roster_id", *column_mapping])
            .rename_columns(column_mapping)
            .take(row_indices)
        )
        return teams.append_column("wins", pa.array(wins))

    return pa.concat_tables(
        map(
            build_wins_table,
            SIDES,
            (home_indices, away_indices),
            (home_wins, list(away_wins)),
        )
    )


def _top_teams_in_block(partial_wins: pa.Table) -> pa.Table:
    """Sum wins per team for one block and region, keeping the top `TOP_PLACES` per season."""
    partial_wins = partial_wins.sort_by("seat")
    team_numbers, group_starts = np.unique(partial_wins["seat"], return_index=True)
    wins = np.add.reduceat(
        np.stack(partial_wins["wins"].to_numpy()), group_starts, dtype=np.int64
    )
    top_indices = np.argsort(-wins, axis=0, kind="stable")[:TOP_PLACES]
    key_columns = {
        name: pa.repeat(partial_wins[name][0], top_indices.size)
        for name in ("roster_id", "region")
    }
    result_columns = {
        "season": np.indices(top_indices.shape)[1],
        "seat": team_numbers[top_indices],
        "wins": np.take_along_axis(wins, top_indices, axis=0),
    }
    return pa.table(
        key_columns | {name: matrix.ravel() for name, matrix in result_columns.items()}
    )
