"""Use spare cores to parallelize across fits instead of splitting games into smaller partitions.

A task's histograms for a fit are the same size regardless of its row count. When there are more
cores than the data requires, tasks are therefore grouped into *lanes*. Each lane gets a replica of
the games and a subset of the boosted fits. Forest fits share computation with each other, so their
games are split across the lanes instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.learning.binning import FitSpec

# Maximum load per task when using lanes, as a multiple of the evenly balanced load.
_MAX_LOAD_FACTOR = 1.15


def partition_into_lanes(
    games: DataFrame, fits: Sequence[FitSpec], min_tasks_per_lane: int, max_tasks: int
) -> DataFrame:
    """Partition binned games into lanes of at least `min_tasks_per_lane`, up to `max_tasks` total.

    Each fit sees each of its games exactly once. Returns `games` unchanged if the fits cannot be
    balanced across lanes.
    """
    boosted_fits = [
        fit_no for fit_no, fit in enumerate(fits) if fit.learner.builds_on_earlier_trees
    ]
    if (max_lanes := min(max_tasks // min_tasks_per_lane, len(boosted_fits))) < 2:
        return games
    game_counts = games.selectExpr(
        *(f"count_if(seen[{fit_no}])" for fit_no in boosted_fits)
    ).first()
    for num_lanes in range(max_lanes, 1, -1):
        lane_by_fit, max_load = _assign_lanes(
            dict(zip(boosted_fits, game_counts, strict=True)), num_lanes
        )
        if (
            max_load / (max_tasks // num_lanes)
            <= _MAX_LOAD_FACTOR * sum(game_counts) / max_tasks
        ):
            return _replicate_to_lanes(
                games, len(fits), lane_by_fit, num_lanes, max_tasks // num_lanes
            )
    return games


def _assign_lanes(
    game_counts: Mapping[int, int], num_lanes: int
) -> tuple[dict[int, int], int]:
    """Greedily balance fits by game count, returning each fit's lane and the maximum lane load."""
    lane_by_fit, loads = {}, [0] * num_lanes
    for fit_no in sorted(game_counts, key=game_counts.get, reverse=True):
        lane_by_fit[fit_no] = loads.index(min(loads))
        loads[lane_by_fit[fit_no]] += game_counts[fit_no]
    return lane_by_fit, max(loads)


def _replicate_to_lanes(
    games: DataFrame,
    num_fits: int,
    lane_by_fit: Mapping[int, int],
    num_lanes: int,
    tasks_per_lane: int,
) -> DataFrame:
    hash_lane_sql = f"pmod(shiftright(key, 32), {num_lanes})"
    seen_sql = ", ".join(
        f"seen[{fit_no}] AND lane = {lane_by_fit.get(fit_no, hash_lane_sql)}"
        for fit_no in range(num_fits)
    )
    return (
        games.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1))))
        .withColumn("seen", F.expr(f"array({seen_sql})"))
        .repartitionById(
            num_lanes * tasks_per_lane,
            F.expr(f"int(lane * {tasks_per_lane} + pmod(key, {tasks_per_lane}))"),
        )
        .drop("lane")
    )
