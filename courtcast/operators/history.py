"""Historical team profiles: per season, before each game date, and over a rolling window.

Rows are pre-aggregated by team and date, so every window's size is bounded by the number of dates
rather than by a team's row count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.functions.numbers import finite_or_null
from courtcast.functions.records import rebatch
from courtcast.operators.games import (
    filter_valid_dates,
    explode_sides,
    team_margin,
    pair_distinct_sides,
    win_indicator,
)
from courtcast.operators.joins import skew_join
from courtcast.operators.profiles import (
    PROFILE_COLUMNS,
    TOTAL_COLUMNS,
    team_averages,
    team_totals,
    totals_to_averages,
    with_schedule_strength,
)
from courtcast.schemas import STATS
from courtcast.sources.scratch import materialize

FORM_DAYS = 28

_DAY = ("team", "season", "game_date")
_BLOCK_ROWS = 100_000


def filter_dated_team_rows(box_scores: DataFrame) -> DataFrame:
    """Return the box scores with a non-null team and a valid date, adding `season`."""
    return filter_valid_dates(box_scores).filter(F.col("team").isNotNull())


def team_season_window() -> WindowSpec:
    """Return a window partitioned by team and season and ordered by game date."""
    return Window.partitionBy("team", "season").orderBy(F.unix_date("game_date"))


def season_profiles(dated: DataFrame) -> DataFrame:
    """Build single-season team profiles from the output of `filter_dated_team_rows`."""
    return with_schedule_strength(team_averages(dated, ["season"]), dated, ["season"])


def with_win_pct_change(profiles: DataFrame) -> DataFrame:
    """Add the season-over-season change in win rate, null if the previous season is missing."""
    previous_season = Window.partitionBy("team").orderBy("season").rangeBetween(-1, -1)
    change = F.col("team_win_pct") - F.first("team_win_pct").over(previous_season)
    return profiles.withColumn("win_pct_change", change)


def pregame_profiles(box_scores: DataFrame) -> DataFrame:
    """Build a point-in-time profile per team and game date from that season's earlier rows.

    Unlike a whole-table profile, it cannot leak a game's result into that game's features.
    """
    dated = filter_dated_team_rows(box_scores)
    prior_window = team_season_window().rowsBetween(Window.unboundedPreceding, -1)
    running_window = team_season_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    game_days = team_totals(dated, ["season", "game_date"]).select(
        *_DAY,
        (
            F.sum("wins").over(running_window) / F.sum("games").over(running_window)
        ).alias("rate_after"),
        F.lead("game_date").over(team_season_window()).alias("next_day"),
    )
    deltas = _schedule_deltas(dated, game_days).filter(F.col("game_date").isNotNull())
    # The totals are wide, so the daily sums, schedule deltas and running sums share one shuffle.
    prior_totals = (
        _partial_totals(dated)
        .unionByName(deltas, allowMissingColumns=True)
        .repartition("team", "season")
        .groupBy(*_DAY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*TOTAL_COLUMNS, "rates", "opponents")
            )
        )
        .select(
            *_DAY,
            (
                F.sum("rates").over(running_window)
                / F.sum("opponents").over(running_window)
            ).alias("team_sos"),
            *(F.sum(name).over(prior_window).alias(name) for name in TOTAL_COLUMNS),
        )
    )
    return totals_to_averages(prior_totals).select(
        "team",
        "game_date",
        F.zeroifnull("games").alias("prior_games"),
        *PROFILE_COLUMNS,
    )


def _partial_totals(dated: DataFrame) -> DataFrame:
    """Pre-aggregate `TOTAL_COLUMNS` by team and date within each batch to reduce team skew."""
    measures = {"games": F.lit(1).cast("long"), "wins": win_indicator().cast("long")}
    for stat in STATS:
        measures[f"sum_{stat}"] = F.col(stat).cast("double")
        measures[f"known_{stat}"] = F.col(stat).isNotNull().cast("long")
    projected = dated.select(
        *_DAY, *(measures[name].alias(name) for name in TOTAL_COLUMNS)
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BLOCK_ROWS):
            grouped = pa.table(batch).group_by(list(_DAY), use_threads=False)
            sums = grouped.aggregate([(name, "sum") for name in TOTAL_COLUMNS])
            sums = sums.select([*_DAY, *(f"{name}_sum" for name in TOTAL_COLUMNS)])
            yield from sums.rename_columns(batch.schema.names).to_batches()

    return projected.mapInArrow(aggregate_batches, projected.schema.toNullable())


def _schedule_deltas(dated: DataFrame, days: DataFrame) -> DataFrame:
    """Compute per-game-date deltas of a team's past `opponents` count and their summed `rates`.

    A game contributes the opponent's win rate as of the end of that day, and each of the opponent's
    later game dates contributes the change in that rate. Each delta is assigned to the team's own
    next game date, which is looked up in a daily calendar of its season.
    """
    sorted_days = F.sort_array(
        F.collect_list(F.struct("game_date", "next_day", "rate_after"))
    )
    timelines = materialize(
        days.groupBy("team", "season").agg(sorted_days.alias("days"))
    )
    opponents = timelines.selectExpr(
        "team AS opponent",
        "season",
        "days.game_date AS dates",
        "days.rate_after AS rates",
    )
    calendars = timelines.selectExpr(
        "team",
        "season",
        "days[0].game_date AS first_day",
        """flatten(transform(days, day ->
            array_repeat(day.next_day, zeroifnull(datediff(day.next_day, day.game_date)))
        )) AS next_days""",
    )
    team_games = explode_sides(
        pair_distinct_sides(dated, ["game_date"], ["season"])
    ).selectExpr(
        "team",
        "opponent",
        "season",
        "copies",
        "if(side = 'home', home_game_date, away_game_date) AS own_day",
        "if(side = 'home', away_game_date, home_game_date) AS their_day",
    )
    game_position = F.array_position("dates", F.col("their_day"))
    rates_since_game = skew_join(
        team_games, opponents, ["opponent", "season"], "inner"
    ).withColumns(
        {
            name: F.slice(name, game_position, F.size(name))
            for name in ("dates", "rates")
        }
    )
    return (
        skew_join(rates_since_game, calendars, ["team", "season"], "inner")
        .select("*", F.posexplode("dates").alias("place", "changed_on"))
        .selectExpr(
            "team",
            "season",
            "get(next_days, datediff(greatest(changed_on, own_day), first_day)) AS game_date",
            "copies * (rates[place] - zeroifnull(get(rates, place - 1))) AS step",
            "if(place = 0, copies, 0) AS newly_met",
        )
        .groupBy("team", "season", "game_date")
        .agg(F.sum("step").alias("rates"), F.sum("newly_met").alias("opponents"))
    )


def recent_form(box_scores: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Compute a team's games, win rate, mean margin and miles in the `days` before each game date."""
    daily_aggs = {
        "games": F.count("*"),
        "wins": F.sum(win_indicator()),
        "margin_sum": F.sum(team_margin()),
        "margins": F.count(team_margin()),
        "miles": F.sum(finite_or_null("travel_dist")),
    }
    lookback = (
        Window.partitionBy("team")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-days, -1)
    )
    return (
        filter_dated_team_rows(box_scores)
        .groupBy("team", "game_date")
        .agg(*(aggregate.alias(name) for name, aggregate in daily_aggs.items()))
        .withColumns({name: F.sum(name).over(lookback) for name in daily_aggs})
        .select(
            "team",
            "game_date",
            F.zeroifnull("games").alias("games"),
            F.try_divide("wins", "games").alias("win_pct"),
            F.try_divide("margin_sum", "margins").alias("mean_margin"),
            F.zeroifnull("miles").alias("miles"),
        )
    )
