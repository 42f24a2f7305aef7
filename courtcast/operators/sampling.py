"""Deterministic, exactly stratified train/test splits and cross-validation folds."""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courtcast.operators.ordering import SLICE_COLUMN, SlicedWindow
from courtcast.schemas import LABEL, SEED
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

TEST_FRACTION = Fraction(1, 5)
SEARCH_FOLD = "search_fold"
STACK_FOLD = "stack_fold"
FOLDS = {SEARCH_FOLD: 3, STACK_FOLD: 5}

_MAX_RUN_LENGTH = 10_000


def allocate_holdout_sizes(
    class_sizes: dict[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate `ceil(n * fraction)` rows to labels by largest remainder; lower labels win ties."""
    total_size = sum(class_sizes.values())
    holdout_size = math.ceil(total_size * fraction)
    quotas = {
        label: holdout_size * size // total_size for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        quotas,
        key=lambda label: (-(holdout_size * class_sizes[label] % total_size), label),
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_splits(
    games: DataFrame, test_share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split` ('train' or 'test') and, for train games, `search_fold` and `stack_fold`.

    Games are sorted within each label by a seeded hash of `game_id`. The first rows form the
    holdout and the rest form equal, contiguous folds. Sizes are therefore exact, row order and
    partitioning have no effect, and duplicate games stay together unless they span a split or fold
    boundary. The sort position also gives each row a unique, deterministic `game_no`. A row with
    `copies` represents that many games and is expanded into that many rows.
    """
    columns = games.drop("copies").columns
    order_by = ["_draw", *sorted(columns)]
    if "copies" in games.columns:
        game_counts = games.withColumn("_copies", F.col("copies").cast("long")).drop(
            "copies"
        )
    else:
        game_counts = games.groupBy(*columns).agg(F.count("*").alias("_copies"))
    sorted_games = _sort_into_slices(
        game_counts.withColumn("_draw", F.xxhash64(F.lit(seed), "game_id")), order_by
    )
    agg_exprs = (
        "sum(_copies) games",
        "max(_copies) most",
        "count(*) rows",
        "min(_row) first",
    )
    slice_stats = sorted(
        sorted_games.groupBy(SLICE_COLUMN, LABEL).agg(*map(F.expr, agg_exprs)).collect()
    )
    class_sizes = Counter()
    for stats in slice_stats:
        class_sizes[stats[LABEL]] += stats.games
    holdout_sizes = allocate_holdout_sizes(class_sizes, test_share)

    def lookup_by_label(values: dict[int, int]) -> Column:
        return F.when(F.col(LABEL) == 1, values.get(1, 0)).otherwise(values.get(0, 0))

    if all(stats.most == 1 and stats.games == stats.rows for stats in slice_stats):
        numbered = sorted_games.withColumn(
            "_place", _position_within_label(slice_stats)
        )
    else:
        cumulative_counts = SlicedWindow([LABEL], order_by).running_sums(
            sorted_games, _end=F.col("_copies")
        )
        runs = cumulative_counts.selectExpr(
            *columns, "_end - _copies AS _first", "_end - 1 AS _last"
        )
        if any(stats.most > _MAX_RUN_LENGTH for stats in slice_stats):
            runs = _split_long_runs(runs)
        numbered = runs.withColumn("_place", F.explode(F.sequence("_first", "_last")))
    with_train_positions = numbered.withColumns(
        {
            "_train_place": F.col("_place") - lookup_by_label(holdout_sizes),
            "_train_games": lookup_by_label(class_sizes)
            - lookup_by_label(holdout_sizes),
        }
    )
    return with_train_positions.selectExpr(
        *columns,
        f"2 * _place + {LABEL} AS game_no",
        "if(_train_place < 0, 'test', 'train') AS split",
        *(
            f"if(_train_place < 0, NULL, int(_train_place * {num_folds} DIV _train_games)) AS {name}"
            for name, num_folds in FOLDS.items()
        ),
    )


def _sort_into_slices(games: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize range partitions sorted by label and `order_by`, each with consecutive `_row`."""
    # Sorting is fast only with a high-cardinality leading key, so combine the label with the hash.
    sort_prefix = F.expr(f"shiftleft(bigint({LABEL}), 62) + shiftright(_draw, 2)")
    partitioned = games.repartitionByRange(LABEL, *order_by).sortWithinPartitions(
        sort_prefix, *order_by
    )
    id_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _position_within_label(slice_stats: Sequence[Row]) -> Column:
    """Compute 0-based positions within each label from slice offsets. Assumes one game per row."""
    offsets, running_counts = {}, Counter()
    for stats in slice_stats:
        offsets[2 * stats[SLICE_COLUMN] + stats[LABEL]] = (
            running_counts[stats[LABEL]] - stats.first
        )
        running_counts[stats[LABEL]] += stats.games
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(int(max(offsets, default=0)) + 1)
    )
    return F.expr(f"_row + array({offsets_sql})[2 * {SLICE_COLUMN} + int({LABEL})]")


def _split_long_runs(runs: DataFrame) -> DataFrame:
    """Chunk and repartition the `_first` to `_last` ranges of heavily duplicated games."""
    return (
        runs.withColumn(
            "_first", F.explode(F.sequence("_first", "_last", F.lit(_MAX_RUN_LENGTH)))
        )
        .withColumn(
            "_last", F.least(F.col("_first") + (_MAX_RUN_LENGTH - 1), F.col("_last"))
        )
        .repartition(get_shuffle_partitions(runs.sparkSession), "_first")
    )
