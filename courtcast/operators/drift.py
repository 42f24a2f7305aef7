"""Feature drift between a model's training data and the games to be scored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import row_weight
from courtcast.operators.features import FeatureSet
from courtcast.operators.joins import union_all
from courtcast.operators.tallies import running_counts

_DATASETS = ("train", "matchup")
_DECIMALS = 9
_NUM_BINS = 10
_PSEUDO_COUNT = 0.5


def feature_drift(
    train: DataFrame, matchups: DataFrame, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Compute exact drift metrics between two feature tables, with one row per `feature`.

    `train_missing` and `matchup_missing` are null rates. `out_of_range` counts matchup values
    outside the training range, and `ks_distance` is the Kolmogorov-Smirnov distance; both require
    non-null values in both tables. `stability_index` is the population stability index over the
    training deciles plus a null bin. About 0.25 or higher usually indicates a major shift.
    """
    combined = union_all(
        df.select(
            F.lit(name).alias("set"), row_weight(df).alias("copies"), *features.names
        )
        for name, df in zip(_DATASETS, (train, matchups), strict=True)
    )
    values = F.transform(
        F.array(*features.names), lambda value: F.round(value, _DECIMALS)
    )
    cumulative = running_counts(
        combined, values, F.col("set") == _DATASETS[1], _DATASETS
    )
    metrics = _compute_drift_metrics(_aggregate_bins(cumulative))
    indexed_features = F.posexplode(F.lit(features.names)).alias("slot", "feature")
    result = (
        train.sparkSession.range(1)
        .select(indexed_features)
        .join(metrics, "slot", "left")
    )
    return result.drop("slot").fillna(0.0, ["stability_index"])


def _aggregate_bins(cumulative: DataFrame) -> DataFrame:
    """Return per-bin row counts for both datasets, with partial out-of-range and KS aggregates."""
    train_size = F.col("all_train_so_far")
    cum_count = F.col("train_so_far")
    count_below = cum_count - F.col("train")
    not_null = F.col("value").isNotNull()
    # Bin edge k is the training value at position ceil(k * train_size / 10).
    above_edges = (
        (train_size > 0) & (k * train_size <= _NUM_BINS * count_below)
        for k in range(1, _NUM_BINS)
    )
    cdfs = (F.try_divide(f"{name}_so_far", f"all_{name}_so_far") for name in _DATASETS)
    is_out_of_range = not_null & ((cum_count == 0) | (count_below == train_size))
    return cumulative.groupBy(
        "slot", F.when(not_null, sum(flag.cast("int") for flag in above_edges))
    ).agg(
        *(F.sum(name).alias(name) for name in _DATASETS),
        F.sum(F.when(is_out_of_range, F.col("matchup")).otherwise(0)).alias("outside"),
        F.max(F.abs(F.try_subtract(*cdfs))).alias("gap"),
        F.bool_and(~not_null).alias("of_nulls"),
    )


def _compute_drift_metrics(bins: DataFrame) -> DataFrame:
    def smoothed_proportion(name: str) -> Column:
        total_rows = F.sum(name).over(Window.partitionBy("slot"))
        return (F.col(name) + _PSEUDO_COUNT) / (
            total_rows + (_NUM_BINS + 1) * _PSEUDO_COUNT
        )

    def null_rate(name: str) -> Column:
        null_count = F.sum(F.when(F.col("of_nulls"), F.col(name)).otherwise(0))
        return F.try_divide(null_count, F.sum(name)).alias(f"{name}_missing")

    expected, actual = map(smoothed_proportion, _DATASETS)
    return (
        bins.withColumn("shift", (actual - expected) * F.log(actual / expected))
        .groupBy("slot")
        .agg(
            *map(null_rate, _DATASETS),
            F.when(F.max("gap").isNotNull(), F.sum("outside")).alias("out_of_range"),
            F.max("gap").alias("ks_distance"),
            F.sum("shift").alias("stability_index"),
        )
    )
