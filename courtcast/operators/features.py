"""Game features: both teams' profiles, rest and travel, and profile differences and ratios."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import row_weight, finite_or_null, weighted_mean
from courtcast.operators.games import GAME_COLUMNS, labelled_games
from courtcast.operators.joins import prefix_columns, skew_join
from courtcast.operators.profiles import PROFILE_COLUMNS
from courtcast.schemas import CONTEXT_COLUMNS, LABEL, SIDES, STATS, STRENGTH_COLUMNS

PAIRINGS = ("named", "positional")
RATIO_SMOOTHING = 1e-6
CONTEXT_FEATURES = tuple(f"{side}_{name}" for side in SIDES for name in CONTEXT_COLUMNS)


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input features: 64 when all 13 statistics are used.

    The 'named' pairing compares each home feature with the matching away feature. The 'positional'
    pairing compares the first half of the profile features with the second half, element-wise. That
    pairs mismatched statistics, and exists to reproduce models that were built that way.
    Both produce the same column names, so a model is saved together with its feature set.
    """

    pairing: str = "named"
    stats: tuple[str, ...] = STATS

    def __post_init__(self) -> None:
        if self.pairing not in PAIRINGS:
            raise ValueError(f"pairing must be one of {PAIRINGS}, not {self.pairing!r}")
        if not set(self.stats) <= set(STATS):
            raise ValueError(f"stats must be among {STATS}")

    @property
    def base(self) -> list[str]:
        """Names of the untransformed features: profiles, then rest and travel."""
        return [*self._profile(), *CONTEXT_FEATURES]

    @property
    def derived(self) -> list[str]:
        """Names of the difference and ratio features for each compared pair."""
        return list(self._comparisons())

    @property
    def names(self) -> list[str]:
        """All feature names, in vector order."""
        return [*self.base, *self.derived]

    @property
    def compared(self) -> dict[str, tuple[str, str]]:
        """Mapping from each comparison name to the base features in its difference and ratio."""
        names = (*self.stats, *STRENGTH_COLUMNS)
        profile_cols = self._profile()
        if self.pairing == "named":
            operands = (
                [name for name in profile_cols if name.startswith(side)]
                for side in SIDES
            )
        else:
            operands = profile_cols[: len(names)], profile_cols[len(names) :]
        return {
            name: (left, right)
            for name, left, right in zip(names, *operands, strict=True)
        }

    def add_to(self, games: DataFrame) -> DataFrame:
        """Add all feature columns to games already joined with both teams' profiles.

        Missing columns default to 0, whereas missing or non-finite values are left as null.
        """
        existing_cols = set(games.columns)
        base = {name: F.lit(0.0) for name in self.base if name not in existing_cols}
        base |= {
            name: finite_or_null(name)
            for name in CONTEXT_FEATURES
            if name in existing_cols
        }
        comparisons = (f"{sql} AS {name}" for name, sql in self._comparisons().items())
        return games.drop(*self.derived).withColumns(base).selectExpr("*", *comparisons)

    def _profile(self) -> list[str]:
        averages = [f"{side}_avg_{stat}" for side in SIDES for stat in self.stats]
        return [
            *averages,
            *(f"{side}_{name}" for side in SIDES for name in STRENGTH_COLUMNS),
        ]

    def _comparisons(self) -> dict[str, str]:
        exprs = {}
        for name, (left, right) in self.compared.items():
            exprs[f"diff_{name}"] = f"{left} - {right}"
            exprs[f"ratio_{name}"] = (
                f"try_divide({left} + {RATIO_SMOOTHING:e}, {right} + {RATIO_SMOOTHING:e})"
            )
        return exprs


def join_profiles(
    games: DataFrame, profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the profiles of `home_team` and `away_team`. Unmatched teams get nulls.

    If a team has multiple profiles, `by` lists the extra join keys, which must exist for each side.
    """
    keys = ["team", *by]
    profiles = profiles.selectExpr(*keys, *PROFILE_COLUMNS)
    for side in SIDES:
        join_keys = [f"{side}_{name}" for name in keys]
        games = skew_join(games, prefix_columns(profiles, side), join_keys, "left")
    return games


def training_features(
    box_scores: DataFrame,
    profiles: DataFrame,
    features: FeatureSet = FeatureSet(),
    label_col: str = LABEL,
    counted: bool = False,
) -> DataFrame:
    """Return one row per played game with its ID, teams, label (or `point_diff`) and features.

    Profiles built from the same box scores leak each game's own result. Pass profiles of earlier
    games to avoid target leakage. With `counted`, each row represents `copies` identical games.
    """
    games = join_profiles(labelled_games(box_scores, counted=counted), profiles)
    weight_cols = ["copies"] if counted else []
    return features.add_to(games).selectExpr(
        *GAME_COLUMNS, label_col, *features.names, *weight_cols
    )


def feature_summary(games: DataFrame, features: FeatureSet = FeatureSet()) -> DataFrame:
    """Summarize each feature's null count, range, mean, standard deviation and label correlation."""
    names = features.names
    values = games.select(
        LABEL,
        row_weight(games).alias("each"),
        F.posexplode(F.array(*names)).alias("slot", "value"),
    )
    # Apply Spark's built-in aggregates per label and weight, then merge the partial results.
    partials = values.groupBy("slot", LABEL, "each").agg(
        (F.count("value") * F.col("each")).alias("size"),
        (F.count_if(F.col("value").isNull()) * F.col("each")).alias("nulls"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    size = F.col("size")
    mean = F.col("mean")
    window = Window.partitionBy("slot")
    overall_mean = F.try_divide(
        F.sum(mean * size).over(window), F.sum(size).over(window)
    )
    offset = F.col("offset")
    positive_rate = weighted_mean(F.col(LABEL), size)
    stddev = F.sqrt(weighted_mean(F.col("variance") + offset * offset, size))
    covariance = weighted_mean(offset * F.col(LABEL), size)
    label_corr = F.try_divide(
        covariance, stddev * F.sqrt(positive_rate * (1 - positive_rate))
    )
    summary = (
        partials.withColumn("offset", mean - overall_mean)
        .groupBy("slot")
        .agg(
            F.sum(size).alias("known"),
            F.sum("nulls").alias("missing"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            weighted_mean(mean, size).alias("mean_value"),
            stddev.alias("std_value"),
            F.when(F.min("low") < F.max("high"), label_corr).alias("label_corr"),
        )
    )
    indexed_features = games.sparkSession.range(1).select(
        F.posexplode(F.lit(names)).alias("slot", "feature")
    )
    return (
        indexed_features.join(summary, "slot", "left")
        .fillna(0, ["known", "missing"])
        .select("feature", *summary.columns)
    )
