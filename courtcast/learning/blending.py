"""Blend multiple home-win probabilities using logistic regression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.probability import log_loss, logistic
from courtcast.operators.forecasters import get_latest_forecasts
from courtcast.schemas import LABEL, PROB
from courtcast.sources.scratch import materialize

_FORECASTER_BLEND_SCHEMA = (
    "forecaster_a string, forecaster_b string, games bigint, "
    "intercept double, weight_a double, weight_b double, log_loss double"
)


@dataclass(frozen=True)
class Blender:
    """An intercept and one weight per input column, on the log-odds scale."""

    intercept: float
    weights: dict[str, float]

    def probability(self, get_input: Callable[[str], Column] = F.col) -> Column:
        """Return the blended probability, using `get_input` to resolve input names to columns."""
        terms = (weight * get_input(name) for name, weight in self.weights.items())
        return logistic(sum(terms, F.lit(self.intercept)))


def fit_blender(games: DataFrame, input_cols: Sequence[str]) -> Blender:
    """Fit a blender that minimises total log loss plus an L2 penalty of `sum(weights**2) / 2`."""
    model = LogisticRegression(
        labelCol=LABEL,
        # MLlib averages the loss, so the penalty is divided by the number of games too.
        regParam=1 / games.count(),
        standardization=False,
        maxIter=2000,
        tol=1e-9,
    ).fit(games.select(LABEL, array_to_vector(F.array(*input_cols)).alias("features")))
    weights = model.coefficients.toArray().tolist()
    return Blender(model.intercept, dict(zip(input_cols, weights, strict=True)))


def blend_top_forecasters(forecasts: DataFrame) -> DataFrame:
    """Blend the latest forecasts of the two most active forecasters on the games both predicted.

    Returns one row with the coefficients and log loss, or no rows unless both outcomes occur.
    """
    empty_df = forecasts.sparkSession.createDataFrame([], _FORECASTER_BLEND_SCHEMA)
    top_two = (
        forecasts.groupBy("forecaster")
        .agg(F.count_distinct("forecast_id").alias("cases"))
        .orderBy(F.desc("cases"), "forecaster")
        .take(2)
    )
    if len(top_two) < 2:
        return empty_df

    first, second = (
        get_latest_forecasts(forecasts).filter(F.col("forecaster") == name)
        for name, _ in top_two
    )
    common_games = materialize(
        first.select("game_id", LABEL, F.col(PROB).alias("a"))
        .join(second.select("game_id", F.col(PROB).alias("b")), "game_id")
        .drop("game_id")
    )
    if common_games.select(LABEL).distinct().count() < 2:
        return empty_df

    blender = fit_blender(common_games, ["a", "b"])
    return common_games.select(
        *(F.lit(name) for name, _ in top_two),
        F.count("*"),
        *map(F.lit, (blender.intercept, *blender.weights.values())),
        F.avg(log_loss(blender.probability(), F.col(LABEL))),
    ).toDF(*empty_df.columns)
