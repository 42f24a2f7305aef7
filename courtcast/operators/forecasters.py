"""Evaluation of published forecasts: forecaster comparisons, error analysis and monthly trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import indicator
from courtcast.functions.probability import predicted_class, squared_error
from courtcast.operators.curves import classification_metrics
from courtcast.operators.games import filter_by_side
from courtcast.operators.joins import prefix_columns, skew_join
from courtcast.operators.metrics import per_case_metrics
from courtcast.operators.ordering import top_n_per_group
from courtcast.schemas import LABEL, MARGIN, PROB
from courtcast.sources.scratch import materialize

MISSES_PER_MONTH = 10


def is_valid_probability() -> Column:
    """Return whether `home_win_prob` is in [0, 1]. NaN is invalid."""
    return F.col(PROB).between(0.0, 1.0)


def has_final_scores() -> Column:
    """Return whether both final scores are non-null."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def home_won() -> Column:
    """Return 1 for a home win and 0 for a loss or tie."""
    return indicator(F.col("home_score") > F.col("away_score"))


def issue_period(unit: str) -> Column:
    """Truncate `issued_at` to the first day of its 'week' or 'month'."""
    return F.trunc(F.to_date("issued_at"), unit)


def forecast_cases(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with final scores and a valid probability, and add the label and margin."""
    margin = F.try_subtract("home_score", "away_score")
    valid_forecasts = forecasts.filter(has_final_scores() & is_valid_probability())
    return valid_forecasts.withColumns({LABEL: home_won(), MARGIN: margin})


def get_latest_forecasts(cases: DataFrame) -> DataFrame:
    """Return the latest forecast for each game and forecaster."""
    return (
        cases.filter(F.col("game_id").isNotNull())
        .groupBy("game_id", "forecaster")
        .agg(*(F.max_by(name, "forecast_id").alias(name) for name in (PROB, LABEL)))
    )


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute accuracy, Brier score, log loss and the skipped row count for each forecaster."""
    is_valid = has_final_scores() & is_valid_probability()
    label = home_won()
    metrics = {"home_win_rate": label, **per_case_metrics(F.col(PROB), label)}
    return forecasts.groupBy("forecaster").agg(
        F.count_if(is_valid).alias("cases"),
        (F.count("*") - F.count_if(is_valid)).alias("skipped"),
        *(
            F.avg(F.when(is_valid, metric)).alias(name)
            for name, metric in metrics.items()
        ),
    )


def compare_forecasters(cases: DataFrame) -> DataFrame:
    """Run a paired Brier score comparison for each pair of forecasters on their shared games."""
    predictions = materialize(
        get_latest_forecasts(cases).select(
            "game_id",
            "forecaster",
            squared_error(F.col(PROB), F.col(LABEL)).alias("error"),
            predicted_class(F.col(PROB)).alias("pick"),
        )
    )
    # Each game now has at most one row per forecaster, so the self-join has no skewed keys.
    left, right = (
        prefix_columns(predictions, prefix, ["game_id"]) for prefix in ("a", "b")
    )
    diff_stddev = F.stddev_samp(F.col("a_error") - F.col("b_error"))
    return (
        left.join(right, "game_id")
        .withColumnsRenamed(
            {"a_forecaster": "forecaster_a", "b_forecaster": "forecaster_b"}
        )
        .filter("forecaster_a < forecaster_b")
        .groupBy("forecaster_a", "forecaster_b")
        .agg(
            F.count("*").alias("games"),
            F.avg("a_error").alias("brier_a"),
            F.avg("b_error").alias("brier_b"),
            (diff_stddev / F.sqrt(F.count("*"))).alias("std_error"),
            F.count_if(F.col("a_pick") != F.col("b_pick")).alias("disagreements"),
        )
    )


def error_by_team(cases: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Compute expected wins, actual wins and Brier score per forecaster and team."""
    per_game = cases.groupBy("game_id", "forecaster").agg(
        F.count("*").alias("cases"),
        F.sum(PROB).alias("home_chances"),
        F.sum(squared_error(F.col(PROB), F.col(LABEL))).alias("errors"),
        F.sum(LABEL).alias("home_wins"),
        F.count_if(F.col("away_score") > F.col("home_score")).alias("away_wins"),
    )
    sides = (
        filter_by_side(box_scores)
        .select("game_id", "team", "home_away")
        .dropna()
        .distinct()
    )
    is_home = F.col("home_away") == "home"
    expected_home_wins = F.col("home_chances")
    expected = F.when(is_home, expected_home_wins).otherwise(
        F.col("cases") - expected_home_wins
    )
    return (
        skew_join(per_game, sides, ["game_id"], "inner")
        .groupBy("forecaster", "team")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum(expected).alias("expected_wins"),
            F.sum(
                F.when(is_home, F.col("home_wins")).otherwise(F.col("away_wins"))
            ).alias("wins"),
            (F.sum("errors") / F.sum("cases")).alias("brier"),
        )
    )


def worst_misses(cases: DataFrame, n: int = MISSES_PER_MONTH) -> DataFrame:
    """Return the `n` most confident incorrect predictions per forecaster and month."""
    keys = ["forecaster", "month_start"]
    detail_cols = ["forecast_id", "game_id", "miss_size", MARGIN]
    misses = (
        cases.filter(predicted_class(F.col(PROB)) != F.col(LABEL))
        .withColumn("month_start", issue_period("month"))
        .withColumn("miss_size", F.abs(F.col(PROB) - F.col(LABEL)))
        .select(*keys, *detail_cols)
        .distinct()
    )
    top_misses = top_n_per_group(
        misses, keys, [F.desc("miss_size"), "forecast_id"], n, "miss_rank"
    )
    return top_misses.select(*keys, "miss_rank", *detail_cols)


def monthly_auc(
    cases: DataFrame, bins: int = 1024, tolerance: float = 0.004
) -> DataFrame:
    """Compute each forecaster's monthly and cumulative AUC to within `tolerance`.

    AUC is approximated from histograms, so error arises only from pairs within a bin that holds
    multiple distinct probabilities. Falls back to exact AUC if the error bound exceeds `tolerance`.
    """
    monthly = cases.select(
        "forecaster", issue_period("month").alias("issued"), PROB, LABEL
    )
    histograms = materialize(
        monthly.groupBy(
            "forecaster", "issued", F.floor(F.col(PROB) * bins).alias("bin")
        ).agg(
            F.sum(LABEL).alias("positives"),
            F.count_if(F.col(LABEL) == 0).alias("negatives"),
            F.min(PROB).alias("lowest"),
            F.max(PROB).alias("highest"),
        )
    )
    spans = _expand_month_spans(histograms)
    join_keys = ["forecaster", "issued"]
    span_keys = ["forecaster", "month_start", "running"]
    estimates = materialize(
        _histogram_auc(histograms.join(spans, join_keys), span_keys)
    )

    over_tolerance = estimates.filter(F.col("uncertainty") > tolerance)
    if not over_tolerance.isEmpty():
        fallback_cases = skew_join(
            monthly, spans.join(over_tolerance, span_keys, "semi"), join_keys, "inner"
        )
        exact = classification_metrics(fallback_cases, span_keys).selectExpr(
            *span_keys, "roc_auc AS exact_auc"
        )
        estimates = estimates.join(exact, span_keys, "left")
        estimates = estimates.withColumn("auc", F.coalesce("exact_auc", "auc"))

    is_cumulative = F.col("running")
    return estimates.groupBy("forecaster", "month_start").agg(
        F.max(F.when(~is_cumulative, F.col("cases"))).alias("cases"),
        F.max(F.when(~is_cumulative, F.col("auc"))).alias("month_auc"),
        F.max(F.when(is_cumulative, F.col("auc"))).alias("running_auc"),
    )


def _expand_month_spans(histograms: DataFrame) -> DataFrame:
    """Map each `issued` month to its single-month span and every cumulative span containing it."""
    window = Window.partitionBy("forecaster").orderBy(F.desc("issued"))
    is_issue_month = F.col("month_start") == F.col("issued")
    cumulative_flags = F.when(is_issue_month, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return (
        histograms.select("forecaster", "issued")
        .distinct()
        .withColumn("month_start", F.collect_list("issued").over(window))
        .withColumn("month_start", F.explode("month_start"))
        .withColumn("running", F.explode(cumulative_flags))
    )


def _histogram_auc(histograms: DataFrame, span_keys: list[str]) -> DataFrame:
    """Return each span's case count, approximate `auc` and error bound (`uncertainty`).

    Cases in the same bin are treated as ties.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    window = Window.partitionBy(*span_keys).orderBy(F.desc("bin"))
    num_pairs = F.sum(positives) * F.sum(negatives)
    ambiguous_pairs = F.when(F.col("mixed"), positives * negatives).otherwise(0.0)
    return (
        histograms.groupBy(*span_keys, "bin")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives")),
            (F.min("lowest") < F.max("highest")).alias("mixed"),
        )
        .withColumn("hits", F.sum(positives).over(window))
        .groupBy(*span_keys)
        .agg(
            F.sum(F.col("positives") + negatives).alias("cases"),
            F.try_divide(
                F.sum(negatives * (F.col("hits") - positives / 2)), num_pairs
            ).alias("auc"),
            F.try_divide(F.sum(ambiguous_pairs) / 2, num_pairs).alias("uncertainty"),
        )
    )
