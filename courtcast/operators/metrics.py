"""Evaluation metrics for probabilistic predictions that do not require sorting the input.

The `cases` DataFrame has `home_win_prob`, `home_team_won` and, for margin metrics, `point_diff`.
Metrics are grouped by the `by` columns, or computed over all cases if `by` is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import divide_or_zero
from courtcast.functions.probability import (
    THRESHOLD,
    log_loss,
    predicted_class,
    probability_bin,
    squared_error,
)
from courtcast.schemas import LABEL, PROB

# (true class, predicted class) of each confusion matrix cell; a home win is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

CALIBRATION_BINS = 10
HISTOGRAM_BINS = 20
SWEEP_PERCENTAGES = range(0, 101, 5)


def per_case_metrics(
    prob: Column, label: Column, threshold: float = THRESHOLD
) -> dict[str, Column]:
    """Return the per-row expressions that average to accuracy, Brier score and log loss."""
    return {
        "accuracy": (predicted_class(prob, threshold) == label).cast("double"),
        "brier": squared_error(prob, label),
        "log_loss": log_loss(prob, label),
    }


def mean_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the case count, mean probability, home win rate, accuracy, Brier score and log loss.

    Also supports streaming DataFrames.
    """
    prob, label = F.col(PROB), F.col(LABEL)
    metrics = {
        "mean_prob": prob,
        "home_win_rate": label,
        **per_case_metrics(prob, label),
    }
    return cases.groupBy(*by).agg(
        F.count("*").alias("cases"),
        *(F.avg(value).alias(name) for name, value in metrics.items()),
    )


def _confusion_counts(threshold: float) -> list[Column]:
    label = F.col(LABEL)
    prediction = predicted_class(F.col(PROB), threshold)
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    cases: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Count cases by true and predicted class, returning all four cells even if empty."""
    cell_structs = (
        F.struct(
            F.lit(actual).alias("true_class"),
            F.lit(predicted).alias("predicted_class"),
            F.col(cell).alias("cases"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        cases.groupBy(*by)
        .agg(*_confusion_counts(threshold))
        .select(*by, F.inline(F.array(*cell_structs)))
    )


def classification_report(
    cases: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    away_support, home_support = tn + fp, tp + fn
    total = away_support + home_support

    def score_class(
        true_positives: Column, predicted_count: Column, support: Column
    ) -> list[Column]:
        f1 = divide_or_zero(2 * true_positives, predicted_count + support)
        return [
            divide_or_zero(true_positives, predicted_count),
            divide_or_zero(true_positives, support),
            f1,
        ]

    def build_row(name: str, scores: Sequence[Column], support: Column) -> Column:
        fields = ("row_name", "precision_score", "recall_score", "f1_score", "support")
        values = (F.lit(name), *scores, support)
        return F.struct(
            *(value.alias(field) for field, value in zip(fields, values, strict=True))
        )

    away = score_class(tn, tn + fn, away_support)
    home = score_class(tp, tp + fp, home_support)
    score_pairs = list(zip(away, home, strict=True))
    weighted = [
        divide_or_zero(a * away_support + h * home_support, total)
        for a, h in score_pairs
    ]
    null_score = F.lit(None).cast("double")
    rows = F.array(
        build_row("0", away, away_support),
        build_row("1", home, home_support),
        build_row(
            "accuracy", [null_score, null_score, divide_or_zero(tn + tp, total)], total
        ),
        build_row("macro avg", [(a + h) / 2 for a, h in score_pairs], total),
        build_row("weighted avg", weighted, total),
    )
    return (
        cases.groupBy(*by)
        .agg(*_confusion_counts(threshold))
        .select(*by, F.inline(rows))
    )


def threshold_sweep(
    cases: DataFrame,
    by: Sequence[str] = (),
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute confusion counts and accuracy per threshold; `is_best` flags the lowest optimal one."""
    threshold_structs = (
        F.struct(
            F.lit(percentage).alias("threshold_pct"),
            *_confusion_counts(percentage / 100),
        )
        for percentage in percentages
    )
    correct = F.col("tn") + F.col("tp")
    rank_window = Window.partitionBy(*by).orderBy(correct.desc(), "threshold_pct")
    return (
        cases.groupBy(*by)
        .agg(F.array(*threshold_structs).alias("thresholds"))
        .select(*by, F.inline("thresholds"))
        .withColumn(
            "accuracy", F.try_divide(correct, correct + F.col("fp") + F.col("fn"))
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def operating_points(cases: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Compute confusion counts, accuracy, and per-class precision and recall at each threshold."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    total = tn + fp + fn + tp
    ratios = {
        "accuracy": (tn + tp, total),
        "home_precision": (tp, tp + fp),
        "home_recall": (tp, tp + fn),
        "away_precision": (tn, tn + fn),
        "away_recall": (tn, tn + fp),
    }
    return threshold_sweep(cases, (), percentages).select(
        "threshold_pct",
        total.alias("test_games"),
        *CONFUSION_CELLS,
        *(divide_or_zero(*terms).alias(name) for name, terms in ratios.items()),
    )


def calibration_bins(
    cases: DataFrame, by: Sequence[str] = (), bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean probability and actual win rate per half-open bin, excluding probability 1."""
    return _aggregate_bins(cases, by, probability_bin(F.col(PROB), bins), bins)


def probability_histogram(
    cases: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count cases per probability bin; the last bin includes 1."""
    bin_index = F.least(probability_bin(F.col(PROB), bins), F.lit(bins - 1))
    return _aggregate_bins(cases, by, bin_index, bins).select(*by, "bin", "cases")


def _aggregate_bins(
    cases: DataFrame, by: Sequence[str], bin_index: Column, bins: int
) -> DataFrame:
    """Aggregate cases into one row per bin from 0 to `bins - 1`, including empty bins."""
    bin_stats = F.struct(
        F.count("*").alias("cases"),
        F.avg(PROB).alias("mean_prob"),
        F.avg(LABEL).alias("win_rate"),
    )
    return (
        cases.groupBy(*by, bin_index.alias("bin"))
        .agg(bin_stats.alias("content"))
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "content"))).alias(
                "filled"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("content", F.try_element_at("filled", F.col("bin")))
        .select(*by, "bin", "content.*")
        .fillna(0, ["cases"])
    )
