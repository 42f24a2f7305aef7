"""Exact ranking metrics for predicted probabilities: AUC, curves and correlations.

Cases are counted per distinct probability, and cumulative counts use sliced windows so that groups
of any size are distributed across the cluster. See `metrics` for the inputs and `by`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import (
    row_weight,
    correlation,
    indicator,
    has_multiple_values,
)
from courtcast.functions.probability import THRESHOLD, predicted_class
from courtcast.operators.joins import skew_join
from courtcast.operators.metrics import CONFUSION_CELLS, per_case_metrics
from courtcast.operators.ordering import SlicedWindow
from courtcast.schemas import LABEL, MARGIN, PROB
from courtcast.sources.scratch import materialize


def class_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return weighted counts of `positives` (home wins) and `negatives` per probability."""
    return cases.groupBy(*by, PROB).agg(
        F.sum(indicator(F.col(LABEL) == 1) * row_weight(cases)).alias("positives"),
        F.sum(indicator(F.col(LABEL) == 0) * row_weight(cases)).alias("negatives"),
    )


def _descending_prob_window(by: Sequence[str]) -> SlicedWindow:
    return SlicedWindow(by, [F.desc(PROB)])


def classification_metrics(
    cases: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row of classification metrics per group. Undefined metrics are null.

    Columns: `cases`, `positives`, `negatives`, `tn`, `fp`, `fn`, `tp`, `accuracy`, `brier`,
    `log_loss`, `roc_auc` (ties count as 0.5) and `average_precision`.
    """
    prob = F.col(PROB)
    positives = F.col("positives")
    negatives = F.col("negatives")
    label_counts = {0: negatives, 1: positives}
    counts = {
        "cases": positives + negatives,
        "positives": positives,
        "negatives": negatives,
    }
    for cell, (actual, predicted) in CONFUSION_CELLS.items():
        counts[cell] = F.when(
            predicted_class(prob, threshold) == predicted, label_counts[actual]
        )
    metrics = {name: F.zeroifnull(F.sum(count)) for name, count in counts.items()}

    neg_metrics, pos_metrics = (
        per_case_metrics(prob, F.lit(label), threshold) for label in label_counts
    )
    for name in pos_metrics:
        total = F.sum(negatives * neg_metrics[name] + positives * pos_metrics[name])
        metrics[name] = F.try_divide(total, metrics["cases"])

    tp, predicted_pos = F.col("hits"), F.col("calls")
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics["roc_auc"] = F.try_divide(
        F.sum(negatives * (tp - positives / 2)), num_pairs
    )
    metrics["average_precision"] = F.try_divide(
        F.sum(tp / predicted_pos * positives), F.sum(positives)
    )
    return (
        _descending_prob_window(by)
        .accumulate(
            class_counts(cases, by), hits=positives, calls=positives + negatives
        )
        .groupBy(*by)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def roc_curve(cases: DataFrame, by: Sequence[str] = (), thin: bool = True) -> DataFrame:
    """Return the ROC curve: the origin, then false and true positives at each distinct threshold.

    With `thin`, drop intermediate points whose incoming and outgoing steps are identical.
    """
    window = _descending_prob_window(by)
    points = window.slice(class_counts(cases, by)).withColumn("kept", F.lit(True))
    if thin:
        step = F.struct("negatives", "positives")
        should_keep = F.col("is_first") | ~step.eqNullSafe(F.col("next_value"))
        flagged_points = window.look_ahead(points, step).withColumn("kept", should_keep)
        points = materialize(flagged_points.select(points.columns))

    origin = F.struct(
        F.lit(0).alias("point_no"),
        F.lit(None).alias("threshold"),
        F.lit(0).alias("fp"),
        F.lit(0).alias("tp"),
    )
    point = F.struct("point_no", F.col(PROB).alias("threshold"), "fp", "tp")
    point_array = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        window.running_sums(
            points,
            fp=F.col("negatives"),
            tp=F.col("positives"),
            point_no=indicator(F.col("kept")),
        )
        .filter("kept")
        .select(*by, "all_fp", "all_tp", F.inline(point_array))
        .withColumns(
            {"fpr": F.try_divide("fp", "all_fp"), "tpr": F.try_divide("tp", "all_tp")}
        )
        .drop("all_fp", "all_tp")
    )


def precision_recall_curve(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return home-win precision and recall, numbered by ascending threshold, plus an end point."""
    cumulative = _descending_prob_window(by).accumulate(
        class_counts(cases, by),
        hits=F.col("positives"),
        calls=F.col("positives") + F.col("negatives"),
        points=F.lit(1),
    )
    point = F.struct(
        (F.col("all_points") - F.col("points")).alias("point_no"),
        F.col(PROB).alias("threshold"),
        (F.col("hits") / F.col("calls")).alias("precision_score"),
        F.try_divide("hits", "all_hits").alias("recall_score"),
    )
    end_point = F.struct(
        F.col("all_points").alias("point_no"),
        F.lit(None).alias("threshold"),
        F.lit(1.0).alias("precision_score"),
        F.lit(0.0).alias("recall_score"),
    )
    point_array = F.when(F.col("points") == 1, F.array(point, end_point)).otherwise(
        F.array(point)
    )
    return cumulative.select(*by, F.inline(point_array))


def margin_correlation(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return Pearson and Spearman correlations and a linear fit of point margin on probability.

    Rows with a null margin are ignored.
    """
    ranked = valid_cases = cases.select(*by, PROB, MARGIN).filter(
        F.col(MARGIN).isNotNull()
    )
    for name in (PROB, MARGIN):
        value_counts = valid_cases.groupBy(*by, name).count()
        ranks = SlicedWindow(by, [name]).accumulate(
            value_counts, last_rank=F.col("count")
        )
        mean_ranks = ranks.selectExpr(
            *by, name, f"last_rank - (count - 1) / 2 AS {name}_rank"
        )
        ranked = skew_join(ranked, mean_ranks, [*by, name], "inner")

    covariance = F.when(
        has_multiple_values(MARGIN), F.covar_pop(PROB, MARGIN)
    ).otherwise(0.0)
    slope = F.when(has_multiple_values(PROB), F.try_divide(covariance, F.var_pop(PROB)))
    return ranked.groupBy(*by).agg(
        F.count("*").alias("cases"),
        correlation(PROB, MARGIN).alias("pearson"),
        correlation(f"{PROB}_rank", f"{MARGIN}_rank").alias("spearman"),
        slope.alias("slope"),
        (F.avg(MARGIN) - slope * F.avg(PROB)).alias("intercept"),
    )
