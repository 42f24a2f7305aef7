"""Queries that evaluate predictions published by external forecasters."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.learning.blending import blend_top_forecasters
from courtcast.operators import bootstrap, curves, forecasters, metrics, recalibration
from courtcast.queries import sql_parts as sql
from courtcast.schemas import MARGIN, PROB
from courtcast.sources.datasets import read_dataset
from courtcast.sources.scratch import new_scratch_path
from courtcast.sources.tables import write_table

_BY = ("forecaster",)

_THRESHOLDS = f"""{sql.FORECAST_OUTCOMES_CTE},
thresholds AS (
    SELECT DISTINCT forecaster, p AS threshold,
        sum(1 - y) OVER downwards::BIGINT AS fp, sum(y) OVER downwards::BIGINT AS tp,
        nullif(sum(1 - y) OVER whole, 0) AS negatives, nullif(sum(y) OVER whole, 0) AS positives
    FROM cases
    WINDOW whole AS (PARTITION BY forecaster), downwards AS (whole ORDER BY p DESC)
)"""


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasters.forecast_cases(
        read_dataset(spark, data_dir, "outside_forecasts")
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of winners that each forecaster predicted correctly."""
    return metrics.mean_metrics(_load_forecast_outcomes(spark, data_dir), _BY).select(
        *_BY, "accuracy"
    )


ACCURACY_SQL = f"WITH {sql.FORECAST_OUTCOMES_CTE} SELECT forecaster, avg((pick = y)::INT) AS accuracy FROM cases GROUP BY ALL"


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of each forecaster's probabilities."""
    return metrics.mean_metrics(_load_forecast_outcomes(spark, data_dir), _BY).select(
        *_BY, "brier"
    )


BRIER_SCORE_SQL = f"WITH {sql.FORECAST_OUTCOMES_CTE} SELECT forecaster, avg(pow(p - y, 2)) AS brier FROM cases GROUP BY ALL"


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of each forecaster's probabilities."""
    return metrics.mean_metrics(_load_forecast_outcomes(spark, data_dir), _BY).select(
        *_BY, "log_loss"
    )


LOG_LOSS_SQL = f"WITH {sql.FORECAST_OUTCOMES_CTE} SELECT forecaster, avg({sql.LOG_LOSS_EXPR}) AS log_loss FROM cases GROUP BY ALL"


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, Brier score, log loss and skipped row count per forecaster."""
    return forecasters.forecast_metrics(
        read_dataset(spark, data_dir, "outside_forecasts")
    )


FORECAST_METRICS_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, scores AS (
    SELECT forecaster, count(*) AS judged, avg(y) AS home_win_rate,
        avg((pick = y)::INT) AS accuracy, avg(pow(p - y, 2)) AS brier,
        avg({sql.LOG_LOSS_EXPR}) AS log_loss
    FROM cases GROUP BY ALL
)
SELECT forecaster, coalesce(judged, 0) AS cases, published - coalesce(judged, 0) AS skipped,
    home_win_rate, accuracy, brier, log_loss
FROM (SELECT forecaster, count(*) AS published FROM outside_forecasts GROUP BY ALL)
LEFT JOIN scores USING (forecaster)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per forecaster."""
    metrics_df = curves.classification_metrics(
        _load_forecast_outcomes(spark, data_dir), _BY
    )
    return metrics_df.select(
        *_BY, "positives", "negatives", "roc_auc", "average_precision"
    )


ROC_AUC_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, ranked AS (
    SELECT forecaster, y,
        rank() OVER (PARTITION BY forecaster ORDER BY p)
            + (count(*) OVER (PARTITION BY forecaster, p) - 1) / 2 AS place,
        avg(y) OVER (PARTITION BY forecaster ORDER BY p DESC) AS share_won
    FROM cases
)
SELECT forecaster, sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives,
    (sum(place * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    avg(share_won) FILTER (y = 1) AS average_precision
FROM ranked GROUP BY forecaster
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's predictions by true and predicted class."""
    return metrics.confusion_matrix(_load_forecast_outcomes(spark, data_dir), _BY)


CONFUSION_MATRIX_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}
SELECT forecaster, true_class, predicted_class,
    count(*) FILTER (y = true_class AND pick = predicted_class) AS cases
FROM (
    SELECT *, unnest([0, 0, 1, 1]) AS true_class, unnest([0, 1, 0, 1]) AS predicted_class FROM cases
)
GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forecaster's per-class precision, recall, F1 and support, with averages."""
    return metrics.classification_report(_load_forecast_outcomes(spark, data_dir), _BY)


CLASSIFICATION_REPORT_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, classes AS (
    SELECT forecaster, class::VARCHAR AS row_name,
        coalesce(avg((y = class)::INT) FILTER (pick = class), 0) AS a,
        coalesce(avg((pick = class)::INT) FILTER (y = class), 0) AS b,
        coalesce(2 * a * b / nullif(a + b, 0), 0) AS f, count(*) FILTER (y = class) AS n
    FROM (SELECT *, unnest([0, 1]) AS class FROM cases) GROUP BY forecaster, class
)
SELECT forecaster, row_name, a AS precision_score, b AS recall_score, f AS f1_score, n AS support
FROM classes
UNION ALL SELECT forecaster, 'accuracy', NULL, NULL, avg((pick = y)::INT), count(*)
FROM cases GROUP BY forecaster
UNION ALL SELECT forecaster, 'macro avg', avg(a), avg(b), avg(f), sum(n)::BIGINT
FROM classes GROUP BY forecaster
UNION ALL SELECT forecaster, 'weighted avg', sum(a * n) / sum(n), sum(b * n) / sum(n),
    sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY forecaster
"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's predicted probability with the observed win rate in ten bins."""
    return metrics.calibration_bins(_load_forecast_outcomes(spark, data_dir), _BY)


CALIBRATION_BINS_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, binned AS (
    SELECT *, p >= bin * 1e-1 AND p < (bin + 1) * 1e-1 AS inside
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM cases)
)
SELECT forecaster, bin, count(*) FILTER (inside) AS cases, avg(p) FILTER (inside) AS mean_prob,
    avg(y) FILTER (inside) AS win_rate
FROM binned GROUP BY ALL
"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of each forecaster's probabilities."""
    return metrics.probability_histogram(_load_forecast_outcomes(spark, data_dir), _BY)


PROBABILITY_HISTOGRAM_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}
SELECT forecaster, bin,
    count(*) FILTER (p >= bin * 5e-2 AND (p < (bin + 1) * 5e-2 OR bin = 19)) AS cases
FROM (SELECT *, unnest(range(20))::INT AS bin FROM cases) GROUP BY ALL
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_load_forecast_outcomes(spark, data_dir), _BY)


ROC_CURVE_SQL = f"""
WITH {_THRESHOLDS}, points AS (
    SELECT * FROM thresholds
    WINDOW w AS (PARTITION BY forecaster ORDER BY threshold DESC)
    QUALIFY lag(fp) OVER w + lead(fp) OVER w IS DISTINCT FROM 2 * fp
        OR lag(tp) OVER w + lead(tp) OVER w IS DISTINCT FROM 2 * tp
    UNION ALL SELECT DISTINCT forecaster, NULL, 0, 0, negatives, positives FROM thresholds
)
SELECT forecaster, row_number() OVER (PARTITION BY forecaster ORDER BY fp + tp) - 1 AS point_no,
    threshold, fp, tp, fp / negatives AS fpr, tp / positives AS tpr
FROM points
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's precision and recall at every distinct probability threshold."""
    return curves.precision_recall_curve(_load_forecast_outcomes(spark, data_dir), _BY)


PRECISION_RECALL_CURVE_SQL = f"""
WITH {_THRESHOLDS}
SELECT forecaster, row_number() OVER (PARTITION BY forecaster ORDER BY threshold) - 1 AS point_no,
    threshold, tp / (tp + fp) AS precision_score, tp / positives AS recall_score
FROM thresholds
UNION ALL SELECT forecaster, count(*), NULL, 1, 0 FROM thresholds GROUP BY forecaster
"""


def probability_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write probabilities and point margins to a scratch table and correlate them per forecaster."""
    outcomes = _load_forecast_outcomes(spark, data_dir).select(
        *_BY, "game_id", PROB, MARGIN
    )
    return curves.margin_correlation(
        write_table(outcomes, new_scratch_path(spark, "margins")), _BY
    )


PROBABILITY_VS_MARGIN_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, ranked AS (
    SELECT forecaster, p, margin,
        rank() OVER (PARTITION BY forecaster ORDER BY p)
            + (count(*) OVER (PARTITION BY forecaster, p) - 1) / 2 AS p_rank,
        rank() OVER (PARTITION BY forecaster ORDER BY margin)
            + (count(*) OVER (PARTITION BY forecaster, margin) - 1) / 2 AS margin_rank
    FROM cases
)
SELECT forecaster, count(*) AS cases,
    CASE WHEN min(p) < max(p) AND min(margin) < max(margin) THEN corr(p, margin) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(p_rank, margin_rank) END AS spearman,
    CASE WHEN min(p) < max(p) THEN regr_slope(margin, p) END AS slope,
    CASE WHEN min(p) < max(p) THEN regr_intercept(margin, p) END AS intercept
FROM ranked GROUP BY forecaster
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion counts and accuracy at thresholds from 0% to 100%."""
    return metrics.threshold_sweep(_load_forecast_outcomes(spark, data_dir), _BY)


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, calls AS (
    SELECT *, p >= threshold_pct / 1e2 AS home
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM cases)
), counts AS (
    SELECT forecaster, threshold_pct,
        count(*) FILTER (y = 0 AND NOT home) AS tn, count(*) FILTER (y = 0 AND home) AS fp,
        count(*) FILTER (y = 1 AND NOT home) AS fn, count(*) FILTER (y = 1 AND home) AS tp,
        avg((home::INT = y)::INT) AS accuracy
    FROM calls GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY forecaster ORDER BY tn + tp DESC, threshold_pct) = 1 AS is_best
FROM counts
"""


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of forecasters on the games that both predicted."""
    return forecasters.compare_forecasters(_load_forecast_outcomes(spark, data_dir))


COMPARE_FORECASTERS_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, calls AS (
    SELECT *, pow(p - y, 2) AS loss FROM cases
    QUALIFY row_number() OVER (PARTITION BY forecaster, game_id ORDER BY forecast_id DESC) = 1
)
SELECT a.forecaster AS forecaster_a, b.forecaster AS forecaster_b, count(*) AS games,
    avg(a.loss) AS brier_a, avg(b.loss) AS brier_b,
    stddev_samp(a.loss - b.loss) / sqrt(count(*)) AS std_error,
    count(*) FILTER (a.pick <> b.pick) AS disagreements
FROM calls a JOIN calls b USING (game_id) WHERE a.forecaster < b.forecaster GROUP BY ALL
"""


def forecast_error_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual wins to show which teams each forecaster over- or underrates."""
    box_scores = read_dataset(spark, data_dir, "team_games")
    return forecasters.error_by_team(
        _load_forecast_outcomes(spark, data_dir), box_scores
    )


FORECAST_ERROR_BY_TEAM_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, sides AS (
    SELECT DISTINCT game_id, team, home_away = 'home' AS at_home FROM team_games
    WHERE team IS NOT NULL AND home_away IN ('home', 'away')
)
SELECT forecaster, team, count(*) AS cases, sum(if(at_home, p, 1 - p)) AS expected_wins,
    count(*) FILTER (if(at_home, margin, -margin) > 0) AS wins, avg(pow(p - y, 2)) AS brier
FROM cases JOIN sides USING (game_id) GROUP BY ALL
"""


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-confidence incorrect predictions per forecaster and month."""
    return forecasters.worst_misses(_load_forecast_outcomes(spark, data_dir))


WORST_FORECAST_MISSES_SQL = f"""
WITH {sql.FORECAST_OUTCOMES_CTE}, misses AS (
    SELECT DISTINCT *, date_trunc('month', issued_at)::DATE AS month_start, abs(p - y) AS miss_size
    FROM cases WHERE pick <> y
)
SELECT forecaster, month_start,
    row_number() OVER (PARTITION BY forecaster, month_start ORDER BY miss_size DESC, forecast_id)
        ::INT AS miss_rank,
    forecast_id, game_id, miss_size, margin AS point_diff
FROM misses QUALIFY miss_rank <= 10
"""


def logistic_blender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic blending weights for the two forecasters with the most predictions."""
    return blend_top_forecasters(_load_forecast_outcomes(spark, data_dir))


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from predicted probability to win rate per forecaster."""
    return recalibration.isotonic_calibration(
        _load_forecast_outcomes(spark, data_dir), _BY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly and cumulative ROC AUC per forecaster."""
    return forecasters.monthly_auc(_load_forecast_outcomes(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each forecaster's accuracy, Brier score and AUC."""
    return bootstrap.confidence_intervals(_load_forecast_outcomes(spark, data_dir), _BY)
