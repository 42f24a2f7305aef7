"""Column expressions for probabilities: classification, loss functions and binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
_MIN_PROBABILITY = 2.0**-52


def logistic(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def log_odds(prob: Column) -> Column:
    """Compute the inverse of `logistic`, clipped to stay finite at 0 and 1."""
    return _clipped_log(prob) - _clipped_log(1.0 - prob)


def predicted_class(prob: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 (home win) if the probability is at or above the threshold, otherwise 0."""
    return (prob >= threshold).cast("int")


def squared_error(prob: Column, outcome: Column) -> Column:
    """Compute the per-row squared error used in the Brier score."""
    error = prob - outcome
    return error * error


def log_loss(prob: Column, outcome: Column) -> Column:
    """Compute per-row cross-entropy, clipped so that a wrong forecast of 0 or 1 has finite loss."""
    return -_clipped_log(F.when(outcome == 1, prob).otherwise(1.0 - prob))


def probability_bin(prob: Column, num_bins: int) -> Column:
    """Return the bin `i` with `i * width <= prob < (i + 1) * width`; 1.0 maps to `num_bins`.

    Bin edges are floating-point products, as in NumPy, so 0.3 falls just below the edge 3 * 0.1.
    """
    width = 1.0 / num_bins
    approx_bin = F.floor(prob * num_bins).cast("int")
    return (
        F.when(prob < approx_bin * width, approx_bin - 1)
        .when(prob >= (approx_bin + 1) * width, approx_bin + 1)
        .otherwise(approx_bin)
    )


def _clipped_log(prob: Column) -> Column:
    return F.log(F.greatest(prob, F.lit(_MIN_PROBABILITY)))
