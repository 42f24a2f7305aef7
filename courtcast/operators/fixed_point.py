"""Fixed-point solver for systems where each team's value depends on its opponents' values."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.sources.scratch import materialize

MAX_ITERATIONS = 500

_HISTORY_SIZE = 8
_MAX_ERROR_GROWTH = 4.0


def solve_fixed_point(
    teams: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a `value` column by iterating from 0 until every team's `error` is within `tolerance`.

    `step_fn` takes the teams with the current estimate in `value`, and adds each team's `error` and
    update `step`. Plain fixed-point iteration needs hundreds of passes over the schedule. Anderson
    acceleration combines the last few updated estimates to minimize the norm of the combined step,
    which requires only the small Gram matrix of the steps.
    """
    state = teams
    estimate = F.lit(0.0)
    min_sq_norm = np.inf
    history: list[int] = []
    gram = np.zeros((max_passes, max_passes))
    for iteration in range(max_passes):
        state = materialize(
            step_fn(state.drop("error").withColumn("value", estimate)).selectExpr(
                *teams.columns,
                "value",
                "error",
                *(f"{prefix}_{i}" for i in history for prefix in ("step", "corrected")),
                f"step AS step_{iteration}",
                f"value + step AS corrected_{iteration}",
            )
        )
        indices = [*history, iteration]
        dot_exprs = (f"sum(step_{i} * step_{iteration})" for i in indices)
        max_error, *dot_products = state.selectExpr("max(error)", *dot_exprs).first()
        if max_error is None or max_error <= tolerance:
            return state.select(*teams.columns, "value")

        gram[iteration, indices] = gram[indices, iteration] = dot_products
        if not history or gram[iteration, iteration] <= _MAX_ERROR_GROWTH * min_sq_norm:
            weights = zip(
                indices, _anderson_weights(gram[np.ix_(indices, indices)]), strict=True
            )
            estimate = sum(F.col(f"corrected_{i}") * weight for i, weight in weights)
            history, min_sq_norm = indices[-_HISTORY_SIZE:], min(
                min_sq_norm, gram[iteration, iteration]
            )
        else:
            # The accelerated step overshot, so restart from the previous unaccelerated update.
            estimate, history = F.col(f"corrected_{history[-1]}"), []
    raise RuntimeError(
        f"The ratings did not reach tolerance {tolerance} in {max_passes} passes"
    )


def _anderson_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the combined step."""
    scale = 1 / np.sqrt(np.diag(gram))
    conditioned = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(conditioned, scale)
    return (weights / weights.sum()).tolist()
