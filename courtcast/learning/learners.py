"""Hyperparameters and training targets for the two base learners."""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from courtcast.learning.trees import TreeParams

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": float}

# Evenly spaced quantiles of the Poisson distribution with mean 1.
_BOOTSTRAP_COUNTS = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(1 << 14) + 0.5) / (1 << 14),
).astype(np.uint8)


@dataclass(frozen=True)
class BoostedTrees:
    """Second-order gradient boosting on log loss. Rows and features are sampled per tree."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_split_loss: float = 0.0
    l2_penalty: float = 1.0
    l1_penalty: float = 0.0

    builds_on_earlier_trees: ClassVar[bool] = True

    @property
    def draws_rows(self) -> bool:
        """Whether rows are subsampled for each tree."""
        return self.row_share < 1

    def rules(self, num_features: int) -> TreeParams:
        """Return the tree parameters for the given number of features."""
        max_features = max(1, int(self.feature_share * num_features))
        penalties = self.min_split_loss, self.l2_penalty, self.l1_penalty
        return TreeParams(
            self.max_depth, num_features, max_features, *penalties, self.learning_rate
        )

    def targets(
        self, raw_scores: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gradient and Hessian, or 0 if its draw from [0, 1) excludes it."""
        prob = self.probability(raw_scores, self.trees)
        is_sampled = draws < self.row_share
        return (prob - labels) * is_sampled, prob * (1 - prob) * is_sampled

    def probability(
        self, raw_scores: np.ndarray, num_trees: int | np.ndarray
    ) -> np.ndarray:
        """Convert summed tree outputs (log odds) to probabilities, regardless of `num_trees`."""
        return 0.5 + 0.5 * np.tanh(raw_scores / 2)


@dataclass(frozen=True)
class RandomForest:
    """Trees fitted on bootstrap samples. If `max_depth` is None, they grow until no split has gain.

    `shrinkage`, measured in games, regularizes the values of small leaves without affecting splits.
    With 0, each leaf predicts the raw home-win rate of its games.
    """

    trees: int = 100
    max_depth: int | None = None
    features_per_split: str = "sqrt"
    shrinkage: float = 1.0

    builds_on_earlier_trees: ClassVar[bool] = False
    draws_rows: ClassVar[bool] = True

    def rules(self, num_features: int) -> TreeParams:
        """Return the tree parameters for the given number of features."""
        max_features = max(
            1, int(_FEATURES_PER_SPLIT[self.features_per_split](num_features))
        )
        return TreeParams(
            self.max_depth,
            num_features,
            max_features,
            in_forest=True,
            shrinkage=self.shrinkage,
        )

    def targets(
        self, raw_scores: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gradient and weight, where the weight is its bootstrap count.

        The counts are Poisson variates, so each row can be sampled independently.
        """
        counts = self.bootstrap_counts(draws).astype(np.float64)
        return -counts * labels, counts

    def bootstrap_counts(self, draws: np.ndarray) -> np.ndarray:
        """Map uniform draws from [0, 1) to Poisson bootstrap counts, as uint8."""
        return _BOOTSTRAP_COUNTS.take((draws * len(_BOOTSTRAP_COUNTS)).astype(np.intp))

    def probability(
        self, raw_scores: np.ndarray, num_trees: int | np.ndarray
    ) -> np.ndarray:
        """Average the summed tree outputs (home-win rates) over `num_trees`."""
        return raw_scores / num_trees


Learner = BoostedTrees | RandomForest
