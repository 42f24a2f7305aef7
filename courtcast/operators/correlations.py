"""Correlations between all column pairs, using pairwise-complete observations."""

import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import row_weight

# A column is treated as constant if its range (max - min) is below this tolerance.
CONSTANT_TOLERANCE = 1e-9

_PAIR_KEYS = ["feature_a", "feature_b"]
_PER_FEATURE_STATS = ("mean", "squares", "low", "high")


class _Moments(NamedTuple):
    """Pairwise moments, where entry [a, b] describes column a over rows with finite a and b.

    Sums of squares and cross products are centered on the means of those rows, so outliers in other
    rows cause no loss of precision.
    """

    games: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "_Moments":
        """Compute the moments of rows that share the same missing-value pattern."""
        is_finite = np.isfinite(values[0])
        pair_mask = np.outer(is_finite, is_finite)
        values = np.where(is_finite, values, 0.0)
        mean = np.average(values, axis=0, weights=weights)
        products = (values - mean).T @ ((values - mean) * weights[:, None])
        return cls(
            pair_mask * weights.sum(),
            pair_mask * mean[:, None],
            pair_mask * products.diagonal()[:, None],
            products,
            np.where(pair_mask, values.min(axis=0)[:, None], np.inf),
            np.where(pair_mask, values.max(axis=0)[:, None], -np.inf),
        )

    def pooled(self, other: "_Moments") -> "_Moments":
        """Merge two sets of moments using the formulas of Chan, Golub and LeVeque (1979)."""
        count = self.games + other.games
        delta = other.mean - self.mean
        other_weight = other.games / np.maximum(count, 1)
        return _Moments(
            count,
            self.mean + delta * other_weight,
            self.squares + other.squares + delta * delta * other_weight * self.games,
            self.products
            + other.products
            + delta * delta.T * other_weight * self.games,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def pairwise_correlations(games: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the Pearson `correlation` and the count of complete `games` for each column pair.

    The correlation is null if either column is constant over those games. Each task uses matrix
    products to pre-aggregate its games to one row per pair, so input rows are never shuffled.
    """
    idx_a, idx_b = np.triu_indices(len(names), 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            moments for batch in batches for moments in _moments_by_null_pattern(batch)
        )
        empty_moments = _Moments.of(
            np.full((1, len(names)), np.nan), np.ones(1, np.int64)
        )
        total = functools.reduce(_Moments.pooled, partials, empty_moments)._asdict()
        columns = {"pair": np.arange(len(idx_a))}
        columns |= {name: total[name][idx_a, idx_b] for name in ("games", "products")}
        columns |= {
            f"{name}_a": total[name][idx_a, idx_b] for name in _PER_FEATURE_STATS
        }
        columns |= {
            f"{name}_b": total[name][idx_b, idx_a] for name in _PER_FEATURE_STATS
        }
        yield pa.record_batch(columns)

    stats_ddl = ", ".join(
        f"{name}_{side} double" for side in "ab" for name in _PER_FEATURE_STATS
    )
    vectors = games.select(F.array(*names).cast("array<double>"), row_weight(games))
    partials = vectors.toDF("values", "copies").mapInArrow(
        aggregate_partition, f"pair long, games long, products double, {stats_ddl}"
    )
    indexed_pairs = (
        (i, *pair) for i, pair in enumerate(itertools.combinations(names, 2))
    )
    pairs = games.sparkSession.createDataFrame(
        list(indexed_pairs), ["pair", *_PAIR_KEYS]
    )
    return pairs.join(
        _merge_moments(partials.filter("games > 0")), "pair", "left"
    ).select(*_PAIR_KEYS, F.zeroifnull("games").alias("games"), "correlation")


def _moments_by_null_pattern(batch: pa.RecordBatch) -> Iterator[_Moments]:
    values = (
        batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    _, patterns = np.unique(
        np.packbits(np.isfinite(values), axis=1), axis=0, return_inverse=True
    )
    order = np.argsort(patterns)
    weights = batch["copies"].to_numpy()
    for indices in np.split(order, np.cumsum(np.bincount(patterns))[:-1]):
        yield _Moments.of(values[indices], weights[indices])


def _merge_moments(partials: DataFrame) -> DataFrame:
    """Merge the partial moments from all tasks into a game count and correlation per pair."""
    count = F.col("games")
    window = Window.partitionBy("pair")
    mean_deltas = {
        f"shift_{side}": mean
        - F.sum(mean * count).over(window) / F.sum(count).over(window)
        for side, mean in (("a", F.col("mean_a")), ("b", F.col("mean_b")))
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{s} + games * pow(shift_{s}, 2)))" for s in "ab"
    )
    raw_corr = F.expr(
        f"try_divide(sum(products + games * shift_a * shift_b), {denominator})"
    )
    both_vary = (
        F.least(*(F.max(f"high_{s}") - F.min(f"low_{s}") for s in "ab"))
        >= CONSTANT_TOLERANCE
    )
    correlation = F.when(
        both_vary, F.greatest(F.least(raw_corr, F.lit(1.0)), F.lit(-1.0))
    )
    agg_exprs = F.sum(count).alias("games"), correlation.alias("correlation")
    return partials.withColumns(mean_deltas).groupBy("pair").agg(*agg_exprs)
