"""Feature binning for tree training: one row per game, one byte per feature."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.kernels import to_unit_interval, splitmix64_mix
from courtcast.learning.learners import Learner
from courtcast.learning.training_data import as_matrix, single_precision_vector
from courtcast.learning.trees import BINS
from courtcast.schemas import LABEL

_QUANTILE_ACCURACY = 1000
_SKETCHES_PER_ROW = 16
_GRID = 2.0**-32
_TERMS_PER_CHUNK = 8192


class FitSpec(NamedTuple):
    """A learner and the SQL predicate that selects its training games."""

    learner: Learner
    games: str = "true"


def quantile_cuts(train_df: DataFrame) -> np.ndarray:
    """Compute each feature's upper bin edges, except the last, from quantiles over all games."""
    names = [f"value_{i}" for i in range(_SKETCHES_PER_ROW)]

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            runs = list(np.sort(as_matrix(batch.column(0)).T))
            runs += [pa.nulls(len(batch), pa.float32())] * (-len(runs) % len(names))
            for start in range(0, len(runs), len(names)):
                group = np.full(len(batch), start, np.int32)
                yield pa.record_batch(
                    [group, *runs[start : start + len(names)]], ["first", *names]
                )

    # Sorting dominates the cost of the quantile sketch and is much faster on presorted runs.
    vectors = train_df.select(single_precision_vector())
    values = vectors.mapInArrow(
        sort_batches, "first int" + "".join(f", {n} float" for n in names)
    )
    quantiles = F.lit([edge / BINS for edge in range(1, BINS)])
    sketches = (
        F.percentile_approx(name, quantiles, _QUANTILE_ACCURACY) for name in names
    )
    groups = sorted(values.groupBy("first").agg(*sketches).collect())
    return np.array(
        [edges for group in groups for edges in group[1:] if edges], np.float32
    )


def bin_games(
    train_df: DataFrame, bin_edges: np.ndarray, fits: Sequence[FitSpec], seed: int
) -> DataFrame:
    """Return each game's hash `key`, `label`, feature `bins` and per-fit training mask `seen`.

    `totals` starts empty and later holds the summed predictions of each fit's completed trees.
    """

    @F.arrow_udf("binary")
    def bin_features(vectors: pa.Array) -> pa.Array:
        bins = list(map(np.searchsorted, bin_edges, as_matrix(vectors).T))
        return pack_rows(np.column_stack(bins).astype(np.uint8))

    return train_df.select(
        F.xxhash64(F.lit(seed), "game_no").alias("key"),
        F.col(LABEL).cast("byte").alias("label"),
        F.array(*(F.expr(f"({fit.games}) IS TRUE") for fit in fits)).alias("seen"),
        bin_features(single_precision_vector()).alias("bins"),
        F.lit(b"").alias("totals"),
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_rows(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix."""
    data = pa.concat_arrays([rows]).buffers()[2][: len(rows) * len(rows[0].as_py())]
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def read_totals(batch: pa.RecordBatch) -> np.ndarray:
    """Decode `totals` into a matrix with one column per fit, defaulting to zeros if empty."""
    totals = unpack_rows(batch["totals"], np.float64)
    return totals if totals.size else np.zeros((len(batch), len(batch["seen"][0])))


@dataclass
class FitGames:
    """One fit's training games within a partition, with their cumulative tree predictions."""

    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    totals: np.ndarray

    def draws(self, tree: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        """Return a uniform value in [0, 1) for each game, seeded by the game and tree keys."""
        return to_unit_interval(splitmix64_mix(self.keys[rows] ^ tree["key"][0]))

    def terms(self, learner: Learner, tree: np.ndarray) -> np.ndarray:
        """Compute each game's pair of split statistics for a tree, packed as a complex number.

        Row sampling depends only on the game and the tree. Values are quantized to multiples of
        `_GRID`, so sums over up to two million games are exact regardless of task order.
        """
        stats = np.empty((len(self.keys), 2))
        for start in range(0, len(stats), _TERMS_PER_CHUNK):
            rows = slice(start, start + _TERMS_PER_CHUNK)
            random_values = (
                self.draws(tree, rows) if learner.draws_rows else np.zeros(())
            )
            targets = learner.targets(
                self.totals[rows], self.labels[rows], random_values
            )
            for column, target in enumerate(targets):
                stats[rows, column] = np.rint(target * (1 / _GRID)) * _GRID
        return stats.view(complex)[:, 0]


class BinnedPartition:
    """A partition's binned `games` and the training mask `seen`, indexed by game and fit."""

    def __init__(self, batches: Sequence[pa.RecordBatch]):
        batch = pa.concat_batches(batches)
        keys = batch["key"].to_numpy().view(np.uint64)
        labels = batch["label"].to_numpy()
        columns = np.hstack(
            [unpack_rows(chunk["bins"], np.uint8).T.copy() for chunk in batches]
        )
        self.games = FitGames(
            keys, labels.astype(float), columns.T, np.zeros(len(keys))
        )
        self.seen = as_matrix(batch["seen"])
        self._totals = read_totals(batch)

    def seen_by(self, fit_idx: int) -> FitGames:
        """Return the training games for the given fit."""
        games = self.games
        rows = np.flatnonzero(self.seen[:, fit_idx])
        bins = (
            games.bins.T.take(rows, axis=1).T
            if len(rows) < len(games.keys)
            else games.bins
        )
        return FitGames(
            games.keys[rows], games.labels[rows], bins, self._totals[rows, fit_idx]
        )


def iter_games_by_fit(
    batches: Iterable[pa.RecordBatch], fit_indices: Iterable[int]
) -> Iterator[tuple[int, FitGames]]:
    """Yield each fit's index and training games from a partition of binned games."""
    if batches := [batch for batch in batches if len(batch)]:
        partition = BinnedPartition(batches)
        yield from ((fit_idx, partition.seen_by(fit_idx)) for fit_idx in fit_indices)
