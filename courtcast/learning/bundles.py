"""Build histograms for four correlated features in a single scan of a task's games.

The bins of two values nearly determine the bins of their difference and ratio, so few combinations
of the four occur. A joint histogram of the observed combinations is small, and its marginals are
the four feature histograms. The choice of bundles affects only performance, not results.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from courtcast.learning.trees import BINS

_MAX_COMBINATIONS = 8191
_CORRELATION_SAMPLE_SIZE = 2048
_GAMES_PER_CHUNK = 32_768
_ONES = np.ones(BINS, complex)


class Bundle(NamedTuple):
    """One or two feature `pairs`, with each game's bin combination dictionary-encoded in `codes`.

    `cells[p, c]` encodes both bins of pair `p` in combination `c` as a single integer.
    """

    pairs: np.ndarray
    cells: np.ndarray
    codes: np.ndarray

    def of(self, row_indices: np.ndarray) -> "Bundle":
        """Return this bundle restricted to the given rows."""
        return self._replace(codes=self.codes.take(row_indices))


def bundle_features(bins: np.ndarray) -> list[Bundle]:
    """Group all features of a bin matrix into bundles. Uncorrelated features stay in pairs."""
    bundles = []
    code_lookup = np.empty(BINS**4, np.uint16)
    for pairs in _group_correlated_features(bins):
        pair_codes = [
            bins[:, first] * np.uint16(BINS) + bins[:, second]
            for first, second in pairs
        ]
        joint_codes = (pair_codes[0] * np.uint32(BINS**2) + pair_codes[1]).astype(
            np.intp
        )
        is_observed = np.zeros(BINS**4, bool)
        is_observed[joint_codes] = True
        if len(observed := np.flatnonzero(is_observed)) <= _MAX_COMBINATIONS:
            code_lookup[observed] = np.arange(len(observed))
            bundles.append(
                Bundle(
                    pairs,
                    np.stack(divmod(observed, BINS**2)),
                    code_lookup.take(joint_codes),
                )
            )
        else:
            cells = np.arange(BINS**2)[None]
            bundles += [
                Bundle(pairs[[i]], cells, codes) for i, codes in enumerate(pair_codes)
            ]
    return bundles


def sums_by_bundles(
    bundles: Sequence[Bundle], slots: np.ndarray, terms: np.ndarray, nodes: int
) -> np.ndarray:
    """Sum `terms` by node slot, feature and bin, excluding games in the last slot (`nodes`)."""
    histograms = np.zeros(
        (nodes, 1 + max(bundle.pairs.max() for bundle in bundles), BINS), complex
    )
    buffer = np.empty((nodes + 1, _MAX_COMBINATIONS), complex)
    offsets = slots.astype(np.min_scalar_type(buffer.size)) * _MAX_COMBINATIONS
    for pairs, cells, codes in bundles:
        joint_hist = buffer[:, : cells.shape[1]]
        joint_hist.view(np.float64).fill(0)
        for start in range(0, len(terms), _GAMES_PER_CHUNK):
            chunk = slice(start, start + _GAMES_PER_CHUNK)
            np.add.at(
                buffer.ravel(),
                (offsets[chunk] + codes[chunk]).astype(np.intp),
                terms[chunk],
            )
        for (first, second), pair_cells in zip(pairs, cells, strict=True):
            pair_hist = np.zeros((nodes, BINS, BINS), complex)
            for node in range(nodes):
                np.add.at(pair_hist[node].ravel(), pair_cells, joint_hist[node])
            histograms[:, first] = (pair_hist.reshape(-1, BINS) @ _ONES).reshape(
                -1, BINS
            )
            histograms[:, second] = _ONES @ pair_hist
    return histograms


def _group_correlated_features(bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield features two pairs at a time, most correlated first. The last group may have repeats."""
    sample = bins[:_CORRELATION_SAMPLE_SIZE] - bins[:_CORRELATION_SAMPLE_SIZE].mean(
        axis=0
    )
    sample /= np.maximum(np.linalg.norm(sample, axis=0), 1)
    abs_corr = np.abs(sample.T @ sample)
    remaining = np.arange(bins.shape[1])
    while len(remaining):
        remaining_corr = abs_corr[np.ix_(remaining, remaining)]
        anchor = np.triu(remaining_corr, 1).max(axis=1).argmax()
        selected = np.argsort(-remaining_corr[anchor])[:4]
        yield np.resize(remaining[selected], (2, 2))
        remaining = np.delete(remaining, selected)
