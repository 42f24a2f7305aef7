"""A hash set of benchmark word windows (n-grams), stored in flat arrays for compact broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, expand_ranges

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowSet:
    """Distinct word windows, sorted by hash.

    Token IDs are 1-based indices into `vocabulary`. Window `w` is the `lengths[w]` IDs starting at
    `numbers[firsts[w]]`, and occurs in the items `holders[bounds[w]:bounds[w + 1]]`.
    `occupied` is a prefilter that marks the hash prefixes used by at least one window.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    hashes: np.ndarray
    occupied: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "WindowSet":
        """Build the set from a table with `item_id` and UTF-8 encoded `text` columns."""
        words = TokenizedTexts(items["text"].to_pylist(), PUNCTUATION_TRANSLATION)
        encoded = words.words.dictionary_encode()
        token_ids = encoded.indices.to_numpy() + 1
        item_window_sizes = np.clip(words.counts, 1, window_size).astype(np.int32)
        item_indices, starts = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - item_window_sizes + 1
        )
        lengths = item_window_sizes[item_indices]
        hashes = np.empty(len(starts), np.uint64)
        for length, window_hashes in _rolling_hashes(token_ids, lengths):
            hashes[lengths == length] = window_hashes[starts[lengths == length]]

        order = np.argsort(hashes)
        hashes, starts, lengths, item_indices = (
            a[order] for a in (hashes, starts, lengths, item_indices)
        )
        is_duplicate = np.zeros(len(hashes), bool)
        previous = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1])
        )
        current = previous + 1
        is_duplicate[current] = _sequences_equal(
            token_ids, starts[previous], token_ids, starts[current], lengths[current]
        )
        unique_indices = np.flatnonzero(~is_duplicate)
        occupied = np.zeros(1 << max(20, len(unique_indices).bit_length() + 3), bool)
        occupied[_leading_bits(hashes, occupied)] = True
        return cls(
            encoded.dictionary,
            token_ids,
            hashes[unique_indices],
            occupied,
            starts[unique_indices].astype(np.int32),
            lengths[unique_indices],
            np.append(unique_indices, len(hashes)).astype(np.int32),
            item_indices.astype(np.int32),
            items["item_id"].combine_chunks(),
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of every match, verified word by word."""
        token_ids = (
            pc.index_in(words.words, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        starts = [np.empty(0, np.int64)]
        windows = [np.empty(0, np.int64)]
        for length, window_hashes in _rolling_hashes(token_ids, self.lengths):
            positions = np.flatnonzero(
                self.occupied[_leading_bits(window_hashes, self.occupied)]
            )
            positions = positions[
                positions + length <= words.bounds[words.text_of(positions) + 1]
            ]
            hash_bounds = (
                np.searchsorted(self.hashes, window_hashes[positions], side)
                for side in ("left", "right")
            )
            hits, candidates = expand_ranges(*hash_bounds)
            is_same_length = self.lengths[candidates] == length
            starts.append(positions[hits[is_same_length]])
            windows.append(candidates[is_same_length])
        starts = np.concatenate(starts)
        windows = np.concatenate(windows)
        is_match = _sequences_equal(
            token_ids, starts, self.numbers, self.firsts[windows], self.lengths[windows]
        )
        return starts[is_match], windows[is_match]

    def items_of(
        self, text_indices: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (text index, window index) matches to distinct (text index, item ID) pairs."""
        text_indices, windows = _distinct_pairs(text_indices, windows)
        pair_indices, offsets = expand_ranges(
            self.bounds[windows], self.bounds[windows + 1]
        )
        text_indices, item_indices = _distinct_pairs(
            text_indices[pair_indices], self.holders[offsets]
        )
        return text_indices, self.item_ids.take(item_indices)


def _rolling_hashes(
    token_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window length with its rolling hash at every start position."""
    token_ids = token_ids.astype(np.uint64)
    hashes = np.zeros(len(token_ids) + 1, np.uint64)
    for length, count in enumerate(np.bincount(lengths)[1:], 1):
        hashes = (hashes[:-1] + token_ids[length - 1 :]) * _MULTIPLIER
        if count:
            yield length, hashes


def _leading_bits(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each hash's leading bits as an index into `table`, whose size is a power of two."""
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _sequences_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of subsequences, given by start positions and length, is equal."""
    is_equal = np.ones(len(lengths), bool)
    for step in range(lengths.max(initial=0)):
        offsets = np.minimum(step, lengths - 1)
        is_equal &= left[left_starts + offsets] == right[right_starts + offsets]
    return is_equal


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order. Values must be below 2**31."""
    packed = np.unique(first << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF
