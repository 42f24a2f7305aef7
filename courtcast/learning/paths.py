"""Route rows through shallow trees using bitmasks that pack eight rows per byte.

Bit `l` of a *path* is set if the row goes right at level `l`. Below a leaf, all rows go left.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from courtcast.learning.trees import tree_depth, predict_tree

MAX_LAYOUT_DEPTH = 8


class TreeLayout(NamedTuple):
    """A tree padded to a fixed depth: its splits level by level, and the end node of each path."""

    features: np.ndarray
    thresholds: np.ndarray
    ends: np.ndarray


def build_layout(tree: np.ndarray, depth: int) -> TreeLayout:
    """Build the layout of a tree's first `depth` levels, from 1 to `MAX_LAYOUT_DEPTH`."""
    levels = [np.zeros(1, np.int32)]
    for _ in range(depth):
        left_children = tree["left"][levels[-1]]
        levels.append(
            np.concatenate(
                [left_children, left_children + (left_children != levels[-1])]
            )
        )
    nodes = np.concatenate(levels[:-1])
    return TreeLayout(tree["feature"][nodes], tree["threshold"][nodes], levels[-1])


class TreeRouter:
    """Routes the rows of one matrix through many trees, evaluating each distinct split once."""

    def __init__(self, values: np.ndarray):
        @functools.cache
        def evaluate_split(feature: int, threshold: float) -> bytes:
            cutoff = (
                int(min(threshold, 255))
                if values.dtype == np.uint8
                else np.float32(threshold)
            )
            return np.packbits(values[:, feature] > cutoff).tobytes()

        self._answers = evaluate_split
        self._rows = len(values)

    def paths(self, layout: TreeLayout) -> np.ndarray:
        """Return the path of each row, encoded as one byte."""
        packed_masks = map(
            self._answers, layout.features.tolist(), layout.thresholds.tolist()
        )
        split_masks = np.frombuffer(b"".join(packed_masks), np.uint8).reshape(
            len(layout.features), -1
        )
        reached = np.empty((len(layout.ends), split_masks.shape[1]), np.uint8)
        width = 1
        reached[0], paths = 255, np.zeros(self._rows, np.uint8)
        while width < len(reached):
            left = reached[:width]
            right = reached[width : 2 * width]
            left ^= np.bitwise_and(
                left, split_masks[width - 1 : 2 * width - 1], out=right
            )
            paths += (
                np.unpackbits(np.bitwise_or.reduce(right), count=self._rows) * width
            )
            width *= 2
        return paths


def make_tree_evaluator(
    trees: Sequence[np.ndarray],
) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    """Return a function that yields each tree's `predict_tree` output for a feature matrix."""
    layouts = [
        (
            build_layout(tree, depth)
            if 0 < (depth := tree_depth(tree)) <= MAX_LAYOUT_DEPTH
            else None
        )
        for tree in trees
    ]

    def evaluate(values: np.ndarray) -> Iterator[np.ndarray]:
        router = TreeRouter(values)
        for tree, layout in zip(trees, layouts, strict=True):
            if layout:
                yield tree["value"][layout.ends].astype(np.float64).take(
                    router.paths(layout)
                )
            else:
                yield predict_tree(tree, values)

    return evaluate
