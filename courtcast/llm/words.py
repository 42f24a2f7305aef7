"""Splitting many texts into words at once, inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 4 << 20


def _build_translation_table(separators: bytes) -> bytes:
    """A table for `bytes.translate` that lower-cases A-Z and turns separators into spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def iter_text_groups(
    texts: pa.Array, group_bytes: int = GROUP_BYTES
) -> Iterator[list[bytes]]:
    """Cut an array of UTF-8 texts into runs of whole texts, to bound the working memory."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1]) + 1
        if size >= group_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str, run_bytes: int = GROUP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about that many bytes in the column `text`."""
    for batch in batches:
        run_nos = (
            lengths_to_offsets(pc.binary_length(batch[text]).to_numpy())[:-1]
            // run_bytes
        )
        _, firsts, sizes = np.unique(run_nos, return_index=True, return_counts=True)
        yield from map(batch.slice, firsts, sizes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of a row of pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of several ranges: the number of its range for each, and the member itself."""
    lengths = stops - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


class TokenizedTexts:
    """The words of several texts, laid end to end.

    Text `i` has `words[bounds[i]:bounds[i + 1]]`. `starts`, `ends` and `text_starts` are positions
    in `data`, which holds the folded bytes of all texts with a space after each.
    """

    def __init__(self, texts: Sequence[bytes], folding: bytes):
        self.data = np.frombuffer(b" ".join([*texts, b""]).translate(folding), np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        in_word = self.data != ord(" ")
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.words = pa.LargeStringArray.from_buffers(
            len(self.starts),
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[in_word]),
        )

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each of these words belongs to."""
        return np.searchsorted(self.bounds, positions, side="right") - 1
