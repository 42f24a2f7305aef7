"""Detection of repeated word n-grams in a corpus, using only hashes.

A *window* is a word n-gram of fixed length. Hashing all windows would shuffle several times the
corpus size, so they are prefiltered. A window's *anchor* is the minimum hash of its shorter
n-grams, and consecutive windows that share an anchor form a *segment*; see Schleimer et al.,
"Winnowing" (2003). Equal windows have equal anchors, so the prefilter has no false negatives:

- a segment with a unique anchor contains no repeated window;
- if a segment equals an earlier one, all of its windows are duplicates;
- only the remaining segments are compared window by window.

Each duplicate is linked to its previous occurrence, its *source*. Tasks link local duplicates
before the shuffle, so even a passage in a third of all documents causes no key or source skew.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.functions.kernels import splitmix64_mix
from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.words import split_batches, lengths_to_offsets, expand_ranges
from courtcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ANCHOR_WINDOW_RATIO = 0.4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SOURCE_MATCH_SCHEMA = (
    "key long, doc long, start int, source_doc long, source_start int"
)


def find_repeated_phrases(
    docs: DataFrame, order_col: str, window_size: int
) -> DataFrame:
    """For each `doc`, return phrases that together cover all its windows that also occur earlier.

    `order_col` names a unique numeric column that orders `docs`. Each row has one `phrase` of
    `window_size` words, extracted from the earlier occurrence at `source_doc` and `source_start`.
    """
    segments = materialize(
        _find_repeated_segments(
            docs.select(order_col, to_utf8_bytes("text")), window_size
        )
    )
    has_source = F.col("source_doc").isNotNull()

    def with_text(df: DataFrame, key: str, *fields: str) -> DataFrame:
        grouped = df.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias("listed"))
        texts = docs.select(order_col, "text").join(
            grouped, F.col(order_col) == F.col(key)
        )
        return texts.select(key, to_utf8_bytes("text").alias("text"), "listed")

    candidates = with_text(segments.filter(~has_source), "doc", "start", "windows")
    duplicates = segments.filter(has_source).unionByName(
        _find_duplicate_windows(candidates, window_size)
    )
    sources = with_text(
        _select_covering_windows(duplicates, window_size),
        "source_doc",
        "doc",
        "source_start",
    )
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD_PATTERN), 0)
    phrase = F.array_join(F.slice("words", F.col("source_start") + 1, window_size), " ")
    return (
        sources.withColumn("words", words)
        .select("source_doc", "words", F.inline("listed"))
        .select(
            "doc", phrase.cast("binary").alias("phrase"), "source_doc", "source_start"
        )
    )


def _find_repeated_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return segments that duplicate an earlier one or share an anchor with different content."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment_batch(_HashedWords(batch), window_size)
            for batch in split_batches(batches, "text")
        )

    schema = f"{_SOURCE_MATCH_SCHEMA}, windows int, content long, has_rival boolean"
    by_anchor = Window.partitionBy("key").orderBy("content", "doc", "start")
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content_differs = F.first("content").over(full_frame) != F.last("content").over(
        full_frame
    )
    source_cols = _source_columns(
        by_anchor, F.lag("content").over(by_anchor) == F.col("content")
    )
    return (
        texts.toDF("doc", "text")
        .mapInArrow(build_segments, schema)
        .withColumns(
            source_cols
            | {"has_rival": content_differs | F.max("has_rival").over(full_frame)}
        )
        .filter("has_rival OR source_doc IS NOT NULL")
        .select("doc", "start", "windows", *source_cols)
    )


def _find_duplicate_windows(candidates: DataFrame, window_size: int) -> DataFrame:
    """Return the windows of the `listed` segments that duplicate an earlier one among them."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words, segments = _HashedWords(batch), batch["listed"]
            starts, sizes = (field.to_numpy() for field in segments.flatten().flatten())
            offsets = np.repeat(words.bounds[:-1], segments.value_lengths()) + starts
            _, positions = expand_ranges(offsets, offsets + sizes)
            hashes, (docs, starts) = words.runs(window_size, positions), words.locate(
                positions
            )
            order = np.lexsort((starts, docs, hashes))
            hashes = hashes[order]
            docs = docs[order]
            starts = starts[order]
            yield pa.record_batch(
                _assign_sources(hashes, docs, starts, _equals_previous(hashes))
            )

    source_cols = _source_columns(
        Window.partitionBy("key").orderBy("doc", "start"), F.lit(True)
    )
    windows = candidates.mapInArrow(hash_windows, _SOURCE_MATCH_SCHEMA).withColumns(
        source_cols
    )
    return (
        windows.filter("source_doc IS NOT NULL")
        .drop("key")
        .withColumn("windows", F.lit(1))
    )


def _source_columns(
    window_spec: WindowSpec, equals_previous: Column
) -> dict[str, Column]:
    """Build source columns from the map-side match, falling back to the previous row if equal."""
    return {
        f"source_{name}": F.coalesce(
            f"source_{name}", F.when(equals_previous, F.lag(name).over(window_spec))
        )
        for name in ("doc", "start")
    }


def _select_covering_windows(duplicates: DataFrame, window_size: int) -> DataFrame:
    """Select a subset of windows that covers the duplicate segments, tiling long passages once.

    Start positions are grouped into blocks of `window_size`. A block's first and last windows cover
    the rest, and the last is also skipped if the duplicate continues into the next block.
    """

    def block_start(start: Column) -> Column:
        return start - start % window_size

    by_doc = Window.partitionBy("doc").orderBy("start")
    first = F.col("start")
    last = F.col("start") + F.col("windows") - 1
    prev_last = F.lag(last).over(by_doc)
    next_first = F.lead(first).over(by_doc)
    needs_first = prev_last.isNull() | (prev_last < block_start(first))
    needs_last = next_first.isNull() | (
        (block_start(next_first) > last) & (next_first > last + 1)
    )
    boundary = F.when(block_start(last) > first, block_start(last))
    starts = F.when(needs_first, first), boundary, F.when(needs_last, last)
    return (
        duplicates.withColumn("starts", F.array_distinct(F.array(*starts)))
        .withColumn("chosen", F.explode("starts"))
        .filter("chosen IS NOT NULL")
        .selectExpr(
            "doc", "source_doc", "source_start + (chosen - start) AS source_start"
        )
    )


class _HashedWords:
    """Flattened word hashes for a batch of documents. Document `i` starts at `bounds[i]`."""

    def __init__(self, batch: pa.RecordBatch):
        words = [text.split() for text in batch["text"].to_pylist()]
        self.docs = batch["doc"].to_numpy()
        self.bounds = lengths_to_offsets(list(map(len, words)))
        hashes = map(xxhash.xxh3_64_intdigest, itertools.chain.from_iterable(words))
        self.hashes = np.fromiter(hashes, np.uint64, self.bounds[-1])

    def runs(self, length: int, positions: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-grams of `length` words that start at `positions` (default: all positions)."""
        if positions is None:
            positions = slice(max(0, len(self.hashes) - length + 1))
        ngram_hashes = self.hashes[positions].copy()
        for step in range(1, length):
            ngram_hashes *= _MULTIPLIER
            ngram_hashes += self.hashes[step:][positions]
        return ngram_hashes

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each flat position to its document and its word offset within that document."""
        row_ids = np.searchsorted(self.bounds, positions, side="right") - 1
        return self.docs[row_ids], (positions - self.bounds[row_ids]).astype(np.int32)


def _build_segment_batch(words: _HashedWords, window_size: int) -> pa.RecordBatch:
    anchor_words = max(1, round(_ANCHOR_WINDOW_RATIO * window_size))
    ngram_hashes = words.runs(anchor_words)
    _, positions = expand_ranges(
        words.bounds[:-1],
        np.maximum(words.bounds[:-1], words.bounds[1:] - window_size + 1),
    )
    anchor_positions = _sliding_argmin(ngram_hashes, window_size - anchor_words + 1)[
        positions
    ]
    boundaries = np.flatnonzero(~_equals_previous(anchor_positions))
    offsets = positions[boundaries]
    sizes = np.diff(boundaries, append=len(positions)).astype(np.int32)
    anchors = ngram_hashes[anchor_positions[boundaries]]
    content_hashes = splitmix64_mix(
        words.runs(window_size, offsets) + sizes.astype(np.uint64)
    )
    content_hashes += words.runs(window_size, offsets + sizes - 1)

    fields: Sequence[np.ndarray] = (
        anchors,
        content_hashes,
        *words.locate(offsets),
        sizes,
    )
    order = np.lexsort(fields[3::-1])
    anchors, content_hashes, docs, starts, sizes = (field[order] for field in fields)
    is_duplicate = _equals_previous(content_hashes)
    anchor_ids = np.cumsum(~_equals_previous(anchors))
    content_differs = np.bincount(anchor_ids, ~is_duplicate)[anchor_ids] > 1
    extra_cols = {
        "windows": sizes,
        "content": content_hashes.view(np.int64),
        "has_rival": content_differs,
    }
    return pa.record_batch(
        _assign_sources(anchors, docs, starts, is_duplicate) | extra_cols
    )


def _assign_sources(
    keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, is_duplicate: np.ndarray
) -> dict:
    """Set each duplicate's source to the previous row of the sorted input.

    Only the first row per key keeps that key; the rest are rekeyed by position to avoid skew.
    """
    position_hashes = splitmix64_mix(
        splitmix64_mix(docs.astype(np.uint64)) + starts.astype(np.uint64)
    )
    return {
        "key": np.where(_equals_previous(keys), position_hashes, keys).view(np.int64),
        "doc": docs,
        "start": starts,
        "source_doc": pa.array(np.roll(docs, 1), mask=~is_duplicate),
        "source_start": pa.array(np.roll(starts, 1), mask=~is_duplicate),
    }


def _equals_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal their predecessor."""
    return np.concatenate([[False], values[1:] == values[:-1]])[: len(values)]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, taking the first on ties."""
    minima = values
    indices = np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        indices = np.where(
            minima[step:] < minima[:-step], indices[step:], indices[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return indices
