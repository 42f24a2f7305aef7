"""Detection and removal of benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A *window*
is an n-gram of `window` words from a benchmark item, or the whole item if it is shorter. A word in
a document is a *hit* if it falls within a match of any window.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import unique_column_name, to_utf8_bytes
from courtcast.llm.window_set import WindowSet
from courtcast.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    lengths_to_offsets,
    iter_text_groups,
)
from courtcast.operators.joins import skew_join, union_all
from courtcast.sources.scratch import materialize

WINDOW = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20

_SPAN_FIELDS = ["first_word", "words", "start", "stop"]
_SPANS = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to every row of `docs`.

    `item_ids` lists the items of `benchmark` (`item_id`, `text`) with a matching window, as sorted
    strings. `spans` lists the runs of hit words, with 0-based offsets in both words (`first_word`,
    `words`) and code points (`start`, `stop`).

    The benchmark's size is checked before it is broadcast, and the documents are not shuffled. If
    it exceeds `bytes_per_pass`, it is hash-partitioned into chunks of about that size. The
    documents are then scanned once per chunk, and only the hits are materialized and joined back.

    Null and empty texts have no words in either input, and long texts are never truncated.
    Benchmark rows with the same id form one item; items with a null id produce hits but are not
    listed in `item_ids`. Each row of `docs` is evaluated independently.
    """
    *prior_chunks, last_chunk = _parts(benchmark, bytes_per_pass)
    match_col = unique_column_name(docs, "found")
    result_cols = {
        "n_words": F.col(match_col).n_words,
        "item_ids": F.sort_array(
            F.array_compact(F.array_union("item_ids", F.col(match_col).item_ids))
        ),
        "spans": F.col(match_col).spans,
    }
    scanned_df = _with_hits(docs, prior_chunks, window).withColumn(
        match_col, _scan(last_chunk, window)
    )
    annotated_df = scanned_df.withColumns(result_cols).drop(match_col)
    hit_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.words
    )
    return annotated_df.withColumn("n_hit", hit_count)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of `docs` that have no hits, unchanged."""
    annotated_df = find_contamination(_pack_row(docs), benchmark, window)
    return annotated_df.filter(F.size("spans") == 0).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove contaminated spans from `text`, keeping all rows of `docs`. Null texts stay null."""

    def remove_spans(text: bytes, spans: list[dict]) -> str:
        decoded = text.decode()
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(decoded)]
        return "".join(
            decoded[start:stop] for start, stop in zip(starts, stops, strict=True)
        )

    @F.arrow_udf("string")
    def clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    annotated_df = find_contamination(_pack_row(docs), benchmark, window)
    text = F.when(
        F.col("text").isNotNull(), clean_texts(to_utf8_bytes("text"), "spans")
    )
    return annotated_df.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _pack_row(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with the columns added by the scan."""
    return docs.select(F.struct("*").alias("row"), "text")


def _parts(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into chunks of about `chunk_bytes`."""
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        to_utf8_bytes("text").alias("text"),
    ).distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    num_chunks = math.ceil(
        (items_df.select(F.sum(item_bytes)).first()[0] or 1) / chunk_bytes
    )
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
    return [items_df.filter(chunk_id == i) for i in range(num_chunks)]


def _with_hits(docs: DataFrame, chunks: Sequence[DataFrame], window: int) -> DataFrame:
    """Add `item_ids` and unmerged `spans` for `chunks`, using the text digest as the join key."""
    defaults = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(_SPANS),
    }
    if not chunks:
        return docs.withColumns(defaults)
    key = unique_column_name(docs, "digest")
    digest = F.unhex(F.sha2(to_utf8_bytes("text"), 256))

    def find_hits(items_df: DataFrame) -> DataFrame:
        scanned_df = (
            docs.select("text")
            .withColumns(defaults)
            .withColumn("found", _scan(items_df, window))
        )
        matched_df = scanned_df.filter("size(found.spans) > 0").select(
            digest.alias(key), "found.*"
        )
        return materialize(matched_df.drop("n_words").distinct())

    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in defaults)
    hits_df = materialize(
        union_all(map(find_hits, chunks)).groupBy(key).agg(*agg_exprs)
    )
    joined_df = skew_join(
        docs.drop(*defaults).withColumn(key, digest), hits_df, [key], "left"
    ).drop(key)
    return joined_df.withColumns(
        {name: F.coalesce(name, empty) for name, empty in defaults.items()}
    )


def _scan(items_df: DataFrame, window: int) -> Column:
    """Broadcast a size-bounded chunk, scan `text` for it and merge hits with existing `spans`."""
    windows_bc = items_df.sparkSession.sparkContext.broadcast(
        vars(WindowSet.of(items_df.toArrow(), window))
    )

    @F.arrow_udf(f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS}>")
    def scan_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_groups(texts):
            prior_spans = spans.slice(offset, len(batch))
            results.append(
                _find_matches(WindowSet(**windows_bc.value), batch, prior_spans)
            )
            offset += len(batch)
        return pa.concat_arrays(results)

    return scan_windows(to_utf8_bytes("text"), "spans")


def _find_matches(
    windows: WindowSet, texts: list[bytes], prior_spans: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    starts, window_ids = windows.occurrences(words)
    text_ids, item_ids = windows.items_of(words.text_of(starts), window_ids)

    flat_spans = prior_spans.flatten()
    word_offsets = np.repeat(words.bounds[:-1], prior_spans.value_lengths())
    spans = _merge_spans(
        words,
        np.concatenate(
            [starts, word_offsets + flat_spans.field("first_word").to_numpy()]
        ),
        np.concatenate(
            [windows.lengths[window_ids], flat_spans.field("words").to_numpy()]
        ),
    )
    columns = [
        pa.array(words.counts),
        _group_into_lists(text_ids, item_ids, len(texts)),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "item_ids", "spans"])


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Merge overlapping word spans and group them by text."""
    order = np.argsort(starts)
    starts, max_stops = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_new_span = starts >= np.concatenate([[0], max_stops])[:-1]
    starts = starts[is_new_span]
    stops = max_stops[np.roll(is_new_span, -1)]
    text_ids = words.text_of(starts)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_offsets = to_code_point_offsets(words.text_starts[text_ids])
    fields = [
        starts - words.bounds[text_ids],
        stops - starts,
        to_code_point_offsets(words.starts[starts]) - text_offsets,
        to_code_point_offsets(words.ends[stops - 1]) - text_offsets,
    ]
    return _group_into_lists(
        text_ids, pa.StructArray.from_arrays(fields, _SPAN_FIELDS), len(words.counts)
    )


def _group_into_lists(
    group_ids: np.ndarray, values: pa.Array, count: int
) -> pa.ListArray:
    """Collect `values` into one list per group. They must already be sorted by group id."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids, minlength=count)), values
    )
