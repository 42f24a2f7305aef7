"""Rank all documents against a set of query items using BM25 and a broadcast inverted index.

Search engines usually index the corpus. Here the corpus is huge and the items are few, so an
inverted index of the items' terms is broadcast and the documents are scored without a shuffle.
Each task keeps a top-k heap per item, and Spark merges the heaps.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Scores are
fixed-point integers, so they do not depend on summation order.
"""

import functools
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    split_batches,
    lengths_to_offsets,
    expand_ranges,
)
from courtcast.operators.joins import union_all
from courtcast.operators.ordering import top_n_per_group
from courtcast.sources.scratch import materialize

ITEM_BYTES_PER_PASS = 16 << 20

_MAX_CELLS_PER_BATCH = 1 << 18
_MIN_DOCS_PER_BATCH = 32
_BYTES_PER_HEAP_ENTRY = 16

# A term's score in a document is below 2**36. With at most 2**9 common terms, each occurring fewer
# than 2**8 times per item, the sums stay below 2**53 and are exact in double precision.
_MAX_COMMON_TERMS = 1 << 9
_MAX_COMMON_CELLS = 1 << 23
_COMMON_TERM_RATIO = 1 / 64


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the IDF weight, in thousandths, for each document frequency."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return the length normalisation factor, in percent, for each document length."""
        scaled_lengths = [
            self.b_percent * length * num_docs // total_terms
            for length in doc_lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturated(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    bm25: Bm25Params = Bm25Params(),
    bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Find the top `count` documents with a positive score for each of `items` (`item_id`, `text`).

    Returns `item_id`, a 1-based `rank`, `doc_id` and `score`; ties go to the smaller id. Items are
    sized before broadcasting and split into multiple passes if they exceed `bytes_per_pass`.

    Null and empty texts have no terms, and long texts are not truncated. Distinct texts with the
    same `item_id`, including null, form one item. Each row of `docs` is a document, even if it is
    a duplicate. Documents with a null id count towards corpus statistics but are not returned.
    """
    item_texts = materialize(
        items.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
    )
    item_bytes = F.octet_length("text") + count * _BYTES_PER_HEAP_ENTRY
    num_passes = math.ceil(
        (item_texts.select(F.sum(item_bytes)).first()[0] or 1) / bytes_per_pass
    )
    pass_id = F.pmod(F.xxhash64("item_id"), F.lit(num_passes))
    candidates = union_all(
        _heaps(docs, item_texts.filter(pass_id == n), count, bm25)
        for n in range(num_passes)
    )
    top_docs = top_n_per_group(
        candidates, ["item_id"], [F.desc("score"), "doc_id"], count, "rank"
    )
    return top_docs.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of the query items, with a dense matrix for the most common terms.

    The postings of term `t` in `vocabulary` span `bounds[t]` to `bounds[t + 1]`. A posting is an
    index into `item_ids` and the term's frequency in that item. Scanning the postings of common
    terms would dominate the runtime, so they are stored in row `rows[t]` of `common` instead, with
    a column per item, and scored in one matrix multiplication. `rows[t]` is -1 for other terms.
    """

    vocabulary: pa.Array
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    rows: np.ndarray
    common: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table) -> "ItemIndex":
        """Build the index from a table with `item_id` and UTF-8 encoded `text` columns."""
        tokenized = TokenizedTexts(items["text"].to_pylist(), PUNCTUATION_TRANSLATION)
        encoded_terms = tokenized.words.dictionary_encode()
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        token_to_item = np.repeat(encoded_ids.indices.to_numpy(), tokenized.counts)
        term_ids, item_indices, term_freqs = _count_pairs(
            encoded_terms.indices.to_numpy(), token_to_item
        )
        common_rows = _index_common_terms(
            np.bincount(term_ids), len(encoded_ids.dictionary)
        )
        common_matrix = np.zeros(
            (np.count_nonzero(common_rows >= 0), len(encoded_ids.dictionary)), np.uint8
        )
        is_sparse = (common_rows[term_ids] < 0) | (term_freqs > np.iinfo(np.uint8).max)
        common_matrix[common_rows[term_ids[~is_sparse]], item_indices[~is_sparse]] = (
            term_freqs[~is_sparse]
        )
        offsets = lengths_to_offsets(
            np.bincount(term_ids[is_sparse], minlength=len(common_rows))
        )
        postings = offsets, item_indices[is_sparse], term_freqs[is_sparse]
        return cls(
            encoded_terms.dictionary,
            *postings,
            common_rows,
            common_matrix,
            encoded_ids.dictionary,
        )

    def scores(
        self,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        term_scores: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Compute the document-by-item score matrix from the score of each (document, term) pair."""
        doc_term_matrix = np.zeros((num_docs, len(self.common)))
        common_rows = self.rows[term_ids]
        doc_term_matrix[
            doc_indices[common_rows >= 0], common_rows[common_rows >= 0]
        ] = term_scores[common_rows >= 0]
        scores = (doc_term_matrix @ self._common_doubles).astype(np.int64)
        starts = self.bounds[term_ids]
        stops = self.bounds[term_ids + 1]
        batch_ids = np.cumsum(stops - starts) // _MAX_CELLS_PER_BATCH
        for batch in np.split(
            np.arange(len(term_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            pair_indices, postings = expand_ranges(starts[batch], stops[batch])
            flat_indices = (doc_indices[batch] * len(self.item_ids))[
                pair_indices
            ] + self.items[postings]
            np.add.at(
                scores.ravel(),
                flat_indices,
                term_scores[batch][pair_indices] * self.repeats[postings],
            )
        return scores

    @functools.cached_property
    def _common_doubles(self) -> np.ndarray:
        return self.common.astype(np.float64)


class TopKHeaps:
    """One bounded min-heap per item, holding the highest-scoring documents seen so far."""

    def __init__(self, num_items: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(num_items)]
        self._worst_scores = np.zeros(num_items, np.int64)
        self._worst_ids = np.full(num_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from document-by-item scores. A vectorised prefilter rejects most."""
        wins_tie = (scores == self._worst_scores) & (doc_ids[:, None] < self._worst_ids)
        is_candidate = (scores > self._worst_scores) | wins_tie
        if len(over_capacity := np.flatnonzero(is_candidate.sum(axis=0) > self._size)):
            kth_scores = np.partition(scores[:, over_capacity], -self._size, axis=0)[
                -self._size
            ]
            is_candidate[:, over_capacity] &= scores[:, over_capacity] >= kth_scores
        doc_indices, item_indices = np.nonzero(is_candidate)
        candidates = (
            item_indices.tolist(),
            scores[doc_indices, item_indices].tolist(),
            doc_ids[doc_indices].tolist(),
        )
        for item_idx, score, doc_id in zip(*candidates, strict=True):
            heap = self._heaps[item_idx]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (score, -doc_id))
            if len(heap) == self._size:
                self._worst_scores[item_idx], self._worst_ids[item_idx] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> np.ndarray:
        """Return all heap entries as a (3, n) array of item indices, document ids and scores."""
        rows = [
            (item_idx, -neg_doc_id, score)
            for item_idx, heap in enumerate(self._heaps)
            for score, neg_doc_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 3).T


def _heaps(
    docs: DataFrame, items: DataFrame, count: int, bm25: Bm25Params
) -> DataFrame:
    """Return each partition's top `count` documents per item. `items` must fit in a broadcast."""
    sc = docs.sparkSession.sparkContext
    index = ItemIndex.of(items.toArrow())
    term_counts = materialize(_count_terms(docs, index.vocabulary).filter("length > 0"))
    num_docs, total_terms = term_counts.select(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(len(index.vocabulary), np.int64)
    idf[doc_freqs["term"].to_numpy()] = bm25.weights(
        doc_freqs["count"].to_numpy(), num_docs
    )
    broadcast_state = sc.broadcast((vars(index), idf))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(**broadcast_state.value[0])
        idf = broadcast_state.value[1]
        heaps = TopKHeaps(len(index.item_ids), count)
        chunk_size = max(
            _MIN_DOCS_PER_BATCH, _MAX_CELLS_PER_BATCH // max(*index.common.shape, 1)
        )
        for chunk in (
            b.slice(start, chunk_size)
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["terms"].value_lengths()
            )
            term_ids, term_freqs = (
                chunk[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            norms = bm25.norms(chunk["length"].to_numpy(), num_docs, total_terms)
            term_scores = idf[term_ids] * bm25.saturated(term_freqs, norms[doc_indices])
            heaps.offer(
                chunk["doc_id"].to_numpy(),
                index.scores(doc_indices, term_ids, term_scores, len(chunk)),
            )
        item_indices, doc_ids, scores = heaps.entries()
        columns = [index.item_ids.take(item_indices), doc_ids, scores]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    schema = items.selectExpr(
        "item_id", "bigint(NULL) AS doc_id", "bigint(NULL) AS score"
    ).schema
    return term_counts.filter("doc_id IS NOT NULL").mapInArrow(score_partition, schema)


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's `length`, its in-vocabulary `terms` and their `counts`."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokenized = TokenizedTexts(
                batch["text"].to_pylist(), PUNCTUATION_TRANSLATION
            )
            term_ids = (
                pc.index_in(tokenized.words, broadcast_vocab.value)
                .fill_null(-1)
                .to_numpy()
            )
            matched_positions = np.flatnonzero(term_ids >= 0)
            doc_indices, *flat_values = _count_pairs(
                tokenized.text_of(matched_positions), term_ids[matched_positions]
            )
            offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
            terms, counts = (
                pa.ListArray.from_arrays(offsets, values) for values in flat_values
            )
            columns = [batch["doc_id"], tokenized.counts, terms, counts]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    schema = "doc_id long, length long, terms array<long>, counts array<long>"
    return texts.mapInArrow(count_terms, schema)


def _index_common_terms(items_per_term: np.ndarray, num_items: int) -> np.ndarray:
    """Assign dense matrix rows to the most common terms, up to capacity, and -1 to the rest."""
    capacity = min(_MAX_COMMON_TERMS, _MAX_COMMON_CELLS // max(num_items, 1))
    ranks = np.argsort(-items_per_term, kind="stable").argsort()
    return np.where(
        (ranks < capacity) & (items_per_term >= _COMMON_TERM_RATIO * num_items),
        ranks,
        -1,
    )


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs in ascending order with their counts. Values must be below 2**31."""
    packed, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_counts=True
    )
    return packed >> 32, packed & 0xFFFFFFFF, counts
