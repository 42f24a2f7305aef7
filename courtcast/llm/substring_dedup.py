"""Exact substring deduplication across a corpus, using Aho-Corasick automata of repeated phrases.

`find_repeated_phrases` identifies the duplicates. A single automaton would grow with the corpus,
and sharding by phrase would send every document through every shard. So the documents are sharded
instead: each shard compiles only its own candidate phrases and streams its texts through the
automata once. Only exact, word-for-word matches are removed.
"""

import itertools
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import unique_column_name, to_utf8_bytes
from courtcast.llm.recurring_phrases import find_repeated_phrases
from courtcast.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, split_batches
from courtcast.operators.ordering import SlicedWindow
from courtcast.sources.scratch import materialize

WINDOW_WORDS = 20
WORDS_PER_AUTOMATON = 300_000

_SHARD_BYTES = 1 << 20

# Each word is encoded as three characters. Disjoint alphabets keep matches on word boundaries.
_ALPHABETS = [
    [chr(code) for code in range(start, start + 85)] for start in (1, 86, 171)
]

_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "words": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)
_SPANS_DDL = "array<struct<first_word: bigint, words: bigint>>"

# (document order in the corpus, word index in the document)
Position = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Remove from `text` every sequence of `window_size` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. An earlier occurrence starts in a
    lower `doc_id` or earlier in the same text, before any removal. Adds `n_words`, `n_removed` and
    the removed `spans` (0-based `first_word`, `words`). The remaining text is unchanged.

    Null texts have no words and stay null, and long texts are never truncated. Rows sharing an ID
    are ordered by text, so duplicate rows count as repeats of the first. Null IDs sort last.
    """
    if (
        not 0
        < window_size
        <= words_per_automaton
        < len(_ALPHABETS[0]) ** len(_ALPHABETS)
    ):
        raise ValueError(
            "An automaton must hold one window at least, and 600,000 words at most"
        )

    @F.arrow_udf(f"struct<text: binary, n_words: bigint, spans: {_SPANS_DDL}>")
    def deduplicate_batch(
        doc_positions: pa.Array, texts: pa.Array, phrases: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            [doc_positions, texts, phrases], ["place", "text", "phrases"]
        )
        shards = (
            shard.to_pylist() for shard in split_batches([batch], "text", _SHARD_BYTES)
        )
        cleaned = (
            _deduplicate_shard(shard, window_size, words_per_automaton // window_size)
            for shard in shards
        )
        return pa.concat_arrays([pa.array(rows, _RESULT_TYPE) for rows in cleaned])

    indexed_df, order_col = _with_order_column(docs)
    join_key, result_col = (
        unique_column_name(indexed_df, name) for name in ("doc", "found")
    )
    phrases_df = (
        find_repeated_phrases(indexed_df, order_col, window_size)
        .groupBy(F.col("doc").alias(join_key))
        .agg(
            F.collect_list(F.struct("phrase", "source_doc", "source_start")).alias(
                result_col
            )
        )
    )
    result = F.col(result_col)
    num_removed = F.aggregate(
        result.spans, F.lit(0).cast("long"), lambda acc, span: acc + span.words
    )
    output_columns = {
        "text": F.when(F.col("text").isNotNull(), result.text.cast("string")),
        "n_words": result.n_words,
        "n_removed": num_removed,
        "spans": result.spans,
    }
    return (
        indexed_df.join(phrases_df, F.col(order_col) == F.col(join_key), "left")
        .withColumn(
            result_col, deduplicate_batch(order_col, to_utf8_bytes("text"), result_col)
        )
        .withColumns(output_columns)
        .drop(join_key, result_col, *({order_col} - set(docs.columns)))
    )


class PhraseAutomaton:
    """Aho-Corasick matcher that finds all occurrences of a set of phrases in a single pass."""

    def __init__(self, phrases: Sequence[bytes]):
        word_codes = map("".join, itertools.product(*_ALPHABETS))
        self._other_word = next(word_codes)
        self._spellings = dict(
            zip(set(b" ".join(phrases).split()), word_codes, strict=False)
        )
        self._automaton = ahocorasick.Automaton()
        for phrase in phrases:
            self._automaton.add_word(self._spelt(phrase.split()), phrase)
        self._automaton.make_automaton()

    def occurrences(self, words: Sequence[bytes]) -> Iterator[tuple[bytes, int]]:
        """Yield each matched phrase with its exclusive end word index."""
        for last_char_index, phrase in self._automaton.iter(self._spelt(words)):
            yield phrase, (last_char_index + 1) // len(_ALPHABETS)

    def _spelt(self, words: Sequence[bytes]) -> str:
        return "".join(
            map(self._spellings.get, words, itertools.repeat(self._other_word))
        )


def _with_order_column(docs: DataFrame) -> tuple[DataFrame, str]:
    """Return the documents and their ordering column, reusing `doc_id` if it is a unique bigint."""
    is_invalid_id = F.col("doc_id").isNull() | (F.col("count") > 1)
    is_bigint = dict(docs.dtypes)["doc_id"] == "bigint"
    if is_bigint and docs.groupBy("doc_id").count().filter(is_invalid_id).isEmpty():
        # Spark adds this filter for inner joins. With it, all joins share one shuffle of the texts.
        return docs.filter(F.col("doc_id").isNotNull()), "doc_id"
    order_col = unique_column_name(docs, "place")
    window = SlicedWindow([], [F.col("row.doc_id").asc_nulls_last(), "row.text"])
    indexed_df = window.number(docs.select(F.struct("*").alias("row")), order_col)
    return materialize(indexed_df.select("row.*", order_col)), order_col


def _deduplicate_shard(
    shard: list[dict], window_size: int, phrases_per_automaton: int
) -> Iterator[dict]:
    """Scan a shard's texts and remove matches that come after each phrase's first occurrence."""
    first_seen: dict[bytes, Position] = {}
    for entry in itertools.chain.from_iterable(row["phrases"] or () for row in shard):
        position = entry["source_doc"], entry["source_start"]
        first_seen[entry["phrase"]] = min(
            position, first_seen.get(entry["phrase"], position)
        )

    phrases = list(first_seen)
    docs = [(row, row["text"].split(), []) for row in shard]
    for offset in range(0, len(phrases), phrases_per_automaton):
        automaton = PhraseAutomaton(phrases[offset : offset + phrases_per_automaton])
        for row, words, duplicate_starts in docs:
            for phrase, end in automaton.occurrences(words):
                if (row["place"], end - window_size) > first_seen[phrase]:
                    duplicate_starts.append(end - window_size)

    for row, words, duplicate_starts in docs:
        spans = _merge_windows(sorted(duplicate_starts), window_size)
        yield {
            "text": _remove_spans(row["text"], spans),
            "n_words": len(words),
            "spans": spans,
        }


def _merge_windows(
    sorted_starts: Sequence[int], window_size: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into (first word, length) spans."""
    spans = []
    for start in sorted_starts:
        span_start = spans.pop()[0] if spans and start <= sum(spans[-1]) else start
        spans.append((span_start, start + window_size - span_start))
    return spans


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = TokenizedTexts([text], WHITESPACE_TRANSLATION)
    starts = [0, *(words.ends[first_word + length - 1] for first_word, length in spans)]
    ends = [*(words.starts[first_word] for first_word, _ in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
