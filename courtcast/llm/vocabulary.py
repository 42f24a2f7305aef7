"""Exact token counts for a corpus, and a size-limited output vocabulary for a neural model."""

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, iter_text_groups

# End-of-text token. It cannot collide with a word, since words contain no whitespace.
END_TOKEN = " "

_GROUP_BYTES = 2 << 20
_GROUPS_PER_HASH_TABLE = 4
_SUFFIX_LENGTH = 2
_MAX_COLLECTED_TOKEN_LENGTH = 64


def iter_word_groups(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Tokenize a batch of texts in groups small enough for their working memory to be reused."""
    return (
        TokenizedTexts(group, WHITESPACE_TRANSLATION)
        for group in iter_text_groups(texts, _GROUP_BYTES)
    )


def batch_word_groups(groups: Iterator) -> Iterator[list]:
    """Batch the output of `iter_word_groups` to amortize the cost of building a hash table."""
    while group_batch := list(itertools.islice(groups, _GROUPS_PER_HASH_TABLE)):
        yield group_batch


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the `count` per `token`: whitespace-split words (A-Z lowercased) and `END_TOKEN`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"token": [END_TOKEN], "count": [batch.num_rows]})
            for group_batch in batch_word_groups(
                group.words for group in iter_word_groups(batch["text"])
            ):
                tokens, counts = pa.chunked_array(group_batch).value_counts().flatten()
                yield pa.record_batch(
                    {"token": tokens.cast(pa.string()), "count": counts}
                )

    texts_df = docs.select(to_utf8_bytes("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_batches, "token string, count long")
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def collect_frequent_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Collect the short tokens above the lowest count threshold that keeps at most `max_tokens`."""
    short_tokens_df = _filter_short_tokens(counts_df)
    histogram_df = short_tokens_df.groupBy("count").agg(F.count("*").alias("tokens"))
    top_counts = histogram_df.orderBy(F.desc("count")).limit(max_tokens + 1).toArrow()
    excluded_counts = top_counts["count"].to_numpy()[
        top_counts["tokens"].to_numpy().cumsum() > max_tokens
    ]
    return short_tokens_df.filter(
        F.col("count") > excluded_counts.max(initial=0).item()
    ).toArrow()


@dataclass(frozen=True)
class Units:
    """A vocabulary that maps every possible token to exactly one unit.

    Units are ordered: the end token, the most frequent `words`, the most frequent two-character
    suffixes of other words (`endings`), and a catch-all. A unit's mass is the sum of count + 1 over
    its tokens. Suffix and catch-all units each include one extra token for unseen words.
    """

    words: list[str]
    endings: list[str]
    masses: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, max_size: int) -> "Units":
        """Build up to `max_size` units from `count_tokens` output. About half are single words."""
        token = F.col("token")
        mass = (F.col("count") + 1).alias("mass")
        words_df = counts_df.filter(token != END_TOKEN).select(token, mass)
        top_words = dict(
            _filter_short_tokens(words_df)
            .orderBy(F.desc("mass"), token)
            .take(max_size // 2 - 1)
        )
        suffix = F.right(
            F.rtrim(token, F.lit(string.punctuation)), F.lit(_SUFFIX_LENGTH)
        )
        top_suffixes = dict(
            words_df.filter(~token.isin(list(top_words)))
            .groupBy(suffix.alias("ending"))
            .agg(F.sum("mass").alias("mass"))
            .orderBy(F.desc("mass"), "ending")
            .take(max_size // 2 - 1)
        )
        end_count = F.sum(F.when(token == END_TOKEN, F.col("count")))
        end_count, word_mass = counts_df.select(
            end_count, F.sum(F.when(token != END_TOKEN, mass))
        ).first()
        other_mass = (
            (word_mass or 0) - sum(top_words.values()) - sum(top_suffixes.values())
        )
        masses = [
            (end_count or 0) + 1,
            *top_words.values(),
            *(m + 1 for m in (*top_suffixes.values(), other_mass)),
        ]
        return cls(list(top_words), list(top_suffixes), np.array(masses, np.float64))

    def number(self, words: pa.Array) -> np.ndarray:
        """Return the unit ID of each word."""
        stripped = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_slice_codeunits(stripped, -_SUFFIX_LENGTH)
        suffix_ids = pc.index_in(suffixes, pa.array(self.endings, words.type))
        word_ids = pc.index_in(words, pa.array(self.words, words.type))
        fallback_ids = pc.add(suffix_ids.fill_null(len(self.endings)), len(self.words))
        return pc.coalesce(word_ids, fallback_ids).to_numpy() + 1


def _filter_short_tokens(counts_df: DataFrame) -> DataFrame:
    """Keep only short tokens, so that limiting the row count also limits the collected size."""
    return counts_df.filter(F.octet_length("token") <= _MAX_COLLECTED_TOKEN_LENGTH)
