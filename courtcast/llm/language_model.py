"""Train a log-bilinear language model on a full corpus and score texts with it.

A token's probability is P(unit | context), from the neural model, times P(token | unit), from exact
corpus counts. Both factors are normalised, so the probabilities of all tokens sum to 1, even though
the vocabulary grows with the corpus and is never collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.log_bilinear import END, LogBilinear, Trainer
from courtcast.llm.vocabulary import (
    Units,
    count_tokens,
    collect_frequent_tokens,
    batch_word_groups,
    iter_word_groups,
)
from courtcast.llm.words import lengths_to_offsets
from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize

BROADCAST_TOKENS = 250_000

_TEXT_STATS_FIELDS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "log_counts": "double",
    "log_units": "double",
    "rare": "array<string>",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters of the neural model, with one learning rate per training stage."""

    units: int = 512
    context: int = 5
    dimensions: int = 32
    learning_rates: tuple[float, ...] = (0.01, 0.006, 0.003, 0.001)
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Corpus token counts, the token-to-unit mapping, and the neural model over the units."""

    counts: DataFrame
    units: Units
    network: LogBilinear

    def score(
        self, docs: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS
    ) -> DataFrame:
        """Return each row's `doc_id` with the log10 probability of its full text as `score`.

        `base_score` is a baseline from an add-one smoothed unigram model of the `train_tokens`.
        `n_known` of the text's `n_tokens` were seen in training. A null or empty text is scored as
        just the end token, and duplicate rows are scored separately. Counts for up to
        `broadcast_tokens` frequent tokens are broadcast and the rest are joined; this limit does
        not affect the result.
        """
        stats_col = self._text_sums(
            collect_frequent_tokens(self.counts, broadcast_tokens)
        )
        with_row_ids = docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), stats_col
        )
        text_stats = materialize(with_row_ids.select("doc_id", "row", "sums.*"))
        rare_tokens = text_stats.select("row", F.explode("rare").alias("token"))
        matches_by_row = skew_join(
            rare_tokens, self.counts, ["token"], "inner"
        ).groupBy("row")
        rare_stats = matches_by_row.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )

        total_tokens, vocab_size = self.counts.select(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
        log_denominator = F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        return text_stats.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - log_denominator).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )

    def _text_sums(self, frequent_tokens: pa.Table) -> Column:
        scorer = _Scorer(self.units, self.network, frequent_tokens)
        broadcast_scorer = self.counts.sparkSession.sparkContext.broadcast(scorer)

        @F.arrow_udf(
            ", ".join(
                f"{name} {data_type}" for name, data_type in _TEXT_STATS_FIELDS.items()
            )
        )
        def score_tokens(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(broadcast_scorer.value.sums(texts)))

        return score_tokens(to_utf8_bytes("text")).alias("sums")


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in `docs` and train for one epoch with noise-contrastive estimation.

    Documents are assigned to stages by hash. In each stage, every task trains a model replica on
    its partition and the replicas are averaged (iterative parameter mixing). Rows are not
    deduplicated. With no documents, the distribution over units stays uniform.
    """
    counts = materialize(count_tokens(docs))
    units = Units.of(counts, config.units)
    unigram_probs = units.masses / units.masses.sum()
    network = LogBilinear.untrained(
        unigram_probs, config.context, config.dimensions, config.seed
    )
    stage_col = F.pmod(F.xxhash64("doc_id"), F.lit(len(config.learning_rates)))
    for stage, learning_rate in enumerate(config.learning_rates):
        texts = docs.filter(stage_col == stage).select(
            to_utf8_bytes("text").alias("text")
        )
        network = _train_stage(
            texts, units, network, learning_rate, [config.seed, stage]
        )
    return LanguageModel(counts, units, network)


def _train_stage(
    texts: DataFrame,
    units: Units,
    initial_model: LogBilinear,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Train a replica of `initial_model` per partition and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            initial_model, learning_rate, [*seed, TaskContext.get().partitionId()]
        )
        for batch in batches:
            for group in iter_word_groups(batch["text"]):
                trainer.learn(
                    *initial_model.sequence(units.number(group.words), group.bounds)
                )
        if trainer.tokens:
            yield pa.record_batch(
                {"copy": [trainer.model.parameters], "tokens": [trainer.tokens]}
            )

    averaged_params = (
        texts.mapInArrow(train_partition, "copy array<float>, tokens long")
        .select("tokens", F.posexplode("copy").alias("place", "value"))
        .groupBy("place")
        .agg(F.expr("sum(double(value) * tokens) / sum(tokens)").alias("value"))
        .toArrow()
    )
    parameters = initial_model.parameters.copy()
    parameters[averaged_params["place"].to_numpy()] = averaged_params[
        "value"
    ].to_numpy()
    return replace(initial_model, parameters=parameters)


class _Scorer:
    """Broadcast state for scoring texts: the neural model and the counts of frequent tokens."""

    def __init__(self, units: Units, network: LogBilinear, frequent_tokens: pa.Table):
        self._units, self._network = units, network
        self._tokens = frequent_tokens["token"].combine_chunks().cast(pa.large_string())
        # Append a sentinel entry, at index -1, for all words outside the frequent set.
        self._numbers = np.append(units.number(self._tokens), END)
        self._log_counts = np.log10(np.append(frequent_tokens["count"], 0) + 1)

    def sums(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield per-text sums of log10(count + 1) and log10(unit probability / unit mass).

        Words outside the frequent set are excluded from the first sum and returned in `rare`.
        """
        for batch in batch_word_groups(
            (group.words, group.bounds) for group in iter_word_groups(texts)
        ):
            chunks = [words for words, _ in batch]
            batch_indices = (
                pc.index_in(pa.chunked_array(chunks), self._tokens)
                .fill_null(-1)
                .to_numpy()
            )
            split_points = lengths_to_offsets([len(chunk) for chunk in chunks])[1:-1]
            for (words, offsets), token_indices in zip(
                batch, np.split(batch_indices, split_points)
            ):
                yield self._group_sums(words, offsets, token_indices)

    def _group_sums(
        self, words: pa.Array, offsets: np.ndarray, token_indices: np.ndarray
    ) -> pa.StructArray:
        masses = self._units.masses
        lengths = np.diff(offsets)
        rare_positions = np.flatnonzero(token_indices < 0)
        rare_words = words.take(rare_positions)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        unit_ids = self._numbers.take(token_indices)
        unit_ids[rare_positions] = self._units.number(rare_words)
        log_counts = np.insert(
            self._log_counts.take(token_indices), offsets[1:], math.log10(masses[END])
        )

        padded, target_positions = self._network.sequence(unit_ids, offsets)
        log_units = self._network.log_probabilities(padded, target_positions)
        log_units -= np.log(masses).take(padded.take(target_positions))
        text_starts = lengths_to_offsets(lengths + 1)[:-1]
        columns = [
            lengths + 1,
            lengths - np.diff(rare_offsets) + (masses[END] > 1),
            np.add.reduceat(log_counts, text_starts),
            np.add.reduceat(log_units, text_starts) / math.log(10),
            pa.ListArray.from_arrays(rare_offsets, rare_words.cast(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, list(_TEXT_STATS_FIELDS))
