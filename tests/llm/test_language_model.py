import math
import random
import re
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm import log_bilinear
from courtcast.llm.language_model import TrainingConfig, train_language_model
from courtcast.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_by_key

CHAIN_VOCABULARY = [f"w{number}" for number in range(12)]


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), None]


def chain_text(seed):
    """Generate text from a Markov chain that usually advances to the next vocabulary word."""
    rng = random.Random(seed)
    indices = np.cumsum([rng.choice([1, 1, 1, 5]) for _ in range(150)])
    return " ".join(
        CHAIN_VOCABULARY[index % len(CHAIN_VOCABULARY)] for index in indices
    )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(chain_text, range(200)),
    *map(prose, range(20)),
    prose(0),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, enumerate(TRAINING_TEXTS))
    ).repartition(2)
    return train_language_model(
        docs, TrainingConfig(units=64, learning_rates=(0.03, 0.02))
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 30, 100_000])
def test_counts_and_base_score_match_brute_force(spark, model, broadcast_tokens):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(999), "never-seen WORDS w1"]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    docs = add_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    scored = collect_by_key(model.score(docs, broadcast_tokens), "doc_id")
    for doc_id, text in enumerate(texts):
        token_counts, row = [counts[token] for token in tokens(text)], scored[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        smoothed_total = counts.total() + len(counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_score_matches_per_token_softmax(spark, model):
    text = f"{chain_text(7)} never-seen {prose(3, 30)}"
    network = model.network
    counts = Counter(
        token for training_text in TRAINING_TEXTS for token in tokens(training_text)
    )
    vocab_size = len(network.unigram)
    context = network.context
    weights, biases = np.split(network.parameters.astype(float), [-vocab_size])
    embeddings, matrices = np.split(
        weights.reshape(-1, network.dimensions), [vocab_size]
    )
    unit_ids = [*[0] * context, *model.units.number(pa.array(tokens(text)[:-1])), 0]
    expected = 0
    for position, token in enumerate(tokens(text)):
        *history, unit_id = unit_ids[position : position + context + 1]
        unnormalized = (
            np.exp(embeddings @ (embeddings[history].ravel() @ matrices) + biases)
            * network.unigram
        )
        prob_given_unit = (counts[token] + 1) / model.units.masses[unit_id]
        expected += math.log10(
            unnormalized[unit_id] / unnormalized.sum() * prob_given_unit
        )
    score = model.score(make_documents_df(spark, [(1, text)])).first().score
    assert score == pytest.approx(expected, rel=1e-5)


def test_held_out_text_outscores_baseline_and_reversed_text(spark, model):
    text = chain_text(1000)
    rows = [
        (1, text),
        (2, " ".join(reversed(text.split()))),
        (None, text),
        (None, text),
    ]
    forward, backward, *duplicates = sorted(
        model.score(make_documents_df(spark, rows)).collect(),
        key=lambda row: row.doc_id or 9,
    )
    assert forward.score > forward.base_score + 30
    assert forward.score > backward.score + 30
    assert forward.base_score == pytest.approx(backward.base_score)
    assert [row.score for row in duplicates] == pytest.approx([forward.score] * 2)


def test_score_is_independent_of_position_in_large_batch(spark, model):
    texts = [" ".join([chain_text(seed), f"unseen{seed}"] * 900) for seed in range(3)]
    expected = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts)), 30), "doc_id"
    )
    batch_df = make_documents_df(spark, list(enumerate(texts)) * 8).coalesce(1)
    result = model.score(batch_df, 30).collect()
    assert len(result) == 24
    for row in result:
        assert tuple(row) == pytest.approx(tuple(expected[row.doc_id]))


@pytest.mark.parametrize("scale", [1, 6], ids=["as trained", "overflowing logits"])
def test_token_probabilities_sum_to_one(model, scale):
    counts = model.counts.filter("token <> ' '").toArrow()
    unit_ids = model.units.number(counts["token"].combine_chunks())
    smoothed_counts = np.bincount(
        unit_ids, counts["count"].to_numpy() + 1, len(model.units.masses)
    )
    smoothed_counts[0] = len(TRAINING_TEXTS) + 1
    smoothed_counts[1 + len(model.units.words) :] += 1
    assert smoothed_counts == pytest.approx(model.units.masses)

    history = [3, 1, 4, 1, 5]
    padded = np.concatenate(
        [[*history, unit_id] for unit_id in range(len(smoothed_counts))]
    )
    network = replace(model.network, parameters=scale * model.network.parameters)
    log_probabilities = network.log_probabilities(padded, np.arange(5, len(padded), 6))
    assert np.exp(log_probabilities).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("context", [1, 2, 5])
@pytest.mark.parametrize("has_room", [True, False], ids=["tabled", "too many units"])
def test_precomputed_factors_match_softmax_without_per_position_logits(
    context, has_room, monkeypatch
):
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(50))
    parameters = rng.normal(0, 0.3, (50 + context * 4) * 4 + 50).astype(np.float32)
    network = LogBilinear(unigram, context, 4, parameters)
    padded, positions = network.sequence(
        rng.integers(50, size=3000), np.array([0, 0, 700, 3000])
    )
    embeddings, matrices = np.split(parameters[:-50].astype(float).reshape(-1, 4), [50])
    histories = np.array(
        [
            embeddings[padded[position - context : position]].ravel()
            for position in positions
        ]
    )
    unnormalized = (
        np.exp(histories @ matrices @ embeddings.T + parameters[-50:]) * unigram
    )
    expected = np.log(
        unnormalized[np.arange(len(positions)), padded[positions]]
        / unnormalized.sum(axis=1)
    )

    normalizer_spy = mock.Mock(side_effect=log_bilinear._log_normalisers)
    monkeypatch.setattr(log_bilinear, "_log_normalisers", normalizer_spy)
    if not has_room:
        monkeypatch.setattr(log_bilinear, "_MOST_FACTORS", 99)
    assert network.log_probabilities(padded, positions) == pytest.approx(
        expected, abs=1e-5
    )
    assert normalizer_spy.called != has_room


@pytest.mark.parametrize("dimensions", [3, 4])
def test_noise_contrastive_gradient_matches_finite_differences(dimensions):
    rng = np.random.default_rng(0)
    unigram = np.array([0.4, 0.3, 0.2, 0.1])
    parameters = rng.normal(0, 0.5, (4 + 2 * dimensions) * dimensions + 4)
    sequences = rng.integers(4, size=(3, 6))
    noise = rng.integers(4, size=(3, 5))
    loss_mask = rng.integers(2, size=(3, 4)).astype(float)

    def compute_loss(weights):
        embeddings, *matrices = np.split(
            weights[:-4].reshape(-1, dimensions), [4, 4 + dimensions]
        )
        total = 0
        for seq_index, position in np.argwhere(loss_mask):
            first, second, target = sequences[seq_index, position : position + 3]
            predicted = (
                embeddings[first] @ matrices[0] + embeddings[second] @ matrices[1]
            )
            unnormalized = np.exp(embeddings @ predicted + weights[-4:]) * unigram
            data_posterior = unnormalized / (unnormalized + 5 * unigram)
            total -= (
                np.log(data_posterior[target])
                + np.log(1 - data_posterior[noise[seq_index]]).sum()
            )
        return total

    steps = np.eye(len(parameters)) * 1e-6
    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = LogBilinear(unigram, 2, dimensions, parameters).gradient(
        sequences, loss_mask, noise
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_empty_tables(spark, model):
    assert model.score(make_documents_df(spark, [])).count() == 0
    untrained = train_language_model(
        make_documents_df(spark, []), TrainingConfig(learning_rates=(0.01,))
    )
    row = untrained.score(make_documents_df(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(0.5))
