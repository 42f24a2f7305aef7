"""NumPy implementation of a log-bilinear language model, for use inside Spark tasks.

The predicted vector is the sum of the context tokens' embeddings, each multiplied by a matrix for
its position. A token's logit is the dot product of its embedding and that prediction, plus its
bias. See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012).
"""

import functools
import math
import operator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

END = 0

_STRIP = 16
_STRIPS_PER_STEP = 64
_NOISE_SAMPLES = 16
_MOMENTUM = 0.9
_SQUARES_MOMENTUM = 0.99
_SMALLEST_SCALE = 0.01
_PLACES_AT_ONCE = 2048
_PLACES_PER_PRODUCT = 32
_PRODUCTS_IN_CACHE = 4
_CACHE_LINE_BYTES = 64
_SAFE_EXPONENT = 40
_MOST_FACTORS = 1 << 23
_FACTORS_IN_CACHE = 32_768


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over a vocabulary with token frequencies `unigram`.

    `parameters` is a single flat array so that Spark can average it. It holds the token embeddings,
    the position matrices, and each token's bias as an offset from its log frequency.
    """

    unigram: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        num_params = (len(unigram) + context * dimensions) * dimensions + len(unigram)
        model = cls(unigram, context, dimensions, np.zeros(num_params, np.float32))
        vectors = model._parts()[0]
        vectors[:] = np.random.default_rng(seed).normal(0, 0.1, vectors.shape)
        return model

    def sequence(
        self, units: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad concatenated texts with a full context window of `END` tokens around each text.

        Returns the padded sequence and the target positions: each text's tokens and the first `END`
        after them.
        """
        padded = np.insert(units, np.repeat(text_offsets, self.context), END)
        text_idx = np.repeat(
            np.arange(len(text_offsets) - 1), np.diff(text_offsets) + 1
        )
        return padded, np.arange(len(text_idx)) + self.context + text_idx * (
            self.context - 1
        )

    def log_probabilities(self, padded: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token at `places`, using a full softmax."""
        vectors, matrices, bias_offsets = self._parts()
        biases = bias_offsets + np.log(self.unigram)
        # Each token's contribution to the prediction from each context position, most recent last.
        projections = vectors @ matrices.reshape(
            self.context, self.dimensions, self.dimensions
        )
        log_probs = np.full(len(places), np.nan)
        if self.context * len(vectors) ** 2 <= _MOST_FACTORS:
            log_probs = _log_probabilities_from_factors(
                projections.astype(np.float64) @ vectors.T, biases, padded, places
            )
        unscored_idx = np.flatnonzero(np.isnan(log_probs))
        for start in range(0, len(unscored_idx), _PLACES_AT_ONCE):
            batch_idx = unscored_idx[start : start + _PLACES_AT_ONCE]
            positions = places[batch_idx]
            terms = (
                projections[i].take(padded[positions + i], axis=0)
                for i in range(-self.context, 0)
            )
            predicted = functools.reduce(operator.iadd, terms)
            normalisers = _log_normalisers(predicted, vectors, biases)
            # Training keeps the log normalisers near 0, so the slower, numerically stable fallback
            # is rarely needed.
            if not np.abs(normalisers).max() < _SAFE_EXPONENT:
                predicted = predicted.astype(np.float64)
                normalisers = np.logaddexp.reduce(
                    predicted @ vectors.T + biases, axis=1
                )
            target_scores = np.vecdot(
                predicted, vectors.take(padded[positions], axis=0)
            )
            log_probs[batch_idx] = biases[padded[positions]] + (
                target_scores - normalisers
            )
        return log_probs

    def gradient(
        self, windows: np.ndarray, counted: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive estimation (NCE) loss.

        Each row of `windows` is a context followed by target tokens. `counted` is the loss mask: 1
        for real targets and 0 for padding. The targets in a window share the corresponding row of
        `noise`, which is sampled from `unigram`.
        """
        vectors, matrices, bias_offsets = self._parts()
        context, seq_len = self.context, counted.shape[1]
        # Index arrays by position, then window, so that the histories are overlapping views.
        token_ids = np.vstack([windows.T, noise.T])
        counted = counted.T
        embedded = vectors.take(token_ids, axis=0)
        target_slice = slice(context, context + seq_len)
        noise_slice = slice(context + seq_len, None)
        stacked = embedded[: context + seq_len - 1].mT.reshape(-1, len(windows))
        histories = sliding_window_view(stacked, len(matrices), axis=0)[
            :: self.dimensions
        ]
        predicted = histories @ matrices

        # Noise follows the unigram distribution, so the log-frequency term of each bias cancels in
        # the log-odds.
        nce_biases = bias_offsets[token_ids] - math.log(noise.shape[1])
        predicted_by_window = predicted.swapaxes(0, 1)
        noise_vectors = embedded[noise_slice].swapaxes(0, 1)
        target_logits = (
            np.vecdot(predicted, embedded[target_slice]) + nce_biases[target_slice]
        )
        noise_logits = np.empty((seq_len, *noise.shape), vectors.dtype)
        np.matmul(
            predicted_by_window,
            noise_vectors.mT.copy(),
            out=noise_logits.swapaxes(0, 1),
        )
        noise_logits += nce_biases[noise_slice].T.copy()
        d_target = (_sigmoid(target_logits) - 1) * counted
        d_noise = _sigmoid(noise_logits)
        d_noise[counted == 0] = 0

        d_target_expanded = np.repeat(d_target, self.dimensions).reshape(
            predicted.shape
        )
        d_predicted = np.empty_like(predicted)
        d_embedded = np.empty_like(embedded)
        np.matmul(d_noise.swapaxes(0, 1), noise_vectors, out=d_predicted.swapaxes(0, 1))
        d_embedded[:context] = 0
        np.multiply(d_target_expanded, predicted, out=d_embedded[target_slice])
        np.matmul(
            d_noise.transpose(1, 2, 0),
            predicted_by_window,
            out=d_embedded[noise_slice].swapaxes(0, 1),
        )
        d_predicted += np.multiply(
            d_target_expanded, embedded[target_slice], out=d_target_expanded
        )
        for i, transposed in enumerate(
            matrices.reshape(context, -1, self.dimensions).mT.copy()
        ):
            d_embedded[i : i + seq_len] += d_predicted @ transposed

        d_vectors = _sum_by_unit(d_embedded, token_ids, len(vectors))
        d_matrices = (histories.mT @ d_predicted).sum(axis=0).ravel()
        d_logits = np.vstack([d_target, d_noise.sum(axis=0).T])
        d_bias_offsets = np.bincount(
            token_ids[context:].ravel(), d_logits.ravel(), len(bias_offsets)
        )
        return np.concatenate(
            [d_vectors, d_matrices, d_bias_offsets], dtype=vectors.dtype
        )

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vocab_size = len(self.unigram)
        weights = self.parameters[:-vocab_size].reshape(-1, self.dimensions)
        return weights[:vocab_size], weights[vocab_size:], self.parameters[-vocab_size:]


class Trainer:
    """Train a private copy of a model with the Adam optimiser."""

    def __init__(self, start: LogBilinear, learning_rate: float, seed: list[int]):
        self.model = LogBilinear(
            **vars(start) | {"parameters": start.parameters.copy()}
        )
        self.tokens = 0
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._sum, self._squares = np.zeros((2, len(start.parameters)), np.float32)
        self._steps = 0

    def learn(self, padded: np.ndarray, places: np.ndarray) -> None:
        """Train for one epoch on the output of `sequence`, split into short, shuffled windows."""
        context = self.model.context
        unigram = self.model.unigram
        padded = np.pad(padded, (0, -(len(padded) - context) % _STRIP))
        loss_mask = np.zeros(len(padded), np.float32)
        loss_mask[places] = 1
        loss_mask = loss_mask[context:].reshape(-1, _STRIP)
        windows = sliding_window_view(padded, context + _STRIP)[::_STRIP]
        noise_counts = self._random.multinomial(len(windows) * _NOISE_SAMPLES, unigram)
        noise = self._random.permutation(
            np.repeat(np.arange(len(unigram), dtype=np.int32), noise_counts)
        )
        noise = noise.reshape(len(windows), -1)
        order = self._random.permutation(len(windows))
        for batch_idx in np.array_split(order, max(1, len(order) // _STRIPS_PER_STEP)):
            self._step(
                self.model.gradient(
                    windows[batch_idx], loss_mask[batch_idx], noise[batch_idx]
                )
            )
        self.tokens += len(places)

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._sum *= _MOMENTUM
        self._sum += gradient
        self._squares *= _SQUARES_MOMENTUM
        self._squares += np.square(gradient, out=gradient)
        # Both accumulators are exponentially decayed sums. Dividing by their total weights gives
        # the bias-corrected moment estimates.
        sum_weight, squares_weight = (
            (1 - decay**self._steps) / (1 - decay)
            for decay in (_MOMENTUM, _SQUARES_MOMENTUM)
        )
        update = np.sqrt(self._squares, out=gradient)
        update += _SMALLEST_SCALE * squares_weight**0.5
        np.divide(self._sum, update, out=update)
        update *= self._learning_rate * squares_weight**0.5 / sum_weight
        np.subtract(self.model.parameters, update, out=self.model.parameters)


def _log_probabilities_from_factors(
    logits: np.ndarray, biases: np.ndarray, padded: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Compute `log_probabilities` using lookup tables of exponentiated logit contributions.

    `logits` holds the contribution of each (context position, token) pair to every output logit.
    The exponential of their sum is a product of precomputed factors, which avoids calling `exp` for
    each target. All factors are at most 1. Returns NaN where their products are too small to be
    numerically reliable.
    """
    logits[0] += biases
    logits -= logits.max(axis=2, keepdims=True)
    factors = np.exp(logits, dtype=np.float32, out=_empty_aligned(logits.shape))
    vocab_size = len(biases)
    histories = [
        padded.take(places + i).astype(np.intp) for i in range(-len(logits), 0)
    ]
    target_ids = padded.take(places)
    target_logits = sum(
        table.take(context_ids * vocab_size + target_ids)
        for table, context_ids in zip(logits, histories)
    )

    batch_size = max(1, _FACTORS_IN_CACHE // vocab_size)
    sum_exp = np.empty(len(places), np.float32)
    products, current_factors = _empty_aligned((2, batch_size, vocab_size))
    current_factors[:] = 1
    for start in range(0, len(places), batch_size):
        first_ids, *remaining_ids = [
            context_ids[start : start + batch_size] for context_ids in histories
        ]
        products = products[: len(first_ids)]
        current_factors = current_factors[: len(first_ids)]
        # Use "clip" because `take` buffers its output in the default mode.
        factors[0].take(first_ids, 0, products, "clip")
        for position, context_ids in enumerate(remaining_ids, 1):
            if position > 1:
                products *= current_factors
            factors[position].take(context_ids, 0, current_factors, "clip")
        np.vecdot(products, current_factors, out=sum_exp[start : start + batch_size])
    sum_exp[sum_exp < math.exp(-_SAFE_EXPONENT)] = np.nan
    return target_logits - np.log(sum_exp, dtype=np.float64)


def _log_normalisers(
    predicted: np.ndarray, vectors: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of the logits over the vocabulary for each predicted vector.

    Without precomputed factors this dominates the cost of scoring. For speed, logits are computed
    in base 2 in batches that fit in the CPU cache, and the biases are applied as factors.
    """
    batch_shape = (_PRODUCTS_IN_CACHE, _PLACES_PER_PRODUCT, vectors.shape[1])
    padding = -len(predicted) % (_PRODUCTS_IN_CACHE * _PLACES_PER_PRODUCT)
    rows = (
        np.pad(predicted, [(0, padding), (0, 0)]) if padding else predicted
    ).reshape(-1, *batch_shape)
    batches = np.divide(rows.mT, math.log(2), out=_empty_aligned(rows.mT.shape))
    logits = _empty_aligned((_PRODUCTS_IN_CACHE, len(vectors), _PLACES_PER_PRODUCT))
    with np.errstate(all="ignore"):
        exp_biases = np.exp(biases, dtype=np.float32)
        sum_exp = [
            exp_biases @ np.exp2(np.matmul(vectors, b, out=logits), out=logits)
            for b in batches
        ]
        return np.log(np.ravel(sum_exp)[: len(predicted)])


def _empty_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialised float32 array, aligned to a cache line for SIMD performance."""
    num_bytes = 4 * math.prod(shape)
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(np.float32)
        .reshape(shape)
    )


def _sum_by_unit(vectors: np.ndarray, units: np.ndarray, count: int) -> np.ndarray:
    """Sum the vectors by token id and return the flattened result.

    Even-length vectors are viewed as complex numbers to add two components per operation.
    """
    packed = (
        vectors if vectors.shape[-1] % 2 else vectors.view(np.result_type(vectors, 1j))
    )
    sums = np.zeros(count * packed.shape[-1], packed.dtype)
    flat_idx = np.arange(len(sums)).reshape(count, -1).take(units, axis=0)
    np.add.at(sums, flat_idx.ravel(), packed.ravel())
    return sums.view(vectors.dtype)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in place."""
    log_odds *= 0.5
    probabilities = np.tanh(log_odds, out=log_odds)
    probabilities += 1
    probabilities *= 0.5
    return probabilities
