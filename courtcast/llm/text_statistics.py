"""Text quality features that separate prose from junk, transformed to be closer to normal."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.stop_words import STOP_WORDS
from courtcast.llm.words import PUNCTUATION_TRANSLATION

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "stop_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)

_SENTENCE_PUNCTUATION = ".,"
_CHARACTER_CLASSES = tuple(
    np.array(sorted(map(ord, characters)))
    for characters in (
        string.ascii_uppercase,
        string.digits,
        set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
        _SENTENCE_PUNCTUATION,
    )
)

# Prepended to every text as a prior: ratios of very short texts would be extreme or undefined.
_SMOOTHING_TEXT = (
    b"Every text is measured together with this ordinary sentence, however short.\n"
)


def text_statistics(text_col: str = "text") -> Column:
    """Compute `STATISTICS` over each row's full text, as an array of finite doubles.

    Lengths are log-transformed. Proportions use the arcsine square root transform to stabilize
    their variance.
    """

    @F.arrow_udf("array<double>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return compute_batch_statistics(to_utf8_bytes(text_col))


def _compute_statistics(text: bytes) -> list[float]:
    num_words = len(text.split())
    text = _SMOOTHING_TEXT + text
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.translate(PUNCTUATION_TRANSLATION).split()
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    lines = [line for line in text.splitlines() if line.strip()]
    word_feature_counts = (
        sum(word_counts[word] for word in STOP_WORDS & word_counts.keys()),
        max(word_counts.values()),
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(word_counts),
        len(words) - 2 - len(trigrams),
    )
    return [
        math.log1p(num_words),
        math.log(sum(map(len, words)) / len(words)),
        *(
            _arcsine_proportion(byte_counts[char_class].sum(), len(text))
            for char_class in _CHARACTER_CLASSES
        ),
        *(_arcsine_proportion(count, len(words)) for count in word_feature_counts),
        _arcsine_proportion(len(lines) - len(set(lines)), len(lines)),
    ]


def _arcsine_proportion(count: int, total: int) -> float:
    return math.asin(math.sqrt(count / total))
