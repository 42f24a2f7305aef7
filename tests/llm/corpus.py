"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ka lo mi ren tus bel ä ño ver dan si po".split()

# Column names the operators use internally, which could collide with input columns.
_CONFLICTING_COLUMNS = (
    "row positions split found key key0 _other_row _other_key0 code shard lowered fingerprint "
    "statistics score token count content payload original part draft turns dims vector weight "
    "doc place listed phrase start source_doc words terms length rank tree kept digest position "
    "size block _slice"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words interleaved with English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if position % 3 == 1 else pseudo_word
        return {0: word.capitalize(), 10: f"{word}."}.get(position % 11, word)

    return " ".join(map(generate_word, range(words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two",
    "ÄÖÜ İ äöü 日本語 😀 no break \x1c \x00 nul",
    prose(-1, 60_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in _CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in _CONFLICTING_COLUMNS)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
