import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm import decontamination, window_set
from courtcast.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    lower_ascii,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_benchmark_df(spark, rows):
    return make_df(spark, {"item_id": "bigint", "text": "string"}, rows)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(text, items, window_size):
    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window_size, len(item_words))
        for start in range(len(item_words) - size + 1 if item_words else 0):
            item_ids_by_ngram.setdefault(item_words[start : start + size], set()).add(
                item_id
            )
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[words[start : start + size]]
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 200])
def test_contamination_matches_brute_force_without_materializing_text(
    spark, bytes_per_pass, monkeypatch
):
    rng = random.Random(0)
    materialize_spy = mock.Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)

    def generate_text(n_words):
        return "".join(
            rng.choice("abABé7") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randint(3, 12))) for i in range(25)]
    items += [(3, "ONE"), items[0], (30, None), (31, "?!"), (None, "日本語 😀")]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 30)) for _ in range(200))]
        )
    ]
    rows += [rows[-1], (None, "one")]
    result = decontamination.find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        5,
        bytes_per_pass,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        [(doc_id, *reference_contamination(text, items, 5)) for doc_id, text in rows],
    )
    materialized_columns = [
        call.args[0].columns for call in materialize_spy.call_args_list
    ]
    assert materialized_columns == [["digest", "item_ids", "spans"]] * len(
        materialized_columns
    )
    assert (len(materialized_columns) > 2) == (bytes_per_pass == 200)


def test_removes_contaminated_spans_or_documents(spark):
    # Synthetic benchmark question.
    items = make_benchmark_df(spark, [(1, "Which río is the longest?")])
    texts = [
        "😀é: WHICH río, is the longest! Then: río is the… is the longest",
        "which río",
        None,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, enumerate(texts)))

    cleaned_rows = (
        decontamination.cut_contaminated_spans(docs, items, 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [
        "😀é: ! Then: río is the… ",
        "which río",
        None,
    ]
    filtered_df = decontamination.drop_contaminated(docs, items, 3)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == cleaned_rows[
        1:
    ] and preserves_conflicting_columns(cleaned_rows)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(window_set, "_MULTIPLIER", np.uint64(0))
    items = pa.table({"item_id": ["1", "2"], "text": [b"a b c", b"d"]})
    windows = window_set.WindowSet.of(items, 2)
    match_starts, _ = windows.occurrences(
        TokenizedTexts([b"b a b d b", b"c"], PUNCTUATION_TRANSLATION)
    )
    assert sorted(match_starts) == [1, 3]


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    items = make_benchmark_df(spark, [(1, "a")])
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 1
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0
