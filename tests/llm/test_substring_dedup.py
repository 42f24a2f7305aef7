import random

import pytest
from pyspark.sql import functions as F

from courtcast.llm.queries import deduplicated_passages
from courtcast.llm.recurring_phrases import find_repeated_phrases
from courtcast.llm.substring_dedup import PhraseAutomaton, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_final_plan, settings


def tokenize(text):
    return (text or "").encode().split()


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        words, removed_positions = tokenize(text), set()
        for i in range(len(words) - window + 1):
            if (ngram := b" ".join(words[i : i + window])) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def summarize_results(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.text)) for row in rows
    ]


def make_overlapping_text(rng, passages):
    """Build a text from slices of shared passages, short repeating patterns and random tokens."""
    words = []
    for _ in range(rng.randint(0, 5)):
        repeated_pattern = rng.choices("abc", k=rng.randint(1, 4)) * 30
        source = rng.choice(
            [*passages, repeated_pattern, rng.choices(["a", "A", "é", "a."], k=90)]
        )
        start = rng.randint(0, 40)
        words += source[start : start + rng.randint(1, 50)]
    return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)


@pytest.mark.parametrize(
    ("window", "words_per_automaton"), [(20, 300_000), (7, 70), (1, 50)]
)
def test_substring_dedup_matches_brute_force(spark, window, words_per_automaton):
    rng = random.Random(window)
    passages = [prose(seed, 90).split() for seed in range(4)]
    rows = [
        (doc_id, make_overlapping_text(rng, passages))
        for doc_id in rng.sample(range(-99, 900), 400)
    ]
    docs = make_documents_df(spark, rows).repartition(7)
    result = remove_repeated_passages(docs, window, words_per_automaton).collect()
    assert_same_rows(summarize_results(result), reference_substring_dedup(rows, window))


def test_handles_edge_case_texts_null_ids_and_duplicates(spark):
    shared_passage = prose(1, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, EDGE_CASE_TEXTS[-1]),
        (10, "x" * 300_000 + " y" * 40),
    ]
    rows += [
        (20, f"b {shared_passage}"),
        (20, f"a {shared_passage}"),
        (None, shared_passage),
        *[(30, prose(2))] * 2,
    ]
    result = remove_repeated_passages(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_rows(summarize_results(result), reference_substring_dedup(rows, 20))
    assert (
        preserves_conflicting_columns(result)
        and [row.text for row in result].count(None) == 1
    )


def test_preserves_text_outside_removed_spans(spark):
    rows = [(1, "one two three"), (2, " Ünë\n\none  two\tthree, or one\ntwo three\n")]
    first, second = collect_by_key(
        remove_repeated_passages(make_documents_df(spark, rows), 3), "doc_id"
    ).values()
    assert {first.text, second.text} == {
        "one two three",
        " Ünë\n\none  two\tthree, or \n",
    }
    assert first.spans + second.spans == [(5, 3)]


def test_automaton_matches_overlapping_phrases_on_word_boundaries():
    matches = PhraseAutomaton([b"a b", b"b a"]).occurrences(b"xa b a b ab a".split())
    assert list(matches) == [(b"b a", 3), (b"a b", 4)]


def test_passage_in_every_document_does_not_skew_source_keys(spark):
    rows = [(doc_id, f"{prose(doc_id, 15)} {prose(-2, 40)}") for doc_id in range(600)]
    phrases_df = find_repeated_phrases(
        make_documents_df(spark, rows).repartition(6), "doc_id", 20
    )
    source_counts_df = phrases_df.groupBy("source_doc", "source_start").count()
    assert source_counts_df.select(F.max("count")).first()[0] <= 4
    assert phrases_df.select("doc").distinct().count() == 599


def test_texts_are_shuffled_once(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(deduplicated_passages(spark, small_dir))
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
