import random
from collections import defaultdict

import numpy as np

from courtcast.llm.cuckoo import CuckooFilter
from courtcast.llm.line_dedup import LineIndex, LineDedupConfig, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    lower_ascii,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, settings

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows, config=LineDedupConfig()):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= config.min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    min_doc_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= config.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if doc_id is None or min_doc_ids.get(normalize(x), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_random_documents(doc_ids, n_distinct_lines):
    def generate_text(rng):
        lines = [f"line number {rng.randrange(n_distinct_lines)}" for _ in range(12)]
        return "\n".join([*lines, "a footer of every page"])

    return [(doc_id, generate_text(random.Random(doc_id))) for doc_id in doc_ids]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_random_documents(range(100), 2000),
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (
            -2,
            "Shared Line Here\nshared line here\nnine char\näöüäöüäöü\nÄÖÜ and more\n",
        ),
        (
            -1,
            " \tSHARED line here\r\nnine char\näöüäöüäöü\näöü and more\n shared line here",
        ),
        *[(200, "only in one document\nshared line here")] * 2,
        (200, "shared line here\nonly in one document"),
        (None, "shared line here"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = dedup_lines(
            add_conflicting_columns(make_documents_df(spark, rows))
        ).collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in result],
        reference_line_dedup(rows),
    )
    assert preserves_conflicting_columns(result)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    config = LineDedupConfig(min_documents=3)
    first_batch = make_random_documents(range(300, 340), 90)
    second_batch = make_random_documents(range(300), 900)
    LineIndex.empty(spark, 5000, config).insert(
        make_documents_df(spark, first_batch)
    ).save(str(tmp_path))
    initial_index = LineIndex.load(spark, str(tmp_path))

    def assert_matches_brute_force(index, rows):
        result = index.apply(make_documents_df(spark, rows)).select(RESULT_COLUMNS)
        assert_same_rows(result.collect(), reference_line_dedup(rows, config))
        occupied_slots = sum(
            np.count_nonzero(np.frombuffer(slots, "<u2"))
            for _, slots in index.filters.collect()
        )
        assert occupied_slots == index.counts.filter("documents >= 3").count()

    # The second insert exceeds the filters' capacity, reassigns lines to lower document IDs,
    # and replays part of the first batch.
    expanded_index = initial_index.insert(
        make_documents_df(spark, second_batch + first_batch[:9])
    )
    assert_matches_brute_force(expanded_index, first_batch + second_batch)
    reverted_index = expanded_index.delete(
        make_documents_df(spark, [*second_batch, (999, "never inserted"), (None, None)])
    )
    assert_matches_brute_force(reverted_index, first_batch)
    assert_same_rows(reverted_index.counts.collect(), initial_index.counts.collect())


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo_filter = CuckooFilter.of(np.concatenate([retained_keys, deleted_keys]))
    assert cuckoo_filter.contains(deleted_keys).all()
    cuckoo_filter.delete(deleted_keys)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(retained_keys).all()
    assert (
        cuckoo_filter.contains(np.concatenate([deleted_keys, unseen_keys])).mean()
        < 0.001
    )
    assert not CuckooFilter.of(retained_keys[:10]).insert(unseen_keys[:100])
