import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm.lexical_search import Bm25Params, TopKHeaps, ItemIndex, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def items(spark, rows, id_type="bigint"):
    return make_df(spark, {"item_id": id_type, "text": "string"}, rows)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_search(rows, queries, top_k):
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_tokens = sum(term_freqs.total() for _, term_freqs in docs)

    def score_term(term, term_freqs):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 25 + 75 * term_freqs.total() * len(docs) // total_tokens
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm)
        )

    for query_id in {item_id for item_id, _ in queries}:
        terms = [
            term
            for item_id, text in set(queries)
            if item_id == query_id
            for term in tokenize(text)
        ]
        scored = (
            (-sum(score_term(term, term_freqs) for term in terms), doc_id)
            for doc_id, term_freqs in docs
        )
        top_hits = sorted(pair for pair in scored if pair[0] and pair[1] is not None)[
            :top_k
        ]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        )


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 1500])
def test_rankings_match_brute_force(spark, bytes_per_pass):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice("aabABcdéÉ7") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(0, 12)) for _ in range(200)),
        *["tie"] * 30,
    ]
    rows = [*zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True)]
    rows += [rows[3], (None, "one")]
    queries = [(item_id, generate_text(rng.randint(1, 6))) for item_id in range(20)]
    queries += [
        queries[0],
        (1, "ONE"),
        (30, None),
        (31, "?!"),
        (32, "absent"),
        (33, "tie of the"),
    ]
    queries += [(None, "日本語 one")]
    docs = add_conflicting_columns(make_documents_df(spark, rows)).repartition(5)
    result = search(
        docs,
        add_conflicting_columns(items(spark, queries)),
        7,
        Bm25Params(),
        bytes_per_pass,
    )
    assert_same_rows(result.collect(), reference_search(rows, queries, 7))


def test_dense_and_sparse_postings_sum_exactly_at_max_term_scores():
    rng = np.random.default_rng(0)
    term_freqs = rng.choice(
        [0, 1, 255, 256, 900], (3, 700), p=[0.02, 0.02, 0.8, 0.06, 0.1]
    )
    texts = [
        b"".join(b"%d " % term * count for term, count in enumerate(row))
        for row in term_freqs
    ]
    index = ItemIndex.of(pa.table({"item_id": [0, 1, 2], "text": texts}))
    assert (
        len(index.common) == 512
        and index.repeats.min() == 1
        and index.repeats.max() == 900
    )

    max_term_score = Bm25Params().weights(np.array([0]), 2**63)[0] * 10**6
    term_scores = max_term_score - rng.integers(1000, size=(4, len(index.vocabulary)))
    expected = (
        term_scores @ term_freqs[:, list(map(int, index.vocabulary.to_pylist()))].T
    )
    assert max_term_score < 2**36 and expected.max() > 2**53
    assert (
        index.scores(*np.nonzero(term_scores), term_scores.ravel(), 4) == expected
    ).all()


def test_many_items_with_common_and_rare_terms_match_brute_force(spark):
    rows = [(doc_id, prose(doc_id, 60)) for doc_id in range(80)]
    queries = [
        *((item_id, prose(item_id, 9)) for item_id in range(150)),
        (150, "of " + "the " * 300),
    ]
    result = search(
        make_documents_df(spark, rows).repartition(3), items(spark, queries), 3
    )
    assert_same_rows(result.collect(), reference_search(rows, queries, 3))


def test_heaps_keep_top_k_across_batches_and_break_ties_by_lowest_id():
    rng = np.random.default_rng(0)
    ids = rng.permutation(300)
    scores = rng.integers(4, size=(300, 6))
    heaps = TopKHeaps(6, 5)
    for batch in np.array_split(np.arange(300), 17):
        heaps.offer(ids[batch], scores[batch])
    rankings = (np.lexsort((ids, -column)) for column in scores.T)
    expected = [
        (item, ids[d], scores[d, item])
        for item, ranking in enumerate(rankings)
        for d in ranking[:5]
    ]
    assert sorted(map(tuple, heaps.entries().T)) == sorted(expected)


def test_length_norms_do_not_overflow_for_large_corpus():
    assert Bm25Params().norms(np.array([10**7]), 10**11, 10**14).tolist() == [
        25 + 750_000
    ]


def test_string_ids_and_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    queries = items(spark, [("q", "a")], "string")
    assert [row[:3] for row in search(docs, queries).collect()] == [("q", 1, 1)]
    assert (
        search(docs, queries.limit(0)).collect()
        == search(docs.limit(0), queries).collect()
        == []
    )
