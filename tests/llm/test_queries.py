import html
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from courtcast.llm import queries
from courtcast.llm.html_text import extract_page_text
from tests.support import assert_same_rows, collect_by_key


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def conversation_digests(spark, data_dir):
    return queries.conversation_digests(
        queries.read_table(spark, data_dir, "conversations")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL, id="lines"
        ),
        pytest.param(
            queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
        pytest.param(
            queries.deduplicated_passages, queries.DEDUPLICATED_PASSAGES_SQL, id="runs"
        ),
        pytest.param(queries.best_matches, queries.BEST_MATCHES_SQL, id="search"),
        pytest.param(conversation_digests, queries.CONVERSATION_DIGESTS_SQL, id="chat"),
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
        assert_same_rows(
            query(spark, small_dir).collect(), conn.execute(statement).fetchall()
        )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, small_dir):
    held_out_df = queries.language_model_scores(spark, small_dir).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_quality_model_accuracy_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.quality_scores(spark, medium_dir).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_nearest_neighbour_recall(spark, small_dir):
    rows = sorted(table(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest = ids[np.argsort(-dot_products, axis=1)[:, :20]]
    expected = {
        (i, vec_id)
        for i, row in zip(ids, nearest, strict=True)
        if i % 20 == 0
        for vec_id in row
    }
    actual = collect_by_key(
        queries.nearest_embeddings(spark, small_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.99 * len(
        expected
    )


def test_archives_contain_every_page(spark, small_dir):
    records = collect_by_key(queries.archived_pages(spark, small_dir), "page_id")
    expected_sizes = {
        page["page_id"]: len(page["html"].encode())
        for page in table(small_dir, "pages")
    }
    assert {
        page_id: row.payload_bytes for page_id, row in records.items()
    } == expected_sizes
    assert max(row.segments for row in records.values()) > 1


def test_extracted_text_matches_article_content(spark, medium_dir):
    texts = collect_by_key(queries.page_texts(spark, medium_dir), "page_id")
    for page in table(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        fallback_text = extract_page_text(page["html"].replace("article>", "div>"))
        assert (
            texts[page["page_id"]].text
            == fallback_text
            == "\n\n".join(filter(None, blocks))
        )


def test_mixing_rates_match_reference_raking(spark, medium_dir):
    docs = queries.mixed_documents(spark, medium_dir).toPandas()
    tokens, targets = docs.n_tokens, {}
    for dimension, exponent in (("topic", 0.9), ("lang", 1), ("source", 0.5)):
        targets[dimension] = (
            tokens.groupby(docs[dimension]).sum() / tokens.sum()
        ) ** exponent
    targets["lang"].update({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14})
    weights = tokens / 2
    for dimension, target in [*targets.items()] * 100:
        target_tokens = docs[dimension].map(target / target.sum() * tokens.sum() / 2)
        weights *= target_tokens / weights.groupby(docs[dimension]).transform("sum")
    assert list(docs.rate * tokens) == pytest.approx(list(weights), rel=1e-3)
    assert (
        docs.target_gap.max() <= 1e-4
        and docs.topic.value_counts(normalize=True).max() < 0.5
    )


def test_simhash_groups_match_brute_force(spark, small_dir):
    fingerprints = {}
    for row in table(small_dir, "documents"):
        words = row["text"].encode().lower().split()
        shingles = (
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        )
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        votes = (
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        )
        fingerprints[row["doc_id"]] = sum(vote << bit for bit, vote in enumerate(votes))
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    groups = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in edges * len(fingerprints):
        groups[a] = min(groups[a], groups[b])
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir).collect(), expected)
