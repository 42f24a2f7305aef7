import random
import re

import numpy as np
import pytest
import xxhash

from courtcast.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    lower_ascii,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        f"{prose(1, 3000)} {prose(2, n_words)}" for n_words in range(0, 40, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "a b c d",
        "A  b\nc D",
        *map(prose, range(2, 20)),
    ]
    fingerprints = list(map(fingerprint, texts))
    expected = list(
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            reference_connected_components(fingerprints, 2),
            strict=True,
        )
    )
    assert len({group for _, _, group in expected}) < len(set(fingerprints))

    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        groups_df.collect(), [*expected, expected[3], (None, *expected[4][1:])]
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_clustering_preserves_edges_across_lane_and_tile_boundaries(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for i in range(1200):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice(fingerprints[:3] if i % 3 else fingerprints) ^ flip_mask
        )
    schema = {"doc_id": "bigint", "fingerprint": "bigint"}
    fingerprints_df = make_df(spark, schema, enumerate(map(signed, fingerprints)))
    groups_df = simhash.cluster_fingerprints(
        fingerprints_df, radius, lane_size=100, tile_size=16
    )
    actual = [row.component_id for row in groups_df.orderBy("doc_id").collect()]
    assert actual == reference_connected_components(fingerprints, radius)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, prose(1)),
        *[(2, prose(1))] * 2,
        (4, prose(2)),
        (5, None),
        (6, ""),
        (None, "x"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in result] == [
        None,
        2,
        4,
        5,
    ] and preserves_conflicting_columns(result)


def test_preserves_all_groups_when_different_texts_share_an_id(spark):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(2)), (3, prose(1))]
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), rows[:3])


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
