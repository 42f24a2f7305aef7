"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Fingerprints are deduplicated first, so a group of duplicates of any size is compared once. They are
then split into tiles of one population count each, and pairs of tiles are compared exhaustively
with XOR and popcount. Two kinds of tile pairs can be skipped without missing a match:

- those whose population counts differ by more than the Hamming radius;
- those in different *lanes* (hash buckets). With the bits split into radius + 2 blocks, matching
  fingerprints agree on two whole blocks, so each fingerprint is hashed on those bits into one lane
  per pair of blocks. The number of lanes grows with the corpus, which keeps the work linear with
  no false negatives.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import to_utf8_bytes
from courtcast.operators.graphs import connected_components, replace_with_roots
from courtcast.operators.joins import skew_join
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
LANE_SIZE = 8192
TILE_SIZE = 1024

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text column's 64-bit SimHash: the bits set in over half of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is
    treated as one shingle, and a text without words has the fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            itertools.islice(words, i, None)
            for i in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(
            batch := np.fromiter(
                itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
            )
        ):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(text.as_py()) for text in texts], pa.int64())

    return fingerprints(to_utf8_bytes(text_col))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Null and empty texts have the fingerprint 0 and match like any other, and long texts are not
    truncated. Duplicate rows are preserved. A row with a null id is matched too, but never
    determines a `component_id`.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), radius)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each near-duplicate group.

    Rows with a null id are kept, deduplicated by text. Different texts with the same id are treated
    as one document, which is kept if its id is the smallest in any group.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    aggs = F.expr("every(doc_id <> component_id) IS TRUE AS is_copy"), F.count(
        "*"
    ).alias("rows")
    flagged_ids = materialize(
        groups.groupBy("doc_id").agg(*aggs).filter("is_copy OR rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    # Only texts whose id occurs more than once need to be shuffled and compared.
    unique_docs = filter_by_ids(flagged_ids, "anti")
    repeated_ids = flagged_ids.filter("NOT is_copy")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    lane_size: int = LANE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows. Lane and tile sizes don't affect it."""
    if not 0 <= radius <= 62:
        raise ValueError("The radius must lie between 0 and 62 bits")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    n_lanes = max(1, math.ceil(distinct.count() / lane_size))
    edges = _find_edges(
        _candidate_tile_pairs(
            _assign_lanes(distinct, radius, n_lanes), radius, tile_size
        ),
        radius,
    )

    nodes = distinct.withColumn("root", F.col("fingerprint"))
    node_roots = materialize(
        replace_with_roots(nodes, "root", connected_components(edges))
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = skew_join(node_roots, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    return skew_join(
        fingerprints.select("doc_id", "fingerprint"), labelled, ["fingerprint"], "inner"
    )


def _assign_lanes(distinct: DataFrame, radius: int, n_lanes: int) -> DataFrame:
    """Explode each fingerprint into a row per assigned `lane`, with its population count `ones`."""
    blocks = [
        sum(1 << bit for bit in range(first, 64, radius + 2))
        for first in range(radius + 2)
    ]
    masks = [
        np.uint64(a | b).view(np.int64).item()
        for a, b in itertools.combinations(blocks, 2)
    ]
    masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return distinct.select(
        "fingerprint", F.posexplode(F.lit(masks)).alias("pair", "mask")
    ).select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        (F.pmod(F.xxhash64(masked), F.lit(n_lanes)) * len(masks) + F.col("pair")).alias(
            "lane"
        ),
    )


def _candidate_tile_pairs(
    bucketed: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the tile pairs that may contain a match, as two arrays of fingerprints.

    Fingerprints with the same lane and population count are hashed into as many tiles as needed, so
    a large cluster of near-duplicates is spread over many tasks.
    """
    group_keys = ["lane", "ones"]
    tile_keys = ["lane", "ones", "tile"]
    tile_counts = bucketed.groupBy(group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile_counts = materialize(tile_counts)
    tiles = materialize(
        skew_join(bucketed, tile_counts, group_keys, "inner")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy(tile_keys)
        .agg(F.collect_list("fingerprint").alias("hosts"))
    )
    probe_tiles = tiles.selectExpr(
        "lane",
        "struct(ones, tile) AS origin",
        "hosts AS visitors",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    )
    candidates = (
        skew_join(probe_tiles, tile_counts, group_keys, "inner")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter("origin <= struct(ones, tile)")
    )
    # Tile pairs are CPU-heavy for their size, so fix the partition count to prevent coalescing.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(bucketed.sparkSession), *tile_keys
    )
    return repartitioned.join(tiles, tile_keys).select("visitors", "hosts")


def _find_edges(tile_pairs: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within the radius."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_edges = [np.empty((2, 0), np.uint64)]
            for pair in zip(batch["visitors"], batch["hosts"], strict=True):
                left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
                matches = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= radius
                )
                edges = np.stack(
                    [left[matches // len(right)], right[matches % len(right)]]
                )
                batch_edges.append(_to_star_edges(edges[:, edges[0] != edges[1]]))
            yield pa.record_batch(
                list(_to_star_edges(np.hstack(batch_edges)).view(np.int64)), ["a", "b"]
            )

    return tile_pairs.mapInArrow(compare_tiles, "a long, b long")


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])
