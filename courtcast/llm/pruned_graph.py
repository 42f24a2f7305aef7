"""Batched construction and search of a directed proximity graph over one shard of vectors.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single
Node" (2019). A graph is a matrix with a row of out-edges per node; unused slots are padded with
self-loops. Traversal uses single precision, and callers rescore the candidates it returns.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 128
NO_NODE = -1

_ENTRY_POINTS = 128
_EXPANSIONS_PER_STEP = 8
_RING_EDGES = 4
_COSINE_TOLERANCE = 1e-6
_EMPTY_ENTRY = np.iinfo(np.int64).min


@dataclass(frozen=True)
class GraphParams:
    """Build parameters: beam search of `build_width` finds candidates, and pruning keeps `degree`.

    A candidate is pruned if a selected neighbour is `relaxation` times closer to it than the node.
    """

    degree: int = 40
    build_width: int = 64
    relaxation: float = 1.2


@dataclass(frozen=True)
class Points:
    """Vectors as unit `directions` and relative `lengths`, so that any scale fits in float32."""

    directions: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Points":
        """Normalise a matrix of row vectors, which must be finite and non-zero."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None]
        norms = np.linalg.norm(scaled, axis=1)
        lengths = norms * (max_abs / max_abs.max())
        return cls(
            (scaled / norms[:, None]).astype(np.float32), lengths.astype(np.float32)
        )


def build_graph(vectors: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build the graph in batches of growing size. Vectors must be distinct and in random order.

    Each node also links to the next few in a ring. This makes every node reachable, and lets a
    search escape a cluster of near-duplicates that link only to each other.
    """
    points = Points.of(vectors)
    nodes = np.arange(len(vectors), dtype=np.int32)
    edges = np.repeat(nodes[:, None], params.degree * 3 // 2, axis=1)
    n_inserted = 1
    while n_inserted < len(nodes):
        batch = nodes[n_inserted : n_inserted + min(BATCH_SIZE, n_inserted // 4 + 1)]
        candidates = beam_search(
            points, edges[:n_inserted], points.directions[batch], params.build_width
        )
        candidates = np.where(candidates == NO_NODE, batch[:, None], candidates)
        edges[batch, : params.degree] = robust_prune(points, batch, candidates, params)
        _add_reverse_edges(points, edges, batch, params)
        n_inserted += len(batch)
    ring = [np.roll(nodes, -step) for step in range(1, _RING_EDGES + 1)]
    return np.column_stack([edges, *ring])


def beam_search(
    points: Points, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Traverse the graph greedily until each query's top `width` visited nodes are all expanded.

    Returns one row of expanded nodes per query direction, best first, padded with `NO_NODE`.
    """
    # A cell is the flat index of a (query, node) pair.
    offsets = np.arange(len(queries) + 1) * len(edges)
    offsets = offsets.astype(
        np.promote_types(np.int32, np.min_scalar_type(-offsets[-1] - 1))
    )
    unvisited = np.ones(offsets[-1], bool)
    beam = np.full((len(queries), width), _EMPTY_ENTRY)
    history = []
    frontier = offsets[:-1, None] + np.arange(
        min(_ENTRY_POINTS, len(edges)), dtype=np.int32
    )
    while frontier.size:
        cells = np.sort(np.extract(unvisited.take(frontier), frontier))
        cells = np.extract(np.diff(cells, prepend=np.int32(-1)) > 0, cells)
        unvisited[cells] = False
        query_ids = cells // len(edges)
        nodes = cells - query_ids * len(edges)
        entries = _encode_beam_entries(
            _inner_products(points, queries, nodes, cells.searchsorted(offsets)), nodes
        )
        better = np.flatnonzero(entries > beam[:, 0].take(query_ids))
        beam = np.hstack(
            [beam, _rows(query_ids[better], entries[better], len(queries))]
        )
        beam = np.sort(beam, axis=1)[:, -width:].copy()

        unexpanded = np.flatnonzero((beam & 1).astype(bool))
        query_ids = unexpanded // width
        ranks = np.cumsum(np.bincount(query_ids))[query_ids] - np.arange(len(query_ids))
        selected = unexpanded[ranks <= _EXPANSIONS_PER_STEP]
        query_ids = selected // width
        expanded = beam.take(selected)
        beam.put(selected, expanded - 1)
        history.append(_rows(query_ids, expanded, len(queries)))
        frontier = offsets[query_ids, None] + edges.take(
            _decode_node_ids(expanded), axis=0
        )
    best_first = np.sort(np.hstack(history), axis=1)[:, ::-1]
    trimmed = best_first[:, (best_first != _EMPTY_ENTRY).any(axis=0)]
    return np.where(trimmed == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(trimmed))


def robust_prune(
    points: Points, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select diverse out-edges for each node from its row of candidates.

    Candidates are ranked by descending inner product, so that edges lead towards the high-norm
    vectors that answer most queries. Diversity is measured between directions: a candidate closer
    to a selected neighbour than to the node is deferred until no others remain, or pruned if it is
    closer by more than the relaxation factor.
    """
    rows = np.arange(len(nodes))
    directions = points.directions.take(candidates, axis=0)
    node_cosines = (directions @ points.directions[nodes, :, None])[..., 0]
    prune_thresholds = 1 - (1 - node_cosines) / params.relaxation**2 + _COSINE_TOLERANCE
    pairwise_cosines = directions @ directions.mT.copy()

    # A candidate's cost is its rank, plus `width` if deferred or `2 * width` if pruned.
    by_product = np.argsort(-node_cosines * points.lengths[candidates], axis=1)
    ranks = by_product.argsort(axis=1).astype(np.int32)
    width = np.int32(candidates.shape[1])
    costs = np.where(candidates == nodes[:, None], 2 * width, ranks)
    neighbours = np.empty((len(nodes), params.degree), np.int32)
    for slot in range(params.degree):
        best = rows * width + costs.argmin(axis=1)
        neighbours[:, slot] = np.where(
            costs.take(best) < 2 * width, candidates.take(best), nodes
        )
        cosines = pairwise_cosines.reshape(-1, width).take(best, axis=0)
        penalties = (cosines >= node_cosines).view(np.int8) + (
            cosines >= prune_thresholds
        ).view(np.int8)
        np.maximum(costs, ranks + width * penalties, out=costs)
        costs.put(best, 2 * width)
    return neighbours


def _inner_products(
    points: Points, queries: np.ndarray, nodes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Concatenate the inner products of each query `i` with `nodes[bounds[i]:bounds[i + 1]]`.

    Processing one query at a time keeps the gathered vectors in the CPU cache.
    """
    products = np.empty(len(nodes), np.float32)
    nodes = nodes.astype(int)
    bounds = bounds.tolist()
    for query, start, stop in zip(queries, bounds, bounds[1:], strict=False):
        if start < stop:
            points.directions.take(nodes[start:stop], axis=0).dot(
                query, out=products[start:stop]
            )
    return products * points.lengths.take(nodes)


def _encode_beam_entries(products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack product and node id into an int64 that sorts by product. Bit 0 means unexpanded."""
    bits = products.view(np.int32)
    sort_keys = bits ^ ((bits >> 31) & 0x7FFFFFFF)
    return sort_keys.astype(np.int64) << 32 | (2 * nodes + 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _rows(row_ids: np.ndarray, entries: np.ndarray, n_rows: int) -> np.ndarray:
    """Group entries into a padded matrix by `row_ids`, which must be in ascending order."""
    sizes = np.bincount(row_ids, minlength=n_rows)
    rows = np.full((n_rows, sizes.max()), _EMPTY_ENTRY)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = entries
    return rows


def _add_reverse_edges(
    points: Points, edges: np.ndarray, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add reverse edges for the new nodes in place, and prune adjacency lists that overflow."""
    sources, source_slots = np.nonzero(edges[new_nodes] != new_nodes[:, None])
    neighbours = edges[new_nodes[sources], source_slots]
    order = np.argsort(neighbours, kind="stable")
    targets, offsets, row_ids = np.unique(
        neighbours[order], return_index=True, return_inverse=True
    )
    width = edges.shape[1]
    degrees = (edges[targets] != targets[:, None]).sum(axis=1)
    slots = degrees[row_ids] + np.arange(len(order)) - offsets[row_ids]

    extended = np.repeat(targets[:, None], max(width, slots.max()) + 1, axis=1)
    extended[:, :width] = edges[targets]
    extended[row_ids, slots] = new_nodes[sources[order]]
    overflow_rows = np.flatnonzero(extended[:, width] != targets)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        batch = overflow_rows[start : start + BATCH_SIZE]
        extended[batch, : params.degree] = robust_prune(
            points, targets[batch], extended[batch], params
        )
        extended[batch, params.degree :] = targets[batch, None]
    edges[targets] = extended[:, :width]
