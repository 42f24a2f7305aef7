"""NumPy kernels that run inside Spark tasks on blocks of bounded size."""

import numpy as np

_ROUNDING_TOLERANCE = 1e-6
_UNPOOLED_RATIO = 0.9


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, up to rounding error."""
    squared_norms = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0.0)


def find_nearest_neighbors(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the `k` nearest neighbors of each query, including ties.

    Returns query indices, candidate indices and exact distances.
    """
    approx_sq_dists = squared_distances(queries, candidates)
    kth = min(k, len(candidates)) - 1
    cutoff = np.partition(approx_sq_dists, kth, axis=1)[:, [kth]]
    query, candidate = np.nonzero(
        approx_sq_dists <= cutoff + _ROUNDING_TOLERANCE * (1 + cutoff)
    )
    return (
        query,
        candidate,
        np.linalg.norm(queries[query] - candidates[candidate], axis=1),
    )


def bisector_distances(
    points: np.ndarray, pivots: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute each point's distance to the bisector of its cell's pivot and every other pivot."""
    sq_dists = squared_distances(points, pivots)
    sq_dist_diffs = sq_dists - sq_dists[np.arange(len(points)), cells][:, None]
    pivot_dists = np.sqrt(squared_distances(pivots[cells], pivots))
    return sq_dist_diffs / (2 * pivot_dists + _ROUNDING_TOLERANCE)


def pool_adjacent_violators(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Run the pool adjacent violators algorithm and return each point's pool start index.

    Adjacent pools are merged until the means `sums / weights` are strictly increasing. Vectorized
    passes merge non-increasing runs while effective, leaving few pools for the sequential loop.
    """
    num_points = len(weights)
    offsets = np.arange(len(weights))
    while True:
        run_starts = np.flatnonzero(np.diff(sums / weights, prepend=-np.inf) > 0)
        if len(run_starts) >= _UNPOOLED_RATIO * len(offsets):
            break
        offsets = offsets[run_starts]
        weights = np.add.reduceat(weights, run_starts)
        sums = np.add.reduceat(sums, run_starts)

    pools: list[tuple[int, int, int]] = []
    for start, weight, total in zip(
        offsets.tolist(), weights.tolist(), sums.tolist(), strict=True
    ):
        while pools and pools[-1][2] * weight >= total * pools[-1][1]:
            start, prev_weight, prev_total = pools.pop()
            weight = weight + prev_weight
            total = total + prev_total
        pools.append((start, weight, total))
    starts = np.array([pool[0] for pool in pools])
    return np.repeat(starts, np.diff(starts, append=num_points))


def sample_poisson(
    means: np.ndarray, seeds: np.ndarray, num_samples: int
) -> np.ndarray:
    """Generate `num_samples` Poisson variates per row, determined by its mean and 64-bit seed."""
    result = np.zeros((len(means), num_samples))
    for mean in np.unique(means[means > 0]):
        mask = means == mean
        half_width = 10 * np.sqrt(mean) + 10
        values = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
        log_mass = np.cumsum(np.log(mean / np.maximum(values, 1)))
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        uniform = to_unit_interval(random_bits(seeds[mask], num_samples))
        result[mask] = values[np.searchsorted(cumulative / cumulative[-1], uniform)]
    return result


def splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def random_bits(seeds: np.ndarray, num_samples: int) -> np.ndarray:
    """Return the first `num_samples` outputs of a SplitMix64 generator for each seed."""
    increments = np.arange(1, num_samples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return splitmix64_mix(seeds.astype(np.uint64)[:, None] + increments)


def to_unit_interval(bits: np.ndarray) -> np.ndarray:
    """Scale random 64-bit integers to floats in [0, 1)."""
    return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53
